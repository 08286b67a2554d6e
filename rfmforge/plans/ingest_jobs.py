"""Ingestion jobs for pushed webhook payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators import mapping
from rfmforge.sources import payloads
from rfmforge.sources.snapshots import job_folder
from rfmforge.sources.tables import read_table


def _decoded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Decoded first deliveries (decoded once, then checkpointed) and their fields."""
    dec = payloads.decoded_payloads(read_table(spark, root, "webhook_payloads")).checkpoint(eager=True)
    return dec, payloads.record_fields(dec).checkpoint(eager=True)


def read_json_records(spark: SparkSession, root: str) -> DataFrame:
    return payloads.read_json_records(read_table(spark, root, "webhook_payloads"))


def map_columns(spark: SparkSession, root: str) -> DataFrame:
    dec, fields = _decoded(spark, root)
    return mapping.map_columns(fields, dec)


def infer_columns(spark: SparkSession, root: str) -> DataFrame:
    dec, fields = _decoded(spark, root)
    return mapping.infer_columns(fields, dec)


def derive_amount(spark: SparkSession, root: str) -> DataFrame:
    dec, fields = _decoded(spark, root)
    m = mapping.infer_columns(fields, dec)
    return mapping.derive_amount(fields, dec, m).select("payload_id", "record_no", "amount_source", "amount")


def quarantine_bad_payloads(spark: SparkSession, root: str, side_table: str | None = None) -> DataFrame:
    """Reasons for every payload that cannot be segmented; bodies go to a side table."""
    wp = read_table(spark, root, "webhook_payloads")
    dec = payloads.decoded_payloads(wp).checkpoint(eager=True)
    fields = payloads.record_fields(dec).checkpoint(eager=True)
    m = mapping.infer_columns(fields, dec)
    q = mapping.quarantine_reasons(dec, fields, m).checkpoint(eager=True)
    side = side_table or job_folder(spark, root, "quarantined_payloads")
    bodies = payloads.first_deliveries(wp).select("payload_id", "body")
    q.join(bodies, "payload_id").write.mode("overwrite").parquet(side)
    return q
