"""Streaming RFM: per-customer figures kept current as sales lines arrive.

Lines are typed and filtered statelessly, de-duplicated on
``(dataset_id, line_no)`` in the state store (a re-delivered line counts
once, whichever batch it arrives in; no watermark, so no line is dropped
for lateness), then aggregated per customer in update mode.  Recency is
computed from the stored latest purchase when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.functions.parsing import as_of_literal, is_present_text, parse_sale_date, plain_decimal
from rfmforge.functions.parsing import whole_days_between
from rfmforge.operators.rfm import modal_season_expr
from rfmforge.streaming.upsert_sink import batch_writer, current

LINE_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()), T.StructField("line_no", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ("invoice_no", "customer_id", "purchase_date", "product_code",
                                                    "item_description", "quantity", "price_per_item",
                                                    "total_price", "season")],
])


def running_rfm(lines: DataFrame) -> DataFrame:
    t = lines.select("dataset_id", "line_no", "customer_id", "season",
                     parse_sale_date("purchase_date").alias("transaction_date"),
                     plain_decimal("total_price").alias("amount"))
    v = t.where(is_present_text("customer_id") & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
    v = v.dropDuplicates(["dataset_id", "line_no"])
    return v.groupBy("dataset_id", "customer_id").agg(
        F.max("transaction_date").alias("latest"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
        modal_season_expr().alias("season"),
    )


def stream_rfm(spark: SparkSession, landing: str, checkpoint: str, sink: str,
               as_of: str = "2025-01-01 00:00:00", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    q = (running_rfm(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(batch_writer(sink)).trigger(availableNow=True).start())
    q.awaitTermination()
    cur = current(spark, sink, ["dataset_id", "customer_id"])
    return cur.select("dataset_id", "customer_id",
                      whole_days_between(as_of_literal(as_of), F.col("latest")).alias("recency"),
                      "frequency", "monetary", "season")
