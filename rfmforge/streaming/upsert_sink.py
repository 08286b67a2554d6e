"""An idempotent ``foreachBatch`` sink for streaming aggregates in update mode.

Each micro-batch's updated rows are written to ``batch_id=<n>`` with
dynamic partition overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it.  The current table is the newest
row per key across batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    return write


def current(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The newest version of every key written by :func:`batch_writer`."""
    d = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    vals = [c for c in d.columns if c not in key and c != "batch_id"]
    latest = d.groupBy(*key).agg(F.max_by(F.struct(*vals), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in vals])
