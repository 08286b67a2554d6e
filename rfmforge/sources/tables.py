"""Access to the stored tables of the analytics service.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers only
name the table; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
