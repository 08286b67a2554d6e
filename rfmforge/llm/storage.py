"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the session's checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so later steps never recompute it."""
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class StoredTables:
    """Intermediate tables of one run, each deleted as soon as nothing needs it.

    A name holds one table.  Storing the next one under it deletes the one before,
    once the new one is complete.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[str, str] = {}

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back; the shuffle files behind it are no longer needed then."""
        path = new_path(self._spark, name)
        before = self._spark.conf.get(self._CLEANUP, "false")
        self._spark.conf.set(self._CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self._spark.conf.set(self._CLEANUP, before)
        self.drop(name)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object stored."""
        for name in names:
            if name in self._paths:
                path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
