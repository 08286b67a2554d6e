"""Versioned storage of customer snapshots and manifests.

Tables are folders of Parquet files.  Snapshots are written partitioned by
``dataset_id`` with dynamic partition overwrite, so rewriting a dataset
replaces only its partition.  Whole-table rewrites (relabels, purges) go to
a new version folder; a version becomes visible only when its commit marker
row is appended to ``_versions`` afterwards, so readers see the old or the
new version, never a mix.  Nothing here deletes data it did not write in
the same call.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators.ranking import spread


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, the same in every session of one configuration.

    On a cluster this is the shared storage named by ``spark.checkpoint.dir``.  Where
    only ``setCheckpointDir`` was called, it is the folder given there, without the
    subfolder that Spark adds for each context.  The library never picks a path itself.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    own = spark.sparkContext.getCheckpointDir()
    if not named and not own:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to shared storage")
    return named.rstrip("/") if named else own.rstrip("/").rsplit("/", 1)[0]


def job_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where a job keeps what it stores for the tables under ``root``; other inputs have their own folders."""
    return f"{work_root(spark)}/rfmforge/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def write_partitioned(df: DataFrame, path: str, partition: str = "dataset_id", order: str | None = None) -> None:
    """Write rows partitioned by ``partition``, replacing only the partitions present.

    A partition is brought together first, so it is few files.  A folder takes a while
    however small it is, so many partitions are dealt out to all cores.  A batch is a
    single partition, which adaptive execution splits when it is large.  With ``order``,
    rows are sorted by that column, so files' statistics find those of one value.
    """
    if order:
        rows = df.repartitionByRange(order).sortWithinPartitions(partition, order)
    else:
        rows = df.hint("rebalance", partition) if partition == "batch_id" else spread(df, [partition])
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def read_partitioned(spark: SparkSession, path: str, partition: str = "dataset_id") -> DataFrame:
    """Read a table written by :func:`write_partitioned`, keeping the key a bigint.

    Partition discovery would otherwise infer the smallest integer type.
    """
    df = spark.read.parquet(path)
    return df.withColumn(partition, F.col(partition).cast("bigint"))


def append(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).parquet(path)


def commit_version(spark: SparkSession, df: DataFrame, table_dir: str, note: str = "", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table, in a folder per value of ``partition_by``, and commit it."""
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    return commit_written(spark, lambda path: rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by), table_dir, note)


def commit_groups(spark: SparkSession, df: DataFrame, replaced: DataFrame, table_dir: str, note: str = "") -> str:
    """Commit a version in which ``df`` takes the place of all rows of the datasets in ``replaced``.

    Rows are sorted by dataset, so those of one dataset lie close together and are found by
    the files' statistics.  The number of files follows the size of the table, not the
    number of datasets.
    """
    if path_exists(spark, f"{table_dir}/_versions"):
        df = df.unionByName(read_latest(spark, table_dir).join(replaced.select("dataset_id"), "dataset_id", "left_anti"))
    return commit_version(spark, df.repartitionByRange("dataset_id").sortWithinPartitions("dataset_id"), table_dir, note)


def commit_written(spark: SparkSession, write: Callable[[str], None], table_dir: str, note: str = "") -> str:
    """Let ``write`` fill the folder of a new version, of a table or a model, and commit it.

    Returns the version id.  The data is fully written before the commit
    row is appended, so a failed write leaves no visible version.
    """
    version = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    path = f"{table_dir}/v={version}"
    write(path)
    marker = spark.createDataFrame([(version, path, note)], "version string, path string, note string")
    append(marker.withColumn("committed_at", F.current_timestamp()), f"{table_dir}/_versions")
    return version


def latest_path(spark: SparkSession, table_dir: str) -> str:
    """The folder of the newest committed version."""
    v = spark.read.parquet(f"{table_dir}/_versions").orderBy(F.desc("version")).limit(1).first()
    if v is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return v["path"]


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a versioned table."""
    return spark.read.parquet(latest_path(spark, table_dir))
