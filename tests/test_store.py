"""Snapshot storage: partition rewrites, committed versions, idempotent reruns."""

import os

import pytest
from pyspark.sql import functions as F

from rfmforge.operators import stored
from rfmforge.plans import summaries
from rfmforge.sources.snapshots import commit_version, read_latest, write_partitioned
from rfmforge.sources.tables import read_table


def test_partition_rewrite_replaces_only_its_dataset(spark, scratch):
    path = os.path.join(scratch, "t")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "dataset_id bigint, v string"), path)
    write_partitioned(spark.createDataFrame([(2, "c")], "dataset_id bigint, v string"), path)
    got = sorted((r["dataset_id"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "c")]


def test_versions_are_visible_only_when_committed(spark, scratch):
    d = os.path.join(scratch, "v")
    commit_version(spark, spark.createDataFrame([(1,)], "x int"), d)
    commit_version(spark, spark.createDataFrame([(2,), (3,)], "x int"), d)
    assert sorted(r["x"] for r in read_latest(spark, d).collect()) == [2, 3]


def test_relabel_and_purge_are_idempotent(spark, sf01):
    cs = read_table(spark, sf01, "customer_segments")
    rev = read_table(spark, sf01, "label_revisions")
    once = stored.relabel_customers(cs, rev)
    twice = stored.relabel_customers(once.drop("revised"), rev)
    cols = ["id", "cluster_id", "segment_label"]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    ds = read_table(spark, sf01, "datasets")
    p1 = stored.purge_snapshots(cs, ds, [3, 999_999], [2])
    p2 = stored.purge_snapshots(p1, ds, [3, 999_999], [2])
    assert p1.count() == p2.count() and p1.where(F.col("dataset_id") == 3).count() == 0


def test_partitions_are_written_by_many_tasks_and_stay_whole(spark, scratch):
    path = os.path.join(scratch, "many")
    write_partitioned(spark.range(4000).selectExpr("id % 400 as dataset_id", "id as v"), path)
    written = spark.read.parquet(path).select("dataset_id", F.input_file_name().alias("f"), "v")
    # A file's name begins with the number of the task that wrote it.
    files = written.select("dataset_id", F.regexp_extract("f", "part-([0-9]+)", 1).alias("task")).distinct()
    assert written.count() == 4000 and files.count() == 400
    assert files.select("task").distinct().count() >= spark.sparkContext.defaultParallelism


def test_dashboard_files_do_not_grow_with_datasets_and_others_keep_their_tables(spark, scratch):
    # Invented snapshots of two users.
    customers = spark.range(180).selectExpr(
        "id", "id % 60 as dataset_id", "concat('C', id) as customer_id", "cast(id as double) as recency", "2D as frequency",
        "cast(id * 3 as double) as monetary", "cast(id % 2 as int) as cluster_id", "if(id % 2 = 0, 'Champions', 'At Risk') as segment_label", "'Summer' as season")
    customers.write.parquet(f"{scratch}/customer_segments.parquet")
    spark.range(60).selectExpr("id", "id % 2 as workspace_id").write.parquet(f"{scratch}/datasets.parquet")
    spark.range(2).selectExpr("id", "id + 10 as user_id").write.parquet(f"{scratch}/workspaces.parquet")
    out = f"{scratch}/dashboard"
    every = sorted(map(tuple, summaries.analytics_dashboard(spark, scratch, out_dir=out).collect()))
    files = [f for folder, _, names in os.walk(f"{out}/segment_counts") for f in names if f.endswith(".parquet") and "_versions" not in folder]
    assert len(files) < 10 and len(every) == 5 * 60
    assert sorted(map(tuple, summaries.analytics_dashboard(spark, scratch, user_id=10, out_dir=out).collect())) == every
