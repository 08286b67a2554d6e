"""Distributed ranks, positions and exact quantiles within groups.

A window ``partitionBy(dataset_id).orderBy(value)`` puts a whole dataset in
one task, which fails when one dataset holds a large share of all rows.
These helpers keep every task bounded:

* :func:`value_ranks` ranks a *histogram* of distinct values, so a hot value
  is a single row.  Large groups are cut into value buckets by approximate
  quantiles; each bucket is ranked by its own window and bucket offsets are
  added from a small running sum.
* :func:`global_positions` numbers rows in a total order with a range
  partitioning (which splits hot groups by the later sort keys), local
  numbering inside each partition and per-partition offsets.
* :func:`values_at` reads exact order statistics from the ranked histogram,
  joining each requested position only to the bucket that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups with more distinct values than this are split into value buckets.
BUCKET_ROWS = 200_000
# Number of value buckets for a large group.
BUCKETS = 512
# Largest number of rows of a per-group table that is broadcast to the rows.
BROADCAST_ROWS = 200_000


def spread(df: DataFrame, cols: list[str], per_core: int = 4) -> DataFrame:
    """Hash-partition by ``cols`` into a fixed number of partitions.

    Used before per-group Python kernels: adaptive execution would merge
    small shuffle partitions by bytes, leaving CPU-heavy groups in one task;
    an explicit partition count keeps them spread over all cores.
    """
    n = max(1, per_core * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join a per-group table to row data, broadcasting it when it is small.

    The row count of ``small`` is checked first; above ``limit`` the join is
    a regular shuffle join, where adaptive execution splits skewed keys.
    """
    if small.limit(limit + 1).count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def value_ranks(df: DataFrame, group: list[str], value: str, descending: bool = False,
                bucket_rows: int = BUCKET_ROWS, buckets: int = BUCKETS) -> DataFrame:
    """Histogram of ``value`` per group with cumulative counts in sort order.

    Returns ``group + [value, _w, _end, _bucket, _off, _n]``: ``_w`` rows
    share the value, ``_end`` is the 1-based position of the last of them,
    ``_n`` the group size; ``_bucket``/``_off`` locate the value bucket.
    """
    key = F.col(value) if not descending else -F.col(value)
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_w")).withColumn("_k", key.cast("double"))
    sizes = hist.groupBy(*group).agg(F.count(F.lit(1)).alias("_d"), F.sum("_w").alias("_n"))
    big = sizes.where(F.col("_d") > bucket_rows).select(*group)
    if big.limit(1).count() == 0:
        # No group has more distinct values than one window may hold: rank
        # each group's histogram directly.
        run = Window.partitionBy(*group).orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
        h = hist.withColumns({"_bucket": F.lit(0), "_off": F.lit(0).cast("bigint")})
        h = h.withColumn("_end", F.sum("_w").over(run)).withColumn(
            "_n", F.sum("_w").over(Window.partitionBy(*group)))
        return h.drop("_k")
    pcts = [i / buckets for i in range(1, buckets)]
    bounds = (
        hist.join(big, group, "left_semi")
        .groupBy(*group)
        .agg(F.percentile_approx("_k", pcts, 20 * buckets).alias("_b"))
    )
    h = join_small(hist, bounds, group, "left")
    h = h.withColumn("_bucket", F.coalesce(F.size(F.filter("_b", lambda b: b < F.col("_k"))), F.lit(0))).drop("_b")
    bw = h.groupBy(*group, "_bucket").agg(F.sum("_w").alias("_bw"))
    prior = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    off = bw.withColumn("_off", F.coalesce(F.sum("_bw").over(prior), F.lit(0))).drop("_bw")
    h = h.join(off, group + ["_bucket"])
    run = Window.partitionBy(*group, "_bucket").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("_end", F.col("_off") + F.sum("_w").over(run))
    return h.join(sizes.select(*group, "_n"), group).drop("_k")


def values_at(ranked: DataFrame, group: list[str], value: str, targets: DataFrame) -> DataFrame:
    """Exact order statistics: the value at 0-based position ``q`` of each group.

    ``ranked`` comes from :func:`value_ranks` (ascending); ``targets`` has
    ``group + ['q', ...]``.  Returns the target rows with ``value`` added.
    """
    buckets = ranked.groupBy(*group, "_bucket").agg(F.min("_off").alias("_lo"), F.max("_end").alias("_hi"))
    t = targets.join(buckets, group).where((F.col("q") >= F.col("_lo")) & (F.col("q") < F.col("_hi")))
    t = t.drop("_lo", "_hi")
    r = ranked.select(*group, "_bucket", F.col(value).alias("_v"), "_w", "_end")
    j = t.join(r, group + ["_bucket"]).where(
        (F.col("q") >= F.col("_end") - F.col("_w")) & (F.col("q") < F.col("_end"))
    )
    return j.drop("_bucket", "_w", "_end").withColumnRenamed("_v", value)


def interpolated_quantiles(df: DataFrame, group: list[str], value: str, probs: list[float],
                           name: str = "edge") -> DataFrame:
    """Linearly interpolated quantiles at position ``(n - 1) * p`` per group.

    Exact, and without collecting any group: positions are read from the
    distributed ranks.  Returns ``group + ['p', name]``.  NULL values are
    ignored.
    """
    ranked = value_ranks(df.where(F.col(value).isNotNull()), group, value)
    sizes = ranked.select(*group, "_n").distinct()
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    t = sizes.select(*group, "_n", F.explode(p_arr).alias("p"))
    t = t.withColumn("_j", (F.col("_n") - 1).cast("double") * F.col("p"))
    t = t.withColumn("_lo", F.floor("_j")).withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    lo = t.select(*group, "p", "_j", F.col("_lo").alias("q"), F.lit("lo").alias("_side"))
    hi = t.select(*group, "p", "_j", F.col("_hi").alias("q"), F.lit("hi").alias("_side"))
    vals = values_at(ranked, group, value, lo.unionByName(hi))
    piv = vals.groupBy(*group, "p", "_j").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "lo", F.col("q"))).alias("_qlo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value))).alias("_vhi"),
    )
    return piv.select(
        *group, "p",
        (F.col("_vlo") + (F.col("_j") - F.col("_qlo")) * (F.col("_vhi") - F.col("_vlo"))).alias(name),
    )


def global_positions(df: DataFrame, order: list[Column], name: str, group: list[str] | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` (per ``group`` if given).

    The order must be total (end it with a unique key).  Rows are range
    partitioned on ``group + order`` -- which also splits a hot group across
    tasks -- numbered inside each partition, and shifted by the counts of
    earlier partitions of the same group.  The numbered rows are written
    once to the session's checkpoint folder, so both uses read identical
    partitions even after an executor is lost.
    """
    group = list(group or [])
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc() for g in group] + order
    r = (
        df.repartitionByRange(n_parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # The counts and the rows must see the same partitioning.  Row order
    # after a shuffle is not deterministic, so a recomputed range sample
    # could move rows between partitions; a reliable checkpoint pins it.
    r = r.checkpoint(eager=True)
    keys = ["_pid"] + group
    counts = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    prior = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if group else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_o", F.coalesce(F.sum("_c").over(prior), F.lit(0))).drop("_c")
    out = join_small(r, counts, keys)
    return out.withColumn(name, (F.col("_o") + F.col("_mid") - F.col("_m0") + 1).cast("bigint")).drop(
        "_pid", "_mid", "_m0", "_o"
    )
