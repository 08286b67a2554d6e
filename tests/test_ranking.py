"""Distributed ranks and quantiles, including the paths used for very large groups."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rfmforge.operators.ranking import global_positions, value_ranks, values_at


def _data(spark):
    rng = np.random.default_rng(5)
    rows = [(1, f"h{i:04d}", float(v)) for i, v in enumerate(rng.integers(0, 300, size=900))]
    rows += [(1, f"z{i:04d}", 7.0) for i in range(400)]
    rows += [(2, f"s{i:02d}", float(v)) for i, v in enumerate(rng.normal(size=30))]
    return spark.createDataFrame(rows, "g int, customer_id string, v double"), pd.DataFrame(rows, columns=["g", "id", "v"])


def test_bucketed_ranks_match_pandas(spark):
    df, pdf = _data(spark)
    got = value_ranks(df, ["g"], "v", bucket_rows=20, buckets=8).toPandas()
    assert got["_bucket"].max() > 0
    for (g, v), r in got.set_index(["g", "v"]).iterrows():
        col = pdf[pdf.g == g].v
        assert r["_end"] == int((col <= v).sum()) and r["_w"] == int((col == v).sum()) and r["_n"] == len(col)


def test_bucketed_order_statistics(spark):
    df, pdf = _data(spark)
    ranked = value_ranks(df, ["g"], "v", bucket_rows=20, buckets=8)
    targets = spark.createDataFrame([(1, q) for q in (0, 1, 450, 899, 1299)] + [(2, q) for q in (0, 15, 29)],
                                    "g int, q bigint")
    got = {(r["g"], r["q"]): r["v"] for r in values_at(ranked, ["g"], "v", targets).collect()}
    for (g, q), v in got.items():
        assert v == sorted(pdf[pdf.g == g].v)[q]
    assert len(got) == 8


def test_global_positions_split_hot_group(spark):
    df, pdf = _data(spark)
    pos = global_positions(df, [F.asc("v"), F.asc("customer_id")], "pos", ["g"], partitions=7).toPandas()
    for g, part in pdf.groupby("g"):
        expect = part.sort_values(["v", "id"]).id.tolist()
        got = pos[pos.g == g].sort_values("pos")
        assert got.customer_id.tolist() == expect and got.pos.tolist() == list(range(1, len(expect) + 1))
