"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ["workspaces", "data_sources", "datasets", "purchase_rows", "webhook_payloads", "customer_segments",
          "model_runs", "label_revisions", "segment_names", "model_centroids"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is date:
        return datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9,
                columns: list[str] | None = None) -> None:
    cols = columns or list(spark_df.columns)
    got = spark_df.select(*cols).toPandas()
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks {missing}"
    exp = expected[cols]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    g = {tuple(_norm(r[k]) for k in key): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in key): r for r in exp.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in result"
    assert set(g) == set(e), f"keys differ: {list(set(g) ^ set(e))[:5]}"
    bad = []
    for k, row in g.items():
        for c in cols:
            if not _close(_norm(row[c]), _norm(e[k][c]), rel, abs_):
                bad.append((k, c, _norm(row[c]), _norm(e[k][c])))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
