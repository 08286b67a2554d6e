"""Hand-computed cases for the cleaning, scoring, naming and metric rules."""

import math

import pytest
from pyspark.sql import functions as F

from rfmforge.operators import cleaning, metrics
from rfmforge.operators.kmeans import chord_elbow
from rfmforge.operators.reports import strategy_playbook
from rfmforge.operators.silhouette import silhouette_of

RAW_SCHEMA = ("dataset_id bigint, line_no bigint, invoice_no string, customer_id string, purchase_date string, "
              "product_code string, item_description string, quantity string, price_per_item string, "
              "total_price string, season string")


def raw_lines(spark, rows):
    full = [(1, i + 1, f"INV{i}", c, d, "P", None, "1", None, a, s) for i, (c, d, a, s) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SCHEMA)


# Sales lines made up for the test, including deliberately invalid dates and amounts.
SALES = [
    ("A", "2024-02-28 23:00:00", "10.50", "Winter"),
    ("A", "2024-01-01 00:00:00", "20", "Summer"),
    ("B", "2024-03-01 02:00:00", "-5", None),
    ("B", "not a date", "7", "Winter"),
    ("C", "2023-12-02 00:00:00", "100", "Autumn"),
    ("C", "2023-12-02 00:00:00", "100", "Autumn"),
    (None, "2024-02-01 00:00:00", "9", "Winter"),
    ("D", "2024-02-01 00:00:00", "$5", "Spring"),
]


def test_repeated_line_counts_once(spark):
    raw = raw_lines(spark, SALES[:1])
    twice = raw.unionByName(raw)
    assert cleaning.clean_transactions(twice).count() == 1


@pytest.mark.parametrize("text,ok", [
    ("2024-01-02 03:04:05", True), ("2024-01-02T03:04:05", True), ("2024-01-02", True), ("01/02/2024", True),
    (" 2024-01-02 ", True), ("2024-13-45", False), ("31.12.2023", False), ("0000-00-00", False), ("tbd", False),
    ("2024-02-30", False), ("", False)])
def test_date_layouts(spark, text, ok):
    from rfmforge.functions.parsing import parse_sale_date

    v = spark.createDataFrame([(text,)], "t string").select(parse_sale_date("t").alias("d")).first()["d"]
    assert (v is not None) == ok


@pytest.mark.parametrize("text,value", [
    ("12.30", 12.3), (" 12.30 ", 12.3), ("-5", -5.0), ("$12.30", None), ("1,234.00", None), ("12,5", None),
    ("5d", None), ("NaN", None), ("Infinity", None)])
def test_plain_decimal(spark, text, value):
    from rfmforge.functions.parsing import plain_decimal

    v = spark.createDataFrame([(text,)], "t string").select(plain_decimal("t").alias("d")).first()["d"]
    assert v == value


def _snap(spark, values, col):
    rows = [(i + 1, 1, f"c{i:02d}", 1.0, 1.0, 1.0, 0, "x", "Summer") for i in range(len(values))]
    df = spark.createDataFrame(rows, "id bigint, dataset_id bigint, customer_id string, recency double, "
                                     "frequency double, monetary double, cluster_id int, segment_label string, "
                                     "season string")
    m = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(f"c{i:02d}"), F.lit(float(v)))])
    return df.withColumn(col, m[F.col("customer_id")])


def test_elbow(spark):
    curve = spark.createDataFrame([(1, 2, 100.0), (1, 3, 40.0), (1, 4, 30.0), (1, 5, 25.0), (2, 2, 5.0), (2, 3, 1.0)],
                                  "g int, k int, inertia double")
    got = {r["g"]: r["elbow_k"] for r in chord_elbow(curve, ["g"]).collect()}
    assert got == {1: 3, 2: None}


def _line_points(spark):
    rows = [(1, f"p{i}", float(x), 0.0, 0.0) for i, x in enumerate([0, 2, 10, 12, 100])]
    return spark.createDataFrame(rows, "dataset_id bigint, customer_id string, z_recency double, "
                                       "z_frequency double, z_monetary double")


def test_metrics_on_line(spark):
    pts = _line_points(spark).withColumn(
        "label", F.element_at(F.array(*[F.lit(v) for v in (0, 0, 1, 1, -1)]),
                              F.substring("customer_id", 2, 1).cast("int") + 1))
    g = ["dataset_id"]
    sil = silhouette_of(pts, g).first()["silhouette"]
    ch = metrics.calinski_harabasz_of(pts, g).first()["ch"]
    db = metrics.davies_bouldin_of(pts, g).first()["db"]
    us = metrics.cluster_usability_of(pts, g).first()
    assert math.isclose(sil, 0.797980, abs_tol=1e-6)
    assert math.isclose(ch, 50.0) and math.isclose(db, 0.2)
    assert (us["coverage"], us["tiny_ratio"], us["n_clusters"]) == (0.8, 0.0, 2)


def test_adjusted_rand(spark):
    rows = [(1, "x", 0, 1), (1, "y", 0, 1), (1, "z", 1, 0), (1, "w", 1, 0),
            (2, "x", 0, 0), (2, "y", 0, 1), (2, "z", 1, 0), (2, "w", 1, 1), (3, "x", 5, 7)]
    df = spark.createDataFrame(rows, "g int, customer_id string, a int, b int")
    got = {r["g"]: r["ari"] for r in metrics.adjusted_rand_of(df, ["g"]).collect()}
    assert math.isclose(got[1], 1.0) and math.isclose(got[2], -0.5) and got[3] == 1.0


def test_playbook_rules(spark):
    rows = []
    for c, (r, f, m) in enumerate([(121, 1, 10), (120, 1, 1001), (120, 6, 1000), (120, 5, 1000)]):
        rows.append((c + 1, 1, f"c{c}", float(r), float(f), float(m), c, "x", "Winter"))
    cs = spark.createDataFrame(rows, "id bigint, dataset_id bigint, customer_id string, recency double, "
                                     "frequency double, monetary double, cluster_id int, segment_label string, "
                                     "season string")
    got = {r["cluster_id"]: (r["urgency"], r["campaign"], r["season_focus"])
           for r in strategy_playbook(cs).collect()}
    assert got == {0: ("HIGH", "win_back", None), 1: ("LOW", "vip", None), 2: ("MEDIUM", "value_ladder", None),
                   3: ("MEDIUM", "seasonal_activation", "Winter")}
