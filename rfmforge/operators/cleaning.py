"""Cleaning of raw sales lines into canonical typed transactions.

Raw lines (``purchase_rows``) hold every value as text.  A line that was
loaded twice (same ``dataset_id, line_no``) counts once.  A line is valid
when it names a customer, has a date in an accepted layout and a plain
decimal amount; everything else is reported, never silently coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.parsing import (
    as_of_literal,
    is_present_text,
    parse_sale_date,
    plain_decimal,
    plain_integer,
    whole_days_between,
)

LINE_KEY = ["dataset_id", "line_no"]


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per ``(dataset_id, line_no)``; repeated loads are exact copies."""
    return raw.dropDuplicates(LINE_KEY)


def typed_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines with parsed date and amount and validity flags."""
    lines = distinct_lines(raw)
    return lines.select(
        *lines.columns,
        parse_sale_date("purchase_date").alias("transaction_date"),
        plain_decimal("total_price").alias("amount"),
        is_present_text("customer_id").alias("has_customer"),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Canonical transactions: one row per valid distinct line.

    Columns: dataset_id, line_no, customer_id (as written), transaction_date
    (timestamp_ntz), amount (double, refunds kept), season (as written).
    Datasets without any valid line are simply absent; see
    :func:`failures_of` for the report.
    """
    t = typed_lines(raw)
    return t.where(
        F.col("has_customer") & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    ).select("dataset_id", "line_no", "customer_id", "transaction_date", "amount", "season")


def validation_report(raw: DataFrame) -> DataFrame:
    """Per dataset: distinct lines and independent counts of each defect.

    ``rejected`` flags a dataset where a required column is wholly invalid.
    """
    t = typed_lines(raw)
    bad_id = ~F.col("has_customer")
    bad_date = F.col("transaction_date").isNull()
    bad_amount = F.col("amount").isNull()
    rep = t.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_id).alias("null_ids"),
        F.count_if(bad_date).alias("bad_dates"),
        F.count_if(bad_amount).alias("bad_amounts"),
        F.count_if(~(bad_id | bad_date | bad_amount)).alias("valid_rows"),
    )
    return rep.withColumn(
        "rejected",
        (F.col("null_ids") == F.col("rows"))
        | (F.col("bad_dates") == F.col("rows"))
        | (F.col("bad_amounts") == F.col("rows")),
    )


def failures_of(report: DataFrame) -> DataFrame:
    """The datasets of a :func:`validation_report` that have no valid line, with the reason."""
    return report.where("valid_rows = 0").select("dataset_id", "rows", F.lit("no_valid_rows").alias("error"))


SEASON_CODES = [("Summer", 0), ("Winter", 1), ("Spring", 2), ("Autumn", 3), ("Monsoon", 4)]


def season_code(c) -> F.Column:
    """Integer code of a season matched exactly as written, else NULL."""
    pairs = []
    for name, code in SEASON_CODES:
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), F.coalesce(c, F.lit("")))


def transaction_features(raw: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Per valid line: season code, age in whole days and value per unit.

    ``unit_value`` is amount / quantity where quantity is a non-zero plain
    integer, else NULL.
    """
    t = typed_lines(raw).where(
        F.col("has_customer") & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    )
    qty = plain_integer("quantity")
    return t.select(
        "dataset_id",
        "line_no",
        season_code(F.col("season")).cast("int").alias("season_code"),
        whole_days_between(as_of_literal(as_of), F.col("transaction_date")).alias("age_days"),
        F.when(qty != 0, F.col("amount") / qty).alias("unit_value"),
    )


VALID_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (dataset_id, line_no) * FROM purchase_rows),
t AS (
  SELECT *, trim(purchase_date) AS pd, trim(total_price) AS tp FROM lines
),
p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(pd, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(pd, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(pd, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(pd, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(pd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(pd, '%Y-%m-%d')
      WHEN regexp_full_match(pd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(pd, '%m/%d/%Y')
    END AS transaction_date,
    CASE WHEN regexp_full_match(tp, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(tp AS DOUBLE) END AS amount,
    (customer_id IS NOT NULL AND length(trim(customer_id)) > 0) AS has_customer
  FROM t
)
"""

CLEAN_TRANSACTIONS_SQL = VALID_LINES_SQL + """
SELECT dataset_id, line_no, customer_id, transaction_date, amount, season
FROM p WHERE has_customer AND transaction_date IS NOT NULL AND amount IS NOT NULL
"""

VALIDATION_REPORT_SQL = VALID_LINES_SQL + """
SELECT dataset_id, count(*) AS rows,
  count(*) FILTER (WHERE NOT has_customer) AS null_ids,
  count(*) FILTER (WHERE transaction_date IS NULL) AS bad_dates,
  count(*) FILTER (WHERE amount IS NULL) AS bad_amounts,
  count(*) FILTER (WHERE has_customer AND transaction_date IS NOT NULL AND amount IS NOT NULL) AS valid_rows,
  (count(*) FILTER (WHERE NOT has_customer) = count(*)
   OR count(*) FILTER (WHERE transaction_date IS NULL) = count(*)
   OR count(*) FILTER (WHERE amount IS NULL) = count(*)) AS rejected
FROM p GROUP BY dataset_id
"""

TRANSACTION_FEATURES_SQL = VALID_LINES_SQL + """
SELECT dataset_id, line_no,
  CASE season WHEN 'Summer' THEN 0 WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2
              WHEN 'Autumn' THEN 3 WHEN 'Monsoon' THEN 4 END AS season_code,
  CAST(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(transaction_date)) / 86400000000.0) AS BIGINT) AS age_days,
  CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') AND CAST(trim(quantity) AS DOUBLE) <> 0
       THEN amount / CAST(trim(quantity) AS DOUBLE) END AS unit_value
FROM p WHERE has_customer AND transaction_date IS NOT NULL AND amount IS NOT NULL
"""
