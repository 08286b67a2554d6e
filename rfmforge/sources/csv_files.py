"""Landed headed CSV sales files of unknown schema.

Every file has its own header, so files are first read as whole records without
any schema, and each record is then cut into cells.  Values stay text exactly as
written (no trimming, no casting).  Standard double-quote quoting with quoted line
breaks is supported, so each file is parsed whole by one task; files are still read
in parallel.  The dataset id comes from the folder layout
``.../dataset_id=<id>/<file>.csv`` with one file per dataset, and the line number is
the row's 1-based position in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmforge.operators.ranking import join_small

CELL_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "mode": "PERMISSIVE"}
# A record with more cells than the schema is kept whole in the column for malformed ones.
RECORD_OPTIONS = CELL_OPTIONS | {"header": "false", "multiLine": "true", "encoding": "UTF-8",
                                 "columnNameOfCorruptRecord": "record"}


def read_headed_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(headers, records)`` of all files below ``path``.

    ``headers``: ``dataset_id`` and ``header``, the array of column names.
    ``records``: ``dataset_id, line_no`` and ``cells``, in the order of the file's own
    header; an empty or missing cell is NULL.  Files without any text are not seen.
    """
    raw = spark.read.schema("dataset_id bigint, first string, record string").options(**RECORD_OPTIONS).csv(path)
    raw = raw.select("dataset_id", F.coalesce("record", "first").alias("record"),
                     F.monotonically_increasing_id().alias("_id")).checkpoint(eager=True)
    first = raw.groupBy("dataset_id").agg(F.min("_id").alias("_first"))
    lines = join_small(raw, first, ["dataset_id"]).withColumn("line_no", F.col("_id") - F.col("_first"))
    heads = lines.where("line_no = 0").withColumn(
        "_n", F.regexp_count(F.regexp_replace("record", '"[^"]*"', ""), F.lit(",")) + 1).checkpoint(eager=True)
    widest = heads.agg(F.max("_n")).first()[0] or 1

    def cells(record: str) -> F.Column:
        names = [f"c{i}" for i in range(widest)]
        cut = F.from_csv(record, ", ".join(f"{n} string" for n in names), CELL_OPTIONS)
        return F.transform(F.array(*[cut[n] for n in names]), lambda c: F.when(c != "", c))

    headers = heads.select("dataset_id", F.slice(cells(F.ltrim(F.col("record"), F.lit("\ufeff"))), 1, F.col("_n")).alias("header"))
    return headers, lines.where("line_no > 0").select("dataset_id", "line_no", cells(F.col("record")).alias("cells"))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """All-text rows of every landed file: ``dataset_id``, ``line_no`` and each column that any file has.

    Cells are matched to columns by the file's own header.  Columns that a file lacks,
    empty cells and empty strings are NULL.
    """
    headers, records = read_headed_records(spark, path)
    named = headers.select(F.posexplode("header").alias("at", "name")).where("name is not null and name not in ('dataset_id', 'line_no')")
    names = [r["name"] for r in named.groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]
    rows = join_small(records, headers, ["dataset_id"])
    columns = [F.get("cells", F.array_position("header", F.lit(n)).cast("int") - 1).alias(n) for n in names]
    return rows.select("dataset_id", "line_no", *columns)


def write_sales_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one headed CSV file per dataset, in ``line_no`` order and with values exactly as given."""
    (df.repartition("dataset_id").sortWithinPartitions("dataset_id", "line_no").drop("line_no").write.mode(mode)
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .partitionBy("dataset_id").csv(path))


def export_transactions_csv(df: DataFrame, path: str) -> None:
    """Export canonical transactions as headed CSV, one folder per dataset."""
    (df.hint("rebalance", "dataset_id").write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .partitionBy("dataset_id").csv(path))
