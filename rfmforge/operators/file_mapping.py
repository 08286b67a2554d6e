"""Mapping of CSV files' own headers onto canonical roles, and their transactions.

The rules are those for pushed payloads (see :mod:`rfmforge.operators.mapping`), with a
file as the payload.  Files are large, so their cells never become rows of a table:
headers are matched first, and values are only checked in columns that a hint makes
a candidate for a role that no alias fills.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.parsing import parse_sale_date, plain_decimal
from rfmforge.operators import mapping
from rfmforge.operators.ranking import join_small


def _valid_values(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Valid values per file, role and column position, for all columns that need a check."""
    aliased = headers.groupBy("payload_id").agg(*[F.max(F.col("_norm").isin(mapping.ALIASES[r])).alias(r) for r in mapping.REQUIRED])
    roles = []
    for role in mapping.REQUIRED:
        hinted = reduce(or_, [F.col("_norm").contains(h) for h in mapping.HINTS[role]])
        roles.append(F.when(hinted & ~F.col(role), F.lit(role)))
    wanted = headers.join(aliased, "payload_id").select("payload_id", "at", F.explode(F.array_compact(F.array(*roles))).alias("role"))
    checks = wanted.groupBy("payload_id").agg(F.collect_list(F.struct("role", "at")).alias("checks"))
    cells = join_small(records, checks, ["payload_id"]).select("payload_id", "cells", F.inline("checks"))
    value = F.get("cells", F.col("at"))
    valid = (F.when(F.col("role") == "customer", value.isNotNull())
             .when(F.col("role") == "date", parse_sale_date(value).isNotNull())
             .otherwise(plain_decimal(value).isNotNull()))
    return cells.groupBy("payload_id", "at", "role").agg(F.count_if(valid).alias("n"))


def infer_file_columns(headers: DataFrame, records: DataFrame) -> DataFrame:
    """The column of each role per file, as :func:`mapping.infer_columns` gives it, with ``header`` and ``n_records``.

    ``headers`` and ``records`` come from ``read_headed_records``, with ``dataset_id``
    as ``payload_id``.  A file with a header alone has the error ``no_records``.
    """
    counts = records.groupBy("payload_id").agg(F.count("*").alias("n_records"))
    sizes = headers.join(counts, "payload_id", "left").select("payload_id", "header", F.coalesce("n_records", F.lit(0)).alias("n_records"))
    names = headers.select("payload_id", F.posexplode("header").alias("at", "field")).where("field is not null")
    names = names.groupBy("payload_id", "field").agg(F.min("at").alias("at")).withColumn("_norm", mapping.normalise(F.col("field")))
    valid = _valid_values(records, names)
    per_role = valid.groupBy("payload_id", "at").agg(*[F.sum(F.when(F.col("role") == r, F.col("n"))).alias(f"_v_{r}") for r in mapping.REQUIRED])
    known = names.join(per_role, ["payload_id", "at"], "left").withColumn("_first", F.struct(F.lit(1).alias("record_no"), F.col("at").alias("field_no")))
    chosen = mapping.choose_columns(known, sizes.select("payload_id", "n_records"))
    error = F.when(F.col("n_records") == 0, F.lit("no_records")).otherwise(F.col("error"))
    return chosen.join(sizes, "payload_id").withColumn("error", error)


def file_transactions(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Canonical records of all mapped files, as :func:`mapping.canonical_records` gives them."""
    mapped = columns.where("error is null")
    rows = join_small(records, mapped, ["payload_id"]).withColumnRenamed("line_no", "record_no")
    values = {}
    for role in mapping.ROLES:
        cell = F.get("cells", F.array_position("header", F.col(f"{role}_col")).cast("int") - 1)
        values[f"_{role}"] = F.struct(cell.alias("value"), F.lit("string").alias("vtype"))
    return mapping.canonical_records(mapping.price_records(rows.withColumns(values).drop("cells", "header")))
