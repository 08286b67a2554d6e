"""Intermediate tables are replaced by name, and only tables that the object wrote are deleted."""

import os

from rfmforge.llm.storage import StoredTables, stored


def folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_a_name_holds_its_newest_table(spark):
    tables = StoredTables(spark)
    other = stored(spark.range(2), "numbers")
    first = tables.put(spark.range(5).repartition(3), "numbers")
    old = folder(first)
    second = tables.put(first.where("id > 1"), "numbers")
    assert sorted(r.id for r in second.collect()) == [2, 3, 4]
    assert not os.path.exists(old)
    new = folder(second)
    tables.drop("numbers", "unknown")
    assert not os.path.exists(new) and other.count() == 2
