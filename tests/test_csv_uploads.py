"""Uploaded CSV files with headers of their own.  All files are made up for the tests."""

import os

import pytest
from rfmforge.sources.csv_files import read_sales_csv, write_sales_csv
from rfmforge.sources.tables import read_table

FILES = {
    1: 'customer_id,purchase_date,total_price,season\nC1,2024-05-01,10.5,Winter\n"C,2",2024-05-02,3,\nC1,05/03/2024,1,Winter\n,2024-05-01,4,\n',
    2: '﻿Client Ref,Event Time,Grand Total,Note\nK1,2024-01-01 10:00:00,5,"two\nlines, ""quoted"""\nK1,2024-01-02,-2,x\nK2,2024-01-02,7,\n',
    3: "Cust No,Bill-Date,Qty,Price\nA,2024-02-01,2,4.5\nB,2024-02-02,3,2\n",
    4: "Product,Colour\nlamp,red\n",
    5: "customer,date,amount\nC9,never,5\nC8,,$4\n",
    6: "customer,date,amount\n",
    7: "Buyer name,When,Total\nX,2024-01-01,1\n",
    8: "Member,Order day,Value a,Value b\nM1,2024-01-01,free,2\nM1,2024-01-03,5,3\nM2,2024-01-01,n/a,4\n",
}


@pytest.fixture()
def landing(scratch):
    for dataset, text in FILES.items():
        folder = os.path.join(scratch, "landing", f"dataset_id={dataset}")
        os.makedirs(folder)
        with open(os.path.join(folder, "upload.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return os.path.join(scratch, "landing")


def test_cells_follow_each_files_own_header(spark, landing):
    rows = {(r["dataset_id"], r["line_no"]): r for r in read_sales_csv(spark, landing).collect()}
    assert rows[1, 2]["customer_id"] == "C,2" and rows[1, 2]["season"] is None and rows[1, 4]["customer_id"] is None
    assert rows[2, 1]["Client Ref"] == "K1" and rows[2, 1]["Note"] == 'two\nlines, "quoted"' and rows[2, 1]["customer_id"] is None
    assert rows[3, 2]["Price"] == "2" and len(rows) == sum((4, 3, 2, 1, 2, 0, 1, 3))


def test_reader_returns_what_was_written(spark, sf01, scratch):
    lines = read_table(spark, sf01, "purchase_rows").dropDuplicates(["dataset_id", "line_no"])
    write_sales_csv(lines, os.path.join(scratch, "csv"))
    back = read_sales_csv(spark, os.path.join(scratch, "csv"))
    assert sorted(back.columns) == sorted(lines.columns)
    text = [c for c in lines.columns if c not in ("dataset_id", "line_no")]
    expected = lines.selectExpr("dataset_id", "row_number() over (partition by dataset_id order by line_no) as line_no", *[f"nullif({c}, '') as {c}" for c in text])
    assert back.select(expected.columns).exceptAll(expected.withColumn("line_no", expected.line_no.cast("long"))).count() == 0
    assert back.count() == lines.count()
