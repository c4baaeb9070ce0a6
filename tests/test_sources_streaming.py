"""CSV drops read by header name, and stream ingestion that survives restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfwise.sources.drops import read_drops

TX_HEADER = ["transaction_id", "client_id", "date", "hour", "minute", "product_id", "quantity", "spend", "store_id"]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_drops_match_columns_by_name(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    _write(f"{root}/a/one.csv", ",".join(TX_HEADER) + "\n1, 7 ,2026-04-01,10,5,3,2,4.5,S1001\n2,,,,,3,1,,1001\n")
    reordered = ["store_id", "transaction_id", "client_id", "date", "product_id", "quantity", "spend"]
    _write(f"{root}/b/two.csv", ",".join(reordered) + "\n1002,9,8,05/04/2026,4,1,2.0\n")
    files = spark.createDataFrame([("a/one.csv", TX_HEADER), ("b/two.csv", reordered)],
                                  "file_name string, header array<string>")
    out = {r["transaction_id"]: r for r in read_drops(spark, root, files, "transactions").collect()}
    assert out["1"]["client_id"] == " 7 " and out["1"]["store_id"] == "S1001" and out["1"]["file_name"] == "a/one.csv"
    assert out["2"]["client_id"] is None and out["2"]["date"] is None
    assert (out["9"]["store_id"], out["9"]["date"], out["9"]["hour"], out["9"]["file_name"]) == (
        "1002", "05/04/2026", None, "b/two.csv")


def test_drop_without_known_columns_fails(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    _write(f"{root}/x.csv", "foo,bar\n1,2\n")
    files = spark.createDataFrame([("x.csv", ["foo", "bar"])], "file_name string, header array<string>")
    with pytest.raises(ValueError):
        read_drops(spark, root, files, "transactions")


def test_files_with_different_column_orders_share_a_scan(spark, tmp_path):
    orders = [TX_HEADER[i:] + TX_HEADER[:i] for i in range(len(TX_HEADER))]
    for i, order in enumerate(orders):
        _write(f"{tmp_path}/{i}.csv", ",".join(order) + "\n" + ",".join(f"{c} {i}" for c in order) + "\n")
    files = spark.createDataFrame([(f"{i}.csv", order) for i, order in enumerate(orders)], "file_name string, header array<string>")
    lines = read_drops(spark, str(tmp_path), files, "transactions")
    assert {tuple(r) for r in lines.collect()} == {(*(f"{c} {i}" for c in TX_HEADER), f"{i}.csv") for i in range(len(orders))}
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan csv") <= 2  # the final plan and the one it started from


def test_drops_in_oddly_named_files(spark, tmp_path):
    _write(f"{tmp_path}/a folder/b%20+é.csv", "transaction_id,spend\n1,2\n")
    files = spark.createDataFrame([("b%20+é.csv", ["transaction_id", "spend"])], "file_name string, header array<string>")
    row = read_drops(spark, f"{tmp_path}/a folder/", files, "transactions").first()
    assert (row.transaction_id, row.spend, row.date, row.file_name) == ("1", "2", None, "b%20+é.csv")


@pytest.mark.parametrize("listed", [["spend", "transaction_id"], ["transaction_id"], ["transaction_id", "Transaction_id"]])
def test_drop_with_another_header_than_listed_fails(spark, tmp_path, listed):
    _write(f"{tmp_path}/x.csv", "transaction_id,spend\n1,2\n")
    with pytest.raises(ValueError):
        read_drops(spark, str(tmp_path), spark.createDataFrame([("x.csv", listed)], "file_name string, header array<string>"), "transactions")


RAW_SCHEMA = ("transaction_id string, client_id string, date string, hour string, minute string, "
              "product_id string, quantity string, spend string, store_id string, drop_id long, line_no int, "
              "loaded_at timestamp")


def _load(spark, landing, rows, seq):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/load={seq}")
