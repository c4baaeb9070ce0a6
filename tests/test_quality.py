"""Data checks against their reference SQL, plus passing and failing inputs per rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shelfwise.operators import quality, quality_sql
from shelfwise.plans import landing_jobs as jobs

CASES = [
    ("check_unique_keys", jobs.check_unique_keys, quality_sql.CHECK_UNIQUE_KEYS_SQL),
    ("check_not_null", jobs.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    ("check_accepted_values", jobs.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL),
    ("check_relationships", jobs.check_relationships, quality_sql.CHECK_RELATIONSHIPS_SQL),
    ("check_non_negative", jobs.check_non_negative, quality_sql.CHECK_NON_NEGATIVE_SQL),
    ("check_sign_consistency", jobs.check_sign_consistency, quality_sql.CHECK_SIGN_CONSISTENCY_SQL),
    ("check_date_range", jobs.check_date_range, quality_sql.CHECK_DATE_RANGE_SQL),
    ("check_rfm_bounds", jobs.check_rfm_bounds, quality_sql.CHECK_RFM_BOUNDS_SQL),
    ("check_loyalty_range", jobs.check_loyalty_range, quality_sql.CHECK_LOYALTY_RANGE_SQL),
    ("check_basket_min_max", jobs.check_basket_min_max, quality_sql.CHECK_BASKET_MIN_MAX_SQL),
    ("check_windows_monotonic", jobs.check_windows_monotonic, quality_sql.CHECK_WINDOWS_MONOTONIC_SQL),
    ("check_clients_le_transactions", jobs.check_clients_le_transactions,
     quality_sql.CHECK_CLIENTS_LE_TRANSACTIONS_SQL),
    ("check_ratio_consistent", jobs.check_ratio_consistent, quality_sql.CHECK_RATIO_CONSISTENT_SQL),
    ("check_orphan_stores", jobs.check_orphan_stores, quality_sql.CHECK_ORPHAN_STORES_SQL),
    ("quality_report", jobs.quality_report, quality_sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_reference_sql(spark, odd_root, name, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_report_lists_every_declared_check(spark, small_root):
    report = jobs.quality_report(spark, small_root).collect()
    assert len(report) == 94
    assert sum(r["severity"] == "warn" for r in report) == 13
    by_name = {r["check_name"]: r for r in report}
    assert "not_null_transactions_client_id" in by_name
    assert "sign_consistency_transactions_quantity" in by_name
    assert by_name["check_sign_consistency"]["status"] == "pass"
    assert all((r["failures"] == 0) == (r["status"] == "pass") for r in report)


def test_rules_pass_and_fail(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 5.0, dt.date(2021, 1, 1)), (1, -2.0, 5.0, dt.date(2019, 12, 31)),
         (None, 0.0, -1.0, None), (2, 3.0, None, dt.date(2026, 4, 16)), (3, 1.0, 1.0, dt.date(2026, 4, 17))],
        "k long, q double, s double, d date")
    assert {r["k"]: r["occurrences"] for r in quality.unique(df, "k").collect()} == {1: 2}
    assert quality.not_null(df, "k").count() == 1
    assert quality.non_negative(df, "q").count() == 1
    assert quality.sign_consistency(df, "q", "s").count() == 1
    out = quality.valid_date_range(df, "d", as_of="2026-04-15").select("d").collect()
    assert sorted(r["d"] for r in out) == [dt.date(2019, 12, 31), dt.date(2026, 4, 17)]
    parent = df.sparkSession.createDataFrame([(1,), (None,)], "k long")
    assert sorted(r["k"] for r in quality.relationships(df, "k", parent, "k").collect()) == [2, 3]
    assert [r["v"] for r in quality.accepted_values(
        df.select(F.col("k").cast("string").alias("v")), "v", ["1", "2"]).collect()] == ["3"]


def test_invariants_find_injected_faults(spark):
    trends = spark.createDataFrame([(1, 1, 5.0, 3.0, 3.0, 3.0), (1, 2, 1.0, 2.0, 3.0, 4.0)],
                                   "store_id long, product_id long, sales_30d double, sales_60d double, "
                                   "sales_90d double, total_sales_all_time double")
    assert [r["product_id"] for r in quality.check_windows_monotonic(trends).collect()] == [1]
    kpis = spark.createDataFrame([(1, 3, 2, 0.67), (2, 2, 3, 1.7), (3, 0, 0, None)],
                                 "store_id long, nb_clients long, total_transactions long, "
                                 "avg_transactions_per_client double")
    assert [r["store_id"] for r in quality.check_clients_le_transactions(kpis).collect()] == [1]
    assert [(r["store_id"], r["expected"]) for r in quality.check_ratio_consistent(kpis).collect()] == [(2, 1.5)]
    gold = spark.createDataFrame([(1,), (9,), (None,)], "store_id long")
    stores = spark.createDataFrame([(1,)], "store_id long")
    assert sorted(quality.check_orphan_stores([gold], stores).collect(), key=str) == sorted(
        [(9,), (None,)], key=str)
