"""Business rules on small hand-built inputs: parsing, cleaning, scoring, store KPIs.

Dates are in 2026 unless stated, scored as of 2026-04-15.  Spend is ten times
quantity unless a case says otherwise.
"""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import parse_date, parse_decimal, parse_id, round_half_away
from shelfwise.operators import cleaning, customers, rules, stores

AS_OF = "2026-04-15"
TX_SCHEMA = ("transaction_id long, client_id long, transaction_date date, hour int, minute int, product_id long, "
             "quantity double, spend double, store_id long, is_sign_corrected boolean")
STORE_SCHEMA = ("store_id long, latlng string, opening string, closing string, store_type string, "
                "latitude double, longitude double")


def d(month: int, day: int, year: int = 2026) -> dt.date:
    return dt.date(year, month, day)


def lines(spark, rows):
    """Bronze lines from (transaction, client, date, product, quantity, store)."""
    data = [(t, c, day, 10, 0, p, float(q), float(q) * 10, s, False) for t, c, day, p, q, s in rows]
    return spark.createDataFrame(data, TX_SCHEMA)


def store_rows(spark, ids, store_type="hyper"):
    return spark.createDataFrame([(i, "1.0,2.0", "08:00", "20:00", store_type, 1.0, 2.0) for i in ids],
                                 STORE_SCHEMA)


def client_rows(spark, ids):
    return spark.createDataFrame([(i, f"client {i}", "job", None, None) for i in ids],
                                 "client_id long, name string, job string, email string, account_id long")


# Parsing -------------------------------------------------------------------

def test_date_forms(spark):
    texts = ["2026-04-05", "05/04/2026", "5/4/2026", "04-05-2026", "2026-04-05T10:00:00", " 2026-04-05 ",
             "31/02/2026", "2026-04-05 10:00:00", "26-4-5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_date("t").alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    for t in texts[:6]:
        assert got[t] == d(4, 5), t
    for t in texts[6:]:
        assert got[t] is None, t


def test_ids_and_numbers(spark):
    df = spark.createDataFrame([("S12", "12,5"), ("", "N/A"), ("12.0", " -3.25 "), (" 007 ", "1e3"), ("12.5", "5")],
                               "i string, n string")
    out = [(r[0], r[1]) for r in df.select(parse_id("i"), parse_decimal("n")).collect()]
    assert out == [(None, None), (None, None), (12, -3.25), (7, None), (None, 5.0)]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.345,), (-2.345,), (0.125,), (-0.001,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x", 2)).collect()] == [2.35, -2.35, 0.13, 0.0, None]


# Cleaning ------------------------------------------------------------------

def test_sign_correction(spark):
    raw = spark.createDataFrame(
        [(str(i), "1", "2026-04-01", "10", "0", "1", q, s, "1", i, i) for i, (q, s) in
         enumerate([("2", "-5"), ("-2", "5"), ("-2", "-5"), ("2", "0"), ("2", None), ("0", "3"), (None, "1")])],
        "transaction_id string, client_id string, date string, hour string, minute string, product_id string, "
        "quantity string, spend string, store_id string, drop_id long, line_no int")
    out = [(r["spend"], r["is_sign_corrected"]) for r in
           cleaning.clean_transactions(raw).orderBy("transaction_id").collect()]
    assert out == [(5.0, True), (-5.0, True), (-5.0, False), (0.0, True), (None, False)]
    assert cleaning.rejected_transaction_lines(raw).select("reason").orderBy("line_no").collect() == [
        ("zero_quantity",), ("missing_quantity",)]


def test_missing_optional_columns_and_blanks(spark):
    raw = spark.createDataFrame([("12.0", "  ", " Ann "), ("S12", "x", "y"), ("", "x", "y")],
                                "id string, name string, job string")
    out = cleaning.clean_clients(raw).collect()
    assert [(r["client_id"], r["name"], r["job"], r["email"], r["account_id"]) for r in out] == [
        (12, None, "Ann", None, None)]


def test_store_cleaning(spark):
    raw = spark.createDataFrame([("1", "48.85,2.35", " HYPER ", "1.0", None), ("2", "48.85", "Super Market", None, None),
                                 ("3", None, "", None, None)],
                                "id string, latlng string, type string, latitude string, longitude string")
    out = {r["store_id"]: (r["store_type"], r["latitude"], r["longitude"]) for r in
           cleaning.clean_stores(raw).collect()}
    assert out == {1: ("hyper", 1.0, 2.35), 2: ("super market", 48.85, None), 3: ("", None, None)}


def test_brand_canonicalization(spark):
    raw = spark.createDataFrame([("1", " Acme Corp ", None), ("2", "Other", None), ("3", None, None)],
                                "id string, brand string, ean string")
    aliases = spark.createDataFrame([("acme corp", "acme corporation"), ("acme", "acme corporation")],
                                    "brand_alias string, canonical_brand string")
    out = {r["product_id"]: r["brand"] for r in cleaning.clean_products(raw, aliases).collect()}
    assert out == {1: "acme corporation", 2: "other", 3: None}


# Customers -----------------------------------------------------------------

def _profile(spark, rows, store_ids=(1,), client_ids=(100,)):
    tx = lines(spark, rows)
    return customers.customer_profile(tx, client_rows(spark, client_ids), store_rows(spark, store_ids), AS_OF)


def test_three_customers(spark):
    """A frequent buyer, one who came twice in February, and one large purchase last summer."""
    rows = [(t, 41, d(3, 19 + t), 8, 2, 1) for t in range(1, 13)]
    rows += [(50, 42, d(2, 10), 8, 3.5, 1), (51, 42, d(2, 12), 9, 1, 1), (60, 43, d(6, 30, 2025), 9, 30, 1)]
    rows = [(t, c, day, p, float(q), s) for t, c, day, p, q, s in rows]
    got = {r["client_id"]: (r["recency_days"], r["rfm_segment"], r["customer_status"], r["customer_lifecycle_stage"],
                            r["is_repeat_customer"], r["avg_quantity_per_transaction"])
           for r in _profile(spark, rows, client_ids=(41, 42, 43)).collect()}
    assert got == {41: (15, "Champion", "Active", "Active", True, 2.0),
                   42: (62, "Need Attention", "Inactive", "Lapsed", True, 2.25),
                   43: (289, "Potential Loyalist", "Churned", "New", False, 30.0)}


def test_primary_store_share_and_ties(spark):
    rows = [(1, 7, d(4, 1), 1, 1, 5), (2, 7, d(4, 2), 1, 1, 5), (3, 7, d(4, 3), 1, 1, 5), (4, 7, d(4, 4), 1, 1, 6),
            (5, 8, d(4, 1), 1, 2, 9), (6, 8, d(4, 1), 1, 2, 4)]
    got = {r["client_id"]: (r["primary_store_id"], r["store_loyalty_score"]) for r in
           customers.primary_store(lines(spark, rows)).collect()}
    assert got == {7: (5, 75.0), 8: (4, 50.0)}


def test_score_thresholds_are_inclusive(spark):
    metrics = spark.createDataFrame(
        [(1, 30, 20, 200.0), (2, 31, 19, 199.99), (3, 180, 2, 40.0), (4, 181, 1, 39.99), (5, None, None, None)],
        "client_id long, recency_days long, frequency long, monetary_value double")
    got = {r["client_id"]: (r["recency_score"], r["frequency_score"], r["monetary_score"]) for r in
           customers.rfm_scores(metrics).collect()}
    assert got == {1: (5, 5, 5), 2: (4, 4, 4), 3: (2, 2, 2), 4: (1, 1, 1), 5: (1, 1, 1)}


@pytest.mark.parametrize("rule_set,expected", [
    (rules.CURRENT, {"Champion": 8, "Loyal Customer": 19, "At Risk": 18, "Lost": 8, "Hibernating": 18,
                     "Need Attention": 30, "About to Sleep": 3, "Potential Loyalist": 21}),
    (rules.LEGACY, {"Champion": 8, "Loyal Customer": 19, "At Risk": 20, "Hibernating": 30, "Lost": 20,
                    "Need Attention": 10, "About to Sleep": 6, "Potential Loyalist": 12}),
])
def test_segment_grid(spark, rule_set, expected):
    grid = spark.createDataFrame(list(itertools.product(range(1, 6), repeat=3)), "r int, f int, m int")
    out = grid.groupBy(rules.segment(F.col("r"), F.col("f"), F.col("m"), rule_set).alias("s")).count().collect()
    assert {r["s"]: r["count"] for r in out} == expected


# Store KPIs ----------------------------------------------------------------

def _baskets(spark, rows, store_ids=(100, 200)):
    out = stores.basket_analysis_per_store(lines(spark, rows), store_rows(spark, store_ids))
    return {r["store_id"]: r for r in out.collect()}


def _clients(spark, rows, store_ids=(100, 200)):
    out = stores.nb_clients_per_store(lines(spark, rows), store_rows(spark, store_ids))
    return {r["store_id"]: r for r in out.collect()}


# Three baskets at store 310, one at 320 under a number that 310 also used, one at a store no feed describes.
BASKET_LINES = [(71, 5, d(4, 2), 11, 4.0, 310), (71, 5, d(4, 2), 12, 1.5, 310), (71, 5, d(4, 2), 11, 0.5, 310),
                (72, 6, d(4, 3), 12, 9.0, 310), (73, 5, d(4, 9), 13, 1.0, 310), (71, 7, d(4, 2), 11, 2.5, 320),
                (80, 7, d(4, 4), 11, 1.0, 330)]


def test_baskets_of_three_stores(spark):
    got = {k: (r["avg_basket_size"], r["avg_basket_item_count"], r["stddev_basket_size"], r["min_basket_size"],
               r["max_basket_size"], r["total_transactions"])
           for k, r in _baskets(spark, BASKET_LINES, (310, 320)).items()}
    assert got == {310: (5.33, 1.33, 4.04, 1.0, 9.0, 3), 320: (2.5, 1.0, None, 2.5, 2.5, 1),
                   330: (1.0, 1.0, None, 1.0, 1.0, 1)}


def test_clients_of_three_stores(spark):
    found = _clients(spark, BASKET_LINES, (310, 320))
    got = {k: (r["nb_clients"], r["total_transactions"], r["total_quantity"], r["avg_quantity"],
               r["avg_transactions_per_client"]) for k, r in found.items()}
    assert got == {310: (2, 3, 16.0, 3.2, 1.5), 320: (1, 1, 2.5, 2.5, 1.0), 330: (1, 1, 1.0, 1.0, 1.0)}
    assert found[330]["store_type"] is None


def _trend(spark, rows, legacy=False):
    tx = lines(spark, rows)
    products = spark.createDataFrame([(1, "0001", "b", None), (2, "0002", "b", None)],
                                     "product_id long, ean string, brand string, description string")
    fn = stores.legacy_product_trend_per_store if legacy else stores.product_trend_per_store
    return {r["product_id"]: r for r in fn(tx, products, store_rows(spark, [100]), AS_OF).collect()}


def test_one_product_falls_and_one_rises(spark):
    rows = [(1, 5, d(4, 1), 1, 6.0, 100), (2, 5, d(3, 20), 1, 1.5, 100), (3, 6, d(3, 1), 1, 12.0, 100),
            (4, 6, d(2, 1), 1, 3.0, 100), (5, 6, d(11, 3, 2025), 1, 8.0, 100),
            (6, 5, d(4, 14), 2, 9.0, 100), (7, 6, d(3, 10), 2, 2.0, 100)]
    got = {k: (r["sales_30d"], r["sales_60d"], r["sales_90d"], r["total_sales_all_time"], r["transaction_count"],
               r["trend_direction"], r["trend_30d_vs_60d_pct"], r["sales_velocity_30d"])
           for k, r in _trend(spark, rows).items()}
    assert got == {1: (7.5, 19.5, 22.5, 30.5, 5, "Decreasing", -37.5, 0.25),
                   2: (9.0, 11.0, 11.0, 11.0, 2, "Increasing", 350.0, 0.3)}


def test_trailing_window_edges(spark):
    as_of = d(4, 15)
    ages = [30, 31, 60, 61, 90, 91, -1]
    rows = [(i, 1, as_of - dt.timedelta(days=a), 1, 1, 100) for i, a in enumerate(ages)] + [(99, 1, None, 1, 1, 100)]
    r = stores.trailing_sales(lines(spark, rows), AS_OF).first()
    assert (r["sales_30d"], r["sales_60d"], r["sales_90d"], r["total_sales_all_time"]) == (2.0, 4.0, 6.0, 8.0)


def test_growth_from_zero(spark):
    cur = _trend(spark, [(1, 10, d(4, 10), 1, 5, 100)])[1]
    old = _trend(spark, [(1, 10, d(4, 10), 1, 5, 100)], legacy=True)[1]
    assert (cur["trend_direction"], cur["trend_30d_vs_60d_pct"]) == ("Stable", 0.0)
    assert (old["trend_direction"], old["trend_30d_vs_60d"]) == ("Increasing", None)


def test_return_breaks_window_nesting(spark):
    from shelfwise.operators import quality

    rows = [(1, 10, d(4, 5), 1, 5, 100), (2, 10, d(3, 6), 1, -2, 100)]
    trends = stores.trailing_sales(lines(spark, rows), AS_OF)
    bad = quality.check_windows_monotonic(trends).collect()
    assert [(r["sales_30d"], r["sales_60d"]) for r in bad] == [(5.0, 3.0)]
