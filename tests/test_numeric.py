"""Rounding and sums at values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import exact_sum, round_half_away
from shelfwise.operators import customers, stores


@pytest.mark.parametrize("value, places, want", [
    ("28.9D / 20", 2, 1.45), ("2.01D / 2", 2, 1.01), ("-28.9D / 20", 2, -1.45), ("0.125D", 2, 0.13), ("1.2449999D", 2, 1.24),
    ("-0.001D", 2, 0.0), ("7D", 2, 7.0), ("0.00005D", 4, 0.0001), ("cast(null as double)", 2, None),
])
def test_halves_round_away_from_zero(spark, value, places, want):
    assert spark.range(1).select(round_half_away(F.expr(value), places)).first()[0] == want


def test_trend_change_of_a_half(spark):
    sales = spark.createDataFrame([(2.825, 6.825)], "sales_30d double, sales_60d double")
    assert stores.trend_indicators(sales).first()["trend_30d_vs_60d_pct"] == -29.38


def test_absurd_quantity_does_not_stop_the_build(spark):
    day = dt.date(2026, 4, 1)
    tx = spark.createDataFrame([(1, 1, 1, 1e15, 2.0, day), (1, 1, 1, 0.25, 2.0, day)],
                               "client_id long, store_id long, transaction_id long, quantity double, spend double, transaction_date date")
    assert tx.agg(exact_sum("quantity")).first()[0] == 1e15 + 0.25
    assert customers.rfm_metrics(tx).first()["monetary_value"] == 4.0
