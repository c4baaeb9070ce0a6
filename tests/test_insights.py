"""Hand-worked cases of the product, client and store insights."""

import datetime as dt

from shelfwise.operators import insights

TX = "client_id long, transaction_id long, store_id long, product_id long, quantity double, transaction_date date"


def test_pairs_of_a_few_baskets(spark):
    baskets = {1: [1, 2, 2], 2: [1, 2], 3: [1], 4: [3]}
    rows = [(None, t, None, p, 1.0, None) for t, products in baskets.items() for p in products]
    rows += [(None, 3, None, 2, -1.0, None), (None, 4, None, None, 1.0, None)]  # a return and an unknown product
    (pair,) = insights.products_bought_together(spark.createDataFrame(rows, TX), min_baskets=2).collect()
    assert pair[:5] == (1, 2, 2, 3, 2)
    assert [round(x, 3) for x in pair[5:]] == [0.667, 1.0, 1.333]


def _visits(client, days, start=dt.date(2025, 1, 1)):
    return [(client, client * 1000 + d, 1, 1, 1.0, start + dt.timedelta(d)) for d in days]


def test_regular_clients_are_likelier_to_return_and_the_future_has_no_say(spark):
    rows = [r for c in range(20) for r in _visits(c, range(c, 460, 20))] + [r for c in range(20, 60) for r in _visits(c, [c * 4])]
    tx = spark.createDataFrame(rows, TX)
    got = {r.client_id: r for r in insights.repurchase_prediction(tx, "2026-01-15").collect()}
    assert min(got[c].probability for c in range(20)) > max(got[c].probability for c in range(20, 60))
    assert got[0].bought and not got[30].bought
    past = {r.client_id: r for r in insights.repurchase_prediction(tx.where("transaction_date <= '2026-01-15'"), "2026-01-15").collect()}
    assert all(abs(past[c].probability - got[c].probability) < 1e-6 for c in got) and not any(r.bought for r in past.values())


def test_clients_without_an_earlier_past_get_a_chance_too(spark):
    (row,) = insights.repurchase_prediction(spark.createDataFrame(_visits(1, [370]), TX), "2026-01-15").collect()
    assert abs(row.probability - 0.5) < 1e-6 and row.bought is False


def test_forecast_follows_level_and_weekday(spark):
    first = dt.date(2025, 12, 25)
    rows = [(1, i, store, 1, 7.0 * store, first + dt.timedelta(i)) for i in range(0, 84, 7) for store in (1, 2)]  # Thursdays only
    rows += [(1, 99, 3, 1, 5.0, dt.date(2025, 1, 1)), (1, 100, 1, 1, -2.0, dt.date(2026, 3, 20))]
    got = {(r.store_id, r.date): (r.forecast, r.actual) for r in insights.store_sales_forecast(spark.createDataFrame(rows, TX), "2026-03-18").collect()}
    assert len(got) == 3 * 28
    assert got[1, dt.date(2026, 3, 19)] == (7.0, 0.0) and got[2, dt.date(2026, 3, 26)] == (14.0, 0.0)
    assert got[1, dt.date(2026, 3, 20)] == (0.0, -2.0) and got[3, dt.date(2026, 3, 19)] == (0.0, 0.0)
