"""Purchase sequences, revenue classes and silent stores: by hand, and against plain search over all rows."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shelfwise.operators import product_classes, product_classes_sql, sequences
from shelfwise.plans import landing_jobs as jobs

TX = "client_id long, product_id long, quantity double, transaction_date date"
DAY = dt.date(2025, 1, 1)


def _sequences(spark, rows, share):
    return {r.products: (r.length, r.clients, r.confidence) for r in sequences.purchase_sequences(spark.createDataFrame(rows, TX), share).collect()}


def _plain_sequences(rows, share):
    """Every sequence that enough clients bought, by trying each product after each known sequence."""
    visits = {}
    for client, product, quantity, date in rows:
        if None not in (client, product, date) and quantity and quantity > 0:
            visits.setdefault(client, {}).setdefault(date, set()).add(product)

    def bought(sequence, dates):
        left = list(sequence)
        for date in sorted(dates):
            if left and left[0] in dates[date]:
                left.pop(0)
        return not left

    products = sorted({p for dates in visits.values() for items in dates.values() for p in items})
    count = lambda s: sum(bought(s, dates) for dates in visits.values())
    known, found = [()], {}
    while known:
        grown = {(*s, p): count((*s, p)) for s in known for p in products}
        known = [s for s, n in grown.items() if n / len(visits) >= share]
        found.update((" > ".join(map(str, s)), (len(s), grown[s], grown[s] / count(s[:-1]))) for s in known if len(s) > 1)
    return found


def test_a_product_may_recur_in_a_sequence(spark):
    day = lambda d: DAY + dt.timedelta(d)
    rows = [(1, 7, 1.0, day(0)), (1, 8, 1.0, day(1)), (1, 7, 1.0, day(2)), (2, 7, 1.0, day(5)), (2, 8, 1.0, day(9)), (2, 8, 1.0, day(9))]
    assert _sequences(spark, rows, 1.0) == {"7 > 8": (2, 2, 1.0)}
    assert _sequences(spark, rows, 0.5) == {"7 > 8": (2, 2, 1.0), "8 > 7": (2, 1, 0.5), "7 > 7": (2, 1, 0.5), "7 > 8 > 7": (3, 1, 0.5)}


@pytest.mark.parametrize("seed", [1, 2])
def test_sequences_equal_a_search_over_all_clients(spark, seed):
    pick = random.Random(seed)
    rows = [(pick.choice([None, *range(9)]), pick.choice([None, 1, 2, 3, 10, 11]), pick.choice([1.0, 2.0, -1.0, None]),
             pick.choice([None, *(DAY + dt.timedelta(d) for d in range(7))])) for _ in range(220)]
    rows += [(0, p, 1.0, DAY + dt.timedelta(d)) for p in (1, 2) for d in range(12)]  # one client with far more visits
    assert _sequences(spark, rows, 0.4) == _plain_sequences(rows, 0.4)


def test_no_sequences_without_purchases(spark):
    assert _sequences(spark, [(None, 1, 1.0, DAY), (1, 1, -1.0, DAY)], 0.05) == {}


def test_classes_of_four_products(spark):
    lines = spark.createDataFrame([(1, 70.0), (2, 25.0), (2, -5.0), (3, 10.0), (4, -5.0), (5, None), (None, 99.0)], "product_id long, spend double")
    got = {r[0]: tuple(r)[1:] for r in product_classes.product_abc_classes(lines).collect()}
    assert got == {1: (70.0, 1, 0.7, "A"), 2: (20.0, 2, 0.9, "A"), 3: (10.0, 3, 1.0, "B"), 5: (0.0, 4, 1.0, "C"), 4: (-5.0, 5, 1.0, "C")}


def test_classes_match_plain_sql(spark, odd_root):
    assert_same_rows(jobs.product_abc_classes(spark, odd_root), odd_root, product_classes_sql.PRODUCT_ABC_CLASSES_SQL)
