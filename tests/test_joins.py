"""Special joins, subtotals, reach, visits and duplicate clients: against plain SQL over all rows, and by hand."""

import datetime as dt
import random

import pytest

from compare import assert_same_rows, duckdb_rows
from shelfwise.operators import joins_sql, matching
from shelfwise.plans import landing_jobs as jobs

CASES = [
    (jobs.sales_as_known, joins_sql.SALES_AS_KNOWN_SQL),
    (jobs.sales_subtotals, joins_sql.SALES_SUBTOTALS_SQL),
    (jobs.overlapping_drops, joins_sql.OVERLAPPING_DROPS_SQL),
    (jobs.nearby_stores, joins_sql.NEARBY_STORES_SQL),
    (jobs.user_visits, joins_sql.USER_VISITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_plain_sql(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_reach_is_close_to_exact_counts(spark, odd_root):
    exact = {row[:3]: row[3:] for row in duckdb_rows(odd_root, joins_sql.CLIENT_REACH_SQL)}
    got = {tuple(row[:3]): row[3:] for row in jobs.client_reach(spark, odd_root).collect()}
    assert got.keys() == exact.keys()
    close = [abs(c - x) <= 0.05 * x and abs(r - y) <= 0.05 * either and r <= c for (c, r), (x, y, either) in ((got[k], exact[k]) for k in exact)]
    assert sum(close) >= 0.95 * len(close)


def _one_apart(a, b):
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_duplicate_clients_match_all_pairs(spark):
    # made-up names and addresses over few letters, so that many are one character apart
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abc") for _ in range(rng.randrange(1, n)))
    rows = [(i, word(5), f"{word(7)}@x" if rng.random() < 0.8 else None, rng.randrange(400) if rng.random() < 0.5 else None) for i in range(150)]
    rows += [(900, " ANNA ", "anna at x", None), (901, None, "Anna@X ", None), (902, "", " ", None), (903, None, None, None)]
    clean = [(i, (n or "").strip().lower() or None, (e or "").strip().lower().replace(" at ", "@") or None, a) for i, n, e, a in rows]
    root = {r[0]: r[0] for r in rows}
    links = [(x[0], y[0]) for x in clean for y in clean if x[0] < y[0] and ((x[3] is not None and x[3] == y[3]) or (x[2] and x[2] == y[2]) or (x[1] and y[1] and x[2] and y[2] and _one_apart(x[1], y[1]) and _one_apart(x[2], y[2])))]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    got = matching.duplicate_clients(spark.createDataFrame(rows, "client_id long, name string, email string, account_id long"))
    assert sorted(map(tuple, got.collect())) == sorted((i, r, sizes[r]) for i, r in root.items() if sizes[r] > 1)


def test_forms_are_not_broadcast(spark):
    # a few made-up addresses: small tables, which Spark would broadcast
    emails = spark.createDataFrame([("ann@x",), ("an@x",), ("bob@x",)], "email string")
    close = matching.close_addresses(emails)
    assert [tuple(r) for r in close.collect()] == [("an@x", "ann@x")]
    assert "BroadcastExchange" not in close._jdf.queryExecution().executedPlan().toString()
