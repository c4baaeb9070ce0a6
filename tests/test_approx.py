"""Approximate queries against exact brute-force answers within their stated error."""

from __future__ import annotations

import bisect

from shelfwise.operators import customers, stores
from shelfwise.plans import landing_jobs as jobs


def test_hll_counts_within_five_percent(spark, medium_root):
    tx = jobs.Landing(spark, medium_root).transactions
    approx = {r["store_id"]: r for r in stores.approx_client_counts(tx).collect()}
    exact = {r["store_id"]: r for r in stores.client_counts(tx).collect()}
    assert approx.keys() == exact.keys()
    good = 0
    for k, e in exact.items():
        a = approx[k]
        ok = True
        for ac, ec in (("approx_clients", "nb_clients"), ("approx_transactions", "distinct_transactions")):
            if e[ec] == 0:
                assert a[ac] == 0
            elif abs(a[ac] - e[ec]) > 0.05 * e[ec]:
                ok = False
        good += ok
    assert good >= 0.95 * len(exact)


def test_quintile_cuts_rank_within_one_percent(spark, medium_root):
    metrics = customers.rfm_metrics(jobs.Landing(spark, medium_root).transactions)
    cuts = customers.quintile_cuts(metrics)
    rows = metrics.where("client_id IS NOT NULL").collect()
    n = len(rows)
    for m, points in cuts.items():
        values = sorted(float(r[m]) for r in rows if r[m] is not None)
        assert len(points) == 4
        for p, c in zip((0.2, 0.4, 0.6, 0.8), points):
            below, at_or_below = bisect.bisect_left(values, c), bisect.bisect_right(values, c)
            target = p * len(values)
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (m, p, c)
    scores = {r["client_id"]: r for r in customers.quintile_scores(metrics).collect()}
    for r in rows:
        s = scores[r["client_id"]]
        for m, col, reverse in (("recency_days", "recency_q", True), ("frequency", "frequency_q", False),
                                ("monetary_value", "monetary_q", False)):
            if r[m] is None:
                assert s[col] == 1
                continue
            k = sum(1 for c in cuts[m] if float(r[m]) >= c)
            assert s[col] == (5 - k if reverse else 1 + k)
