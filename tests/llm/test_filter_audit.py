"""Filter audits against a plain count over every order."""

from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import filter_audit as fa


def plain(rows, names):
    """(part, order, step) -> kept, removed, redundant, unique, lost, shapley."""
    out, every = {}, Counter()
    for part in {r[0] or "" for r in rows}:
        mine = [r for r in rows if (r[0] or "") == part]
        for order in permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                fails = [r for r in mine if name in r[2]]
                gone = [r for r in left if name in r[2]]
                left = [r for r in left if name not in r[2]]
                every[part, name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(r[2] == name for r in fails), sum(bool(r[3]) for r in gone), (part, name)]
    return {k: (*v[:-1], every[v[-1]]) for k, v in out.items()}


def test_audit_matches_plain_counts(spark):
    rng = np.random.default_rng(1)
    rows = [(str(rng.choice(["x", "y"])), i, "".join(c for c in "PQR" if rng.random() < 0.4), bool(rng.random() < 0.3)) for i in range(300)]
    rows += [(None, 1, "PQ", None), (None, None, "", True), (None, 1, "PQ", None)]
    docs = spark.createDataFrame(rows, "place string, id long, fails string, good boolean").repartition(5)
    found = fa.audit(docs, {c: F.col("fails").contains(c) for c in "PQR"}, {"lost": F.col("good")}, F.col("place"), "id").collect()
    assert {(r[0], "".join(r[1]), r[2]): tuple(r[3:]) for r in found} == plain(rows, "PQR") and len(found) == 3 * 18
    assert not fa.audit(docs.limit(0), {"P": F.lit(True)}, {}, F.col("place"), "id").count()


def test_list_merges():
    rng = np.random.default_rng(2)
    for a, b in ((0, 5), (5, 0), (3, 60), (60, 3), (40, 40), (0, 0)):
        a, b = (np.sort(rng.choice(70, n, replace=False)) for n in (a, b))
        assert fa.difference(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))
        assert fa.union(a, b).tolist() == sorted(set(a.tolist()) | set(b.tolist()))


def test_repeats_of_earlier_rows(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (2, "b")]
    got = fa.mark_repeats(spark.createDataFrame(rows, "doc_id long, text_hash string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(3, True), (1, False), (1, False), (None, False), (2, False)], key=str)
