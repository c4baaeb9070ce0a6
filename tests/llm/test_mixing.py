"""Memberships and rates on small corpora made up for the tests."""

import numpy as np
import pytest

from shelfwise.llm import mixing

KINDS = {"x": "ax bx cx dx ex", "y": "ay by cy dy ey", "z": "az bz cz dz ez"}


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i, kind in enumerate(rng.choice(list(KINDS), 300, p=[0.7, 0.2, 0.1])):
        words = list(rng.choice(KINDS[kind].split() + ["the", "and"], rng.integers(5, 30)))
        rows.append((i, " ".join(words), None if i % 7 == 0 else str(kind), str(kind)))
    rows += [(300, None, "x", "?"), (301, "", None, "?"), (None, "ax bx", "x", "?"), (302, "ay by cy\taz bz cz", None, "?"), (303, "ax " * 50_000, None, "x"), (5, "repeated id", None, "?")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rate string").repartition(4)


def totals(rates):
    rows = rates.collect()
    return np.sum([np.array(r.posterior) * r.tokens * r.rate for r in rows], 0), rows


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_match_targets(docs, least):
    targets = {"x": 0.5, "y": 0.25, "z": 0.25}
    got, rows = totals(mixing.mixing_rates(docs, targets, least_rate=least))
    assert np.allclose(got / got.sum(), list(targets.values()), atol=1e-3)
    assert min(r.rate for r in rows) >= least and len(rows) == 305
    truth = {r.doc_id: r.rate_ for r in docs.selectExpr("doc_id", "rate as rate_").collect() if r.rate_ in KINDS and r.doc_id != 5}
    assert np.mean([list(KINDS)[int(np.argmax(r.posterior))] == truth[r.doc_id] for r in rows if r.doc_id in truth]) > 0.98


def test_mixing_repeats_rows_by_rate(docs, spark):
    rates = spark.createDataFrame([(i, [0.0, 1.0, 2.0, 1.5][i % 4]) for i in range(304)] + [(None, 1.0)], "doc_id long, rate double")
    mixed = mixing.mix(docs, rates)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert 0 not in copies and copies[1] == 1 and copies[2] == 2 and copies[None] == 1
    assert {copies[i] for i in range(3, 300, 4)} == {1, 2}


def test_empty_table_and_missing_domain(docs):
    assert mixing.mixing_rates(docs.limit(0), {"x": 1}).count() == 0
    got, _ = totals(mixing.mixing_rates(docs.where("lang = 'x'"), {"x": 1, "unseen": 0}))
    assert got[0] > 0
