"""The additive model on held-out rows, and scores of odd texts made up for the tests."""

import numpy as np
import pytest

from shelfwise.llm import quality


def test_model_learns_single_measures_and_pairs():
    rng = np.random.default_rng(1)
    rows = rng.uniform(size=(4000, 4))
    labels = ((rows[:, 0] > 0.8) | ((rows[:, 1] > 0.5) ^ (rows[:, 2] > 0.5))).astype(int)
    model = quality.AdditiveModel(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95


@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_one_label_or_none(labels):
    model = quality.AdditiveModel(np.array([quality.measures(b"a b")] * len(labels)), np.array(labels))
    assert 0 <= model.score(np.array([quality.measures(b"")]))[0] <= 1


def test_fit_and_score_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = [(i, " ".join(w + ("&&&" if i % 3 == 0 else "") for w in rng.choice(words, 40))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "x" * 300_000), (None, "no id"), (1, "twice")], "doc_id long, text string").selectExpr("*", "1 as score", "2 as label")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(300)), (5, None), (None, 1)], "doc_id long, quality int")
    out = quality.score(docs, quality.fit(docs, labels)).collect()
    assert len(out) == 305 and all(0 <= r.score <= 1 for r in out)
    known = [r for r in out if r.doc_id is not None and 1 < r.doc_id < 300]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in known]) > 0.98
    assert quality.score(docs.limit(0), quality.fit(docs, labels.limit(0))).count() == 0
