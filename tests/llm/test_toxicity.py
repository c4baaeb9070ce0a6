"""Nearest examples against plain cosines, and scores on odd rows.  All texts are made up for the tests."""

import tracemalloc

import numpy as np
import pytest

from shelfwise.llm import toxicity
from shelfwise.llm.toxicity import NearestExamples, count_terms

RUDE = ["zorkface", "blaghead", "grimwit", "snotling"]


def corpus(n, seed):
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(n):
        words = [f"w{j}" for j in rng.integers(0, 400, rng.integers(20, 60))]
        if i % 4 == 0:
            words += list(rng.choice(RUDE, rng.integers(1, 5)))
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def trained(texts, labels, **options):
    hashes = toxicity._Hashes()
    model = NearestExamples(list(range(len(texts))), [count_terms(t, hashes) for t in texts], labels, **options)
    model.calibrate(np.array(model.left_out_votes(range(len(model.ids)))))
    return model


@pytest.fixture(scope="module")
def model():
    texts, labels = corpus(400, 1)
    return trained(texts, labels, block=8)


def test_nearest_equals_all_cosines(model):
    texts, _ = corpus(60, 2)
    dense = np.zeros((len(model.ids), len(model.weight)))
    for i in range(len(model.ids)):
        part = slice(model.vector_start[i], model.vector_start[i + 1])
        dense[i, model.vector_term[part]] = model.vector_weight[part]
    assert np.allclose((dense**2).sum(1), 1)
    for text in texts[::4]:
        terms, weights = model.weigh(*model.count(text))
        cosines = dense[:, terms] @ weights
        want = np.lexsort((np.arange(len(cosines)), -cosines.round(9)))[: model.neighbours]
        found, cosine = model.nearest(terms, weights)
        assert found.tolist() == want[cosines[want] > 0].tolist()
        assert np.allclose(cosine, cosines[found])


def test_new_texts_are_told_apart(model):
    texts, labels = corpus(200, 3)
    assert np.mean([(model.score(t)[0] >= 0.5) == bool(y) for t, y in zip(texts, labels)]) > 0.97
    assert model.score("What a blagheadish thing")[0] > model.score("what a thing")[0]


def test_rare_insult_among_many_examples():
    texts, labels = corpus(3000, 5)
    rare = [t + " bogwump" for t, y in zip(*corpus(40, 6)) if not y][:7]
    model = trained(texts + rare[:6], labels + [1] * 6)
    assert model.score(rare[6])[0] >= 0.5 > model.score(rare[6].removesuffix(" bogwump"))[0]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_examples_of_one_kind_or_none(labels):
    model = trained(["a b"] * len(labels), labels)
    assert 0 <= model.score("a b")[0] <= 1


def test_fit_and_score_on_odd_rows(spark):
    texts, labels = corpus(120, 4)
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (500, None), (501, ""), (502, "w1 " * 100_000), (None, RUDE[0])], "doc_id long, text string").selectExpr("*", "0 as score")
    marks = spark.createDataFrame([*enumerate(labels), (0, None), (None, 1), (999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks)
    out = toxicity.score(docs, model).collect()
    assert len(out) == docs.count() and all(0 <= r.score <= 1 for r in out)
    assert {r.doc_id for r in out if r.score >= 0.5} == {None, *(i for i, y in enumerate(labels) if y)}
    assert toxicity.score(docs.limit(0), model).count() == 0
    assert {r.doc_id for r in toxicity.keep_clean(docs, model).collect()} == {r.doc_id for r in out if r.score < 0.5}


def test_text_ids_and_no_examples(spark):
    docs = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(corpus(40, 7)[0])], "doc_id string, text string")
    marks = spark.createDataFrame([(f"d{i}", int(i % 4 == 0)) for i in range(40)], "doc_id string, toxic int")
    out = toxicity.score(docs, toxicity.fit(docs, marks)).collect()
    assert all(e.id.startswith("d") for r in out for e in r.evidence) and any(r.evidence for r in out)
    assert toxicity.score(docs, toxicity.fit(docs, marks.limit(0))).count() == 40


def test_index_is_built_without_much_more_memory_than_it_takes():
    rng = np.random.default_rng(1)
    counts = [(np.unique(rng.integers(0, 20_000, 300).astype(np.uint64)),) for _ in range(2000)]
    model = NearestExamples(list(range(2000)), [(t, np.ones(len(t), np.int64)) for (t,) in counts], [i % 2 for i in range(2000)])
    postings = len(model.vector_term)
    tracemalloc.start()
    model._invert()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 * postings  # bytes
