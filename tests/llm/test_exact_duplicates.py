"""Exact duplicates on rows with nulls, repeats and clashing column names."""

from hashlib import sha256

import pytest

from shelfwise.llm.exact_duplicates import drop_exact_duplicates, duplicate_report

ROWS = [(4, "same", "a"), (2, "same", "b"), (9, "Same", "c"), (7, None, "d"), (1, "", "e"), (2, "same", "b"), (None, "same", "f"), (3, "x" * 200_000, None)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, keep_id string")


@pytest.mark.parametrize("keep, same, empty", [("smallest", 2, 1), ("largest", 4, 7)])
def test_report_and_kept_rows(docs, keep, same, empty):
    groups = {"same": (same, 4), "Same": (9, 1), "": (empty, 2), "x" * 200_000: (3, 1)}
    want = []
    for doc_id, text, _ in ROWS:
        keep_id, size = groups[text or ""]
        want.append((doc_id, keep_id, size, doc_id == keep_id, sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, duplicate_report(docs, keep=keep).collect()), key=str) == sorted(want, key=str)
    kept = drop_exact_duplicates(docs, keep=keep)
    assert kept.schema.names == docs.schema.names
    by_id = {r[0]: r for r in ROWS if r[0] is not None}
    assert sorted(map(tuple, kept.collect())) == sorted(by_id[i] for i in {k for k, _ in groups.values()})


def test_empty_table(docs):
    assert duplicate_report(docs.limit(0)).count() == drop_exact_duplicates(docs.limit(0)).count() == 0
