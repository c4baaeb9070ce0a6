"""SimHash groups against a comparison of all pairs."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfwise.llm import near_duplicates as nd


def components(prints, max_bits=2):
    """Smallest index reachable, by comparing every pair."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_simhash_of_short_and_white_texts():
    assert nd.simhash(b" \t\n", 3) == 0
    assert nd.simhash(b"One  TWO", 3) == np.uint64(xxh64_intdigest(b"one two", 42)).view(np.int64)
    assert nd.simhash("a b".encode(), 3) == nd.simhash("A B".encode(), 3)


@pytest.mark.parametrize("chunk,words", [(16, 200), (nd.CHUNK, nd.CHUNK + 50)])
def test_simhash_counts_every_shingle(monkeypatch, chunk, words):
    monkeypatch.setattr(nd, "CHUNK", chunk)
    text = [f"w{i * i}" for i in range(words)]
    hashes = [xxh64_intdigest(" ".join(text[i : i + 3]).encode(), 42) for i in range(words - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert nd.simhash(" ".join(text).encode(), 3) == np.uint64(want).view(np.int64)


@pytest.mark.parametrize("most", [50_000, 8])
def test_links_match_all_pairs(spark, most):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for c in centres[:4]:  # many close values around a few centres
        for _ in range(60):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False))
            prints.add(int(c) ^ flips)
    prints = sorted(prints | {0, 1, (1 << 64) - 1})
    rows = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    links = nd.linked_fingerprints(rows, 2, most)
    found = {int(np.int64(r.node).view(np.uint64)): r.root for r in nd.connected_components(links).collect()}
    want = components(prints)
    groups = {}
    for p, w in zip(prints, want):
        groups.setdefault(w, set()).add(found.get(p, f"alone {p}"))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_groups_with_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, "a b c d"), (3, "A b  c D"), (9, None), (7, ""), (1, long_text), (2, long_text + " end"), (5, "a b c d"), (None, "alone in here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fingerprint", "'x' as component_id")
    out = [(r.doc_id, r.component_id) for r in nd.near_duplicate_groups(docs).collect()]
    assert sorted(out, key=str) == sorted([(5, 3), (3, 3), (9, 7), (7, 7), (1, 1), (2, 1), (5, 3), (None, None)], key=str)


def test_empty_table(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
