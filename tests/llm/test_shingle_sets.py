"""Shingle-set links against a comparison of all pairs."""

import random

import pytest

from shelfwise.llm import shingle_sets as ss


def plain_set(text, words=5):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_groups(rows, percent):
    """id -> (set size, smallest id reachable), by comparing every pair."""
    sets = {i: plain_set(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if i < j and root[i] != root[j] and both and 100 * both >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_up_texts():
    """Copies with a few words changed, texts around one shared passage, chains of drifting copies, and odd rows."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts, base, passage, drift = [], words(150), words(120), words(200)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(150)] = "changed" + str(rng.randrange(99))
        texts.append(copy)
    texts += [passage + words(rng.randrange(10, 60)) for _ in range(60)]
    for _ in range(30):
        drift = list(drift)
        drift[rng.randrange(200)] = "x" + str(rng.randrange(10**6))
        drift[rng.randrange(200)] = "y" + str(rng.randrange(10**6))
        texts.append(drift)
    texts += [words(rng.randrange(1, 12)) for _ in range(30)]
    rows = [" ".join(t) for t in texts] + [None, "", " \t\n", "Short text", "short  TEXT", "one two three four five", "a b c d e f g", "a b c d e f", rows_upper(texts[0])]
    return list(enumerate(rows, 10))


def rows_upper(words):
    return "\n".join(words).upper()


@pytest.mark.parametrize("percent,block", [(85, 16), (70, 2048)])
def test_groups_match_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(ss, "BLOCK", block)
    rows = made_up_texts()
    got = ss.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == plain_groups(rows, percent) and len(got) == len(rows)


def test_repeated_and_missing_ids_text_ids_and_clashing_columns(spark):
    copy = " ".join(f"w{i}" for i in range(40))
    rows = [("b", copy, 1), ("b", copy, 1), ("a", copy + " more", 2), (None, copy, 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "name string, body string, node int")
    got = ss.near_duplicate_groups(docs, "name", "body")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([("b", 36, "a"), ("b", 36, "a"), ("a", 37, "a"), (None, 36, "a"), (None, 0, None)], key=str)
    assert sorted(r.node for r in ss.drop_near_duplicates(docs, "name", "body").collect()) == [2, 3, 4]
    assert ss.near_duplicate_groups(docs.limit(0), "name", "body").count() == 0


def test_threshold_leaves_few_misses():
    assert ss.least_matches(85) == 39 and ss.least_matches(100) == 64
