"""Packing as an exact round trip of token ids, and the curve's defining properties."""

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import packing


@pytest.mark.parametrize("axes, levels", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_single_steps(axes, levels):
    cells = np.array(list(itertools.product(range(1 << levels), repeat=axes)))
    index = packing.hilbert_index(cells, levels)
    assert sorted(index) == list(range(len(cells)))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_pieces_rebuild_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(["alpha", "Beta,", "gamma.", "été", "x1"], rng.integers(0, 60)))) for i in range(200)]
    rows += [(7, "again"), (None, "no id"), (300, None), (301, "long " * 5_000), *((400 + i, "a copy") for i in range(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as tokens")
    pieces = packing.pack(docs, path, end_id=2, length=64, with_ids=True).collect()
    sequences, texts = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.input_ids))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    tokenizer = Tokenizer.from_file(path)
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows)
    assert sorted(sum((ids for _, ids in sorted(parts)), []) for parts in texts.values()) == want
    short = [k for k, parts in sequences.items() if sum(n for _, n in parts) < 64]
    assert len(short) <= 8


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path, 2).count() == 0
