"""Token files as exact round trips."""

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm import range_coder, token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 60_000) | st.integers(0, 5), min_size=1, max_size=400), st.sampled_from([1, 7, 64, 4096]))
def test_any_ids_come_back(ids, block):
    assert range_coder.decode(range_coder.encode(np.array(ids), block)).tolist() == ids


def test_repeats_cost_little_and_damage_is_found():
    ids = np.tile(np.arange(50), 400)
    segment = range_coder.encode(ids)
    assert len(segment.words) < len(ids) / 20
    with pytest.raises(ValueError):
        range_coder.decode(segment._replace(words=b"\x55" * len(segment.words)))


@pytest.mark.parametrize("segment_tokens", [8_000_000, 300])
def test_files_hold_every_document_in_order(spark, tmp_path, segment_tokens):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = np.random.default_rng(1)
    rows = [(int(i), " ".join(rng.choice(["alpha", "Beta,", "été#", "x1"], rng.integers(0, 60)))) for i in rng.permutation(200)]
    rows += [(7, "again"), (None, "no id"), (300, None), (301, "long " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as part")
    token_files.write_tokens(docs, str(tmp_path / "t"), path, 2, segment_tokens=segment_tokens)
    out = sorted(token_files.read_tokens(spark, str(tmp_path / "t"), with_ids=True).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(path)
    want = {(i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for i, t in rows}
    assert {(r.doc_id, tuple(r.input_ids)) for r in out} == want and len(out) == len(rows)
    assert [r.doc_id or -1 for r in out] == sorted((i or -1) for i, _ in rows)
    assert [r.start for r in out] == np.cumsum([0] + [r.n_tokens for r in out[:-1]]).tolist()
    assert all(r.ids_crc32 == crc32(np.array(r.input_ids, "<u4").tobytes()) for r in out)


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), path, 2)
    assert token_files.read_tokens(spark, str(tmp_path / "t")).count() == 0
