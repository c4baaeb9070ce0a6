"""Aligned tokens against an alignment of whole texts by decoded bytes alone."""

import hashlib
import random

import pyarrow as pa
import pytest
from shelfwise.llm.queries import tokenizer_file
from shelfwise.llm.storage import small_batches, stored

FILES = [tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")]
ODD = [None, "", " ", "  two  spaces ", "a\n b\tc \r\n d", "café naïve 日本語 \U0001d518x", "ｆｕｌｌ width", "a▁b", "<|endoftext|> and </s> <s>", "it's they'll 'twas",
       "x" * 300, "\x00 \x1c   　z", "same words same words", "same words same words", "é ́", "1 234 567,89 $#%"]


def test_long_texts_reach_workers_in_small_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(400).selectExpr("id", "repeat('ab ', 20000) AS text").coalesce(1)
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    with small_batches(spark):
        found = [r.size for r in stored(docs.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) > 24_000_000 and max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
