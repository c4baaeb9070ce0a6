"""Token ids of a corpus in compact files.

A token file set is a folder of Parquet files.  Each row is a segment: whole
documents in ascending order of their ids, with the documents' ids and token
counts, and all their token ids as blocks of the range coder.  ``part`` numbers
the tasks that wrote, in order, and ``start`` counts the part's ids before the segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import range_coder
from shelfwise.llm.tokens import word_tokenizer

PACKED = ["frequencies", "sizes", "checksums", "words"]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", segment_tokens: int = 8_000_000, block: int = 4096) -> None:
    """Encode every text, with ``end_id`` after each, and write the token files to the new folder ``path``.

    Null texts count as empty; rows without an id come first, and rows that
    repeat an id stand side by side.  A segment closes with the document that
    fills it.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    order = ["id", F.crc32("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = word_tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], tokenizer.kind)

        def coded() -> pa.RecordBatch:
            found = range_coder.encode(np.concatenate(ids), block)
            values = [part, start, doc_ids, [len(i) for i in ids], found.n_tokens, found.block, *found[2:]]
            kinds = [pa.int32(), pa.int64(), pa.list_(id_kind), pa.list_(pa.int64()), pa.int64(), pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["part", "start", "ids", "lengths", "n_tokens", "block", *PACKED])

        doc_ids, ids, held = [], [], 0
        for batch in batches:
            id_kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(np.concatenate((tokenizer.encode(text.as_py()), end)))
                held += len(ids[-1])
                if held >= segment_tokens:
                    yield coded()
                    doc_ids, ids, held, start = [], [], 0, start + held
        if ids:
            yield coded()

    columns = f"part int, start long, ids array<{kind}>, lengths array<long>, n_tokens long, block int, " + ", ".join(f"{c} binary" for c in PACKED)
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, columns).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """``id_col, start`` (ids of all documents before it)``, n_tokens, ids_crc32`` of every document in a folder of token files.

    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers;
    ``with_ids`` adds them as ``input_ids``.  A damaged block fails the job.
    """
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()  # a row for each task that wrote
    before = dict(zip((p for p, _ in parts), accumulate((n for _, n in parts), initial=0)))
    kind = segments.schema["ids"].dataType.elementType.simpleString()
    names = [id_col, "start", "n_tokens", "ids_crc32"] + ["input_ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part, start, doc_ids, lengths, *coded = (c[i] for c in batch.columns)
                ids = range_coder.decode(range_coder.Segment(*(c.as_py() for c in coded)))
                lengths = np.array(lengths.as_py())
                ends = np.cumsum(lengths)
                each = [ids[a:b] for a, b in zip(ends - lengths, ends)]
                first = before[part.as_py()] + start.as_py()
                columns = [doc_ids.values, pa.array(first + ends - lengths), pa.array(lengths), pa.array([zlib.crc32(x) for x in each], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(each, pa.list_(pa.int32()))] * with_ids, names)

    columns = f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long" + ", input_ids array<int>" * with_ids
    return segments.mapInArrow(run, columns)
