"""Pack documents into fixed-length token sequences along a space-filling curve.

A document's hashed token vector is projected to a few dimensions, and its
place in that space is numbered along a Hilbert curve.  Documents are sorted by
that number across the cluster and laid end to end, so a sequence holds
documents with similar wording.  Documents are cut where a sequence is full:
only the last sequence of a sorted partition needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.tokens import word_tokenizer

DIMENSIONS, LEVELS = 3, 10
#: Rows handled at once in Python.
ROWS = 2_000


def hilbert_index(points: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """Place along a Hilbert curve of each row of ``points``, whole numbers below ``2 ** levels``.

    Each level names the sub-cube of a point in the reflected order of the
    curve there, and turns the axes to the curve's direction inside it.
    """
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for bit in range(levels - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(axes):
            high = (x[axis] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(levels - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(levels - 1, -1, -1):
        for axis in range(axes):
            index = index << 1 | (x[axis] >> bit) & 1
    return index


class _Space:
    """Fixed random directions for token ids; a document lies where its tokens point to on average."""

    def __init__(self, ids: int):
        self.directions = np.random.default_rng(0).standard_normal((ids, DIMENSIONS)).astype(np.float32)

    def points(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.directions[ids], starts, axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        return ((sums / np.maximum(length, 1e-6) + 1) / 2 * ((1 << LEVELS) - 1)).astype(np.int64)


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, tokens`` (packed unsigned ids, with ``end_id``) and ``place`` on the curve, for every row.

    A null text counts as empty and holds ``end_id`` alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, space = word_tokenizer(tokenizer_file), None
        end = np.array([end_id], tokenizer.kind)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                ids = [np.concatenate((tokenizer.encode(t.as_py() or b""), end)) for t in batch.column(1)]
                space = space or _Space(tokenizer.tokenizer.get_vocab_size())
                starts = np.cumsum([0, *map(len, ids[:-1])])
                place = hilbert_index(space.points(np.concatenate(ids), starts))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(place)], [id_col, "tokens", "place"])

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, tokens binary, place long")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    One row per piece: ``id_col, start`` (its document's tokens before it),
    ``length, ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens, sequence_id`` and ``offset`` in the sequence; ``with_ids``
    adds the ids as ``input_ids``.  Every row of ``docs`` is packed, repeated
    ids and null ids too.  Sequence ids rise along the curve, with gaps.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    table = stored(token_table(docs, tokenizer_file, end_id, id_col, text_col))
    ordered = table.repartitionByRange("place", id_col, F.crc32("tokens")).sortWithinPartitions("place", id_col, F.crc32("tokens"))
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["input_ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_kind = word_tokenizer(tokenizer_file).kind
        filled = TaskContext.get().partitionId() * (1 << 40) * length  # tokens before, as if each partition held 2 ** 40 sequences
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                pieces = []
                for doc_id, tokens in zip(whole.column(0).slice(at, ROWS).to_pylist(), whole.column(1).slice(at, ROWS)):
                    ids, start = np.frombuffer(tokens.as_py(), packed_kind).astype("<u4"), 0
                    while start < len(ids):
                        sequence, offset = divmod(filled, length)
                        piece = ids[start : start + length - offset]
                        pieces.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), sequence, offset) + ((piece,) if with_ids else ()))
                        start += len(piece)
                        filled += len(piece)
                kinds = [whole.column(0).type, *[pa.int64()] * 6, pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names)

    columns = f"`{id_col}` {kind}, " + ", ".join(f"`{n}` long" for n in names[1:7]) + ", input_ids array<int>" * with_ids
    return ordered.select(id_col, "tokens").mapInArrow(run, columns)

