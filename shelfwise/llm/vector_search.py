"""Exact highest inner products through a bit-sliced index.

Vectors are held as whole numbers, and each attribute of a block of rows as
bitmaps: one for each binary digit, with a bit for each row.  A query's scores are added
up for all rows of a block at once, by binary addition with bitmap operations.
The best rows are then picked from the most significant bitmap of the sums
downwards.  Rows that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.storage import stored


def quantized(vector_col: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or empty, or a component is null, infinite or not a number."""
    fine = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(fine & (F.size(vector_col) > 0), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)))


def _add(total: list[np.ndarray], more: list[np.ndarray], shift: int) -> None:
    """Add ``more`` times ``2 ** shift`` to ``total``; both list bitmaps from the lowest digit up."""
    carry = None
    for place in range(len(total) - shift):
        if place >= len(more) and carry is None:
            break
        a = total[place + shift]
        b = more[place] if place < len(more) else None
        if b is None:
            total[place + shift], carry = a ^ carry, a & carry
        elif carry is None:
            total[place + shift], carry = a ^ b, a & b
        else:
            half = a ^ b
            total[place + shift], carry = half ^ carry, (a & b) | (half & carry)


class BitSlicedBlock:
    """Index over the rows of ``vectors`` (whole numbers), in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order].astype(np.int64)
        self.least, self.rows = vectors.min(0), len(ids)
        above = vectors - self.least
        self.digits = max(1, int(above.max()).bit_length())
        self.all = self._bitmap(np.ones(self.rows, bool))
        self.slices = [[self._bitmap(column >> d & 1 == 1) for d in range(self.digits)] for column in above.T]
        self.flipped = [[s ^ self.all for s in attribute] for attribute in self.slices]

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(bits, (0, -self.rows % 64)), bitorder="little").view(np.uint64)

    def top(self, query: np.ndarray, k: int, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products, smaller ids first among equals, without the id ``own``.

        A negative weight adds the flipped digits instead, so that all sums stay above 0;
        what this shifts the scores by is the same for all rows.
        """
        most, weights = (1 << self.digits) - 1, np.abs(query)
        total = [np.zeros_like(self.all) for _ in range(max(1, int(weights.sum() * most).bit_length()))]
        shift = int(query @ self.least) + int(query[query < 0].sum()) * most
        for j in np.flatnonzero(query):
            attribute = self.slices[j] if query[j] > 0 else self.flipped[j]
            for place in range(int(weights[j]).bit_length()):
                if int(weights[j]) >> place & 1:
                    _add(total, attribute, place)
        equal = self.all if own is None else self.all & ~self._bitmap(self.ids == own)
        sure = np.zeros_like(self.all)
        for digit in reversed(total):
            better = sure | (equal & digit)
            if np.bitwise_count(better).sum() > k:
                equal = equal & digit
            else:
                sure, equal = better, equal & ~digit
        rows = self._rows(sure)
        rows = np.concatenate((rows, self._rows(equal)[: k - len(rows)]))
        scores = shift + sum(self._digit(d, rows) << np.int64(i) for i, d in enumerate(total))
        return self.ids[rows], scores

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def _digit(self, bitmap: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (bitmap[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 16_384) -> DataFrame:
    """``query_id, rank`` (from 1)``, id_col, score``: each query's ``k`` highest integer inner products, itself left out.

    Both tables hold ``id_col`` and ``vector_col``.  The rows are dealt into
    blocks of about ``block_rows``, each indexed by one task, and every query
    goes to every block.  Rows without an id or with an unusable vector take no
    part.  Of rows that repeat an id, the first in order counts.  A query is
    compared with the vectors of its own length.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = rows.select(F.col(id_col).cast("long").alias("id"), quantized(vector_col, scale).alias("vector"))
        return values.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))

    rows = stored(usable(vectors))
    blocks = max(1, round(rows.count() / block_rows))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.size("vector").alias("size"), F.lit(0).alias("kind"), "id", "vector")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.size("vector").alias("size"), F.lit(1).alias("kind"), "id", "vector")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, waiting, index = None, [], None
        for batch in batches:
            for (*group, kind), part in batch.groupby(["block", "size", "kind"], sort=True):
                if group != block:
                    block, waiting, index = group, [], None
                if kind == 0:  # all of a block's rows of one length come before the queries of that length
                    waiting.append((part["id"].to_numpy(), np.stack(part["vector"])))
                    continue
                if index is None and waiting:
                    index, waiting = BitSlicedBlock(*map(np.concatenate, zip(*waiting))), []
                found = [(q, *index.top(np.asarray(v, np.int64), k, q)) for q, v in zip(part["id"], part["vector"])] if index else []
                if found:
                    yield pd.DataFrame({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]), "id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    best = dealt.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "size", "kind").mapInPandas(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
