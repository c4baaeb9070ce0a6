"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by a self-join of binary tries.  A pair of trie nodes
carries the number of bits in which its two prefixes differ, and is dropped as
soon as that number exceeds the budget.  To share the work out, the 64 bits are
cut into ``max_bits + 1`` blocks and one trie is built per block, with that
block's bits on top: two fingerprints within the budget agree in at least one
whole block, so each trie may spend no error on its top bits, and every subtree
below them is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.components import connected_components
from shelfwise.llm.storage import stored

BITS = 64
HASH_SEED = 42
#: Hashes whose bits are counted at once, and node pairs that are followed at once.
CHUNK = 1 << 16
FRONTIER = 1 << 20


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else iter([words])
    total, ones = 0, np.zeros(BITS, dtype=np.int64)
    while True:
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), HASH_SEED) for s in islice(shingles, CHUNK)), np.uint64)
        if not len(hashes):
            break
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id_col, fingerprint`` (long) for every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def close_pairs(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``max_bits`` of each other, by a self-join of tries.

    ``prints`` (uint64) is sorted and free of repeats between one position of
    ``starts`` and the next; each such run is a trie of its own, whose nodes are
    ranges of positions.  Yields the pairs in chunks.
    """
    ends = np.append(starts[1:], len(prints))
    large = ends - starts > 1
    waiting = [(BITS - 1, starts[large], ends[large], starts[large], ends[large], np.zeros(large.sum(), np.int8))]
    while waiting:
        bit, a, a_end, b, b_end, errors = waiting.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            waiting += [(bit, *(x[:half] for x in (a, a_end, b, b_end, errors))), (bit, *(x[half:] for x in (a, a_end, b, b_end, errors)))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single & (a != b)], b[single & (a != b)]
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        if near.any():
            yield i[near], j[near]
        a, a_end, b, b_end, errors = (x[~single] for x in (a, a_end, b, b_end, errors))
        if not len(a):
            continue
        set_before = np.concatenate(([0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a_mid, b_mid = a_end - (set_before[a_end] - set_before[a]), b_end - (set_before[b_end] - set_before[b])
        same = a == b  # a node with itself: its two children meet once
        below = [(a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors), (a, a_mid, b_mid, b_end, errors + 1), tuple(x[~same] for x in (a_mid, a_end, b, b_mid, errors + 1))]
        nodes = [np.concatenate(x) for x in zip(*below)]
        alive = (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= max_bits)
        waiting.append((bit - 1, *(x[alive] for x in nodes)))


def _spanning_links(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each linked position to the first one of its component."""
    root = np.arange(len(prints))
    for i, j in close_pairs(prints, starts, max_bits):
        while (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], low)
            np.minimum.at(root, root[j], low)
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return linked, root[linked]


def _rotated(fingerprint: Column, by: int) -> Column:
    return F.shiftleft(fingerprint, by).bitwiseOR(F.shiftrightunsigned(fingerprint, BITS - by)) if by else fingerprint


def _split_large(tries: DataFrame, most: int, max_bits: int) -> DataFrame:
    """Give each subtree of over ``most`` fingerprints to several tasks, one per pair of its nodes.

    The nodes lie a few levels down, along the subtree's most balanced bits.
    A fingerprint goes to every pair that its node forms within the budget.
    """
    keys = ["trie", "top"]
    ones = F.array(*(F.struct(F.abs(2 * F.sum(F.shiftrightunsigned("value", i).bitwiseAND(F.lit(1))) - F.count("*")).alias("lean"), F.lit(i).alias("bit")) for i in range(BITS)))
    sizes = tries.groupBy(keys).agg(F.count("*").alias("size")).where(F.col("size") > most)
    largest = sizes.agg(F.max("size")).first()[0]
    if largest is None:
        return tries.withColumns({"node": F.lit(0), "other": F.lit(0)})
    levels = min(16, int(np.ceil(np.log2(largest / most))) + 2)
    flips = [m for m in range(1 << levels) if m.bit_count() <= max_bits]
    large = tries.join(sizes.select(*keys), keys, "left_semi").groupBy(keys).agg(F.slice(F.array_sort(ones), 1, levels).alias("lean"))
    bit_at = lambda place: F.call_function("shiftrightunsigned", F.col("value"), place).bitwiseAND(F.lit(1)).cast("int")
    node = F.aggregate("lean", F.lit(0), lambda n, x: n * 2 + bit_at(x["bit"]))
    split = tries.join(large, keys, "left").withColumn("own", F.when(F.col("lean").isNotNull(), node).otherwise(0))
    partners = F.when(F.col("lean").isNotNull(), F.transform(F.array(*map(F.lit, flips)), lambda m: F.col("own").bitwiseXOR(m))).otherwise(F.array(F.lit(0)))
    split = split.withColumn("partner", F.explode(partners))
    return split.select(*keys, "value", F.least("own", "partner").alias("node"), F.greatest("own", "partner").alias("other"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2, most_per_task: int = 50_000) -> DataFrame:
    """Links ``a, b`` between the distinct longs of column ``fingerprint`` that differ in at most ``max_bits`` bits.

    Returns enough links to connect what is connected, not every pair.
    """
    width = BITS // (max_bits + 1)
    turns = F.explode(F.array(*(F.struct(F.lit(k).alias("trie"), _rotated(F.col("fingerprint"), k * width).alias("value")) for k in range(max_bits + 1))))
    tries = prints.select(turns.alias("t")).select("t.*").withColumn("top", F.shiftrightunsigned("value", BITS - width))
    keys = ["trie", "top", "node", "other"]
    tasks = _split_large(tries, most_per_task, max_bits).repartition(*keys).sortWithinPartitions(*keys)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Of whole groups of ``keys``."""
        group = rows.groupby(keys, sort=False).ngroup().to_numpy()
        value = rows["value"].to_numpy().view(np.uint64)
        order = np.lexsort((value, group))
        group, value, trie = group[order], value[order], rows["trie"].to_numpy()[order]
        i, j = _spanning_links(value, np.flatnonzero(np.diff(group, prepend=-1)), max_bits)
        by = (trie[i] * width).astype(np.uint64)
        back = lambda x: np.where(by == 0, x, (x >> by) | (x << ((np.uint64(BITS) - by) % np.uint64(BITS)))).astype(np.uint64).view(np.int64)
        return pd.DataFrame({"a": back(value[i]), "b": back(value[j])})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)  # this group may go on in the next batch
            rest = rows[last]
            if not last.all():
                yield links(rows[~last])
        if rest is not None:
            yield links(rest)

    return tasks.mapInPandas(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col, fingerprint`` (long) and ``component_id``, the smallest id that links of at most ``max_bits`` bits reach.

    One row per input row.  Null and empty texts have fingerprint 0 and are
    linked like any other.  Rows that repeat an id each keep their own
    fingerprint; a null id is only a component's name if it has no other.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    named = roots.join(distinct, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = roots.join(named, "root").select("fingerprint", "component_id")
    classes = distinct.join(components, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group.

    Rows without an id stay only if their whole group has none.  Rows that
    repeat an id are kept or dropped together.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    dropped = groups.groupBy(F.col(id_col).alias("grouped id")).agg(F.bool_and(~F.col("component_id").eqNullSafe(F.col(id_col))).alias("drop"))
    dropped = dropped.where("drop").select("grouped id")
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col("grouped id")), "left_anti")
