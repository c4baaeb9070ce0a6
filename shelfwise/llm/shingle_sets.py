"""Near-duplicate documents by the share of word shingles that they have in common.

Every distinct shingle set gets a signature of MinHash coordinates, and is
posted under each of its coordinate-value pairs.  Two sets as similar as asked
agree in at least ``least_matches`` coordinates, but for a chance of ``MISS``.
So a set with fewer shared values has no partner, and of the others only the
rarest values need to be merged (the prefix): two sets that agree often enough
share one of those.  Long posting lists are skipped, as the remaining
agreements are counted on the signatures.  Pairs above the threshold are then
confirmed on the full sets.

A large group of near copies has far more pairs than are needed to connect it.
Each posting list therefore has a leader, the set with the fewest elements of
its own, and pairs with leaders are confirmed first.  Afterwards only pairs that
are still in different components are counted.  Of these, most that are not
similar enough are seen by a bitmap of each set: two sets differ in at least as
many elements as their bitmaps differ in bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.components import connected_components
from shelfwise.llm.hot_keys import join_counted
from shelfwise.llm.storage import stored

COORDINATES = 64
#: Chance that a pair exactly as similar as asked agrees in too few coordinates.
MISS = 1e-6
#: Postings of one value that a task compares with each other; longer lists are dealt out as pairs of such blocks.
BLOCK = 2048
#: Postings that share a leader.
LED = 256
#: Bits of a set's bitmap.
BITMAP = 2048
#: Shingle hashes that are multiplied at once.
CHUNK = 1 << 14
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(percent: int) -> int:
    """Agreeing coordinates that a pair with ``percent`` similarity reaches, but for a chance of ``MISS``."""
    p, below, matches = percent / 100, 0.0, 0
    while (below := below + comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)) <= MISS:
        matches += 1
    return max(matches, 1)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a UTF-8 text's distinct shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    return np.unique(np.fromiter((xxh64_intdigest(b" ".join(s)) for s in shingles), np.uint64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate a 32-bit name of the set's element that comes first in that coordinate's order."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), CHUNK):
        np.minimum(least, (hashes[at : at + CHUNK] * _MULTIPLIERS[:, None]).min(1), out=least)
    return ((least ^ (least >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def bitmap(hashes: np.ndarray) -> bytes:
    """One bit per remainder of the hashes: whether an odd number of elements has it."""
    return np.packbits(np.bincount(hashes.view(np.int64) & (BITMAP - 1), minlength=BITMAP).astype(np.uint8) & 1).tobytes()


def _signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, n_shingles, set_id, signature`` and ``bitmap`` of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            columns = [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                       pa.array([signature(s) for s in sets], pa.list_(pa.int32())), pa.array(map(bitmap, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id", "signature", "bitmap"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, f"id {kind}, n_shingles long, set_id binary, signature array<int>, bitmap binary")


def _posted(sets: DataFrame, matches: int) -> DataFrame:
    """Postings ``key, postings, node, shared, n_shingles`` of each set under its rarest shared coordinate values.

    ``postings`` is how many sets hold the value at all, ``shared`` how many of the set's values others hold too.
    """
    every = sets.select("node", F.posexplode("signature").alias("place", "value")).select(
        "node", F.shiftleft(F.col("place").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key"))
    shared = stored(every.groupBy("key").agg(F.count("*").alias("postings")).where("postings > 1"))
    ranked = join_counted(every, shared, "key", "postings").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("postings", "key"))).alias("values"))
    prefix = F.slice("values", F.lit(1), F.size("values") - matches + 1)
    return ranked.where(F.size("values") >= matches).select("node", F.size("values").alias("shared"), F.inline(prefix)).join(sets.select("node", "n_shingles"), "node")


def _led(posted: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each posted set and the leader of its posting list; long lists are cut into several."""
    part = F.pmod(F.xxhash64("node", "key"), F.ceil(F.col("postings") / LED))
    leader = F.first("node").over(Window.partitionBy("key", "part").orderBy(F.desc("shared"), "n_shingles", "node"))
    pairs = posted.withColumn("part", part).select("node", leader.alias("leader")).where("node <> leader")
    return pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Only documents that occur in a pair are read again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                hashes = shingle_set(text.as_py() or b"", shingle_words)
                yield pa.RecordBatch.from_arrays([pa.array([blake2b(hashes.tobytes(), digest_size=16).digest()]), pa.array([hashes.view(np.int64)], pa.list_(pa.int64()))], ["set_id", "hashes"])

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    needed = sets.join(nodes, "node").select("node", "set_id", F.xxhash64("first_id").alias("address"))
    texts = docs.select(F.xxhash64(id_col).alias("address"), F.col(text_col).cast("binary").alias("text")).join(needed.select("address"), "address", "left_semi")
    full = stored(texts.select("text").mapInArrow(run, "set_id binary, hashes array<long>").join(needed, "set_id").select("node", "hashes"))
    both = pairs.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.withColumn("common", common).where(100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def _matching(rows: pa.Table, matches: int, percent: int) -> pa.RecordBatch:
    """Pairs of one posting list, of sets in different components, that agree often enough; for whole lists sorted by set size."""
    column = lambda name: rows[name].to_numpy()
    node, component, size, own = (column(c) for c in ("node", "component", "n_shingles", "own"))
    lists = np.cumsum(np.any([np.diff(column(c), prepend=-1) != 0 for c in ("key", "low", "high")], axis=0))
    one_block = column("low") == column("high")
    values = rows["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    bits = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint64).reshape(-1, BITMAP // 64)
    found, at, step = [], np.arange(len(node)), 0
    while True:
        step += 1
        at = at[at + step < len(node)]
        at = at[(lists[at] == lists[at + step]) & (100 * size[at] >= percent * size[at + step])]
        if not len(at):
            break
        i = at[(component[at] != component[at + step]) & (one_block[at] | (own[at] != own[at + step]))]
        i = i[(values[i] == values[i + step]).sum(1) >= matches]
        both, differ = size[i] + size[i + step], np.bitwise_count(bits[i] ^ bits[i + step]).sum(1, dtype=np.int64)
        i = i[100 * (both - differ) >= percent * (both + differ)]
        found.append(np.stack([node[i], node[i + step]]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _open_pairs(posted: DataFrame, sets: DataFrame, roots: DataFrame, matches: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets that agree often enough and are not yet connected."""
    named = stored(posted.join(roots.withColumnRenamed("root", "component"), "node", "left").withColumn("component", F.coalesce("component", "node")))
    mixed = stored(named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length")).where("low < high").select("key", "length"))
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    dealt = join_counted(named, mixed, "key", "length").withColumn("own", F.pmod(F.hash("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keys = ["key", "low", "high"]
    tasks = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).join(sets.select("node", "signature", "bitmap"), "node")
    tasks = tasks.select(*keys, "own", "node", "component", "n_shingles", "signature", "bitmap").repartition(*keys).sortWithinPartitions(*keys, "n_shingles", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            same = np.all([rows[k].to_numpy() == rows[k][-1].as_py() for k in keys], axis=0)
            whole = len(same) if len(rows) == 0 else int(np.argmax(same))  # the last list may go on in the next batch
            rest = rows.slice(whole)
            if whole:
                yield _matching(rows.slice(0, whole), matches, percent)
        if rest is not None:
            yield _matching(rest, matches, percent)

    return tasks.mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles`` and ``component_id``, the smallest id that links reach.

    Documents are linked when their sets of distinct shingles have at least
    ``percent`` of their union in common.  One row per input row.  A text
    without words, or null, has an empty set and is linked with nothing.  Rows
    that repeat an id each keep their own set; a null id only names a component
    that has no other.  Other columns are not read.
    """
    matches = least_matches(percent)
    rows = stored(_signatures(docs, id_col, text_col, shingle_words))
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bitmap").alias("bitmap"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()))
    posted = stored(_posted(sets, matches))
    confirm = lambda pairs: stored(_confirmed(stored(pairs), sets, docs, id_col, text_col, shingle_words, percent))
    links = confirm(_led(posted))
    rest = confirm(_open_pairs(posted, sets, connected_components(links), matches, percent))
    roots = connected_components(links.union(rest))
    names = sets.join(roots, "node").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = roots.join(names, "root").select("node", "component_id")
    named = sets.join(linked, "node", "left").select("set_id", "copies", F.coalesce("component_id", "first_id").alias("component_id"))
    found = join_counted(rows.where("n_shingles > 0").select("id", "n_shingles", "set_id"), stored(named), "set_id", "copies")
    found = found.select("id", "n_shingles", "component_id").union(rows.where("n_shingles = 0").select("id", "n_shingles", "id"))
    return found.withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group; rows that repeat an id, or have none, all stay or go by that rule."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, percent)
    dropped = groups.groupBy(F.col(id_col).alias("grouped id")).agg(F.bool_and(~F.col("component_id").eqNullSafe(F.col(id_col))).alias("drop"))
    return docs.join(dropped.where("drop").select("grouped id"), F.col(id_col).eqNullSafe(F.col("grouped id")), "left_anti")
