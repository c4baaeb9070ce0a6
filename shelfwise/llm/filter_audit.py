"""What each filter removes, depending on the filters that run before it.

Every part of a corpus keeps one sorted posting list per filter: the documents
that fail it.  What a filter removes after some others is the difference
between its list and the union of theirs.  Unions and differences are merged by
galloping: the shorter list is searched in the longer one.  The lists are cut
into ranges of ids, so no task holds a whole part, and the sizes of the ranges
add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.hot_keys import join_counted
from shelfwise.llm.storage import stored


def _found(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Places in ``long`` at which the elements of ``short`` that it holds stand."""
    at = np.searchsorted(long, short)
    at = at[at < len(long)] if len(at) else at
    return at[long[at] == short[: len(at)]]


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Elements of the sorted list ``a`` that the sorted list ``b`` lacks; neither holds repeats."""
    if len(a) > len(b):
        return np.delete(a, _found(b, a))
    return np.delete(a, np.searchsorted(a, b[_found(a, b)]))


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge of two sorted lists without repeats."""
    short, long = sorted((a, b), key=len)
    new = difference(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def posting_lists(docs: DataFrame, filters: Mapping[str, Column], groups: Mapping[str, Column], part: Column, id_col: str = "doc_id") -> DataFrame:
    """Per part and id range: ``part, documents`` and ``lists``, one sorted list per filter (failing documents), then one per group.

    An entry is the document's place in its range, so rows that repeat an id,
    or have none, count one by one.  A condition that is null does not hold.
    """
    marks = F.array(*(F.coalesce(c, F.lit(False)) for c in (*filters.values(), *groups.values())))
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), F.col(id_col).alias("id"), marks.alias("marks"))
    ranges = rows.repartitionByRange("part", "id").sortWithinPartitions("part", "id").select("part", "marks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            marks = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            names = batch.column(0).dictionary_encode()
            codes = names.indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(codes)]):
                lists = [np.flatnonzero(m).astype(np.int32) for m in marks[start:end].T]
                yield pa.RecordBatch.from_arrays([names.dictionary.take([codes[start]]), pa.array([end - start], pa.int64()), pa.array([lists], pa.list_(pa.list_(pa.int32())))], ["part", "documents", "lists"])

    return ranges.mapInArrow(run, "part string, documents long, lists array<array<int>>")


def removal_sizes(postings: DataFrame, filters: list[str], groups: list[str]) -> DataFrame:
    """Per part, filter and set of filters before it: ``part, filter, before`` (bits), ``kept, removed`` and one size per group.

    There are ``n * 2^(n-1)`` such rows a part for ``n`` filters, so this is for few filters.
    """
    n = len(filters)
    sizes = ["kept", "removed", *groups]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for part, documents, lists in zip(batch["part"], batch["documents"], batch["lists"]):
                unions = [np.empty(0, np.int32)]
                for before in range(1, 1 << n):
                    last = before.bit_length() - 1
                    unions.append(union(unions[before - (1 << last)], lists[last]))
                for f in range(n):
                    for before in (b for b in range(1 << n) if not b >> f & 1):
                        removed = difference(lists[f], unions[before])
                        out.append((part, f, before, documents - len(unions[before]) - len(removed), len(removed), *(len(removed) - len(difference(removed, g)) for g in lists[n:])))
            yield pd.DataFrame(out, columns=["part", "place", "before", *sizes])

    schema = "part string, place int, before int, " + ", ".join(f"`{s}` long" for s in sizes)
    return postings.mapInPandas(run, schema).groupBy("part", "place", "before").agg(*(F.sum(s).alias(s) for s in sizes))


def audit(docs: DataFrame, filters: Mapping[str, Column], groups: Mapping[str, Column], part: Column, id_col: str = "doc_id") -> DataFrame:
    """What every filter does at every step of every order of ``filters``, per part.

    ``filters`` maps names to the condition under which a row fails, ``groups``
    maps column names to rows whose loss is counted.  Returns one row per part,
    ``filter_order`` (names in order) and ``step`` (from 1), with the rows
    ``kept`` after the step, ``removed`` in it, ``redundant`` (failing, but
    removed earlier), ``unique_fails`` (failing no other filter), one count per
    group, and ``shapley``, what the filter removes in all orders together.

    A null part counts as the empty string, and an empty table has no parts.
    Repeated rows count each; only the columns named by the conditions are read.
    """
    names, n = list(filters), len(filters)
    sizes = stored(removal_sizes(stored(posting_lists(docs, filters, groups, part, id_col)), names, list(groups)))
    steps = [([names[f] for f in order], i + 1, f, sum(1 << g for g in order[:i])) for order in permutations(range(n)) for i, f in enumerate(order)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order array<string>, step int, place int, before int")
    earlier = F.bit_count("before")
    weight = F.element_at(F.array(*(F.lit(factorial(i) * factorial(n - i - 1)) for i in range(n))), earlier + 1)
    fails = F.sum(F.when(F.col("before") == 0, F.col("removed")))
    alone = F.sum(F.when(earlier == n - 1, F.col("removed")))
    totals = sizes.groupBy("part", "place").agg(fails.alias("fails"), alone.alias("unique_fails"), F.sum(weight * F.col("removed")).alias("shapley"))
    found = sizes.join(F.broadcast(orders), ["place", "before"]).join(totals, ["part", "place"])
    return found.select("part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *groups, "shapley")


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", hash_col: str = "text_hash") -> DataFrame:
    """``docs`` with ``repeats``: whether a row with a smaller id has the same value of ``hash_col``, which is dropped.

    A row without an id repeats nothing.  A null hash is not expected.
    """
    first = stored(docs.groupBy(hash_col).agg(F.min(id_col).alias("first id"), F.count("*").alias("copies of it")))
    marked = join_counted(docs, first, hash_col, "copies of it").withColumn("repeats", F.coalesce(F.col(id_col) > F.col("first id"), F.lit(False)))
    return marked.drop(hash_col, "first id", "copies of it")
