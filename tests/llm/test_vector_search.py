"""Bit-sliced search against plain inner products."""

import math

import numpy as np
import pytest

from shelfwise.llm import vector_search


@pytest.mark.parametrize("block_rows", [16_384, 40])
def test_equals_all_products(spark, block_rows):
    rng = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in rng.normal(size=6).round(1)]) for i in rng.permutation(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # ties
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (None, [9.0] * 6), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "7 as score", "7 as id")
    out = vector_search.top_products(table, table.where("vec_id % 50 = 0"), k=5, block_rows=block_rows).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(256 * np.asarray(v, np.float32).astype(float)).astype(int) for i, v in rows}
    want = {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in whole if q % 50 == 0}
    assert got == want


def test_vectors_of_other_lengths(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, [0.5, 0.0]), (4, [2.0]), (5, [9.0, 9.0, 9.0])], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id, r.score) for r in vector_search.top_products(rows, rows, scale=2).collect()}
    assert found == {(0, 3, 2), (3, 0, 2), (1, 4, 8), (4, 1, 8)}


def test_few_rows_and_none(spark):
    two = spark.createDataFrame([(0, [0.0, -1.0]), (1, [0.0, 3.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_search.top_products(two, two).collect())) == [(0, 1, 1, -3 * 256 * 256), (1, 1, 0, -3 * 256 * 256)]
    assert vector_search.top_products(two.limit(0), two.limit(0)).count() == 0
