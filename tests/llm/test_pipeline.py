"""The stages in a row, on the smallest tables and on odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("kind", ["small_root", "odd_root"])
def test_every_stage_keeps_columns_and_drops_what_it_should(spark, request, kind):
    root = request.getfixturevalue(kind)
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "'x' as copies", "1 as score")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, root))
        left = {r.doc_id for r in out.select("doc_id").collect()}
        assert left <= ids and left
        if name in ("mixing sources to target weights", "packing"):
            assert left == ids
        if name != "packing":
            assert out.columns == columns
        if name == "exact dedup":
            assert out.selectExpr("coalesce(text, '') t").distinct().count() == out.count()
        docs, ids = out, left


def test_empty_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_root).count() == 0
