"""Feed monitoring, dimensions and segment history against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shelfwise.operators import monitoring_sql
from shelfwise.plans import landing_jobs as jobs
from shelfwise.sources.landing import read_landed

CASES = [
    ("unmapped_brands", jobs.unmapped_brands, monitoring_sql.UNMAPPED_BRANDS_SQL),
    ("store_type_variants", jobs.store_type_variants, monitoring_sql.STORE_TYPE_VARIANTS_SQL),
    ("date_format_mix", jobs.date_format_mix, monitoring_sql.DATE_FORMAT_MIX_SQL),
    ("id_format_drift", jobs.id_format_drift, monitoring_sql.ID_FORMAT_DRIFT_SQL),
    ("drop_lateness", jobs.drop_lateness, monitoring_sql.DROP_LATENESS_SQL),
    ("duplicate_lines_by_drop", jobs.duplicate_lines_by_drop, monitoring_sql.DUPLICATE_LINES_BY_DROP_SQL),
    ("feed_schema_drift", jobs.feed_schema_drift, monitoring_sql.FEED_SCHEMA_DRIFT_SQL),
    ("client_dimension_upsert", jobs.client_dimension_upsert, monitoring_sql.CLIENT_DIMENSION_UPSERT_SQL),
    ("product_dimension_upsert", jobs.product_dimension_upsert, monitoring_sql.PRODUCT_DIMENSION_UPSERT_SQL),
    ("store_dimension_upsert", jobs.store_dimension_upsert, monitoring_sql.STORE_DIMENSION_UPSERT_SQL),
    ("monthly_segment_history", jobs.monthly_segment_history, monitoring_sql.MONTHLY_SEGMENT_HISTORY_SQL),
    ("client_cohort_retention", jobs.client_cohort_retention, monitoring_sql.CLIENT_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_duplicate_law(spark, odd_root):
    tx = read_landed(spark, odd_root, "tx_feed")
    out = jobs.duplicate_lines_by_drop(spark, odd_root).agg(F.sum("reloaded_rows")).first()[0] or 0
    assert tx.count() - out == tx.select("drop_id", "line_no").distinct().count()


def test_repeated_lines_are_shuffled_once(spark, small_root):
    plan = jobs.duplicate_lines_by_drop(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("Scan parquet") == 1
