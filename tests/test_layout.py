"""Layout jobs keep every row and produce the promised files."""

from __future__ import annotations

import glob
import math
import os

import pyarrow.parquet as pq
from shelfwise.plans import landing_jobs as jobs


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_weekly_layout_keeps_rows(spark, small_root):
    rows = jobs.weekly_table_layout(spark, small_root).collect()
    assert len(rows) == 4
    assert all(r["same_rows"] and r["rows_before"] == r["rows_after"] for r in rows)


def test_layout_jobs_match_reference_sql(spark, small_root):
    from compare import assert_same_rows
    from shelfwise.operators import layout_sql

    assert_same_rows(jobs.zorder_table(spark, small_root), small_root, layout_sql.ZORDER_TABLE_SQL)
    assert_same_rows(jobs.partition_transactions_by_date(spark, small_root), small_root,
                     layout_sql.PARTITION_TRANSACTIONS_BY_DATE_SQL)
    assert_same_rows(jobs.weekly_table_layout(spark, small_root), small_root, layout_sql.WEEKLY_TABLE_LAYOUT_SQL)


def test_builds_match_reference_counts(spark, small_root):
    from compare import assert_same_rows
    from shelfwise.operators import layout_sql
    from shelfwise.plans import builds

    assert_same_rows(builds.daily_full_build(spark, small_root), small_root, layout_sql.DAILY_FULL_BUILD_SQL)
    assert_same_rows(builds.legacy_full_build(spark, small_root), small_root, layout_sql.LEGACY_FULL_BUILD_SQL)
    assert_same_rows(jobs.gold_outputs_present(spark, small_root), small_root, layout_sql.GOLD_OUTPUTS_PRESENT_SQL)


def test_daily_gate_fails_on_error_checks(spark, small_root):
    import pytest

    from shelfwise.operators.quality import QualityGateError
    from shelfwise.plans import builds

    with pytest.raises(QualityGateError):
        builds.daily_full_build(spark, small_root, fail_on_error=True)
