"""Jobs that build on what an earlier session stored."""

import datetime as dt
import os

import pytest

from shelfwise.functions import parse_decimal
from shelfwise.plans import landing_jobs as jobs
from shelfwise.sources.landing import LANDED_SCHEMAS, read_landed
from shelfwise.sources.storage import new_run_dir, publish, read_published


def _feed(spark, root, feed, until=None):
    """A copy of ``feed`` in a landing folder of its own, up to a load time."""
    rows = spark.read.parquet(os.path.join(root, f"{feed}.parquet"))
    return rows if until is None else rows.where(rows.loaded_at < until)


def _middle(rows):
    times = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    return dt.datetime.combine(times[len(times) // 2].date(), dt.time())


def _rows(df):
    return sorted(map(str, df.collect()))


def test_ledger_is_the_same_in_one_run_or_three(spark, odd_root):
    landing, whole = (new_run_dir(spark, "test_landing") for _ in range(2))
    feed = _feed(spark, odd_root, "tx_feed")
    _feed(spark, odd_root, "tx_feed", _middle(feed)).write.parquet(f"{landing}/tx_feed.parquet")
    first = _rows(jobs.sales_ledger(spark, landing))
    feed.write.mode("overwrite").parquet(f"{landing}/tx_feed.parquet")
    feed.write.parquet(f"{whole}/tx_feed.parquet")
    ledger = _rows(jobs.sales_ledger(spark, landing))
    assert first and len(first) < len(ledger) and set(first) <= set(ledger)
    assert ledger == _rows(jobs.sales_ledger(spark, landing)) == _rows(jobs.sales_ledger(spark, whole))


def test_dimension_merges_only_new_loads(spark, odd_root):
    landing, whole = (new_run_dir(spark, "test_landing") for _ in range(2))
    feed = _feed(spark, odd_root, "client_feed")
    _feed(spark, odd_root, "client_feed", _middle(feed)).write.parquet(f"{landing}/client_feed.parquet")
    assert jobs.client_dimension_upsert(spark, landing).count()
    feed.write.mode("overwrite").parquet(f"{landing}/client_feed.parquet")
    feed.write.parquet(f"{whole}/client_feed.parquet")
    merged = _rows(jobs.client_dimension_upsert(spark, landing))
    assert merged == _rows(jobs.client_dimension_upsert(spark, whole)) == _rows(jobs.client_dimension_upsert(spark, landing))


def test_changes_turn_the_old_state_into_the_new(spark, small_root):
    changes = jobs.customer_changes(spark, small_root).collect()
    old, new = ({r["client_id"]: r.asDict() for r in read_published(spark, small_root, f"exports/customer_state_{day}").collect()} for day in ("2026-04-08", "2026-04-15"))
    assert {r.client_id for r in changes if r.change == "new"} == new.keys() - old.keys()
    for r in changes:
        old[r.client_id] = {k: r[k] for k in new[r.client_id]}
    assert old == new


def test_another_session_finds_the_current_table(spark, small_root):
    built = jobs.nb_clients_per_store(spark, small_root)
    assert _rows(read_published(spark.newSession(), small_root, "gold/nb_clients_per_store")) == _rows(built)
    assert read_published(spark, small_root, "gold/no_such_table") is None


def test_catalog_lists_every_column(spark, small_root):
    catalog = {(r.table_name, r.column_name): r for r in jobs.table_catalog(spark, small_root).collect()}
    assert len(catalog) == 90
    stores = read_landed(spark, small_root, "store_feed").count()
    row = catalog["bronze_stores", "store_id"]
    assert (row.position, row.type) == (1, "bigint") and 0 < row.row_count <= stores and row.min_number >= 0 and row.min_date is None


def test_older_rules_leave_the_current_customer_table_alone(spark, small_root):
    current = _rows(jobs.customer_profile(spark, small_root))
    jobs.legacy_customer_profile(spark, small_root)
    assert _rows(read_published(spark.newSession(), small_root, "silver/customer_profile")) == current


def test_layout_switches_readers_and_a_deleted_table_is_missing(spark, small_root):
    landing = new_run_dir(spark, "test_landing")
    for name in LANDED_SCHEMAS:
        read_landed(spark, small_root, name).write.parquet(f"{landing}/{name}.parquet")
    assert all(r.same_rows for r in jobs.weekly_table_layout(spark, landing).collect())
    for table in ("gold/nb_clients_per_store", "silver/customer_profile"):
        assert "/clustered/" in read_published(spark.newSession(), landing, table).inputFiles()[0]
    assert jobs.gold_outputs_present(spark, landing).count() == 3
    publish(spark, landing, {"gold/nb_clients_per_store": f"{landing}/no_such_folder"})
    with pytest.raises(RuntimeError):
        jobs.gold_outputs_present(spark, landing)


def test_reports_follow_new_loads(spark, odd_root):
    landing = new_run_dir(spark, "test_landing")
    feed = _feed(spark, odd_root, "tx_feed")
    early = feed.where(feed.loaded_at < _middle(feed))
    early.write.parquet(f"{landing}/tx_feed.parquet")
    first = jobs.baskets(spark, landing)
    assert _rows(jobs.baskets(spark, landing)) == _rows(first)
    feed.where(feed.loaded_at >= _middle(feed)).write.mode("append").parquet(f"{landing}/tx_feed.parquet")
    assert _rows(jobs.baskets(spark, landing)) == _rows(jobs.baskets(spark, odd_root))


def test_a_number_too_large_to_add_is_none(spark):
    texts = spark.createDataFrame([("9" * 32,), ("000000000000000000000012.5",), ("-3",)], "t string")
    assert [r[0] for r in texts.select(parse_decimal("t")).collect()] == [None, 12.5, -3.0]
