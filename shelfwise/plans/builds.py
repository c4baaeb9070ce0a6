"""The two batch builds: the daily full rebuild and the older two-step legacy batch.

Both rebuild everything from the landed feeds into a fresh run folder, so a
rerun (or a rerun after a stop at any point) never appends to or mixes with an
earlier run's files; readers are switched to the new tables by republishing
their views once the run has finished.

Run the daily build from the command line with::

    python -m shelfwise.plans.builds <landing folder> [--as-of 2026-04-15] [--no-gate]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfwise import AS_OF
from shelfwise.operators import customers, quality, stores
from shelfwise.plans.landing_jobs import BRONZE, DERIVED, Landing, build_all, publish_build
from shelfwise.sources.landing import read_lookup
from shelfwise.sources.storage import new_run_dir, publish_view, read_table, write_table


def daily_full_build(spark: SparkSession, root: str, as_of: str = AS_OF, fail_on_error: bool = False) -> DataFrame:
    """Load the alias seed, clean all four feeds, rebuild silver and gold, then run every check.

    Returns one row per built table with its row count.  The quality report is
    stored with the run; with ``fail_on_error`` the run raises
    ``QualityGateError`` after storing it when an error-severity check fails.
    """
    run_dir = new_run_dir(spark, "daily_full_build")
    publish_view(read_lookup(spark, root), "brand_aliases")
    stored, paths = build_all(spark, root, run_dir, as_of)
    report = quality.quality_report(spark, stored, as_of)
    report_path = write_table(report, f"{run_dir}/checks/quality_report")
    stored_report = publish_view(read_table(spark, report_path), "quality_report")
    if fail_on_error:
        quality.enforce(stored_report)
    publish_build(spark, root, {**paths, "quality_report": report_path})
    for name, table in stored.items():
        publish_view(table, name)
    counts = [(name, stored[name].count()) for name in (*BRONZE, *DERIVED)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


LEGACY_GOLD = ("legacy_basket_analysis_per_store", "legacy_product_trend_per_store", "legacy_nb_clients_per_store")


def legacy_full_build(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The older batch: the legacy customer table, then the three legacy store KPI tables, as Parquet.

    The gold step starts only after the silver table is written, and the run
    fails if a gold output is missing or empty.  Returns one row per written
    table with its row count.
    """
    run_dir = new_run_dir(spark, "legacy_full_build")
    land = Landing(spark, root)
    clients_, stores_, products_ = land.clients, land.stores, land.products
    tx = read_table(spark, write_table(land.transactions, f"{run_dir}/bronze/bronze_transactions"))
    silver_path = write_table(customers.customer_profile(tx, clients_, stores_, as_of, "legacy"),
                              f"{run_dir}/silver/legacy_customer_profile")
    written = {"legacy_customer_profile": silver_path}
    gold = {
        "legacy_basket_analysis_per_store": stores.legacy_basket_analysis_per_store(tx, stores_),
        "legacy_product_trend_per_store": stores.legacy_product_trend_per_store(tx, products_, stores_, as_of),
        "legacy_nb_clients_per_store": stores.legacy_nb_clients_per_store(tx, stores_),
    }
    for name, df in gold.items():
        written[name] = write_table(df, f"{run_dir}/gold/{name}")
    presence = quality.outputs_present(spark, {n: written[n] for n in LEGACY_GOLD})
    missing = [r["table_name"] for r in presence.where(~presence["present"]).collect()]
    if missing:
        raise RuntimeError(f"legacy gold outputs missing or empty: {missing}")
    counts = []
    for name, path in written.items():
        df = publish_view(read_table(spark, path), name)
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Daily full rebuild of the retail tables.")
    parser.add_argument("root", help="landing folder with the feed tables")
    parser.add_argument("--as-of", default=AS_OF)
    parser.add_argument("--no-gate", action="store_true", help="do not fail on error-severity checks")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shelfwise-daily-build").getOrCreate()
    daily_full_build(spark, args.root, args.as_of, fail_on_error=not args.no_gate).show(truncate=False)


if __name__ == "__main__":
    main()
