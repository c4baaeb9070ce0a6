"""Jobs over one landing folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the landed tables (see ``shelfwise.sources.landing``).
Jobs that store a table write it into a fresh run folder under the session's
shared root (``shelfwise.sources.storage``) and return the rows read back from
the written files.  The default ``as_of`` date is ``shelfwise.AS_OF``.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfwise import AS_OF
from pyspark.sql import functions as F

from shelfwise.operators import (
    changes,
    cleaning,
    customers,
    dimensions,
    history,
    insights,
    joins,
    layout,
    monitoring,
    product_classes,
    quality,
    reach,
    reports,
    sequences,
    stores,
)
from shelfwise.sources import withdrawal
from shelfwise.sources.landing import read_landed, read_lookup
from shelfwise.sources.storage import new_run_dir, publish, publish_view, published_now, published_paths, read_published, read_table, write_table
from shelfwise.sources.typed import LINE, landed_state, typed_parts, typed_transactions


class Landing:
    """Lazily cleaned feeds of one landing folder; every property is a lazy DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @cached_property
    def aliases(self) -> DataFrame:
        return read_lookup(self.spark, self.root)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.lines.drop(*LINE)

    @cached_property
    def lines(self) -> DataFrame:
        """The cleaned lines with their file, number and load time, typed once and stored."""
        return typed_transactions(self.spark, self.root)

    @cached_property
    def single_lines(self) -> DataFrame:
        """The lines without the rows that a restarted load repeats."""
        return self.lines.dropDuplicates(["drop_id", "line_no"])

    @cached_property
    def clients(self) -> DataFrame:
        return cleaning.clean_clients(self.raw("client_feed"))

    @cached_property
    def stores(self) -> DataFrame:
        return cleaning.clean_stores(self.raw("store_feed"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("product_feed"), self.aliases)

    def tables(self, as_of: str = AS_OF) -> dict:
        """The four bronze and four derived tables by name, each built when it is first asked for."""
        built = F.current_timestamp()
        return _Lazy({
            "bronze_transactions": lambda: self.transactions,
            "bronze_clients": lambda: self.clients,
            "bronze_stores": lambda: self.stores,
            "bronze_products": lambda: self.products,
            "customer_profile": lambda: customers.customer_profile(self.transactions, self.clients, self.stores, as_of, built_at=built),
            "basket_analysis_per_store": lambda: stores.basket_analysis_per_store(self.transactions, self.stores, built),
            "product_trend_per_store": lambda: stores.product_trend_per_store(self.transactions, self.products, self.stores, as_of, built),
            "nb_clients_per_store": lambda: stores.nb_clients_per_store(self.transactions, self.stores, built),
        })


class _Lazy(dict):
    """Values made on first use."""

    def __init__(self, makers: dict):
        super().__init__()
        self.makers = makers

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self.makers[name]()
        return self[name]


BRONZE = ("bronze_transactions", "bronze_clients", "bronze_stores", "bronze_products")
DERIVED = ("customer_profile", "basket_analysis_per_store", "product_trend_per_store", "nb_clients_per_store")
LAYER = {"customer_profile": "silver", "basket_analysis_per_store": "gold",
         "product_trend_per_store": "gold", "nb_clients_per_store": "gold", "table_catalog": "gold"}


def build_all(spark: SparkSession, root: str, run_dir: str, as_of: str = AS_OF) -> tuple[dict, dict]:
    """Write the bronze tables, then the derived tables from the written bronze files.

    Returns the stored DataFrames and their paths, keyed by table name.  No
    reader sees them yet: the caller publishes them once its checks are done.
    """
    land = Landing(spark, root)
    paths, stored = {}, {}
    bronze = {"bronze_transactions": land.transactions, "bronze_clients": land.clients,
              "bronze_stores": land.stores, "bronze_products": land.products}
    for name, df in bronze.items():
        paths[name] = write_table(df, f"{run_dir}/bronze/{name}")
        stored[name] = read_table(spark, paths[name])
    paths["rejected_transaction_lines"] = write_table(cleaning.rejected_transaction_lines(land.raw("tx_feed")), f"{run_dir}/bronze/rejected_transaction_lines")
    tx, clients_, stores_, products_ = (stored[n] for n in BRONZE)
    built = F.current_timestamp()
    derived = {
        "customer_profile": customers.customer_profile(tx, clients_, stores_, as_of, built_at=built),
        "basket_analysis_per_store": stores.basket_analysis_per_store(tx, stores_, built),
        "product_trend_per_store": stores.product_trend_per_store(tx, products_, stores_, as_of, built),
        "nb_clients_per_store": stores.nb_clients_per_store(tx, stores_, built),
    }
    for name, df in derived.items():
        paths[name] = write_table(df, f"{run_dir}/{LAYER[name]}/{name}")
        stored[name] = read_table(spark, paths[name])
    return stored, paths


def publish_build(spark: SparkSession, root: str, paths: dict) -> None:
    """Switch every session's readers to the tables that ``build_all`` wrote."""
    publish(spark, root, {f"{LAYER.get(name, 'bronze')}/{name}": path for name, path in paths.items()})


def _store(spark: SparkSession, root: str, df: DataFrame, job: str, layer: str, name: str) -> DataFrame:
    """Write ``df`` to a fresh run folder of ``job``, make it the current ``<layer>/<name>``, and return the stored rows."""
    state = landed_state(spark, root)  # what is landed before the rows are read
    path = write_table(df, f"{new_run_dir(spark, job)}/{layer}/{name}")
    publish(spark, root, {f"{layer}/{name}": path, f"{layer}/{name}@{state}": path})
    return read_table(spark, path)


def _up_to_date(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A derived table as stored, if it was built from the files that are landed now; else built and stored first."""
    stored = read_published(spark, root, f"{LAYER[name]}/{name}@{landed_state(spark, root)}")
    if stored is not None:
        return stored
    return build_customer(spark, root) if name == "customer_profile" else build_gold(spark, root, name)


# Bronze ------------------------------------------------------------------

def bronze_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned transaction lines, published as view ``bronze_transactions``."""
    return publish_view(Landing(spark, root).transactions, "bronze_transactions")


def bronze_clients(spark: SparkSession, root: str) -> DataFrame:
    """Typed client rows, published as view ``bronze_clients``."""
    return publish_view(Landing(spark, root).clients, "bronze_clients")


def bronze_stores(spark: SparkSession, root: str) -> DataFrame:
    """Typed store rows, published as view ``bronze_stores``."""
    return publish_view(Landing(spark, root).stores, "bronze_stores")


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product rows with canonical brands; the alias seed is published as ``brand_aliases``."""
    land = Landing(spark, root)
    publish_view(land.aliases, "brand_aliases")
    return publish_view(land.products, "bronze_products")


def rejected_transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined lines cleaning drops, with their reason, stored next to bronze."""
    rejected = cleaning.rejected_transaction_lines(read_landed(spark, root, "tx_feed"))
    return _store(spark, root, rejected, "rejected_transaction_lines", "bronze", "rejected_transaction_lines")


# Silver ------------------------------------------------------------------

def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-client recency, frequency and spend as of ``AS_OF``."""
    return customers.rfm_metrics(Landing(spark, root).transactions, AS_OF)


def rfm_scores_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per-client scores, segment, status and lifecycle as of ``AS_OF``."""
    return customers.rfm_scores_segments(Landing(spark, root).transactions, AS_OF)


def primary_store_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Each client's primary store and loyalty share."""
    return customers.primary_store(Landing(spark, root).transactions)


def build_customer(spark: SparkSession, root: str, variant: str = "current") -> DataFrame:
    land = Landing(spark, root)
    profile = customers.customer_profile(land.transactions, land.clients, land.stores, AS_OF, variant)
    name = "customer_profile" if variant == "current" else "legacy_customer_profile"
    return _store(spark, root, profile, name, "silver", name)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """The silver customer table, written to a fresh folder and read back."""
    return build_customer(spark, root, "current")


def legacy_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """The customer table under the older rules, written as Parquet and read back."""
    return build_customer(spark, root, "legacy")


def legacy_current_segment_diff(spark: SparkSession, root: str) -> DataFrame:
    """Clients per combination of current and legacy segment and status."""
    return customers.segment_comparison(Landing(spark, root).transactions, AS_OF)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored customer rows per RFM segment, largest first."""
    return reports.segment_distribution(_up_to_date(spark, root, "customer_profile"))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored customer rows per status, largest first."""
    return reports.status_distribution(_up_to_date(spark, root, "customer_profile"))


def store_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored customer rows per primary store type, largest first."""
    return reports.store_type_distribution(_up_to_date(spark, root, "customer_profile"))


def rfm_by_store_type(spark: SparkSession, root: str) -> DataFrame:
    """Customer summary by segment, primary store type and status."""
    return reports.rfm_by_store_type(_up_to_date(spark, root, "customer_profile"))


def approx_rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quintile scores of recency, frequency and spend from approximate percentiles."""
    return customers.quintile_scores(customers.rfm_metrics(Landing(spark, root).transactions, AS_OF))


# Gold --------------------------------------------------------------------

def baskets(spark: SparkSession, root: str) -> DataFrame:
    """One row per basket with total quantity and distinct products."""
    return stores.baskets(Landing(spark, root).transactions)


def build_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    land = Landing(spark, root)
    builders = {
        "basket_analysis_per_store": lambda: stores.basket_analysis_per_store(land.transactions, land.stores),
        "product_trend_per_store": lambda: stores.product_trend_per_store(
            land.transactions, land.products, land.stores, AS_OF),
        "nb_clients_per_store": lambda: stores.nb_clients_per_store(land.transactions, land.stores),
        "legacy_basket_analysis_per_store": lambda: stores.legacy_basket_analysis_per_store(
            land.transactions, land.stores),
        "legacy_product_trend_per_store": lambda: stores.legacy_product_trend_per_store(
            land.transactions, land.products, land.stores, AS_OF),
        "legacy_nb_clients_per_store": lambda: stores.legacy_nb_clients_per_store(land.transactions, land.stores),
    }
    return _store(spark, root, builders[name](), name, "gold", name)


def basket_analysis_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The gold basket table, written and read back."""
    return build_gold(spark, root, "basket_analysis_per_store")


def product_trend_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The gold trend table as of ``AS_OF``, written and read back."""
    return build_gold(spark, root, "product_trend_per_store")


def nb_clients_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The gold client-count table, written and read back."""
    return build_gold(spark, root, "nb_clients_per_store")


def legacy_basket_analysis_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The basket table under the older rules, written as Parquet and read back."""
    return build_gold(spark, root, "legacy_basket_analysis_per_store")


def legacy_product_trend_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The trend table under the older rules, written as Parquet and read back."""
    return build_gold(spark, root, "legacy_product_trend_per_store")


def legacy_nb_clients_per_store(spark: SparkSession, root: str) -> DataFrame:
    """The client-count table under the older rules, written as Parquet and read back."""
    return build_gold(spark, root, "legacy_nb_clients_per_store")


def legacy_current_store_kpi_diff(spark: SparkSession, root: str) -> DataFrame:
    """Current and legacy client-count measures per store, side by side."""
    return stores.store_kpi_comparison(Landing(spark, root).transactions)


def approx_nb_clients_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients and transactions per store."""
    return stores.approx_client_counts(Landing(spark, root).transactions)


# Reports -----------------------------------------------------------------

def product_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Sales per date, brand and store type, newest first."""
    land = Landing(spark, root)
    return reports.product_sales_by_day(land.transactions, land.products, land.stores)


def store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per known store, highest first."""
    land = Landing(spark, root)
    return reports.store_revenue(land.transactions, land.stores)


def client_basket_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The top 1000 client and store-type groups by mean basket value."""
    land = Landing(spark, root)
    return reports.client_basket_metrics(land.transactions, land.clients, land.stores)


def basket_summary_by_store_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean of store mean basket sizes and total baskets per store type."""
    return reports.basket_summary_by_store_type(_up_to_date(spark, root, "basket_analysis_per_store"))


def top_stores_by_clients(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored client-count rows with the most clients."""
    return reports.top_stores_by_clients(_up_to_date(spark, root, "nb_clients_per_store"))


def trend_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored trend rows per direction."""
    return reports.trend_distribution(_up_to_date(spark, root, "product_trend_per_store"))


# Data checks ---------------------------------------------------------------

def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values repeated in the tables declared unique."""
    return quality.unique_keys_report(Landing(spark, root).tables())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per declared not-null column."""
    return quality.not_null_report(Landing(spark, root).tables(), AS_OF)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared lists."""
    return quality.accepted_values_report(Landing(spark, root).tables())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Foreign key values without a parent row."""
    return quality.relationships_report(Landing(spark, root).tables())


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Negative values in store KPI measures declared non-negative."""
    return quality.non_negative_report(Landing(spark, root).tables())


def check_sign_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines whose quantity and spend have opposite signs."""
    return quality.check_corrected_signs(Landing(spark, root).transactions)


def check_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Transaction and purchase dates before 2020 or after the day after ``AS_OF``."""
    return quality.date_range_report(Landing(spark, root).tables(), AS_OF)


def check_rfm_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a score outside 1 to 5."""
    return quality.check_rfm_bounds(Landing(spark, root).tables()["customer_profile"])


def check_loyalty_range(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose loyalty share lies outside 0 to 100."""
    return quality.check_loyalty_range(Landing(spark, root).tables()["customer_profile"])


def check_basket_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose minimum basket size exceeds the maximum."""
    return quality.check_basket_min_max(Landing(spark, root).tables()["basket_analysis_per_store"])


def check_windows_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Store-product rows whose trailing windows are not nested."""
    return quality.check_windows_monotonic(Landing(spark, root).tables()["product_trend_per_store"])


def check_clients_le_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Stores with more distinct clients than distinct transactions."""
    return quality.check_clients_le_transactions(Landing(spark, root).tables()["nb_clients_per_store"])


def check_ratio_consistent(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose stored transactions-per-client ratio disagrees with the recomputed one."""
    return quality.check_ratio_consistent(Landing(spark, root).tables()["nb_clients_per_store"])


def check_orphan_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store ids used in a gold table that no bronze store row has."""
    t = Landing(spark, root).tables()
    return quality.check_orphan_stores([t[n] for n in quality.GOLD_TABLES], t["bronze_stores"])


def quality_report(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Builds and stores every table, runs all declared checks, stores and returns the report.

    With ``fail_on_error`` a failed check of error severity raises
    ``QualityGateError`` once the report is stored.
    """
    run_dir = new_run_dir(spark, "quality_report")
    stored, _ = build_all(spark, root, run_dir)
    report = quality.quality_report(spark, stored, AS_OF)
    path = write_table(report.orderBy("position"), f"{run_dir}/checks/quality_report")
    if fail_on_error:
        quality.enforce(read_table(spark, path))
    return read_table(spark, path).orderBy("position").drop("position")


def gold_outputs_present(spark: SparkSession, root: str) -> DataFrame:
    """The row count of each stored gold table and whether it is present; fails when one is missing or empty.

    Tables are built only where none was ever stored; one that was deleted since is missing.
    """
    names = {name: f"gold/{name}" for name in quality.GOLD_TABLES}
    if not names.values() & published_now(spark, root, "gold/").keys():
        _, paths = build_all(spark, root, new_run_dir(spark, "gold_outputs_present"))
        publish_build(spark, root, paths)
    current = published_now(spark, root, "gold/")
    report = quality.outputs_present(spark, {name: current.get(place) for name, place in names.items()})
    if report.where(~report["present"]).limit(1).count():
        raise RuntimeError("a gold table is missing or empty")
    return report


def output_preview(spark: SparkSession, root: str) -> DataFrame:
    """Some rows of the stored customer and store KPI tables as JSON, with each table's row count."""
    shown = []
    for name in DERIVED:
        table = _up_to_date(spark, root, name)
        rows = reports.preview(table, 100 if name == "customer_profile" else 20)
        shown.append(rows.select(F.lit(name).alias("table_name"), "row_no", F.lit(table.count()).alias("total_rows"), "record"))
    return reduce(DataFrame.unionAll, shown)


# Feed monitoring -----------------------------------------------------------

def unmapped_brands(spark: SparkSession, root: str) -> DataFrame:
    """Normalized brands missing from the alias seed."""
    return monitoring.unmapped_brands(read_landed(spark, root, "product_feed"), read_lookup(spark, root))


def store_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw store type spellings and what they normalize to."""
    return monitoring.store_type_variants(read_landed(spark, root, "store_feed"))


def date_format_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines per transaction drop and date form."""
    return monitoring.date_format_mix(read_landed(spark, root, "tx_feed"))


def id_format_drift(spark: SparkSession, root: str) -> DataFrame:
    """Non-integer id values per drop and id column."""
    feeds = {t: read_landed(spark, root, t) for t in monitoring.ID_COLUMNS}
    return monitoring.id_format_drift(feeds)


def drop_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and sale-date span per transaction drop."""
    return monitoring.drop_lateness(read_landed(spark, root, "tx_feed"), read_landed(spark, root, "drop_log"))


def duplicate_lines_by_drop(spark: SparkSession, root: str) -> DataFrame:
    """Reloaded rows and resent lines per transaction drop."""
    return monitoring.duplicate_lines_by_drop(read_landed(spark, root, "tx_feed"))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drops whose header lacks or adds columns."""
    return monitoring.feed_schema_drift(read_landed(spark, root, "drop_log"))


def monthly_segment_history(spark: SparkSession, root: str) -> DataFrame:
    """Clients and spend per segment at each month end from 2025-01-31 to 2026-03-31."""
    return history.monthly_segment_history(Landing(spark, root).transactions)


# Dimensions ----------------------------------------------------------------

VERSION_COLUMNS = ("drop_id", "line_no", "loaded_at")


def _dimension(spark: SparkSession, root: str, feed: str, name: str, key: str, attributes, clean) -> DataFrame:
    """Merge the loads that the stored dimension has not seen into it, and publish the result.

    A load is a drop as written at one time.  Merging one twice changes nothing.
    """
    raw, load = read_landed(spark, root, feed), ["drop_id", "loaded_at"]
    loads = raw.select(*load).distinct()
    stored, seen = (read_published(spark, root, f"dimensions/{n}") for n in (name, f"{name}_loads"))
    if stored is None:
        merged = dimensions.latest_versions(clean(raw), key, attributes)
    else:
        new = loads.join(seen, load, "left_anti")
        first, last = new.agg(F.min("drop_id"), F.max("drop_id")).first()
        rows = raw.where(F.col("drop_id").between(first, last)).join(new, load, "left_semi")
        merged = dimensions.merge(stored, clean(rows), key, attributes)
    run_dir = new_run_dir(spark, name)
    paths = {f"dimensions/{n}": write_table(df, f"{run_dir}/{n}") for n, df in ((name, merged), (f"{name}_loads", loads))}
    publish(spark, root, paths)
    return dimensions.public_columns(read_table(spark, paths[f"dimensions/{name}"]), key, attributes)


def client_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current client dimension, with all client drops merged in."""
    return _dimension(spark, root, "client_feed", "client_dimension", "client_id", dimensions.CLIENT_ATTRIBUTES,
                      lambda raw: cleaning.clean_clients(raw, keep=VERSION_COLUMNS))


def product_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current product dimension, with canonical brands and all product drops merged in."""
    return _dimension(spark, root, "product_feed", "product_dimension", "product_id", dimensions.PRODUCT_ATTRIBUTES,
                      lambda raw: cleaning.clean_products(raw, read_lookup(spark, root), keep=VERSION_COLUMNS))


def store_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current store dimension, with all store drops merged in."""
    return _dimension(spark, root, "store_feed", "store_dimension", "store_id", dimensions.STORE_ATTRIBUTES,
                      lambda raw: cleaning.clean_stores(raw, keep=VERSION_COLUMNS))


# Table layout --------------------------------------------------------------

ZORDER_POLICY = {
    "customer_profile": ("client_id", "rfm_segment", "customer_status"),
    "product_trend_per_store": ("store_id", "product_id", "trend_direction"),
    "basket_analysis_per_store": ("store_id", "store_type"),
    "nb_clients_per_store": ("store_id", "store_type"),
}


def compact_table(spark: SparkSession, root: str) -> DataFrame:
    """The transaction feed rewritten into files of at most one million rows, read back."""
    target = f"{new_run_dir(spark, 'compact_table')}/tx_feed"
    return layout.compact(spark, f"{root.rstrip('/')}/tx_feed.parquet", target)


def zorder_table(spark: SparkSession, root: str) -> DataFrame:
    """Bronze transactions clustered on store, product and date, read back."""
    target = f"{new_run_dir(spark, 'zorder_table')}/bronze_transactions"
    return layout.zorder(spark, Landing(spark, root).transactions, target,
                         ("store_id", "product_id", "transaction_date"))


def partition_transactions_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Bronze transactions written with one folder per day, read back with ``partition_date``."""
    target = f"{new_run_dir(spark, 'partition_transactions_by_date')}/bronze_transactions"
    return layout.partition_by_date(spark, Landing(spark, root).transactions, target, "day")


def weekly_table_layout(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the customer and three store KPI tables on their policy columns.

    Each table is rewritten to a new path; readers of all sessions are switched
    to the new files only when they hold exactly the source rows.
    """
    run_dir, state = new_run_dir(spark, "weekly_table_layout"), landed_state(spark, root)
    stored, paths = build_all(spark, root, f"{run_dir}/source")
    publish_build(spark, root, paths)
    results = []
    for name, columns in ZORDER_POLICY.items():
        source = stored[name]
        rewritten = layout.zorder(spark, source, f"{run_dir}/clustered/{name}", columns)
        ok = layout.same_rows(source, rewritten)
        if ok:
            places = (f"{LAYER[name]}/{name}", f"{LAYER[name]}/{name}@{state}")
            publish(spark, root, dict.fromkeys(places, f"{run_dir}/clustered/{name}"))
            publish_view(rewritten, name)
        results.append((name, source.count(), rewritten.count(), ok))
    return spark.createDataFrame(results, "table_name string, rows_before bigint, rows_after bigint, same_rows boolean")


# Store operations ----------------------------------------------------------

def store_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Lines, baskets, units and spend per store and hour of day."""
    return reports.store_hourly_traffic(Landing(spark, root).transactions)


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and returned, and the return rate, per store and product."""
    return reports.product_return_rates(Landing(spark, root).transactions)


def client_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Clients per first-purchase month and how many bought again in each later month."""
    return history.client_cohort_retention(Landing(spark, root).transactions)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs in at least five baskets, with confidence and lift."""
    return insights.products_bought_together(Landing(spark, root).transactions)


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Products that at least one in twenty clients buys one after the other over successive visits."""
    return sequences.purchase_sequences(Landing(spark, root).transactions)


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every product's revenue, rank, cumulative share and class A, B or C."""
    return product_classes.product_abc_classes(Landing(spark, root).single_lines)


def repurchase_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Each client's chance to buy in the 90 days up to ``AS_OF``, judged from the time before."""
    return insights.repurchase_prediction(Landing(spark, root).transactions, "2026-01-15")


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's daily units in the four weeks up to ``AS_OF``, forecast from the time before."""
    return insights.store_sales_forecast(Landing(spark, root).transactions, "2026-03-18")


def sales_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with the product and client details that were current when it was loaded."""
    land = Landing(spark, root)
    products = cleaning.clean_products(land.raw("product_feed"), land.aliases, keep=VERSION_COLUMNS)
    clients = cleaning.clean_clients(land.raw("client_feed"), keep=VERSION_COLUMNS)
    lines = land.single_lines.select(*LINE, "transaction_date", "product_id", "client_id", "quantity", "spend")
    known = joins.as_known(lines, products, "product_id", ("ean", "brand"), "product_known_at")
    return joins.as_known(known, clients, "client_id", ("job", "email", "account_id"), "client_known_at").drop("loaded_at")


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Sales by date, brand and store type, with every subtotal and the grand total."""
    return reach.sales_subtotals(Landing(spark, root).single_lines, product_dimension_upsert(spark, root), store_dimension_upsert(spark, root))


def client_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated clients of the last 7, 30, 90 and 365 days up to ``AS_OF``, per store and over all.

    Each stored part of the lines has its own daily summaries; only parts without them are read.
    """
    parts = {f"gold/client_days@{part}": part for part in typed_parts(spark, root)}
    stored = published_now(spark, root, "gold/client_days@")
    run_dir = new_run_dir(spark, "client_reach")
    new = {name: write_table(reach.client_days(read_table(spark, part)), f"{run_dir}/client_days_{i}") for i, (name, part) in enumerate(parts.items()) if name not in stored}
    if new:
        publish(spark, root, new)
    return reach.client_reach(spark.read.parquet(*({**stored, **new}[name] for name in parts)), AS_OF)


def overlapping_drops(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of transaction drops whose sale dates overlap, and how many receipts both hold."""
    return reports.overlapping_drops(Landing(spark, root).lines, "2020-01-01", "2026-04-16")


def nearby_stores(spark: SparkSession, root: str, radius_km: float = 10) -> DataFrame:
    """Each store's other stores within ``radius_km``, and in any case its nearest."""
    located = store_dimension_upsert(spark, root).where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    found = joins.near_points(located.select(F.col("store_id").alias("store"), "latitude", "longitude"), "store", radius_km)
    return found.select(F.col("store").alias("store_id"), F.col("near_store").alias("near_store_id"), "distance_km", "is_nearest")


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each user's online events, grouped into visits."""
    return reach.user_visits(read_landed(spark, root, "events"))


def withdraw_incomplete_drops(spark: SparkSession, root: str) -> DataFrame:
    """Take sales files that arrived cut short out of the stored sales, and show which stores and days change.

    The withdrawn lines stay stored aside.  Once other files have landed, the sales
    are stored anew, so a file that was sent again in full counts from then on.
    """
    land, state = Landing(spark, root), landed_state(spark, root)
    sales, aside = f"silver/sales@{state}", f"silver/withdrawn_sales@{state}"
    withdrawal.store_lines(spark, root, sales, land.single_lines)
    manifest = land.raw("drop_manifest").where("feed = 'transactions'")
    withdrawal.move_drops(spark, root, monitoring.incomplete_drops(land.raw("tx_feed"), manifest), sales, aside)
    kept, withdrawn = (withdrawal.stored_lines(spark, root, name) for name in (sales, aside))
    return monitoring.withdrawn_sales_report(kept, kept.limit(0) if withdrawn is None else withdrawn)


# Exports and records ---------------------------------------------------------

def customer_changes(spark: SparkSession, root: str, last_export: str = "2026-04-08", as_of: str = AS_OF) -> DataFrame:
    """Clients whose profile is new or changed since the export of ``last_export``.

    The state of each export is stored; the earlier one holds what was loaded by the end of its day.
    """
    tx, clients = read_landed(spark, root, "tx_feed"), read_landed(spark, root, "client_feed")

    def state(rows_of, day: str) -> DataFrame:
        found = changes.customer_state(cleaning.clean_transactions(rows_of(tx)), cleaning.clean_clients(rows_of(clients), keep=VERSION_COLUMNS), day)
        return _store(spark, root, found, "customer_changes", "exports", f"customer_state_{day}")

    by_then = changes.load_date() <= F.lit(last_export).cast("date")
    return changes.customer_changes(state(lambda feed: feed.where(by_then), last_export), state(lambda feed: feed, as_of))


def sales_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Book the load dates that the stored ledger lacks, and return the whole ledger.

    Entries become visible all at once when the run is done; earlier ones are never touched.
    """
    name = "gold/sales_ledger"
    parts = published_paths(spark, root, name)
    booked = spark.read.parquet(*parts) if parts else spark.createDataFrame([], "booked_on date")
    path = write_table(changes.new_ledger_entries(read_landed(spark, root, "tx_feed"), booked), f"{new_run_dir(spark, 'sales_ledger')}/{name}")
    if not parts or not read_table(spark, path).isEmpty():
        publish(spark, root, {name: path})
        parts.append(path)
    return spark.read.parquet(*parts)


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column of the eight built tables, stored beside them."""
    run_dir = new_run_dir(spark, "table_catalog")
    stored, paths = build_all(spark, root, run_dir)
    profiles = reduce(DataFrame.unionAll, (changes.column_profile(n, stored[n]) for n in (*BRONZE, *DERIVED)))
    paths["table_catalog"] = write_table(profiles, f"{run_dir}/gold/table_catalog")
    publish_build(spark, root, paths)
    return read_table(spark, paths["table_catalog"])
