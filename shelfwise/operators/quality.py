"""Data-quality checks: each check returns the violating rows; empty means pass.

The declared checks are data (``COLUMN_USES`` and ``INVARIANTS``).  The report
evaluates them with one aggregation pass per table (conditional counts for
every row-level rule of that table), plus one small aggregate per uniqueness
or relationship rule, and joins the counts to the fixed list of checks.

A NULL value violates only the not-null rule (and the orphan-store invariant,
which reports a NULL store id once).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import round_half_away, safe_divide
from shelfwise.operators.cleaning import ACCEPTED_STORE_TYPES
from shelfwise.operators.rules import LIFECYCLE_STAGES, SEGMENTS, STATUSES, TREND_DIRECTIONS

# Short table names used in check names, keyed by the table names used elsewhere.
MODEL_NAMES = {
    "bronze_transactions": "transactions",
    "bronze_clients": "clients",
    "bronze_stores": "stores",
    "bronze_products": "products",
    "customer_profile": "customer",
    "basket_analysis_per_store": "basket_analysis_per_store",
    "product_trend_per_store": "product_trend_per_store",
    "nb_clients_per_store": "nb_clients_per_store",
}
GOLD_TABLES = ("basket_analysis_per_store", "product_trend_per_store", "nb_clients_per_store")
MIN_DATE = "2020-01-01"


@dataclass(frozen=True)
class Use:
    """One declared column rule: ``test`` applied to ``table.column``."""
    test: str
    table: str
    column: str
    severity: str = "error"
    values: tuple = ()
    parent: tuple = ()
    compare: str | None = None
    row_id: str | None = None

    @property
    def check_name(self) -> str:
        return f"{self.test}_{MODEL_NAMES[self.table]}_{self.column}"


def _uses(test: str, table: str, columns, **kw) -> tuple:
    return tuple(Use(test, table, c, **kw) for c in columns)


SCORES = tuple(str(s) for s in range(1, 6))
TX_COLUMNS = ("transaction_id", "client_id", "transaction_date", "hour", "minute", "product_id",
              "quantity", "spend", "store_id")
TREND_NOT_NULL = ("store_id", "product_id", "sales_30d", "sales_60d", "sales_90d", "total_sales_all_time",
                  "transaction_count", "trend_direction", "trend_30d_vs_60d_pct", "sales_velocity_30d", "created_at")

COLUMN_USES: tuple = (
    *_uses("unique", "bronze_clients", ["client_id"]),
    *_uses("unique", "bronze_stores", ["store_id"]),
    *_uses("unique", "bronze_products", ["product_id"]),
    *_uses("unique", "bronze_transactions", ["transaction_id"]),
    *_uses("unique", "customer_profile", ["client_id"]),
    *_uses("unique", "basket_analysis_per_store", ["store_id"]),
    *_uses("unique", "nb_clients_per_store", ["store_id"]),
    *_uses("not_null", "bronze_clients", ["client_id"]),
    *_uses("not_null", "bronze_stores", ["store_id"]),
    *_uses("not_null", "bronze_stores", ["latitude", "longitude"], severity="warn"),
    *_uses("not_null", "bronze_products", ["product_id", "ean", "brand"]),
    *_uses("not_null", "bronze_transactions", TX_COLUMNS),
    *_uses("not_null", "customer_profile", ["client_id", "recency_days", "frequency", "monetary_value"]),
    *_uses("not_null", "basket_analysis_per_store", ["store_id", "avg_basket_size", "avg_basket_item_count",
                                                     "min_basket_size", "max_basket_size", "total_transactions",
                                                     "created_at"]),
    *_uses("not_null", "product_trend_per_store", TREND_NOT_NULL),
    *_uses("not_null", "nb_clients_per_store", ["store_id", "nb_clients", "total_transactions", "total_quantity",
                                                "avg_quantity", "avg_transactions_per_client", "created_at"]),
    *[Use("accepted_values", t, "store_type", "warn", ACCEPTED_STORE_TYPES)
      for t in ("bronze_stores", "basket_analysis_per_store", "product_trend_per_store", "nb_clients_per_store")],
    *_uses("accepted_values", "customer_profile", ["recency_score", "frequency_score", "monetary_score"],
           values=SCORES),
    Use("accepted_values", "customer_profile", "rfm_segment", values=SEGMENTS),
    Use("accepted_values", "customer_profile", "customer_status", values=STATUSES),
    Use("accepted_values", "customer_profile", "customer_lifecycle_stage", values=LIFECYCLE_STAGES),
    Use("accepted_values", "product_trend_per_store", "trend_direction", values=TREND_DIRECTIONS),
    Use("relationships", "bronze_transactions", "client_id", "warn", parent=("bronze_clients", "client_id")),
    Use("relationships", "bronze_transactions", "product_id", "warn", parent=("bronze_products", "product_id")),
    Use("relationships", "product_trend_per_store", "product_id", "warn", parent=("bronze_products", "product_id")),
    *[Use("relationships", t, "store_id", "warn", parent=("bronze_stores", "store_id"))
      for t in ("bronze_transactions", *GOLD_TABLES)],
    *_uses("non_negative", "basket_analysis_per_store", ["avg_basket_size", "avg_basket_item_count",
                                                         "min_basket_size", "max_basket_size",
                                                         "total_transactions"]),
    *_uses("non_negative", "product_trend_per_store", ["total_sales_all_time", "transaction_count"]),
    *_uses("non_negative", "nb_clients_per_store", ["nb_clients", "total_transactions", "total_quantity",
                                                    "avg_quantity", "avg_transactions_per_client"]),
    Use("date_range", "bronze_transactions", "transaction_date", row_id="transaction_id"),
    Use("date_range", "customer_profile", "first_purchase_date", row_id="client_id"),
    Use("date_range", "customer_profile", "last_purchase_date", row_id="client_id"),
    Use("sign_consistency", "bronze_transactions", "quantity", compare="spend"),
)

# Invariant checks: (name, table it reads).
INVARIANTS = (
    ("check_sign_consistency", "bronze_transactions"),
    ("check_rfm_bounds", "customer_profile"),
    ("check_loyalty_range", "customer_profile"),
    ("check_basket_min_max", "basket_analysis_per_store"),
    ("check_windows_monotonic", "product_trend_per_store"),
    ("check_clients_le_transactions", "nb_clients_per_store"),
    ("check_orphan_stores", None),
    ("check_ratio_consistent", "nb_clients_per_store"),
)


def max_date(as_of: str) -> Column:
    """The default upper date bound: the day after ``as_of``."""
    return F.date_add(F.lit(as_of).cast("date"), 1)


# Row-level rules as conditions (True means the row violates) ---------------

def _signs_differ(a: Column, b: Column) -> Column:
    return (a.isNotNull() & b.isNotNull() & (a != 0) & (b != 0) & (F.signum(a) != F.signum(b)))


def violates(use: Use, as_of: str) -> Column:
    """The violation condition of a row-level rule, never NULL."""
    c = F.col(use.column)
    if use.test == "not_null":
        cond = c.isNull()
    elif use.test == "accepted_values":
        cond = c.isNotNull() & ~c.cast("string").isin(*use.values)
    elif use.test == "non_negative":
        cond = c < 0
    elif use.test == "date_range":
        cond = ~c.between(F.lit(MIN_DATE).cast("date"), max_date(as_of))
    elif use.test == "sign_consistency":
        cond = _signs_differ(c, F.col(use.compare))
    else:
        raise ValueError(f"{use.test} is not a row-level rule")
    return F.coalesce(cond, F.lit(False))


INVARIANT_CONDITIONS = {
    "check_sign_consistency": lambda: _signs_differ(F.col("quantity"), F.col("spend")),
    "check_rfm_bounds": lambda: F.exists(
        F.array("recency_score", "frequency_score", "monetary_score"), lambda s: s.isNull() | ~s.between(1, 5)),
    "check_loyalty_range": lambda: (F.col("store_loyalty_score") < 0) | (F.col("store_loyalty_score") > 100),
    "check_basket_min_max": lambda: F.col("min_basket_size") > F.col("max_basket_size"),
    "check_windows_monotonic": lambda: ~((F.col("sales_30d") <= F.col("sales_60d"))
                                         & (F.col("sales_60d") <= F.col("sales_90d"))
                                         & (F.col("sales_90d") <= F.col("total_sales_all_time"))),
    "check_clients_le_transactions": lambda: F.col("nb_clients") > F.col("total_transactions"),
    "check_ratio_consistent": lambda: F.abs(F.col("avg_transactions_per_client") - expected_ratio()) > 0.01,
}


def invariant_condition(name: str) -> Column:
    return F.coalesce(INVARIANT_CONDITIONS[name](), F.lit(False))


def expected_ratio() -> Column:
    return round_half_away(safe_divide(F.col("total_transactions"), F.col("nb_clients")), 2)


# Violating rows ------------------------------------------------------------

def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    return df.where(violates(Use("accepted_values", "", column, values=tuple(values)), "2000-01-01"))


def relationships(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias(column)).distinct()
    return df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_values(df: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, and how many child rows hold each."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(field).alias(column)).distinct()
    return counts.join(keys, column, "left_anti")


def non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def sign_consistency(df: DataFrame, column: str, compare_column: str) -> DataFrame:
    """Rows where both values are non-zero and of opposite sign."""
    return df.where(_signs_differ(F.col(column), F.col(compare_column)))


def valid_date_range(df: DataFrame, column: str, min_date: str = MIN_DATE, max_date_col: Column | None = None,
                     as_of: str | None = None) -> DataFrame:
    upper = max_date_col if max_date_col is not None else max_date(as_of or "2026-04-15")
    return df.where(~F.col(column).between(F.lit(min_date).cast("date"), upper))


def check_corrected_signs(tx: DataFrame) -> DataFrame:
    return sign_consistency(tx, "quantity", "spend").select("transaction_id", "quantity", "spend", "is_sign_corrected")


def check_rfm_bounds(customer: DataFrame) -> DataFrame:
    return customer.where(invariant_condition("check_rfm_bounds")).select(
        "client_id", "recency_score", "frequency_score", "monetary_score")


def check_loyalty_range(customer: DataFrame) -> DataFrame:
    return customer.where(invariant_condition("check_loyalty_range")).select("client_id", "store_loyalty_score")


def check_basket_min_max(basket_kpis: DataFrame) -> DataFrame:
    return basket_kpis.where(invariant_condition("check_basket_min_max")).select(
        "store_id", "min_basket_size", "max_basket_size")


def check_windows_monotonic(trends: DataFrame) -> DataFrame:
    return trends.where(invariant_condition("check_windows_monotonic")).select(
        "store_id", "product_id", "sales_30d", "sales_60d", "sales_90d", "total_sales_all_time")


def check_clients_le_transactions(client_kpis: DataFrame) -> DataFrame:
    return client_kpis.where(invariant_condition("check_clients_le_transactions")).select(
        "store_id", "nb_clients", "total_transactions")


def check_ratio_consistent(client_kpis: DataFrame) -> DataFrame:
    return (client_kpis.where(invariant_condition("check_ratio_consistent"))
                       .select("store_id", "avg_transactions_per_client", expected_ratio().alias("expected")))


def check_orphan_stores(gold_tables, stores: DataFrame) -> DataFrame:
    """Distinct store ids used by any gold table that no bronze store row has; NULL reported once."""
    ids = None
    for t in gold_tables:
        part = t.select("store_id")
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.distinct()
    known = stores.select("store_id").distinct()
    missing = ids.join(known, ids["store_id"].eqNullSafe(known["store_id"]), "left_anti")
    return missing.select("store_id")


# Multi-use reports ---------------------------------------------------------

def _per_table(tables: dict, uses, build) -> DataFrame:
    """Union of one exploded single-row aggregate per table: ``build(table, uses) -> (aggs, structs)``."""
    out = None
    by_table: dict = {}
    for u in uses:
        by_table.setdefault(u.table, []).append(u)
    for table, group in by_table.items():
        aggs, structs = build(table, group)
        part = tables[table].agg(*aggs).select(F.explode(F.array(*structs)).alias("r")).select("r.*")
        out = part if out is None else out.unionByName(part)
    return out


def _uses_of(test: str):
    return [u for u in COLUMN_USES if u.test == test]


def unique_keys_report(tables: dict) -> DataFrame:
    """Per uniqueness rule and repeated value: how many rows hold it."""
    out = None
    for u in _uses_of("unique"):
        part = unique(tables[u.table], u.column).select(
            F.lit(u.table).alias("table_name"), F.lit(u.column).alias("column_name"),
            F.col(u.column).cast("bigint").alias("value"), F.col("occurrences").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def not_null_report(tables: dict, as_of: str) -> DataFrame:
    """Per not-null rule with at least one NULL: the NULL row count and severity."""
    def build(table, group):
        aggs = [F.count_if(violates(u, as_of)).alias(f"n{i}") for i, u in enumerate(group)]
        structs = [F.struct(F.lit(u.table).alias("table_name"), F.lit(u.column).alias("column_name"),
                            F.col(f"n{i}").cast("bigint").alias("null_rows"), F.lit(u.severity).alias("severity"))
                   for i, u in enumerate(group)]
        return aggs, structs
    return _per_table(tables, _uses_of("not_null"), build).where(F.col("null_rows") > 0)


def accepted_values_report(tables: dict) -> DataFrame:
    """Per accepted-values rule and violating value (as text): how many rows hold it."""
    out = None
    for u in _uses_of("accepted_values"):
        part = (tables[u.table].where(violates(u, "2000-01-01"))
                .groupBy(F.col(u.column).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(u.table).alias("table_name"), F.lit(u.column).alias("column_name"), "value",
                        "rows", F.lit(u.severity).alias("severity")))
        out = part if out is None else out.unionByName(part)
    return out


def relationships_report(tables: dict) -> DataFrame:
    """Per relationship rule and child value without a parent: how many child rows hold it."""
    out = None
    for u in _uses_of("relationships"):
        parent_table, field_name = u.parent
        part = orphan_values(tables[u.table], u.column, tables[parent_table], field_name).select(
            F.lit(u.table).alias("table_name"), F.lit(u.column).alias("column_name"),
            F.col(u.column).cast("bigint").alias("value"), F.col("rows").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def non_negative_report(tables: dict) -> DataFrame:
    """Per non-negative rule with a violation: negative row count and smallest value."""
    def build(table, group):
        aggs = []
        structs = []
        for i, u in enumerate(group):
            c = F.col(u.column)
            aggs += [F.count_if(c < 0).alias(f"n{i}"), F.min(F.when(c < 0, c.cast("double"))).alias(f"m{i}")]
            structs.append(F.struct(F.lit(u.table).alias("table_name"), F.lit(u.column).alias("column_name"),
                                    F.col(f"n{i}").cast("bigint").alias("negative_rows"),
                                    F.col(f"m{i}").alias("min_value")))
        return aggs, structs
    return _per_table(tables, _uses_of("non_negative"), build).where(F.col("negative_rows") > 0)


def date_range_report(tables: dict, as_of: str) -> DataFrame:
    """One row per date outside [2020-01-01, as_of + 1 day]; NULL passes."""
    out = None
    for u in _uses_of("date_range"):
        part = tables[u.table].where(violates(u, as_of)).select(
            F.lit(u.table).alias("table_name"), F.lit(u.column).alias("column_name"),
            F.col(u.row_id).cast("bigint").alias("row_id"), F.col(u.column).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def quality_report(spark: SparkSession, tables: dict, as_of: str) -> DataFrame:
    """All declared checks: one row per check with failures, severity and status.

    ``failures`` counts what the matching check returns: values for the
    uniqueness, accepted-values and relationship rules, rows for the others.
    """
    counts = None

    def add(part):
        nonlocal counts
        counts = part if counts is None else counts.unionByName(part)

    row_level = [u for u in COLUMN_USES if u.test in ("not_null", "non_negative", "date_range", "sign_consistency",
                                                       "accepted_values")]
    invariant_tables: dict = {}
    for name, table in INVARIANTS:
        if table is not None:
            invariant_tables.setdefault(table, []).append(name)
    tables_used = sorted({u.table for u in row_level} | set(invariant_tables))
    for table in tables_used:
        exprs = []
        for u in row_level:
            if u.table != table:
                continue
            if u.test == "accepted_values":
                e = F.count_distinct(F.when(violates(u, as_of), F.col(u.column).cast("string")))
            else:
                e = F.count_if(violates(u, as_of))
            exprs.append((u.check_name, e))
        for name in invariant_tables.get(table, []):
            exprs.append((name, F.count_if(invariant_condition(name))))
        agg = tables[table].agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, e) in enumerate(exprs)])
        structs = [F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("failures"))
                   for i, (n, _) in enumerate(exprs)]
        add(agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    for u in _uses_of("unique"):
        add(unique(tables[u.table], u.column).agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(u.check_name).alias("check_name"), "failures"))
    for u in _uses_of("relationships"):
        parent_table, field_name = u.parent
        add(orphan_values(tables[u.table], u.column, tables[parent_table], field_name)
            .agg(F.count(F.lit(1)).alias("failures")).select(F.lit(u.check_name).alias("check_name"), "failures"))
    orphans = check_orphan_stores([tables[t] for t in GOLD_TABLES], tables["bronze_stores"])
    add(orphans.agg(F.count(F.lit(1)).alias("failures")).select(F.lit("check_orphan_stores").alias("check_name"),
                                                                 "failures"))
    catalog = spark.createDataFrame(
        [(u.check_name, u.table, u.column, u.severity, i) for i, u in enumerate(COLUMN_USES)]
        + [(name, table, None, "error", len(COLUMN_USES) + i) for i, (name, table) in enumerate(INVARIANTS)],
        "check_name string, table_name string, column_name string, severity string, position int")
    report = F.broadcast(catalog).join(counts, "check_name", "left")
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
               .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")))
    return report.select("check_name", "table_name", "column_name", "severity",
                         F.col("failures").cast("bigint"), status.alias("status"), "position")


class QualityGateError(RuntimeError):
    """Raised when an error-severity check fails."""


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateError`` naming the failed error-severity checks."""
    failed = [r["check_name"] for r in report.where(F.col("status") == "fail").select("check_name").collect()]
    if failed:
        raise QualityGateError(f"{len(failed)} error-severity checks failed: {', '.join(sorted(failed))}")


def outputs_present(spark: SparkSession, paths: dict) -> DataFrame:
    """One row per named table: its row count and whether it exists and is non-empty."""
    rows = []
    for name, path in paths.items():
        try:
            count = spark.read.parquet(path).count() if path else 0
        except AnalysisException:
            count = 0
        rows.append((name, count, count > 0))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, present boolean")
