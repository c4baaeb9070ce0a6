"""Reference SQL (DuckDB) for the data checks and the quality report.

The statements are generated from the declared rules in ``quality`` so the
list of checks is shared, while the evaluation is written out in plain SQL.
Gold and silver tables are rebuilt by the reference statements of their own
queries; their build timestamps are given a fixed non-NULL value.
"""

from shelfwise.operators.cleaning_sql import (
    BRONZE_CLIENTS_CTE,
    BRONZE_PRODUCTS_CTE,
    BRONZE_STORES_CTE,
    TRANSACTIONS,
)
from shelfwise.operators.customers_sql import CUSTOMER
from shelfwise.operators.quality import COLUMN_USES, GOLD_TABLES, INVARIANTS, MIN_DATE
from shelfwise.operators.sql_fragments import sql_div, sql_round, with_ctes
from shelfwise.operators.stores_sql import BASKET_ANALYSIS_CTE, BASKETS_CTE, NB_CLIENTS_CTE, TREND_CTE

BUILT = "TIMESTAMP '2000-01-01 00:00:00'"
MAX_DATE_SQL = "DATE '2026-04-16'"

ALL_TABLES = with_ctes(
    *CUSTOMER, BRONZE_PRODUCTS_CTE, BASKETS_CTE, BASKET_ANALYSIS_CTE, TREND_CTE, NB_CLIENTS_CTE,
    "customer_profile AS (SELECT * FROM customer)",
    f"basket_analysis_per_store AS (SELECT *, {BUILT} AS created_at FROM basket_analysis)",
    f"product_trend_per_store AS (SELECT *, {BUILT} AS created_at FROM trend)",
    f"nb_clients_per_store AS (SELECT *, {BUILT} AS created_at FROM nb_clients)",
)


def _lit(s) -> str:
    return "NULL" if s is None else "'" + str(s).replace("'", "''") + "'"


def _signs_differ(a: str, b: str) -> str:
    return f"({a} IS NOT NULL AND {b} IS NOT NULL AND {a} <> 0 AND {b} <> 0 AND sign({a}) <> sign({b}))"


def _violates(u) -> str:
    c = u.column
    if u.test == "not_null":
        return f"{c} IS NULL"
    if u.test == "accepted_values":
        return f"({c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({', '.join(_lit(v) for v in u.values)}))"
    if u.test == "non_negative":
        return f"coalesce({c} < 0, false)"
    if u.test == "date_range":
        return f"coalesce({c} NOT BETWEEN DATE '{MIN_DATE}' AND {MAX_DATE_SQL}, false)"
    if u.test == "sign_consistency":
        return _signs_differ(c, u.compare)
    raise ValueError(u.test)


INVARIANT_SQL = {
    "check_sign_consistency": _signs_differ("quantity", "spend"),
    "check_rfm_bounds": " OR ".join(f"coalesce({s} NOT BETWEEN 1 AND 5, true)"
                                    for s in ("recency_score", "frequency_score", "monetary_score")),
    "check_loyalty_range": "coalesce(store_loyalty_score < 0 OR store_loyalty_score > 100, false)",
    "check_basket_min_max": "coalesce(min_basket_size > max_basket_size, false)",
    "check_windows_monotonic": ("coalesce(NOT (sales_30d <= sales_60d AND sales_60d <= sales_90d "
                                "AND sales_90d <= total_sales_all_time), false)"),
    "check_clients_le_transactions": "coalesce(nb_clients > total_transactions, false)",
    "check_ratio_consistent": (f"coalesce(abs(avg_transactions_per_client - "
                               f"{sql_round(sql_div('total_transactions', 'nb_clients'))}) > 0.01, false)"),
}

ORPHANS = ("SELECT DISTINCT g.store_id FROM ("
           + " UNION ALL ".join(f"SELECT store_id FROM {t}" for t in GOLD_TABLES)
           + ") g WHERE NOT EXISTS (SELECT 1 FROM bronze_stores s WHERE s.store_id IS NOT DISTINCT FROM g.store_id)")


def _orphan_values(u) -> str:
    parent, field = u.parent
    return (f"SELECT {u.column} AS value, count(*) AS rows FROM {u.table} c WHERE {u.column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = c.{u.column}) GROUP BY {u.column}")


def _uses(test):
    return [u for u in COLUMN_USES if u.test == test]


CHECK_UNIQUE_KEYS_SQL = ALL_TABLES + "\nUNION ALL\n".join(
    f"SELECT {_lit(u.table)} AS table_name, {_lit(u.column)} AS column_name, CAST({u.column} AS BIGINT) AS value, "
    f"count(*) AS occurrences FROM {u.table} WHERE {u.column} IS NOT NULL GROUP BY {u.column} HAVING count(*) > 1"
    for u in _uses("unique"))

CHECK_NOT_NULL_SQL = ALL_TABLES + "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT {_lit(u.table)} AS table_name, {_lit(u.column)} AS column_name, "
    f"count(*) FILTER (WHERE {u.column} IS NULL) AS null_rows, {_lit(u.severity)} AS severity FROM {u.table}"
    for u in _uses("not_null")) + ") n WHERE null_rows > 0"

CHECK_ACCEPTED_VALUES_SQL = ALL_TABLES + "\nUNION ALL\n".join(
    f"SELECT {_lit(u.table)} AS table_name, {_lit(u.column)} AS column_name, CAST({u.column} AS VARCHAR) AS value, "
    f"count(*) AS rows, {_lit(u.severity)} AS severity FROM {u.table} WHERE {_violates(u)} GROUP BY {u.column}"
    for u in _uses("accepted_values"))

CHECK_RELATIONSHIPS_SQL = ALL_TABLES + "\nUNION ALL\n".join(
    f"SELECT {_lit(u.table)} AS table_name, {_lit(u.column)} AS column_name, CAST(value AS BIGINT) AS value, rows "
    f"FROM ({_orphan_values(u)}) o" for u in _uses("relationships"))

CHECK_NON_NEGATIVE_SQL = ALL_TABLES + "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT {_lit(u.table)} AS table_name, {_lit(u.column)} AS column_name, "
    f"count(*) FILTER (WHERE {u.column} < 0) AS negative_rows, "
    f"CAST(min({u.column}) FILTER (WHERE {u.column} < 0) AS DOUBLE) AS min_value FROM {u.table}"
    for u in _uses("non_negative")) + ") n WHERE negative_rows > 0"

CHECK_DATE_RANGE_SQL = ALL_TABLES + "\nUNION ALL\n".join(
    f"SELECT {_lit(u.table)} AS table_name, {_lit(u.column)} AS column_name, CAST({u.row_id} AS BIGINT) AS row_id, "
    f"{u.column} AS value FROM {u.table} WHERE {_violates(u)}" for u in _uses("date_range"))

CHECK_SIGN_CONSISTENCY_SQL = with_ctes(*TRANSACTIONS) + (
    "SELECT transaction_id, quantity, spend, is_sign_corrected FROM bronze_transactions WHERE "
    + INVARIANT_SQL["check_sign_consistency"])

CHECK_RFM_BOUNDS_SQL = ALL_TABLES + ("SELECT client_id, recency_score, frequency_score, monetary_score "
                                     "FROM customer_profile WHERE " + INVARIANT_SQL["check_rfm_bounds"])
CHECK_LOYALTY_RANGE_SQL = ALL_TABLES + ("SELECT client_id, store_loyalty_score FROM customer_profile WHERE "
                                        + INVARIANT_SQL["check_loyalty_range"])
CHECK_BASKET_MIN_MAX_SQL = ALL_TABLES + ("SELECT store_id, min_basket_size, max_basket_size "
                                         "FROM basket_analysis_per_store WHERE " + INVARIANT_SQL["check_basket_min_max"])
CHECK_WINDOWS_MONOTONIC_SQL = ALL_TABLES + (
    "SELECT store_id, product_id, sales_30d, sales_60d, sales_90d, total_sales_all_time "
    "FROM product_trend_per_store WHERE " + INVARIANT_SQL["check_windows_monotonic"])
CHECK_CLIENTS_LE_TRANSACTIONS_SQL = ALL_TABLES + (
    "SELECT store_id, nb_clients, total_transactions FROM nb_clients_per_store WHERE "
    + INVARIANT_SQL["check_clients_le_transactions"])
CHECK_RATIO_CONSISTENT_SQL = ALL_TABLES + (
    f"SELECT store_id, avg_transactions_per_client, {sql_round(sql_div('total_transactions', 'nb_clients'))} "
    "AS expected FROM nb_clients_per_store WHERE " + INVARIANT_SQL["check_ratio_consistent"])
CHECK_ORPHAN_STORES_SQL = ALL_TABLES + ORPHANS


def _failures(u) -> str:
    if u.test == "unique":
        inner = f"SELECT {u.column} FROM {u.table} WHERE {u.column} IS NOT NULL GROUP BY {u.column} HAVING count(*) > 1"
        return f"(SELECT count(*) FROM ({inner}) x)"
    if u.test == "relationships":
        return f"(SELECT count(*) FROM ({_orphan_values(u)}) x)"
    if u.test == "accepted_values":
        return f"(SELECT count(DISTINCT CAST({u.column} AS VARCHAR)) FROM {u.table} WHERE {_violates(u)})"
    return f"(SELECT count(*) FROM {u.table} WHERE {_violates(u)})"


def _report_rows():
    for u in COLUMN_USES:
        yield (f"SELECT {_lit(u.check_name)} AS check_name, {_lit(u.table)} AS table_name, {_lit(u.column)} "
               f"AS column_name, {_lit(u.severity)} AS severity, {_failures(u)} AS failures")
    for name, table in INVARIANTS:
        failures = (f"(SELECT count(*) FROM ({ORPHANS}) x)" if table is None
                    else f"(SELECT count(*) FROM {table} WHERE {INVARIANT_SQL[name]})")
        yield (f"SELECT {_lit(name)} AS check_name, {_lit(table)} AS table_name, CAST(NULL AS VARCHAR) AS column_name, "
               f"'error' AS severity, {failures} AS failures")


QUALITY_REPORT_SQL = ALL_TABLES + """SELECT check_name, table_name, column_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (""" + "\nUNION ALL\n".join(_report_rows()) + ") r"
