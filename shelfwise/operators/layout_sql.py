"""Reference SQL (DuckDB) for the layout jobs, which must return exactly their source rows."""

from shelfwise.operators.cleaning_sql import BRONZE_PRODUCTS_CTE, BRONZE_STORES_CTE, TRANSACTIONS
from shelfwise.operators.customers_sql import CUSTOMER
from shelfwise.operators.sql_fragments import with_ctes
from shelfwise.operators.stores_sql import BASKET_ANALYSIS_CTE, BASKETS_CTE, NB_CLIENTS_CTE, TREND_CTE

COMPACT_TABLE_SQL = "SELECT * FROM tx_feed"

ZORDER_TABLE_SQL = with_ctes(*TRANSACTIONS) + "SELECT * FROM bronze_transactions"

PARTITION_TRANSACTIONS_BY_DATE_SQL = (with_ctes(*TRANSACTIONS)
                                      + "SELECT *, transaction_date AS partition_date FROM bronze_transactions")

WEEKLY_TABLE_LAYOUT_SQL = with_ctes(
    *CUSTOMER, BRONZE_PRODUCTS_CTE, BRONZE_STORES_CTE, BASKETS_CTE, BASKET_ANALYSIS_CTE, TREND_CTE,
    NB_CLIENTS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) AS rows_after, true AS same_rows FROM {cte}"
    for name, cte in (("customer_profile", "customer"), ("product_trend_per_store", "trend"),
                      ("basket_analysis_per_store", "basket_analysis"), ("nb_clients_per_store", "nb_clients")))

_TABLE_CTES = {"bronze_transactions": "bronze_transactions", "bronze_clients": "bronze_clients",
               "bronze_stores": "bronze_stores", "bronze_products": "bronze_products",
               "customer_profile": "customer", "basket_analysis_per_store": "basket_analysis",
               "product_trend_per_store": "trend", "nb_clients_per_store": "nb_clients"}

_ALL = with_ctes(*CUSTOMER, BRONZE_PRODUCTS_CTE, BRONZE_STORES_CTE, BASKETS_CTE, BASKET_ANALYSIS_CTE, TREND_CTE,
                 NB_CLIENTS_CTE)

# Row counts of the tables the daily build writes.
DAILY_FULL_BUILD_SQL = _ALL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in _TABLE_CTES.items())

# The legacy tables have the current tables' row counts: only measures and names differ.
LEGACY_FULL_BUILD_SQL = _ALL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {cte}" for name, cte in (
        ("legacy_customer_profile", "customer"), ("legacy_basket_analysis_per_store", "basket_analysis"),
        ("legacy_product_trend_per_store", "trend"), ("legacy_nb_clients_per_store", "nb_clients")))

GOLD_OUTPUTS_PRESENT_SQL = _ALL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS present FROM {cte}"
    for name, cte in (("basket_analysis_per_store", "basket_analysis"), ("product_trend_per_store", "trend"),
                      ("nb_clients_per_store", "nb_clients")))
