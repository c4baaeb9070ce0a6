"""Reference SQL (DuckDB) for the analytical reports."""

from shelfwise.operators.cleaning_sql import (
    BRONZE_CLIENTS_CTE,
    BRONZE_PRODUCTS_CTE,
    BRONZE_STORES_CTE,
    TRANSACTIONS,
)
from shelfwise.operators.sql_fragments import sql_div, sql_mean, sql_sum, with_ctes
from shelfwise.operators.stores_sql import BASKET_ANALYSIS_CTE, BASKETS_CTE, NB_CLIENTS_CTE, TREND_CTE

PRODUCT_SALES_BY_DAY_SQL = with_ctes(*TRANSACTIONS, BRONZE_PRODUCTS_CTE, BRONZE_STORES_CTE) + f"""
SELECT t.transaction_date, p.brand, s.store_type,
       count(DISTINCT t.transaction_id) AS num_transactions, {sql_sum('t.quantity')} AS total_quantity,
       {sql_sum('t.spend')} AS total_spend, count(DISTINCT t.client_id) AS unique_clients
FROM bronze_transactions t
JOIN bronze_products p ON p.product_id = t.product_id
JOIN bronze_stores s ON s.store_id = t.store_id
GROUP BY ALL
ORDER BY transaction_date DESC NULLS LAST, total_spend DESC NULLS LAST, brand ASC NULLS LAST,
         store_type ASC NULLS LAST"""

STORE_REVENUE_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE) + f"""
SELECT t.store_id, s.store_type, s.latitude, s.longitude,
       count(DISTINCT t.transaction_id) AS total_transactions, count(DISTINCT t.client_id) AS unique_clients,
       {sql_sum('t.spend')} AS total_revenue, {sql_mean('t.spend')} AS avg_transaction_value,
       {sql_sum('t.quantity')} AS total_items_sold,
       {sql_div(sql_sum('t.spend'), 'count(DISTINCT t.client_id)')} AS revenue_per_client
FROM bronze_transactions t JOIN bronze_stores s ON s.store_id = t.store_id
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, store_id ASC NULLS LAST"""

CLIENT_BASKET_METRICS_SQL = with_ctes(*TRANSACTIONS, BRONZE_CLIENTS_CTE, BRONZE_STORES_CTE) + f"""
SELECT b.client_id, c.name, c.job, s.store_type, count(DISTINCT b.transaction_id) AS num_baskets,
       {sql_mean('b.basket_size')} AS avg_basket_size, {sql_mean('b.basket_value')} AS avg_basket_value,
       max(b.basket_value) AS max_basket_value, {sql_mean('b.items')} AS avg_items_per_basket
FROM (SELECT client_id, transaction_id, store_id, transaction_date, {sql_sum('quantity')} AS basket_size,
             {sql_sum('spend')} AS basket_value, count(DISTINCT product_id) AS items
      FROM bronze_transactions GROUP BY client_id, transaction_id, store_id, transaction_date) b
JOIN bronze_clients c ON c.client_id = b.client_id
JOIN bronze_stores s ON s.store_id = b.store_id
GROUP BY ALL
HAVING count(DISTINCT b.transaction_id) >= 2
ORDER BY avg_basket_value DESC NULLS LAST, client_id ASC NULLS LAST, store_type ASC NULLS LAST,
         name ASC NULLS LAST, job ASC NULLS LAST
LIMIT 1000"""

BASKET_SUMMARY_BY_STORE_TYPE_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, BASKETS_CTE, BASKET_ANALYSIS_CTE) + f"""
SELECT store_type, {sql_mean('avg_basket_size')} AS avg_basket_size,
       CAST(sum(total_transactions) AS BIGINT) AS total_baskets
FROM basket_analysis GROUP BY store_type"""

TOP_STORES_BY_CLIENTS_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, NB_CLIENTS_CTE) + """
SELECT store_id, store_type, nb_clients, total_transactions, avg_transactions_per_client
FROM nb_clients
ORDER BY nb_clients DESC NULLS LAST, store_id ASC NULLS LAST, store_type ASC NULLS LAST,
         latitude ASC NULLS LAST, longitude ASC NULLS LAST, opening ASC NULLS LAST, closing ASC NULLS LAST
LIMIT 10"""

TREND_DISTRIBUTION_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, BRONZE_PRODUCTS_CTE, TREND_CTE) + """
SELECT trend_direction, count(*) AS count FROM trend GROUP BY trend_direction"""

STORE_HOURLY_TRAFFIC_SQL = with_ctes(*TRANSACTIONS) + f"""
SELECT store_id, hour, count(*) AS lines,
       count(DISTINCT (transaction_id, transaction_date)) AS baskets,
       {sql_sum('quantity')} AS units, {sql_sum('spend')} AS spend
FROM bronze_transactions GROUP BY store_id, hour"""

PRODUCT_RETURN_RATES_SQL = with_ctes(*TRANSACTIONS) + f"""
SELECT store_id, product_id, {sql_sum('CASE WHEN quantity > 0 THEN quantity ELSE 0 END')} AS units_sold,
       {sql_sum('CASE WHEN quantity < 0 THEN -quantity ELSE 0 END')} AS units_returned,
       count(*) FILTER (WHERE quantity < 0) AS return_lines,
       {sql_div(sql_sum('CASE WHEN quantity < 0 THEN -quantity ELSE 0 END'),
                sql_sum('CASE WHEN quantity > 0 THEN quantity ELSE 0 END'))} AS return_rate
FROM bronze_transactions GROUP BY store_id, product_id"""
