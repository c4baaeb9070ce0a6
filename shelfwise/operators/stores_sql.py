"""Reference SQL (DuckDB) for baskets and the store KPI tables.

The stored gold tables also carry a build timestamp; the statements here give
every other column, in table order.
"""

from shelfwise.operators.cleaning_sql import BRONZE_PRODUCTS_CTE, BRONZE_STORES_CTE, TRANSACTIONS
from shelfwise.operators.sql_fragments import AS_OF_SQL, sql_div, sql_mean, sql_round, sql_sum, with_ctes

BASKETS_CTE = f"""baskets AS (
  SELECT store_id, transaction_id, transaction_date, {sql_sum('quantity')} AS basket_size,
         CAST(count(DISTINCT product_id) AS BIGINT) AS basket_item_count
  FROM bronze_transactions GROUP BY store_id, transaction_id, transaction_date)"""

BASKET_ANALYSIS_CTE = f"""basket_analysis AS (
  SELECT b.store_id, b.avg_basket_size, b.avg_basket_item_count, b.stddev_basket_size,
         b.min_basket_size, b.max_basket_size, b.total_transactions,
         s.store_type, s.latitude, s.longitude, s.opening, s.closing
  FROM (SELECT store_id, {sql_round(sql_mean('basket_size'))} AS avg_basket_size,
               {sql_round(sql_mean('basket_item_count'))} AS avg_basket_item_count,
               {sql_round('stddev_samp(basket_size)')} AS stddev_basket_size,
               min(basket_size) AS min_basket_size, max(basket_size) AS max_basket_size,
               count(*) AS total_transactions
        FROM baskets GROUP BY store_id) b
  LEFT JOIN bronze_stores s ON s.store_id = b.store_id)"""

TREND_CTE = f"""trend AS (
  SELECT t.*, s.store_type FROM (
    SELECT w.*, p.brand, p.ean FROM (
      SELECT store_id, product_id, sales_30d, sales_60d, sales_90d, total_sales_all_time, transaction_count,
             CASE WHEN sales_60d - sales_30d = 0 THEN 'Stable'
                  WHEN sales_30d > sales_60d - sales_30d THEN 'Increasing'
                  WHEN sales_30d < sales_60d - sales_30d THEN 'Decreasing' ELSE 'Stable' END AS trend_direction,
             CASE WHEN sales_60d - sales_30d = 0 THEN CAST(0 AS DOUBLE)
                  ELSE {sql_round('((sales_30d - (sales_60d - sales_30d)) * 100 / (sales_60d - sales_30d))')} END
               AS trend_30d_vs_60d_pct,
             {sql_round('(sales_30d / 30)', 4)} AS sales_velocity_30d
      FROM (SELECT store_id, product_id,
                   {sql_sum(f"CASE WHEN {AS_OF_SQL} - transaction_date <= 30 THEN quantity ELSE 0 END")} AS sales_30d,
                   {sql_sum(f"CASE WHEN {AS_OF_SQL} - transaction_date <= 60 THEN quantity ELSE 0 END")} AS sales_60d,
                   {sql_sum(f"CASE WHEN {AS_OF_SQL} - transaction_date <= 90 THEN quantity ELSE 0 END")} AS sales_90d,
                   {sql_sum('quantity')} AS total_sales_all_time, CAST(count(*) AS BIGINT) AS transaction_count
            FROM bronze_transactions GROUP BY store_id, product_id) a) w
    LEFT JOIN bronze_products p ON p.product_id = w.product_id) t
  LEFT JOIN bronze_stores s ON s.store_id = t.store_id)"""

NB_CLIENTS_CTE = f"""nb_clients AS (
  SELECT c.*, s.store_type, s.latitude, s.longitude, s.opening, s.closing FROM (
    SELECT store_id, nb_clients, total_transactions, total_quantity, avg_quantity,
           {sql_round(sql_div('total_transactions', 'nb_clients'))} AS avg_transactions_per_client
    FROM (SELECT store_id, count(DISTINCT client_id) AS nb_clients,
                 count(DISTINCT transaction_id) AS total_transactions,
                 {sql_sum('quantity')} AS total_quantity,
                 {sql_round(sql_mean('quantity'))} AS avg_quantity
          FROM bronze_transactions GROUP BY store_id) a) c
  LEFT JOIN bronze_stores s ON s.store_id = c.store_id)"""

BASKETS_SQL = with_ctes(*TRANSACTIONS, BASKETS_CTE) + "SELECT * FROM baskets"
BASKET_ANALYSIS_PER_STORE_SQL = (with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, BASKETS_CTE, BASKET_ANALYSIS_CTE)
                                 + "SELECT * FROM basket_analysis")
PRODUCT_TREND_PER_STORE_SQL = (with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, BRONZE_PRODUCTS_CTE, TREND_CTE)
                               + """SELECT store_id, product_id, sales_30d, sales_60d, sales_90d, total_sales_all_time,
       transaction_count, trend_direction, trend_30d_vs_60d_pct, sales_velocity_30d, brand, ean, store_type
FROM trend""")
NB_CLIENTS_PER_STORE_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, NB_CLIENTS_CTE) + "SELECT * FROM nb_clients"

LEGACY_CURRENT_STORE_KPI_DIFF_SQL = with_ctes(*TRANSACTIONS) + f"""
SELECT store_id, current_transactions, legacy_transactions,
       {sql_round('mean_quantity')} AS current_avg_quantity, mean_quantity AS legacy_avg_quantity,
       {sql_round(sql_div('current_transactions', 'clients'))} AS current_per_client,
       {sql_div('legacy_transactions', 'clients')} AS legacy_per_client
FROM (SELECT store_id, count(DISTINCT transaction_id) AS current_transactions,
             count(transaction_id) AS legacy_transactions, count(DISTINCT client_id) AS clients,
             {sql_mean('quantity')} AS mean_quantity
      FROM bronze_transactions GROUP BY store_id) a"""


# The legacy store tables without their audit timestamp.
LEGACY_BASKET_ANALYSIS_PER_STORE_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE) + f"""
SELECT b.store_id, s.store_type AS type, s.latitude, s.longitude, s.opening, s.closing,
       b.avg_basket_size, b.avg_basket_item_count, b.stddev_basket_size, b.min_basket_size, b.max_basket_size,
       b.total_transactions, b.avg_basket_item_count AS avg_unique_items_per_basket
FROM (SELECT store_id, {sql_mean('basket_size')} AS avg_basket_size,
             {sql_mean('items')} AS avg_basket_item_count, stddev_samp(basket_size) AS stddev_basket_size,
             min(basket_size) AS min_basket_size, max(basket_size) AS max_basket_size,
             count(transaction_id) AS total_transactions
      FROM (SELECT store_id, transaction_id, transaction_date, {sql_sum('quantity')} AS basket_size,
                   count(product_id) AS items
            FROM bronze_transactions GROUP BY store_id, transaction_id, transaction_date) k
      GROUP BY store_id) b
LEFT JOIN bronze_stores s ON s.store_id = b.store_id"""

LEGACY_PRODUCT_TREND_PER_STORE_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE, BRONZE_PRODUCTS_CTE) + f"""
SELECT w.store_id, s.store_type, w.product_id, p.brand, p.ean, w.sales_30d, w.sales_60d, w.sales_90d,
       w.total_sales_all_time, w.transaction_count,
       CASE WHEN sales_30d > sales_60d - sales_30d THEN 'Increasing'
            WHEN sales_30d < sales_60d - sales_30d THEN 'Decreasing' ELSE 'Stable' END AS trend_direction,
       CASE WHEN sales_60d > 0 AND sales_60d - sales_30d <> 0
            THEN (sales_30d - (sales_60d - sales_30d)) / (sales_60d - sales_30d) * 100 END AS trend_30d_vs_60d,
       sales_30d / 30 AS sales_velocity_30d
FROM (SELECT store_id, product_id,
             {sql_sum(f"CASE WHEN {AS_OF_SQL} - transaction_date <= 30 THEN quantity ELSE 0 END")} AS sales_30d,
             {sql_sum(f"CASE WHEN {AS_OF_SQL} - transaction_date <= 60 THEN quantity ELSE 0 END")} AS sales_60d,
             {sql_sum(f"CASE WHEN {AS_OF_SQL} - transaction_date <= 90 THEN quantity ELSE 0 END")} AS sales_90d,
             {sql_sum('quantity')} AS total_sales_all_time, count(transaction_id) AS transaction_count
      FROM bronze_transactions GROUP BY store_id, product_id) w
LEFT JOIN bronze_products p ON p.product_id = w.product_id
LEFT JOIN bronze_stores s ON s.store_id = w.store_id"""

LEGACY_NB_CLIENTS_PER_STORE_SQL = with_ctes(*TRANSACTIONS, BRONZE_STORES_CTE) + f"""
SELECT c.store_id, s.store_type AS type, s.latitude, s.longitude, s.opening, s.closing, c.nb_clients,
       c.total_transactions, c.total_quantity_sold, c.avg_quantity_per_transaction,
       {sql_div('c.total_transactions', 'c.nb_clients')} AS avg_transactions_per_client
FROM (SELECT store_id, count(DISTINCT client_id) AS nb_clients, count(transaction_id) AS total_transactions,
             {sql_sum('quantity')} AS total_quantity_sold, {sql_mean('quantity')} AS avg_quantity_per_transaction
      FROM bronze_transactions GROUP BY store_id) c
LEFT JOIN bronze_stores s ON s.store_id = c.store_id"""
