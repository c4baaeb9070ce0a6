"""Reference SQL (DuckDB) for the bronze tables and the quarantine of dropped lines."""

from shelfwise.operators.sql_fragments import sql_date, sql_decimal, sql_id, sql_int, with_ctes

TYPED_TRANSACTIONS_CTE = f"""typed_transactions AS (
  SELECT {sql_id('transaction_id')} AS transaction_id,
         {sql_id('client_id')} AS client_id,
         {sql_date('date')} AS transaction_date,
         {sql_int('hour')} AS hour,
         {sql_int('minute')} AS minute,
         {sql_id('product_id')} AS product_id,
         {sql_decimal('quantity')} AS quantity,
         {sql_decimal('spend')} AS spend,
         {sql_id('store_id')} AS store_id
  FROM tx_feed)"""

BRONZE_TRANSACTIONS_CTE = """bronze_transactions AS (
  SELECT transaction_id, client_id, transaction_date, hour, minute, product_id, quantity,
         CASE WHEN spend IS NOT NULL AND sign(spend) <> sign(quantity)
              THEN abs(spend) * sign(quantity) + 0.0 ELSE spend END AS spend,
         store_id,
         coalesce(spend IS NOT NULL AND sign(spend) <> sign(quantity), false) AS is_sign_corrected
  FROM typed_transactions
  WHERE transaction_id IS NOT NULL AND quantity <> 0)"""

BRONZE_CLIENTS_CTE = f"""bronze_clients AS (
  SELECT * FROM (
    SELECT {sql_id('id')} AS client_id, nullif(trim(name), '') AS name, nullif(trim(job), '') AS job,
           nullif(trim(email), '') AS email, {sql_id('account_id')} AS account_id
    FROM client_feed) c
  WHERE client_id IS NOT NULL)"""

BRONZE_STORES_CTE = f"""bronze_stores AS (
  SELECT * FROM (
    SELECT {sql_id('id')} AS store_id, latlng, opening, closing, lower(trim(type)) AS store_type,
           coalesce({sql_decimal('latitude')}, {sql_decimal("split_part(latlng, ',', 1)")}) AS latitude,
           coalesce({sql_decimal('longitude')}, {sql_decimal("split_part(latlng, ',', 2)")}) AS longitude
    FROM store_feed) s
  WHERE store_id IS NOT NULL)"""

BRONZE_PRODUCTS_CTE = f"""bronze_products AS (
  SELECT p.product_id, p.ean, coalesce(a.canonical_brand, p.b) AS brand, p.description
  FROM (SELECT {sql_id('id')} AS product_id, ean, lower(trim(brand)) AS b,
               nullif(trim(description), '') AS description
        FROM product_feed) p
  LEFT JOIN brand_aliases a ON a.brand_alias = p.b
  WHERE p.product_id IS NOT NULL)"""

TRANSACTIONS = (TYPED_TRANSACTIONS_CTE, BRONZE_TRANSACTIONS_CTE)

BRONZE_TRANSACTIONS_SQL = with_ctes(*TRANSACTIONS) + "SELECT * FROM bronze_transactions"
BRONZE_CLIENTS_SQL = with_ctes(BRONZE_CLIENTS_CTE) + "SELECT * FROM bronze_clients"
BRONZE_STORES_SQL = with_ctes(BRONZE_STORES_CTE) + "SELECT * FROM bronze_stores"
BRONZE_PRODUCTS_SQL = with_ctes(BRONZE_PRODUCTS_CTE) + "SELECT * FROM bronze_products"

REJECTED_TRANSACTION_LINES_SQL = f"""
SELECT * FROM (
  SELECT drop_id, line_no, transaction_id AS raw_transaction_id, quantity AS raw_quantity,
         CASE WHEN {sql_id('transaction_id')} IS NULL THEN 'missing_transaction_id'
              WHEN {sql_decimal('quantity')} = 0 THEN 'zero_quantity'
              WHEN {sql_decimal('quantity')} IS NULL THEN 'missing_quantity' END AS reason
  FROM tx_feed) r
WHERE reason IS NOT NULL"""
