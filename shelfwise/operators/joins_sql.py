"""Reference SQL (DuckDB) for sales as known, subtotals, overlapping drops, nearby stores and visits, by plain comparison of all rows."""

from shelfwise.operators.cleaning_sql import TRANSACTIONS
from shelfwise.operators.monitoring_sql import PRODUCT_DIMENSION_UPSERT_SQL, STORE_DIMENSION_UPSERT_SQL
from shelfwise.operators.sql_fragments import AS_OF_SQL, sql_id, sql_sum

# The typing and cleaning rules of bronze, over lines that keep their file, number and load time.
_TYPED, _CLEAN = (cte.replace("SELECT ", "SELECT drop_id, line_no, loaded_at, ", 1) for cte in TRANSACTIONS)
SINGLE_LINES = "once AS (SELECT DISTINCT ON (drop_id, line_no) * FROM tx_feed),\n" + _TYPED.replace("FROM tx_feed", "FROM once") + ",\n" + _CLEAN


def _known(name: str, key: str, versions: str, columns: str) -> str:
    """The latest version loaded by each line's load time."""
    return f"""{name} AS (SELECT DISTINCT ON (l.drop_id, l.line_no) l.drop_id, l.line_no, {columns}
  FROM bronze_transactions l JOIN ({versions}) v ON v.key = l.{key} AND v.loaded_at <= l.loaded_at
  ORDER BY l.drop_id, l.line_no, v.loaded_at DESC, v.drop_id DESC, v.line_no DESC)"""


_PRODUCTS = f"""SELECT {sql_id('id')} AS key, ean, coalesce(a.canonical_brand, lower(trim(brand))) AS brand, drop_id, line_no, loaded_at
  FROM product_feed LEFT JOIN brand_aliases a ON a.brand_alias = lower(trim(brand))"""
_CLIENTS = f"""SELECT {sql_id('id')} AS key, nullif(trim(job), '') AS job, nullif(trim(email), '') AS email, {sql_id('account_id')} AS account_id,
  drop_id, line_no, loaded_at FROM client_feed"""

SALES_AS_KNOWN_SQL = f"""WITH {SINGLE_LINES},
{_known("of_product", "product_id", _PRODUCTS, "v.ean, v.brand, v.loaded_at AS product_known_at")},
{_known("of_client", "client_id", _CLIENTS, "v.job, v.email, v.account_id, v.loaded_at AS client_known_at")}
SELECT drop_id, line_no, transaction_date, product_id, client_id, quantity, spend, ean, brand, product_known_at, job, email, account_id, client_known_at
FROM bronze_transactions LEFT JOIN of_product USING (drop_id, line_no) LEFT JOIN of_client USING (drop_id, line_no)"""

SALES_SUBTOTALS_SQL = f"""WITH {SINGLE_LINES},
known AS (SELECT l.*, p.brand, s.store_type FROM bronze_transactions l
  LEFT JOIN ({PRODUCT_DIMENSION_UPSERT_SQL}) p ON p.product_id = l.product_id LEFT JOIN ({STORE_DIMENSION_UPSERT_SQL}) s ON s.store_id = l.store_id)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(transaction_date) = 0 THEN 'transaction_date' END, CASE WHEN grouping(brand) = 0 THEN 'brand' END,
         CASE WHEN grouping(store_type) = 0 THEN 'store_type' END), ''), 'total') AS level,
       transaction_date, brand, store_type, count(DISTINCT transaction_id) AS num_transactions, {sql_sum('quantity')} AS total_quantity,
       {sql_sum('spend')} AS total_spend, count(DISTINCT client_id) AS unique_clients
FROM known GROUP BY CUBE (transaction_date, brand, store_type)"""

OVERLAPPING_DROPS_SQL = f"""WITH {SINGLE_LINES},
dated AS (SELECT * FROM bronze_transactions WHERE transaction_date BETWEEN DATE '2020-01-01' AND DATE '2026-04-16'),
spans AS (SELECT drop_id, min(transaction_date) AS a, max(transaction_date) AS z FROM dated GROUP BY drop_id),
receipts AS (SELECT DISTINCT drop_id, coalesce(store_id, -1) AS store_id, transaction_id, transaction_date FROM dated),
shared AS (SELECT x.drop_id AS drop_a, y.drop_id AS drop_b, count(*) AS n FROM receipts x JOIN receipts y USING (store_id, transaction_id, transaction_date)
           WHERE x.drop_id < y.drop_id GROUP BY ALL)
SELECT x.drop_id AS drop_a, y.drop_id AS drop_b, greatest(x.a, y.a) AS overlap_from, least(x.z, y.z) AS overlap_to, coalesce(n, 0) AS shared_receipts
FROM spans x JOIN spans y ON x.drop_id < y.drop_id AND x.a <= y.z AND y.a <= x.z
LEFT JOIN shared ON drop_a = x.drop_id AND drop_b = y.drop_id"""

NEARBY_STORES_SQL = f"""WITH located AS (SELECT * FROM ({STORE_DIMENSION_UPSERT_SQL}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.store_id, b.store_id AS near_store_id, round(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))), 3) AS distance_km
          FROM located a JOIN located b ON a.store_id <> b.store_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY distance_km, near_store_id) = 1 AS is_nearest FROM pairs)
SELECT store_id, near_store_id, distance_km, is_nearest FROM ranked WHERE distance_km <= 10 OR is_nearest"""

USER_VISITS_SQL = """WITH once AS (SELECT user_id, event_id, ts, coalesce(bool_or(lower(trim(event_type)) = 'purchase'), false) AS bought
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first FROM once WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, bool_or(bought) AS purchased FROM numbered GROUP BY user_id, visit"""

# Exact counts, for judging the estimates.
CLIENT_REACH_SQL = f"""WITH {SINGLE_LINES},
lines AS (SELECT DISTINCT store_id, client_id, {AS_OF_SQL} - transaction_date AS age FROM bronze_transactions WHERE client_id IS NOT NULL),
scoped AS (SELECT 'store' AS scope, * FROM lines WHERE store_id IS NOT NULL UNION ALL SELECT 'all', NULL, client_id, age FROM lines),
seen AS (SELECT scope, store_id, days, client_id, coalesce(bool_or(age >= 0 AND age < days), false) AS now, coalesce(bool_or(age >= days AND age < 2 * days), false) AS before
         FROM scoped, (VALUES (7), (30), (90), (365)) d (days) GROUP BY ALL)
SELECT scope, store_id, days, count(*) FILTER (now) AS clients, count(*) FILTER (now AND before) AS returning_clients, count(*) FILTER (now OR before) AS either
FROM seen GROUP BY scope, store_id, days"""

WITHDRAW_INCOMPLETE_DROPS_SQL = f"""WITH {SINGLE_LINES},
short AS (SELECT drop_id FROM drop_manifest m WHERE feed = 'transactions' AND row_count > (SELECT count(DISTINCT line_no) FROM tx_feed t WHERE t.drop_id = m.drop_id)),
marked AS (SELECT *, drop_id NOT IN (SELECT drop_id FROM short) AS kept FROM bronze_transactions)
SELECT store_id, transaction_date, count(*) AS lines_before, {sql_sum('quantity')} AS units_before, {sql_sum('spend')} AS revenue_before,
       count(*) FILTER (kept) AS lines_after, coalesce({sql_sum('CASE WHEN kept THEN quantity END')}, 0) AS units_after,
       {sql_sum('CASE WHEN kept THEN spend END')} AS revenue_after
FROM marked GROUP BY ALL HAVING NOT bool_and(kept)"""
