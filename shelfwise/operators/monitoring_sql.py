"""Reference SQL (DuckDB) for feed monitoring, dimensions and segment history."""

from shelfwise.operators.cleaning import FEED_COLUMNS
from shelfwise.operators.cleaning_sql import BRONZE_CLIENTS_CTE, BRONZE_STORES_CTE, TRANSACTIONS
from shelfwise.operators.customers_sql import CURRENT_SEGMENT
from shelfwise.operators.sql_fragments import (
    SQL_DATE_FORMS,
    sql_date_form,
    sql_decimal,
    sql_id,
    with_ctes,
)

UNMAPPED_BRANDS_SQL = f"""
SELECT brand, count(DISTINCT product_id) AS products, count(*) AS rows
FROM (SELECT {sql_id('id')} AS product_id, lower(trim(brand)) AS brand FROM product_feed) p
WHERE product_id IS NOT NULL AND brand IS NOT NULL AND brand <> ''
  AND brand NOT IN (SELECT brand_alias FROM brand_aliases)
GROUP BY brand"""

STORE_TYPE_VARIANTS_SQL = f"""
SELECT type AS raw_type, lower(trim(type)) AS store_type,
       coalesce(lower(trim(type)) IN ('express', 'hyper', 'super', 'supermarket'), false) AS accepted,
       count(*) AS rows, count(DISTINCT store_id) AS stores
FROM (SELECT type, {sql_id('id')} AS store_id FROM store_feed) s
WHERE store_id IS NOT NULL
GROUP BY type"""

_FORM = ("CASE WHEN date IS NULL OR trim(date) = '' THEN 'missing' "
         + " ".join(f"WHEN {sql_date_form('date', shape, fmt)} IS NOT NULL THEN '{name}'"
                    for name, shape, fmt in SQL_DATE_FORMS)
         + " ELSE 'invalid' END")

DATE_FORMAT_MIX_SQL = f"SELECT drop_id, {_FORM} AS date_form, count(*) AS lines FROM tx_feed GROUP BY ALL"


def _id_form(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 'missing' "
            f"WHEN regexp_full_match(trim({c}), '[0-9]+') THEN 'integer' "
            f"WHEN regexp_full_match(trim({c}), '[0-9]+\\.0') THEN 'integer_dot_zero' ELSE 'other' END")


_ID_COLUMNS = (("tx_feed", "transaction_id"), ("tx_feed", "client_id"), ("tx_feed", "product_id"),
               ("tx_feed", "store_id"), ("client_feed", "id"), ("product_feed", "id"), ("store_feed", "id"))

ID_FORMAT_DRIFT_SQL = "SELECT drop_id, column_name, id_form, count(*) AS values, " \
    "min(CASE WHEN id_form <> 'missing' THEN raw END) AS example FROM (" + "\nUNION ALL\n".join(
        f"SELECT drop_id, '{t}.{c}' AS column_name, {c} AS raw, {_id_form(c)} AS id_form FROM {t}"
        for t, c in _ID_COLUMNS) + ") x WHERE id_form <> 'integer' GROUP BY ALL"

DROP_LATENESS_SQL = with_ctes(
    TRANSACTIONS[0],
    """lines AS (SELECT t.drop_id, t.transaction_date FROM (
        SELECT drop_id, transaction_id, quantity, transaction_date FROM (
          SELECT drop_id, """ + sql_id('transaction_id') + """ AS transaction_id, """ + sql_decimal('quantity')
    + """ AS quantity, """ + "coalesce(" + ", ".join(sql_date_form('date', s, f) for _, s, f in SQL_DATE_FORMS)
    + """) AS transaction_date FROM tx_feed) r) t
      WHERE t.transaction_id IS NOT NULL AND t.quantity <> 0)""",
) + """
SELECT d.drop_id, d.arrived_at, count(l.drop_id) AS lines, min(l.transaction_date) AS min_date,
       max(l.transaction_date) AS max_date,
       CAST(CAST(timezone('UTC', d.arrived_at) AS DATE) - min(l.transaction_date) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE l.transaction_date > CAST(timezone('UTC', d.arrived_at) AS DATE)) AS future_lines
FROM drop_log d LEFT JOIN lines l ON l.drop_id = d.drop_id
WHERE d.feed = 'transactions'
GROUP BY d.drop_id, d.arrived_at"""

_VALUES = ", ".join(FEED_COLUMNS["transactions"])

DUPLICATE_LINES_BY_DROP_SQL = f"""
WITH lines AS (SELECT drop_id, line_no, {_VALUES}, count(*) AS copies FROM tx_feed GROUP BY ALL),
reloaded AS (SELECT drop_id, sum(copies - 1) AS reloaded_rows FROM lines GROUP BY drop_id),
resent AS (SELECT drop_id, count(*) AS resent_lines FROM lines a
           WHERE EXISTS (SELECT 1 FROM lines b WHERE b.drop_id = a.drop_id AND b.line_no < a.line_no AND
                         {' AND '.join(f'b.{c} IS NOT DISTINCT FROM a.{c}' for c in FEED_COLUMNS['transactions'])})
           GROUP BY drop_id)
SELECT drop_id, CAST(coalesce(reloaded_rows, 0) AS BIGINT) AS reloaded_rows,
       CAST(coalesce(resent_lines, 0) AS BIGINT) AS resent_lines
FROM reloaded FULL JOIN resent USING (drop_id)
WHERE coalesce(reloaded_rows, 0) > 0 OR coalesce(resent_lines, 0) > 0"""

_EXPECTED = "CASE " + " ".join(
    f"WHEN feed = '{feed}' THEN [{', '.join(repr(c) for c in cols)}]" for feed, cols in FEED_COLUMNS.items()) + " END"

FEED_SCHEMA_DRIFT_SQL = f"""
SELECT drop_id, feed, file_name, missing, extra FROM (
  SELECT drop_id, feed, file_name,
         list_sort(list_filter(e, lambda x: NOT list_contains(header, x))) AS missing,
         list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(e, x)))) AS extra
  FROM (SELECT *, {_EXPECTED} AS e FROM drop_log) d) x
WHERE len(missing) > 0 OR len(extra) > 0"""


def _latest(cte_body: str, key: str, attributes) -> str:
    cols = ", ".join(attributes)
    return f"""
SELECT {key}, {cols}, first_seen, loaded_at AS last_seen FROM (
  SELECT *, min(loaded_at) OVER (PARTITION BY {key}) AS first_seen,
         row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, drop_id DESC, line_no DESC) AS rn
  FROM ({cte_body}) r) x
WHERE rn = 1"""


CLIENT_DIMENSION_UPSERT_SQL = _latest(
    f"""SELECT {sql_id('id')} AS client_id, nullif(trim(name), '') AS name, nullif(trim(job), '') AS job,
        nullif(trim(email), '') AS email, {sql_id('account_id')} AS account_id, drop_id, line_no, loaded_at
        FROM client_feed WHERE {sql_id('id')} IS NOT NULL""",
    "client_id", ("name", "job", "email", "account_id"))

PRODUCT_DIMENSION_UPSERT_SQL = _latest(
    f"""SELECT p.product_id, p.ean, coalesce(a.canonical_brand, p.b) AS brand, p.description,
        p.drop_id, p.line_no, p.loaded_at
        FROM (SELECT {sql_id('id')} AS product_id, ean, lower(trim(brand)) AS b,
                     nullif(trim(description), '') AS description, drop_id, line_no, loaded_at
              FROM product_feed) p LEFT JOIN brand_aliases a ON a.brand_alias = p.b
        WHERE p.product_id IS NOT NULL""",
    "product_id", ("ean", "brand", "description"))

STORE_DIMENSION_UPSERT_SQL = _latest(
    f"""SELECT {sql_id('id')} AS store_id, latlng, opening, closing, lower(trim(type)) AS store_type,
        coalesce({sql_decimal('latitude')}, {sql_decimal("split_part(latlng, ',', 1)")}) AS latitude,
        coalesce({sql_decimal('longitude')}, {sql_decimal("split_part(latlng, ',', 2)")}) AS longitude,
        drop_id, line_no, loaded_at
        FROM store_feed WHERE {sql_id('id')} IS NOT NULL""",
    "store_id", ("latlng", "opening", "closing", "store_type", "latitude", "longitude"))


def _score(x, bounds, at_most):
    op = "<=" if at_most else ">="
    return "CASE " + " ".join(f"WHEN {x} {op} {b} THEN {s}" for s, b in zip((5, 4, 3, 2), bounds)) + " ELSE 1 END"


# Recomputes the measures at every month end by brute force over the calendar.
MONTHLY_SEGMENT_HISTORY_SQL = with_ctes(*TRANSACTIONS) + f"""
, ends AS (SELECT last_day(CAST(m AS DATE)) AS as_of
           FROM range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(m)),
metrics AS (
  SELECT e.as_of, t.client_id, CAST(e.as_of - max(t.transaction_date) AS BIGINT) AS recency_days,
         count(DISTINCT t.transaction_id) AS frequency,
         CAST(sum(CAST(t.spend AS DECIMAL(20,6))) AS DOUBLE) AS monetary_value,
         sum(CAST(t.spend AS DECIMAL(20,6))) AS monetary_exact
  FROM ends e JOIN bronze_transactions t ON t.transaction_date <= e.as_of
  GROUP BY e.as_of, t.client_id)
SELECT as_of, {CURRENT_SEGMENT.format(r='r', f='f', m='m')} AS rfm_segment, count(*) AS clients,
       CAST(sum(monetary_exact) AS DOUBLE) AS monetary
FROM (SELECT *, {_score('recency_days', (30, 60, 90, 180), True)} AS r,
             {_score('frequency', (20, 10, 5, 2), False)} AS f,
             {_score('monetary_value', (200, 130, 80, 40), False)} AS m FROM metrics) s
GROUP BY ALL"""

CLIENT_COHORT_RETENTION_SQL = with_ctes(*TRANSACTIONS) + """
, months AS (SELECT DISTINCT client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month
             FROM bronze_transactions WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL),
cohorts AS (SELECT client_id, min(activity_month) AS cohort_month FROM months GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_clients FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, m.activity_month,
       CAST(datediff('month', c.cohort_month, m.activity_month) AS INTEGER) AS months_since_first,
       s.cohort_clients, count(*) AS active_clients,
       CAST(count(*) AS DOUBLE) / s.cohort_clients AS retention
FROM months m JOIN cohorts c USING (client_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, m.activity_month, s.cohort_clients"""
