"""Reference SQL (DuckDB) for the customer measures, scores and their reports."""

from shelfwise.operators.cleaning_sql import BRONZE_CLIENTS_CTE, BRONZE_STORES_CTE, TRANSACTIONS
from shelfwise.operators.sql_fragments import AS_OF_SQL, sql_mean, sql_round, sql_sum, with_ctes


def _score_at_most(x: str, bounds) -> str:
    whens = " ".join(f"WHEN {x} <= {b} THEN {s}" for s, b in zip((5, 4, 3, 2), bounds))
    return f"CAST(CASE {whens} ELSE 1 END AS INTEGER)"


def _score_at_least(x: str, bounds) -> str:
    whens = " ".join(f"WHEN {x} >= {b} THEN {s}" for s, b in zip((5, 4, 3, 2), bounds))
    return f"CAST(CASE {whens} ELSE 1 END AS INTEGER)"


CURRENT_SEGMENT = """CASE
  WHEN {r} >= 4 AND {f} >= 4 AND {m} >= 4 THEN 'Champion'
  WHEN {r} >= 3 AND {f} >= 3 AND {m} >= 3 THEN 'Loyal Customer'
  WHEN {r} <= 2 AND {f} >= 3 AND {m} >= 3 THEN 'At Risk'
  WHEN {r} <= 2 AND {f} <= 2 AND {m} <= 2 THEN 'Lost'
  WHEN {r} <= 2 AND {f} >= 2 THEN 'Hibernating'
  WHEN {r} >= 3 AND {f} <= 2 THEN 'Need Attention'
  WHEN {r} BETWEEN 2 AND 3 AND {f} <= 2 THEN 'About to Sleep'
  ELSE 'Potential Loyalist' END"""

LEGACY_SEGMENT = """CASE
  WHEN {r} >= 4 AND {f} >= 4 AND {m} >= 4 THEN 'Champion'
  WHEN {r} >= 3 AND {f} >= 3 AND {m} >= 3 THEN 'Loyal Customer'
  WHEN {r} >= 4 AND {f} <= 2 THEN 'At Risk'
  WHEN {r} <= 2 AND {f} >= 3 THEN 'Hibernating'
  WHEN {r} <= 2 AND {f} <= 2 THEN 'Lost'
  WHEN {r} >= 3 AND {f} <= 2 THEN 'Need Attention'
  WHEN {r} <= 3 AND {f} >= 3 THEN 'About to Sleep'
  ELSE 'Potential Loyalist' END"""

STATUS = "CASE WHEN recency_days <= 30 THEN 'Active' WHEN recency_days <= 90 THEN 'Inactive' ELSE 'Churned' END"
LIFECYCLE = ("CASE WHEN frequency = 1 THEN 'New' WHEN recency_days <= 30 THEN 'Active' "
             "WHEN recency_days <= 90 THEN 'Lapsed' ELSE 'Churned' END")

RFM_METRICS_CTE = f"""rfm_metrics AS (
  SELECT client_id,
         CAST({AS_OF_SQL} - max(transaction_date) AS BIGINT) AS recency_days,
         CAST(count(DISTINCT transaction_id) AS BIGINT) AS frequency,
         {sql_sum('spend')} AS monetary_value,
         min(transaction_date) AS first_purchase_date,
         max(transaction_date) AS last_purchase_date,
         {sql_round(sql_mean('quantity'))} AS avg_quantity_per_transaction
  FROM bronze_transactions GROUP BY client_id)"""

LEGACY_METRICS_CTE = f"""legacy_metrics AS (
  SELECT client_id,
         CAST({AS_OF_SQL} - max(transaction_date) AS BIGINT) AS recency_days,
         CAST(count(transaction_id) AS BIGINT) AS frequency,
         {sql_sum('quantity')} AS monetary_value
  FROM bronze_transactions GROUP BY client_id)"""

SCORED_CTE = f"""scored AS (
  SELECT *, {CURRENT_SEGMENT.format(r='recency_score', f='frequency_score', m='monetary_score')} AS rfm_segment,
         {STATUS} AS customer_status, {LIFECYCLE} AS customer_lifecycle_stage,
         coalesce(frequency > 1, false) AS is_repeat_customer
  FROM (SELECT *, {_score_at_most('recency_days', (30, 60, 90, 180))} AS recency_score,
               {_score_at_least('frequency', (20, 10, 5, 2))} AS frequency_score,
               {_score_at_least('monetary_value', (200, 130, 80, 40))} AS monetary_score
        FROM rfm_metrics) x)"""

PRIMARY_STORE_CTE = f"""primary_store AS (
  SELECT client_id, store_id AS primary_store_id,
         CAST(lines AS BIGINT) AS primary_store_transaction_count,
         {sql_round('(CAST(lines AS DOUBLE) * 100 / CAST(total AS DOUBLE))')} AS store_loyalty_score
  FROM (SELECT *, sum(lines) OVER (PARTITION BY client_id) AS total,
               row_number() OVER (PARTITION BY client_id ORDER BY lines DESC, qty DESC NULLS LAST,
                                  store_id ASC NULLS LAST) AS rn
        FROM (SELECT client_id, store_id, count(*) AS lines, {sql_sum('quantity')} AS qty
              FROM bronze_transactions GROUP BY client_id, store_id) v) ranked
  WHERE rn = 1)"""

CUSTOMER_CTE = """customer AS (
  SELECT s.client_id, c.name AS client_name, c.job AS client_job, c.email AS client_email, c.account_id,
         s.recency_days, s.frequency, s.monetary_value, s.recency_score, s.frequency_score,
         s.monetary_score, s.rfm_segment, s.customer_status, s.customer_lifecycle_stage,
         s.is_repeat_customer, s.first_purchase_date, s.last_purchase_date,
         s.avg_quantity_per_transaction, p.primary_store_id, st.store_type AS primary_store_type,
         p.primary_store_transaction_count, p.store_loyalty_score, s.frequency AS total_transactions
  FROM scored s
  LEFT JOIN primary_store p ON p.client_id = s.client_id
  LEFT JOIN bronze_clients c ON c.client_id = s.client_id
  LEFT JOIN bronze_stores st ON st.store_id = p.primary_store_id)"""

CUSTOMER = (*TRANSACTIONS, BRONZE_CLIENTS_CTE, BRONZE_STORES_CTE, RFM_METRICS_CTE, SCORED_CTE,
            PRIMARY_STORE_CTE, CUSTOMER_CTE)

RFM_METRICS_SQL = with_ctes(*TRANSACTIONS, RFM_METRICS_CTE) + "SELECT * FROM rfm_metrics"

RFM_SCORES_SEGMENTS_SQL = with_ctes(*TRANSACTIONS, RFM_METRICS_CTE, SCORED_CTE) + """
SELECT client_id, recency_score, frequency_score, monetary_score, rfm_segment, customer_status,
       customer_lifecycle_stage, is_repeat_customer FROM scored"""

PRIMARY_STORE_LOYALTY_SQL = with_ctes(*TRANSACTIONS, PRIMARY_STORE_CTE) + "SELECT * FROM primary_store"

# The customer table without its two audit timestamps, which hold the build time.
CUSTOMER_PROFILE_SQL = with_ctes(*CUSTOMER) + "SELECT * FROM customer"

LEGACY_CURRENT_SEGMENT_DIFF_SQL = with_ctes(*TRANSACTIONS, RFM_METRICS_CTE, SCORED_CTE, LEGACY_METRICS_CTE) + f"""
SELECT s.rfm_segment AS current_segment, l.legacy_segment, s.customer_status AS current_status,
       l.legacy_status, count(*) AS client_count
FROM scored s
JOIN (SELECT client_id, {LEGACY_SEGMENT.format(r='r', f='f', m='m')} AS legacy_segment, {STATUS} AS legacy_status
      FROM (SELECT *, {_score_at_most('recency_days', (30, 60, 90, 180))} AS r,
                   {_score_at_least('frequency', (20, 10, 5, 2))} AS f,
                   {_score_at_least('monetary_value', (100, 50, 25, 10))} AS m
            FROM legacy_metrics) x) l
  ON l.client_id IS NOT DISTINCT FROM s.client_id
GROUP BY ALL"""


def _distribution(column: str) -> str:
    return with_ctes(*CUSTOMER) + f"""
SELECT {column}, count(*) AS count FROM customer GROUP BY {column}
ORDER BY count DESC, {column} ASC NULLS LAST"""


SEGMENT_DISTRIBUTION_SQL = _distribution("rfm_segment")
STATUS_DISTRIBUTION_SQL = _distribution("customer_status")
STORE_TYPE_DISTRIBUTION_SQL = _distribution("primary_store_type")

RFM_BY_STORE_TYPE_SQL = with_ctes(*CUSTOMER) + f"""
SELECT rfm_segment, primary_store_type, customer_status, count(*) AS client_count,
       {sql_mean('frequency')} AS avg_frequency, {sql_mean('monetary_value')} AS avg_monetary,
       {sql_mean('recency_days')} AS avg_recency_days, {sql_mean('store_loyalty_score')} AS avg_loyalty_score
FROM customer GROUP BY ALL
ORDER BY client_count DESC, rfm_segment ASC NULLS LAST, primary_store_type ASC NULLS LAST,
         customer_status ASC NULLS LAST"""

LEGACY_FULL_METRICS_CTE = f"""legacy_full_metrics AS (
  SELECT client_id,
         CAST({AS_OF_SQL} - max(transaction_date) AS BIGINT) AS recency_days,
         CAST(count(transaction_id) AS BIGINT) AS frequency,
         {sql_sum('quantity')} AS monetary_value,
         min(transaction_date) AS first_purchase_date,
         max(transaction_date) AS last_purchase_date,
         {sql_mean('quantity')} AS avg_quantity_per_transaction
  FROM bronze_transactions GROUP BY client_id)"""

LEGACY_SCORED_CTE = f"""legacy_scored AS (
  SELECT *, {LEGACY_SEGMENT.format(r='recency_score', f='frequency_score', m='monetary_score')} AS rfm_segment,
         {STATUS} AS customer_status, {LIFECYCLE} AS customer_lifecycle_stage,
         coalesce(frequency > 1, false) AS is_repeat_customer
  FROM (SELECT *, {_score_at_most('recency_days', (30, 60, 90, 180))} AS recency_score,
               {_score_at_least('frequency', (20, 10, 5, 2))} AS frequency_score,
               {_score_at_least('monetary_value', (100, 50, 25, 10))} AS monetary_score
        FROM legacy_full_metrics) x)"""

# The legacy customer table without its two audit timestamps.
LEGACY_CUSTOMER_PROFILE_SQL = with_ctes(
    *TRANSACTIONS, BRONZE_CLIENTS_CTE, BRONZE_STORES_CTE, LEGACY_FULL_METRICS_CTE, LEGACY_SCORED_CTE,
    PRIMARY_STORE_CTE) + """
SELECT s.client_id, c.name AS client_name, c.job AS client_job, c.email AS client_email, c.account_id,
       s.recency_days, s.frequency, s.monetary_value, s.recency_score, s.frequency_score, s.monetary_score,
       s.rfm_segment, s.customer_status, s.customer_lifecycle_stage, s.is_repeat_customer,
       s.first_purchase_date, s.last_purchase_date, s.avg_quantity_per_transaction, p.primary_store_id,
       st.store_type AS primary_store_type, p.primary_store_transaction_count,
       CAST(p.store_loyalty_score AS DECIMAL(5,2)) AS store_loyalty_score, s.frequency AS total_transactions
FROM legacy_scored s
LEFT JOIN primary_store p ON p.client_id = s.client_id
LEFT JOIN bronze_clients c ON c.client_id = s.client_id
LEFT JOIN bronze_stores st ON st.store_id = p.primary_store_id"""
