"""Each query against its reference SQL on the small and the odd table sets."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from shelfwise.operators import cleaning_sql, customers_sql, reports_sql, stores_sql
from shelfwise.plans import landing_jobs as jobs

AUDIT = ("created_at", "updated_at", "calculated_at")

CASES = [
    ("bronze_transactions", jobs.bronze_transactions, cleaning_sql.BRONZE_TRANSACTIONS_SQL),
    ("bronze_clients", jobs.bronze_clients, cleaning_sql.BRONZE_CLIENTS_SQL),
    ("bronze_stores", jobs.bronze_stores, cleaning_sql.BRONZE_STORES_SQL),
    ("bronze_products", jobs.bronze_products, cleaning_sql.BRONZE_PRODUCTS_SQL),
    ("rejected_transaction_lines", jobs.rejected_transaction_lines, cleaning_sql.REJECTED_TRANSACTION_LINES_SQL),
    ("rfm_metrics", jobs.rfm_metrics, customers_sql.RFM_METRICS_SQL),
    ("rfm_scores_segments", jobs.rfm_scores_segments, customers_sql.RFM_SCORES_SEGMENTS_SQL),
    ("primary_store_loyalty", jobs.primary_store_loyalty, customers_sql.PRIMARY_STORE_LOYALTY_SQL),
    ("customer_profile", jobs.customer_profile, customers_sql.CUSTOMER_PROFILE_SQL),
    ("legacy_current_segment_diff", jobs.legacy_current_segment_diff, customers_sql.LEGACY_CURRENT_SEGMENT_DIFF_SQL),
    ("segment_distribution", jobs.segment_distribution, customers_sql.SEGMENT_DISTRIBUTION_SQL),
    ("status_distribution", jobs.status_distribution, customers_sql.STATUS_DISTRIBUTION_SQL),
    ("store_type_distribution", jobs.store_type_distribution, customers_sql.STORE_TYPE_DISTRIBUTION_SQL),
    ("rfm_by_store_type", jobs.rfm_by_store_type, customers_sql.RFM_BY_STORE_TYPE_SQL),
    ("baskets", jobs.baskets, stores_sql.BASKETS_SQL),
    ("basket_analysis_per_store", jobs.basket_analysis_per_store, stores_sql.BASKET_ANALYSIS_PER_STORE_SQL),
    ("product_trend_per_store", jobs.product_trend_per_store, stores_sql.PRODUCT_TREND_PER_STORE_SQL),
    ("nb_clients_per_store", jobs.nb_clients_per_store, stores_sql.NB_CLIENTS_PER_STORE_SQL),
    ("legacy_current_store_kpi_diff", jobs.legacy_current_store_kpi_diff,
     stores_sql.LEGACY_CURRENT_STORE_KPI_DIFF_SQL),
    ("product_sales_by_day", jobs.product_sales_by_day, reports_sql.PRODUCT_SALES_BY_DAY_SQL),
    ("store_revenue", jobs.store_revenue, reports_sql.STORE_REVENUE_SQL),
    ("client_basket_metrics", jobs.client_basket_metrics, reports_sql.CLIENT_BASKET_METRICS_SQL),
    ("basket_summary_by_store_type", jobs.basket_summary_by_store_type,
     reports_sql.BASKET_SUMMARY_BY_STORE_TYPE_SQL),
    ("top_stores_by_clients", jobs.top_stores_by_clients, reports_sql.TOP_STORES_BY_CLIENTS_SQL),
    ("trend_distribution", jobs.trend_distribution, reports_sql.TREND_DISTRIBUTION_SQL),
    ("legacy_customer_profile", jobs.legacy_customer_profile, customers_sql.LEGACY_CUSTOMER_PROFILE_SQL),
    ("legacy_basket_analysis_per_store", jobs.legacy_basket_analysis_per_store,
     stores_sql.LEGACY_BASKET_ANALYSIS_PER_STORE_SQL),
    ("legacy_product_trend_per_store", jobs.legacy_product_trend_per_store,
     stores_sql.LEGACY_PRODUCT_TREND_PER_STORE_SQL),
    ("legacy_nb_clients_per_store", jobs.legacy_nb_clients_per_store, stores_sql.LEGACY_NB_CLIENTS_PER_STORE_SQL),
    ("store_hourly_traffic", jobs.store_hourly_traffic, reports_sql.STORE_HOURLY_TRAFFIC_SQL),
    ("product_return_rates", jobs.product_return_rates, reports_sql.PRODUCT_RETURN_RATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql, drop=AUDIT)


def test_store_reports_cover_every_stored_row(spark, small_root):
    trends = jobs.product_trend_per_store(spark, small_root)
    assert sum(r["count"] for r in jobs.trend_distribution(spark, small_root).collect()) == trends.count()
    assert jobs.top_stores_by_clients(spark, small_root).count() == 10
    assert jobs.basket_summary_by_store_type(spark, small_root).count() > 0
