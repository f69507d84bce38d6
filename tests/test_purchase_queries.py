"""Purchase, coverage and label queries checked against DuckDB statements."""

from __future__ import annotations

import pytest

from shopsight.operators import customers_sql, products_sql
from shopsight.operators import purchases_sql as sql
from shopsight.plans import purchases as q
from tests.oracle import assert_same_rows, duckdb_rows

CASES = {
    "purchase_quality_report": sql.PURCHASE_QUALITY_REPORT_SQL,
    "purchase_quarantine": sql.PURCHASE_QUARANTINE_SQL,
    "duplicate_purchase_lines": sql.DUPLICATE_PURCHASE_LINES_SQL,
    "invoice_totals": sql.INVOICE_TOTALS_SQL,
    "cancellations_by_customer": sql.CANCELLATIONS_BY_CUSTOMER_SQL,
    "country_spend": sql.COUNTRY_SPEND_SQL,
    "monthly_spend": sql.MONTHLY_SPEND_SQL,
    "daily_spend": sql.DAILY_SPEND_SQL,
    "customer_country_conflicts": sql.CUSTOMER_COUNTRY_CONFLICTS_SQL,
    "customer_purchase_span": sql.CUSTOMER_PURCHASE_SPAN_SQL,
    "top_customers_by_spend": sql.TOP_CUSTOMERS_BY_SPEND_SQL,
    "top_products_by_quantity": sql.TOP_PRODUCTS_BY_QUANTITY_SQL,
    "late_purchase_lines": sql.LATE_PURCHASE_LINES_SQL,
    "reviewers_without_purchases": sql.REVIEWERS_WITHOUT_PURCHASES_SQL,
    "buyers_without_reviews": sql.BUYERS_WITHOUT_REVIEWS_SQL,
    "new_customer_keys": sql.NEW_CUSTOMER_KEYS_SQL,
    "metrics_drift_vs_prior": sql.METRICS_DRIFT_VS_PRIOR_SQL,
    "classifier_label_agreement": sql.CLASSIFIER_LABEL_AGREEMENT_SQL,
    "credit_note_matching": products_sql.CREDIT_NOTE_MATCHING_SQL,
    "products_bought_together": products_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "customer_cohort_retention": customers_sql.CUSTOMER_COHORT_RETENTION_SQL,
    "shopping_sessions": customers_sql.SHOPPING_SESSIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(q, name)(spark, root), duckdb_rows(root, CASES[name]))
