"""DuckDB statements that state what the purchase, coverage and label queries return."""

from shopsight.operators.metrics_sql import BEHAVIOUR_METRICS_SQL
from shopsight.operators.review_sql import REVIEW_KEY_EXPR, TOKENS_EXPR

AMOUNT = "quantity * unit_price"

PURCHASE_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
         count(*) FILTER (WHERE detail IS NULL) AS null_detail,
         count(*) FILTER (WHERE country IS NULL) AS null_country,
         count(*) FILTER (WHERE invoice_date IS NULL) AS null_invoice_date,
         count(*) FILTER (WHERE unit_price <= 0) AS non_positive_price,
         count(*) FILTER (WHERE quantity < 0 AND NOT coalesce(starts_with(invoice_number, 'C'), false))
           AS negative_quantity_outside_cancellation,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_purchase)) AS repeated_row
  FROM user_purchase)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM t UNPIVOT (rows FOR rule IN (
  null_customer_id, null_quantity, null_unit_price, null_detail, null_country, null_invoice_date,
  non_positive_price, negative_quantity_outside_cancellation, repeated_row))
"""

PURCHASE_QUARANTINE_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer' ELSE 'no_amount' END AS reason
FROM user_purchase
WHERE customer_id IS NULL OR quantity IS NULL OR unit_price IS NULL
"""

DUPLICATE_PURCHASE_LINES_SQL = """
SELECT *, count(*) AS copies FROM user_purchase GROUP BY ALL HAVING count(*) >= 2
"""

INVOICE_TOTALS_SQL = f"""
SELECT invoice_number, count(*) AS lines, CAST(sum({AMOUNT}) AS DECIMAL(29,3)) AS amount,
       min(invoice_date) AS invoice_date, coalesce(starts_with(invoice_number, 'C'), false) AS is_cancellation
FROM user_purchase GROUP BY invoice_number
"""

CANCELLATIONS_BY_CUSTOMER_SQL = f"""
SELECT customer_id, count(*) AS cancelled_lines, count(DISTINCT invoice_number) AS cancelled_invoices,
       CAST(sum({AMOUNT}) AS DECIMAL(29,3)) AS cancelled_amount
FROM user_purchase WHERE customer_id IS NOT NULL AND starts_with(invoice_number, 'C')
GROUP BY customer_id
"""

COUNTRY_SPEND_SQL = f"""
SELECT country, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(sum({AMOUNT}) AS DECIMAL(29,3)) AS amount
FROM user_purchase GROUP BY country
"""

MONTHLY_SPEND_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS lines,
       count(DISTINCT invoice_number) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum({AMOUNT}) AS DECIMAL(29,3)) AS amount
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1
"""

DAILY_SPEND_SQL = f"""
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS lines, CAST(sum({AMOUNT}) AS DECIMAL(29,3)) AS amount
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT country) AS countries, count(*) AS lines
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(DISTINCT country) >= 2
"""

CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice_number) AS invoices, count(DISTINCT CAST(invoice_date AS DATE)) AS active_days
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH a AS (SELECT customer_id, CAST(sum({AMOUNT}) AS DECIMAL(29,3)) AS amount
           FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, amount, CAST(rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rank
      FROM a WHERE amount IS NOT NULL)
SELECT * FROM r WHERE rank <= 20
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = """
WITH a AS (SELECT stock_code, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM user_purchase WHERE stock_code IS NOT NULL GROUP BY stock_code),
r AS (SELECT stock_code, quantity, CAST(rank() OVER (ORDER BY quantity DESC) AS INTEGER) AS rank
      FROM a WHERE quantity IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

LATE_PURCHASE_LINES_SQL = """
WITH o AS (SELECT row_number() OVER () AS position, invoice_number, invoice_date FROM user_purchase),
m AS (SELECT *, max(invoice_date) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS prior_max FROM o)
SELECT position, invoice_number, invoice_date,
       CAST(date_diff('second', invoice_date, prior_max) AS BIGINT) AS lag_seconds
FROM m WHERE invoice_date < prior_max - INTERVAL 172800 SECOND
"""

REVIEW_KEYS = f"SELECT {REVIEW_KEY_EXPR} AS customer_id FROM movie_review"

REVIEWERS_WITHOUT_PURCHASES_SQL = f"""
SELECT customer_id, count(*) AS reviews FROM ({REVIEW_KEYS})
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM user_purchase WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

BUYERS_WITHOUT_REVIEWS_SQL = f"""
SELECT customer_id, count(*) AS purchase_lines FROM user_purchase
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM ({REVIEW_KEYS}) WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

NEW_CUSTOMER_KEYS_SQL = f"""
SELECT * FROM ({BEHAVIOUR_METRICS_SQL}) m
WHERE CAST(m.customer_id AS BIGINT) NOT IN (SELECT customer_id FROM prior_metrics)
"""

METRICS_DRIFT_VS_PRIOR_SQL = f"""
WITH t AS ({BEHAVIOUR_METRICS_SQL})
SELECT CAST(coalesce(t.customer_id, s.customer_id) AS BIGINT) AS customer_id,
       CASE WHEN s.customer_id IS NULL THEN 'new' WHEN t.customer_id IS NULL THEN 'gone'
            WHEN t.amount_spent IS NOT DISTINCT FROM s.amount_spent
             AND t.num_positive_reviews IS NOT DISTINCT FROM s.num_positive_reviews
             AND t.num_reviews IS NOT DISTINCT FROM s.num_reviews THEN 'same' ELSE 'changed' END AS status,
       s.amount_spent AS stored_amount, t.amount_spent AS fresh_amount
FROM t FULL OUTER JOIN prior_metrics s ON CAST(t.customer_id AS BIGINT) = s.customer_id
"""

CLASSIFIER_LABEL_AGREEMENT_SQL = f"""
WITH l AS (SELECT review_id, arg_max_null(positive, labeled_at) AS label FROM review_labels GROUP BY review_id),
r AS (SELECT DISTINCT review_id, list_contains({TOKENS_EXPR}, 'good') AS flagged FROM movie_review)
SELECT label, flagged, count(*) AS reviews FROM l JOIN r USING (review_id)
WHERE label IS NOT NULL GROUP BY label, flagged
"""
