"""DuckDB statements that state what the customer queries return."""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS month
  FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active_customers, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
"""

SHOPPING_SESSIONS_SQL = """
WITH lines AS (
  SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS since
  FROM user_purchase WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE since IS NULL OR since > INTERVAL 30 MINUTE)
              OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session
  FROM lines)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
       count(DISTINCT invoice_number) AS invoices, count(*) AS lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(29,3)) AS amount
FROM numbered GROUP BY customer_id, session
"""
