"""DuckDB statements that state what the product queries return."""

CREDIT_NOTE_MATCHING_SQL = """
WITH sales AS (
  SELECT customer_id, stock_code, invoice_date, min(invoice_number) AS invoice_number
  FROM user_purchase WHERE NOT starts_with(invoice_number, 'C') AND quantity > 0 GROUP BY ALL)
SELECT c.invoice_number, c.stock_code, c.customer_id, c.quantity, c.invoice_date,
       s.invoice_number AS sale_invoice_number, s.invoice_date AS sale_date
FROM (SELECT * FROM user_purchase WHERE starts_with(invoice_number, 'C')) c
ASOF LEFT JOIN sales s
  ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code AND c.invoice_date >= s.invoice_date
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT invoice_number, stock_code FROM user_purchase
  WHERE NOT starts_with(invoice_number, 'C') AND stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_number) AS n FROM baskets),
single AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets
  FROM baskets a JOIN baskets b ON a.invoice_number = b.invoice_number AND a.stock_code < b.stock_code
  GROUP BY ALL)
SELECT code_a, code_b, baskets, baskets / total.n AS support,
       baskets::DOUBLE * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs, total JOIN single a ON a.stock_code = code_a JOIN single b ON b.stock_code = code_b
WHERE baskets >= 0.001 * total.n
"""
