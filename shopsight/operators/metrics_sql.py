"""DuckDB statements that state what the metrics and dashboard queries return."""

from shopsight.operators.review_sql import REVIEW_KEY_EXPR, TOKENS_EXPR

# Reviews with their customer key and keyword flag.
KEYED_REVIEWS = f"""SELECT {REVIEW_KEY_EXPR} AS customer_id,
  list_contains({TOKENS_EXPR}, 'good') AS positive_review FROM movie_review"""

CUSTOMER_PURCHASE_TOTALS_SQL = """
SELECT customer_id, CAST(count(*) AS BIGINT) AS purchase_lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(29,3)) AS amount
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_METRICS_WITHOUT_FANOUT_SQL = f"""
WITH r AS ({KEYED_REVIEWS}),
rc AS (SELECT customer_id, count(*) AS num_reviews,
              count(*) FILTER (WHERE positive_review) AS num_positive_reviews
       FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id),
pc AS ({CUSTOMER_PURCHASE_TOTALS_SQL})
SELECT pc.customer_id, pc.purchase_lines, pc.amount AS amount_spent,
       CAST(rc.num_reviews AS BIGINT) AS num_reviews,
       CAST(rc.num_positive_reviews AS BIGINT) AS num_positive_reviews
FROM pc JOIN rc ON pc.customer_id = rc.customer_id
"""

# Every purchase line of a customer counts once for each of their reviews, so totals multiply.
BEHAVIOUR_METRICS_SQL = f"""
SELECT customer_id, CAST(CAST(amount_spent AS DECIMAL(18,3)) * CAST(num_reviews AS INTEGER) AS DECIMAL(20,4)) AS amount_spent,
       purchase_lines * num_positive_reviews AS num_positive_reviews, purchase_lines * num_reviews AS num_reviews
FROM ({CUSTOMER_METRICS_WITHOUT_FANOUT_SQL})
"""

PURCHASE_REVIEW_PAIRS_SQL = f"""
WITH r AS ({KEYED_REVIEWS})
SELECT p.customer_id, p.quantity, p.unit_price, r.positive_review
FROM user_purchase p JOIN r ON p.customer_id = r.customer_id
"""

AVERAGE_SPEND_SQL = """
SELECT CAST(avg(amount_spent) AS DOUBLE) AS average_spent FROM prior_metrics
"""

SPEND_QUANTILES_SQL = """
WITH v AS (SELECT amount_spent AS a FROM prior_metrics WHERE amount_spent IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
p AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.99]::DOUBLE[]) AS p)
SELECT p.p, (SELECT min(a) FROM v WHERE (SELECT count(*) FROM v v2 WHERE v2.a <= v.a)
                                     >= greatest(ceil(p.p * n.n), 1)) AS amount
FROM p, n
"""
