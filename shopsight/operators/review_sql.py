"""DuckDB statements that state what the review queries return.

They run over the same named tables, registered as views, and serve as
independent checks of the Spark implementations. The keyword rule is spelled
out with plain string and list functions: lower-case, drop trailing
separators, split at each space, tab, LF, CR, FF or vertical tab.
"""

# Separators of the tokenizer, as an RE2 character class.
SEP = r"[ \t\n\x0B\f\r]"

# Tokens of review_str as a list expression (NULL for NULL text).
TOKENS_EXPR = f"""CASE
  WHEN lower(review_str) = '' THEN ['']
  WHEN regexp_replace(lower(review_str), '{SEP}+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split_regex(regexp_replace(lower(review_str), '{SEP}+$', ''), '{SEP}')
END"""

# Customer id named by a review's cid text, or NULL.
REVIEW_KEY_EXPR = """CASE WHEN regexp_full_match(trim(cid), '[+-]?[0-9]+')
  THEN TRY_CAST(trim(cid) AS INTEGER) END"""

STOP_WORDS_CTE = "stop AS (SELECT unnest({words}) AS w)"

CLASSIFY_REVIEWS_SQL = f"""
SELECT cid, list_contains({TOKENS_EXPR}, 'good') AS positive_review, 'daily' AS insert_date
FROM movie_review
"""

REVIEW_COUNTS_BY_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS num_reviews,
       CAST(count(*) FILTER (WHERE positive) AS BIGINT) AS num_positive_reviews
FROM (SELECT {REVIEW_KEY_EXPR} AS customer_id, list_contains({TOKENS_EXPR}, 'good') AS positive
      FROM movie_review)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

REVIEW_DEDUP_SQL = """
SELECT review_id, any_value(cid) AS cid, any_value(review_str) AS review_str
FROM movie_review GROUP BY review_id
"""

REVIEW_CUSTOMER_KEYS_SQL = f"""
SELECT cid, {REVIEW_KEY_EXPR} AS customer_id, ({REVIEW_KEY_EXPR}) IS NOT NULL AS valid,
       CAST(count(*) AS BIGINT) AS reviews
FROM movie_review GROUP BY cid
"""

KEYWORD_REVIEW_COUNTS_SQL = f"""
WITH t AS (SELECT {TOKENS_EXPR} AS tokens FROM movie_review),
k AS (SELECT unnest(['good', 'great', 'bad', 'boring']) AS keyword)
SELECT keyword, CAST(count(*) FILTER (WHERE list_contains(tokens, keyword)) AS BIGINT) AS reviews
FROM k, t GROUP BY keyword
"""


def review_tokens_sql(stop_words) -> str:
    """Tokens and stop-word-free tokens per review, with the given stop-word list."""
    words = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words) + "]"
    return f"""
SELECT review_id, tokens,
       list_filter(tokens, lambda x: NOT list_contains({words}, lower(x))) AS clean_tokens
FROM (SELECT review_id, {TOKENS_EXPR} AS tokens FROM movie_review)
"""


def review_word_counts_sql(stop_words) -> str:
    """Occurrences and reviews per non-empty clean token."""
    return f"""
WITH c AS ({review_tokens_sql(stop_words)}),
r AS (SELECT row_number() OVER () AS rid, clean_tokens FROM c),
u AS (SELECT rid, unnest(clean_tokens) AS token FROM r)
SELECT token, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT rid) AS BIGINT) AS reviews
FROM u WHERE token <> '' GROUP BY token
"""
