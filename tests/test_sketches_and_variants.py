"""Approximate queries checked against exact counts, and description variants against pandas."""

from __future__ import annotations


import pandas as pd
import pytest

from shopsight.plans import purchases as q
from tests.oracle import duckdb_rows
from shopsight.operators.review_sql import REVIEW_KEY_EXPR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_3_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = duckdb_rows(root, f"SELECT count(DISTINCT {REVIEW_KEY_EXPR}) FROM movie_review")[0][0]
    est = q.approx_distinct_reviewers(spark, root).collect()[0]["reviewers"]
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_by_country(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(
        root, "SELECT country, count(*), count(DISTINCT customer_id) FROM user_purchase GROUP BY country")}
    got = {r["country"]: (r["lines"], r["customers"]) for r in q.approx_distinct_customers_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for c, (lines, cust) in exact.items():
        assert got[c][0] == lines
        assert abs(got[c][1] - cust) <= 0.05 * cust


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_line_amount_quantiles_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    values = sorted(float(r[0]) for r in duckdb_rows(
        root, "SELECT quantity * unit_price FROM user_purchase WHERE quantity IS NOT NULL AND unit_price IS NOT NULL"))
    n = len(values)
    rows = q.approx_line_amount_quantiles(spark, root).collect()
    assert sorted(r["p"] for r in rows) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        le = sum(1 for v in values if v <= r["amount"])
        lt = sum(1 for v in values if v < r["amount"])
        assert le >= (r["p"] - 0.01) * n and lt <= (r["p"] + 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_products(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = dict(duckdb_rows(root, "SELECT stock_code, count(*) FROM user_purchase "
                                    "WHERE stock_code IS NOT NULL GROUP BY stock_code"))
    n = sum(counts.values())
    t = sorted(counts.values(), reverse=True)[9]
    rows = q.approx_top_products(spark, root).collect()
    assert len(rows) == 10 and len({r["stock_code"] for r in rows}) == 10
    for r in rows:
        assert abs(r["lines"] - counts[r["stock_code"]]) <= 0.001 * n
        assert counts[r["stock_code"]] >= t - 0.002 * n
    returned = {r["stock_code"] for r in rows}
    assert all(code in returned for code, c in counts.items() if c > t + 0.002 * n)


def _normalize(text: str) -> str:
    return " ".join(text.split()).upper()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_description_variants_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pdf = pd.read_parquet(f"{root}/user_purchase.parquet", columns=["stock_code", "detail"])
    pdf = pdf.dropna()
    want = {}
    for code, g in pdf.groupby("stock_code"):
        texts = set(g["detail"])
        if len(texts) >= 2:
            want[code] = (len(texts), len({_normalize(t) for t in texts}))
    got = {r["stock_code"]: (r["variants"], r["normalized_variants"])
           for r in q.product_description_variants(spark, root).collect()}
    assert got == want


def test_hand_made_descriptions(spark):
    from shopsight.operators.purchases import product_description_variants
    # Descriptions made up for the test: spacing, case, a no-break space and a NULL.
    rows = [("A", " red  mug"), ("A", "RED MUG "), ("A", "red mug"), ("A", None), ("B", "x"), ("B", "x")]
    df = spark.createDataFrame(rows, "stock_code string, detail string")
    out = {r[0]: (r[1], r[2]) for r in product_description_variants(df).collect()}
    assert out == {"A": (3, 1)}
