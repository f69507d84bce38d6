"""Hand cases and plain-Python calculations for product and customer queries."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopsight.operators.customers import customer_cohort_retention, shopping_sessions
from shopsight.operators.products import credit_note_matching, products_bought_together

SCHEMA = ("invoice_number string, stock_code string, quantity int, invoice_date timestamp_ntz, "
          "unit_price decimal(8,3), customer_id int")
DAY = datetime(2025, 3, 1)


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def at(minutes):
    return DAY + timedelta(minutes=minutes)


def test_credit_notes_take_the_latest_sale_up_to_their_own_time(spark):
    one = Decimal(1)
    rows = [
        ("10", "a", 5, at(0), one, 1), ("9", "a", 5, at(0), one, 1), ("11", "a", 1, at(10), one, 1), ("12", "a", 1, at(30), one, 1),
        ("13", "a", 0, at(19), one, 1), ("c14", "a", 1, at(18), one, 1), (None, "a", 1, at(19), one, 1), ("15", "a", 1, at(19), one, 2),
        ("C1", "a", -9, at(0), one, 1), ("C2", "a", -1, at(20), one, 1), ("C2", "a", -1, at(20), one, 1), ("C3", "a", -1, at(30), one, 1),
        ("C4", "b", -1, at(30), one, 1), ("C5", "a", -1, at(30), one, None), ("C6", None, -1, at(30), one, 1), ("C7", "a", 4, None, one, 1),
        ("C8", "a", -1, at(-1), one, 1)]
    found = credit_note_matching(lines(spark, rows)).collect()
    assert Counter((r.invoice_number, r.sale_invoice_number, r.sale_date) for r in found) == Counter([
        ("C1", "10", at(0)), ("C2", "c14", at(18)), ("C2", "c14", at(18)), ("C3", "12", at(30)),
        *((x, None, None) for x in ("C4", "C5", "C6", "C7", "C8"))])


@pytest.mark.parametrize("min_support", ["0.02", "0.1", "1"])
def test_pairs_equal_counting_every_basket(spark, min_support):
    random.seed(3)
    baskets = {str(i): {f"p{int(random.paretovariate(0.6)) % 60}" for _ in range(random.randint(1, 9))} for i in range(400)}
    baskets |= {str(i): {"p1", "p2"} for i in range(400, 500)} | {"huge": {f"p{i}" for i in range(300)}}
    rows = [(i, code, 1, DAY, Decimal(1), 1) for i, codes in baskets.items() for code in codes for _ in range(random.randint(1, 2))]
    rows += [("C1", "p1", -1, DAY, None, None), ("C1", "p2", -1, DAY, None, None), (None, "p1", 1, DAY, None, 1), ("none", None, 1, DAY, None, 1)]
    single = Counter(code for codes in baskets.values() for code in codes)
    both = Counter(pair for codes in baskets.values() for pair in combinations(sorted(codes), 2))
    n = len(baskets)
    wanted = {(a, b, k, k / n, k * n / (single[a] * single[b])) for (a, b), k in both.items() if k >= Decimal(min_support) * n}
    found = products_bought_together(lines(spark, rows), min_support).collect()
    assert {(r.code_a, r.code_b, r.baskets) for r in found} == {x[:3] for x in wanted} and len(found) == len(wanted)
    measures = {x[:2]: x[3:] for x in wanted}
    assert all((r.support, r.lift) == pytest.approx(measures[r.code_a, r.code_b]) for r in found)


def test_support_limit_is_exact_and_must_be_a_share(spark):
    rows = [(str(i), code, 1, DAY, None, 1) for i in range(10) for code in (["a", "b"] if i < 3 else ["c"])]
    assert products_bought_together(lines(spark, rows), "0.3").count() == 1
    assert products_bought_together(lines(spark, rows), "0.30000001").count() == 0
    with pytest.raises(ValueError, match="min_support"):
        products_bought_together(lines(spark, rows), "0")


def plain_sessions(rows, gap):
    out = []
    for customer in {r[5] for r in rows} - {None}:
        open_session = None
        for row in sorted((r for r in rows if r[5] == customer and r[3]), key=lambda r: r[3]):
            if open_session is None or row[3] - open_session[-1][3] > gap:
                open_session = []
                out.append((customer, open_session))
            open_session.append(row)
    return Counter((c, s[0][3], s[-1][3], len({r[0] for r in s} - {None}), len(s),
                    sum((r[2] * r[4] for r in s if r[4] is not None), Decimal(0)) if any(r[4] is not None for r in s) else None) for c, s in out)


def test_sessions_equal_plain_calculation(spark):
    random.seed(5)
    rows, now = [], {1: 0, 2: 0, 3: 0}
    for i in range(900):
        customer = random.choice([1, 1, 1, 1, 2, 3])
        now[customer] += random.choice([0, 1, 29, 30, 31, 200, 1500 if customer == 3 else 12])
        price = random.choice([None, Decimal("1.250"), Decimal("-3")])
        rows.append((random.choice([None, f"C{i}", str(i // 3)]), "a", random.randint(-3, 9), at(now[customer]), price, customer))
    # One visit that lasts for days, an hour before midnight to one after it, a late row that joins two sessions, and unusable rows.
    rows += [("long", "a", 1, at(20 * x), Decimal(1), 4) for x in range(300)]
    rows += [("x", "a", 1, at(m), None, 5) for m in (-40, -10, 20, 51)] + [("x", "a", 1, at(m), None, 6) for m in (0, 60, 30)]
    rows += [("n", "a", 1, None, Decimal(1), 1), ("n", "a", 1, DAY, Decimal(1), None)]
    random.shuffle(rows)
    found = Counter(tuple(r) for r in shopping_sessions(lines(spark, rows)).collect())
    assert found == plain_sessions(rows, timedelta(minutes=30))
    found = Counter(tuple(r) for r in shopping_sessions(lines(spark, rows), gap="2 days").collect())
    assert found == plain_sessions(rows, timedelta(days=2))


def test_cohorts_follow_the_earliest_month_over_new_year(spark):
    months = {1: [(2024, 12), (2025, 2)], 2: [(2024, 12), (2024, 12)], 3: [(2025, 2)]}
    rows = [("C1", None, None, datetime(y, m, 28), None, c) for c, when in months.items() for y, m in when] * 2
    found = customer_cohort_retention(lines(spark, rows + [("1", "a", 1, None, None, 1), ("1", "a", 1, DAY, None, None)]))
    assert sorted(map(tuple, found.collect())) == [
        ("2024-12", 0, 2, 2, 1.0), ("2024-12", 2, 2, 1, 0.5), ("2025-02", 0, 1, 1, 1.0)]


def test_empty_purchases(spark):
    none = lines(spark, []).where(F.lit(False))
    for query in (credit_note_matching, products_bought_together, customer_cohort_retention, shopping_sessions):
        assert query(none).collect() == []
