"""Loyalty answers on the classic example rows, worked out by hand."""

import datetime as dt

import pytest

from kitchenledger.plans import loyalty
from tests.seed import Seed, rows


@pytest.fixture(scope="module")
def seed(spark):
    return Seed(spark)


def test_customer_spend(seed):
    assert rows(loyalty.customer_spend(seed.purchases, seed.menu)) == [("A", 76), ("B", 74), ("C", 36)]


def test_customer_visit_days_sorted(seed):
    out = [tuple(r) for r in loyalty.customer_visit_days(seed.purchases).collect()]
    assert out == [("B", 6), ("A", 4), ("C", 2)]


def test_first_items_keeps_ties_once(seed):
    got = rows(loyalty.first_items(seed.purchases, seed.menu))
    assert got == sorted([("A", "sushi"), ("A", "curry"), ("B", "curry"), ("C", "ramen")], key=repr)


def test_best_selling_item(seed):
    assert rows(loyalty.best_selling_item(seed.purchases, seed.menu)) == [("ramen", 8)]


def test_favourite_items_three_way_tie(seed):
    got = rows(loyalty.favourite_items(seed.purchases, seed.menu))
    expected = [("A", "ramen", 3), ("B", "sushi", 2), ("B", "curry", 2), ("B", "ramen", 2), ("C", "ramen", 3)]
    assert got == sorted(expected, key=repr)


def test_first_items_as_member(seed):
    got = rows(loyalty.first_items_as_member(seed.purchases, seed.members, seed.menu))
    assert got == sorted([("A", "curry"), ("B", "sushi")], key=repr)


def test_first_and_last_items_before_joining(seed):
    first = rows(loyalty.first_items_before_joining(seed.purchases, seed.members, seed.menu))
    assert first == sorted([("A", "sushi"), ("A", "curry"), ("B", "curry")], key=repr)
    last = rows(loyalty.last_items_before_joining(seed.purchases, seed.members, seed.menu))
    assert last == sorted([("A", "sushi"), ("A", "curry"), ("B", "sushi")], key=repr)


def test_spend_before_joining(seed):
    got = rows(loyalty.spend_before_joining(seed.purchases, seed.members, seed.menu))
    assert got == [("A", 2, 25), ("B", 3, 40)]


def test_loyalty_points(seed):
    assert rows(loyalty.loyalty_points(seed.purchases, seed.menu)) == [("A", 860), ("B", 940), ("C", 360)]


def test_promotion_points(seed):
    assert rows(loyalty.promotion_points(seed.purchases, seed.members, seed.menu)) == [("A", 1370), ("B", 820)]


def test_loyalty_summary_and_monthly_balance_agree(seed):
    summary = {r.customer_id: r for r in loyalty.customer_loyalty_summary(seed.purchases, seed.menu, seed.members).collect()}
    assert summary["A"].total_points == 860 and summary["A"].is_member and summary["A"].first_join_date == dt.date(2021, 1, 7)
    assert summary["C"].visit_days == 2 and not summary["C"].is_member and summary["C"].first_join_date is None
    statement = loyalty.monthly_points_statement(seed.purchases, seed.menu).collect()
    last = {}
    for r in sorted(statement, key=lambda r: r.month):
        last[r.customer_id] = r.balance
    assert last == {"A": 860, "B": 940, "C": 360}


def test_spend_before_after_joining(seed):
    got = rows(loyalty.spend_before_after_joining(seed.purchases, seed.menu, seed.members))
    assert got == [("A", dt.date(2021, 1, 7), 2, 25, 4, 51), ("B", dt.date(2021, 1, 9), 3, 40, 3, 34)]


def test_top_product_per_month(seed):
    got = rows(loyalty.top_product_per_month(seed.purchases, seed.menu))
    assert got == sorted([(dt.date(2021, 1, 1), "ramen", 7), (dt.date(2021, 2, 1), "ramen", 1)], key=repr)
