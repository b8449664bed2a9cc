"""Customer and service reports worked out by hand; all rows are made up."""

import datetime as dt

from kitchenledger.plans import customers, service
from kitchenledger.schemas import CUSTOMER_ORDERS, DINER_PURCHASES, DINER_REFUNDS, MEMBERS, MENU, ORDER_DROPOFFS, ORDER_QUOTES, TRIPS
from kitchenledger.sources.sinks import read_published

D = dt.date
PURCHASES = [
    ("a", D(2024, 1, 1), 1), ("a", D(2024, 1, 5), 2), ("a", D(2024, 1, 5), 2), ("a", D(2024, 2, 2), 1),
    ("b", D(2024, 2, 3), 1), ("b", D(2024, 3, 9), 2), ("c", D(2024, 2, 29), 9),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _menu(spark):
    return spark.createDataFrame([(1, "soup", 5), (2, "rice", 7)], MENU)


def test_cohorts_and_member_days(spark):
    bought = spark.createDataFrame(PURCHASES, DINER_PURCHASES)
    assert _rows(customers.customer_retention_cohorts(bought)) == [
        (D(2024, 1, 1), 0, 1, 1, 1.0), (D(2024, 1, 1), 1, 1, 1, 1.0), (D(2024, 2, 1), 0, 2, 2, 1.0), (D(2024, 2, 1), 1, 2, 1, 0.5),
    ]
    members = spark.createDataFrame([("a", D(2024, 1, 20)), ("a", D(2024, 1, 5)), ("b", None)], MEMBERS)
    assert _rows(customers.member_purchase_ranking(bought, _menu(spark), members)) == sorted([
        ("a", D(2024, 1, 1), "soup", 5, False, None), ("a", D(2024, 1, 5), "rice", 7, True, 1), ("a", D(2024, 1, 5), "rice", 7, True, 1),
        ("a", D(2024, 2, 2), "soup", 5, True, 2), ("b", D(2024, 2, 3), "soup", 5, False, None), ("b", D(2024, 3, 9), "rice", 7, False, None),
    ], key=str)


def test_spend_after_refunds(spark):
    day = D(2024, 1, 6)
    refunds = spark.createDataFrame([(1, "a", day, 7), (1, "a", day, 7), (2, "z", day, 5), (3, "b", day, None), (4, None, day, 5)], DINER_REFUNDS)
    spend = customers.refund_adjusted_spend(spark.createDataFrame(PURCHASES, DINER_PURCHASES), _menu(spark), refunds)
    assert _rows(spend) == [("a", 24, 7, 17), ("b", 12, 0, 12), ("z", 0, 5, -5)]


def test_merged_codes_replace_each_spelling(spark, tmp_path):
    bought = [(" a", D(2024, 1, 1), 1), ("A", D(2024, 1, 1), 1), ("a\t", D(2024, 1, 2), 2), ("é1", D(2024, 1, 2), 2)]
    members = [("a", D(2024, 1, 9)), ("a", D(2024, 1, 3)), ("B", None)]
    args = spark.createDataFrame(bought, DINER_PURCHASES), spark.createDataFrame(members, MEMBERS)
    register = customers.merge_customer_codes(spark, *args, str(tmp_path))
    assert _rows(register) == sorted([("A", 4, 3, D(2024, 1, 3)), ("B", 1, 0, None), ("é1", 1, 1, None)], key=str)
    written = read_published(spark, str(tmp_path), "diner_purchases")
    assert _rows(written) == sorted([("é1" if c == "é1" else "A", d, p) for c, d, p in bought], key=str)


def test_journeys_and_what_became_of_quotes(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 12, minute)
    lines = [(1, None, 1, None, None, at(0)), (1, 7, 2, None, None, at(0)), (2, 8, 1, None, None, at(5)), (3, 9, 1, None, None, at(9))]
    trips = [(1, 5, at(20), 3.0, 9.0, None), (1, 3, at(20), 3.0, 9.0, None), (1, 1, at(30), 3.0, 9.0, None), (3, 4, None, None, None, "Customer Cancellation")]
    quotes = spark.createDataFrame([(1, 40, "card"), (2, None, "cash"), (3, 40, None), (4, 15, "card")], ORDER_QUOTES)
    dropoffs = spark.createDataFrame([(1, at(50)), (1, at(45)), (1, None)], ORDER_DROPOFFS)
    journeys = service.order_journeys(spark.createDataFrame(lines, CUSTOMER_ORDERS), spark.createDataFrame(trips, TRIPS), quotes, dropoffs)
    assert _rows(journeys) == [
        (1, 7, at(0), 2, 3, at(20), at(45), 40, False, 20.0, 45.0, True),
        (2, 8, at(5), 1, None, None, None, None, False, None, None, None),
        (3, 9, at(9), 1, None, None, None, 40, True, None, None, None),
    ]
    assert _rows(service.quote_outcomes(journeys)) == [(40, 2, 1, 0.5, 1, 1, 45.0)]
