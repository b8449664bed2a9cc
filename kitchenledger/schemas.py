"""Declared schemas of the raw and cleaned tables.

Every field is nullable and no key is enforced: rows arrive as the tills and the
courier app send them. Ids are 64-bit; text the source keeps as text stays text.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MENU = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", IntegerType()))
DINER_PURCHASES = _schema(
    ("customer_id", StringType()), ("order_date", DateType()), ("product_id", LongType())
)
MEMBERS = _schema(("customer_id", StringType()), ("join_date", DateType()))

RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
CUSTOMER_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("pizza_id", LongType()),
    ("exclusions", StringType()),
    ("extras", StringType()),
    ("order_time", TimestampNTZType()),
)
RUNNER_ORDERS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", StringType()),
    ("distance", StringType()),
    ("duration", StringType()),
    ("cancellation", StringType()),
)
PIZZA_NAMES = _schema(("pizza_id", LongType()), ("pizza_name", StringType()))
PIZZA_RECIPES = _schema(("pizza_id", LongType()), ("toppings", StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", LongType()), ("topping_name", StringType()))

DINER_REFUNDS = _schema(
    ("refund_id", LongType()), ("customer_id", StringType()), ("refund_date", DateType()), ("amount", IntegerType())
)
RUNNER_SHIFTS = _schema(
    ("runner_id", LongType()), ("login_time", TimestampNTZType()), ("logout_time", TimestampNTZType())
)
ORDER_QUOTES = _schema(("order_id", LongType()), ("quoted_minutes", IntegerType()), ("payment_method", StringType()))
ORDER_DROPOFFS = _schema(("order_id", LongType()), ("delivered_at", TimestampNTZType()))

#: Cleaned dispatch records: measurements parsed, pickup text read as a timestamp.
TRIPS = _schema(
    ("order_id", LongType()),
    ("runner_id", LongType()),
    ("pickup_time", TimestampNTZType()),
    ("distance", DoubleType()),
    ("duration", DoubleType()),
    ("cancellation", StringType()),
)

DINER_TABLES = {"menu": MENU, "diner_purchases": DINER_PURCHASES, "members": MEMBERS}
DELIVERY_TABLES = {
    "runners": RUNNERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}
#: Records of refunds, shifts, quotes and drop-offs, which only the reports on them read.
SERVICE_TABLES = {
    "diner_refunds": DINER_REFUNDS,
    "runner_shifts": RUNNER_SHIFTS,
    "order_quotes": ORDER_QUOTES,
    "order_dropoffs": ORDER_DROPOFFS,
}
RAW_TABLES = {**DINER_TABLES, **DELIVERY_TABLES, **SERVICE_TABLES}
