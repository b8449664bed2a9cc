"""Small example tables built in the tests.

The rows are the classic teaching example of a three-dish restaurant and a
two-pizza delivery kitchen; they are made up, not real customers or orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kitchenledger import schemas

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat

PURCHASES = [
    ("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2), ("A", "2021-01-10", 3),
    ("A", "2021-01-11", 3), ("A", "2021-01-11", 3), ("B", "2021-01-01", 2), ("B", "2021-01-02", 2),
    ("B", "2021-01-04", 1), ("B", "2021-01-11", 1), ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
    ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3),
]
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", "2021-01-07"), ("B", "2021-01-09")]

RUNNERS = [(1, "2021-01-01"), (2, "2021-01-03"), (3, "2021-01-08"), (4, "2021-01-15")]
CUSTOMER_ORDERS = [
    (1, 101, 1, "", "", "2020-01-01 18:05:02"),
    (2, 101, 1, "", "", "2020-01-01 19:00:52"),
    (3, 102, 1, "", "", "2020-01-02 23:51:23"),
    (3, 102, 2, "", None, "2020-01-02 23:51:23"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
    (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
    (6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
    (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
    (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
    (9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
    (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
    (10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
]
RUNNER_ORDERS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
PIZZA_RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
PIZZA_TOPPINGS = [
    (1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"), (6, "Mushrooms"),
    (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"), (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce"),
]


def _typed(rows, schema):
    out = []
    for row in rows:
        vals = []
        for value, field in zip(row, schema.fields):
            name = field.dataType.typeName()
            if value is not None and name == "date":
                value = D(value)
            elif value is not None and name == "timestamp_ntz":
                value = T(value)
            vals.append(value)
        out.append(tuple(vals))
    return out


def frame(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(_typed(rows, schema), schema)


class Seed:
    def __init__(self, spark: SparkSession):
        self.purchases = frame(spark, PURCHASES, schemas.DINER_PURCHASES)
        self.menu = frame(spark, MENU, schemas.MENU)
        self.members = frame(spark, MEMBERS, schemas.MEMBERS)
        self.runners = frame(spark, RUNNERS, schemas.RUNNERS)
        self.customer_orders = frame(spark, CUSTOMER_ORDERS, schemas.CUSTOMER_ORDERS)
        self.runner_orders = frame(spark, RUNNER_ORDERS, schemas.RUNNER_ORDERS)
        self.pizza_names = frame(spark, PIZZA_NAMES, schemas.PIZZA_NAMES)
        self.pizza_recipes = frame(spark, PIZZA_RECIPES, schemas.PIZZA_RECIPES)
        self.pizza_toppings = frame(spark, PIZZA_TOPPINGS, schemas.PIZZA_TOPPINGS)


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
