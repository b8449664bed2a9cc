"""Restaurant customers over time: who returns, what they buy next, refunds, merged codes and forgotten customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenledger.functions.timeparts import month_start
from kitchenledger.operators.sizing import broadcast_if_small
from kitchenledger.session import checkpoint_root, dataset_path
from kitchenledger.sources.sinks import publish_tables, read_published
from kitchenledger.sources.tables import RawTables

#: Dishes suggested to each customer.
SUGGESTIONS = 3

#: Purchases for each part in which dishes are scored for customers.
PURCHASES_PER_PART = 250_000

#: Days within which the tills take refunds.
REFUND_DAYS = 7

#: Customers without any activity for more days than this are forgotten.
DORMANT_DAYS = 180

#: The code of anonymous till sales.
ANONYMOUS = "WALK-IN"


def customer_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month."""
    months = purchases.select("customer_id", month_start(F.col("order_date")).alias("_month")).distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def member_purchase_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase with its dish, whether the customer was a member, and the number of that member day.

    Days are numbered once per customer and joined back, so a window holds at most one
    row a day however much a customer buys.
    """
    known = purchases.join(broadcast_if_small(menu), "product_id")
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("_joined"))
    days = (
        known.select("customer_id", "order_date").distinct()
        .join(joined, "customer_id")
        .where(F.col("order_date") >= F.col("_joined"))
        .select("customer_id", "order_date", F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date")).alias("ranking"))
    )
    return known.join(broadcast_if_small(days), ["customer_id", "order_date"], "left").select(
        "customer_id", "order_date", "product_name", "price", F.col("ranking").isNotNull().alias("member"), "ranking"
    )


def restaurant_sales_rollup(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes sold and takings per month and dish, per month, and overall; zeros overall without a sale."""
    sold = (
        purchases.join(broadcast_if_small(menu), "product_id")
        .groupBy(month_start(F.col("order_date")).alias("month"), "product_name")
        .agg(F.count(F.lit(1)).alias("_dishes"), F.coalesce(F.sum("price"), F.lit(0)).alias("_revenue"))
    )
    level = F.when(F.grouping_id() == 0, "dish").when(F.grouping_id() == 1, "month").otherwise("all")
    rolled = sold.rollup("month", "product_name").agg(
        level.alias("level"), F.sum("_dishes").alias("dishes"), F.sum("_revenue").alias("revenue")
    )
    nothing = purchases.sparkSession.createDataFrame(
        [(None, None, "all", 0, 0)], "month date, product_name string, level string, dishes bigint, revenue bigint"
    )
    return rolled.unionByName(nothing).groupBy("level", "month", "product_name").agg(
        F.sum("dishes").alias("dishes"), F.sum("revenue").alias("revenue")
    )


def refund_adjusted_spend(purchases: DataFrame, menu: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each customer's spend less refunds; a refund sent twice counts once."""
    spent = (
        purchases.join(broadcast_if_small(menu), "product_id")
        .groupBy("customer_id").agg(F.sum("price").alias("_spent"))
    )
    refunded = (
        refunds.where("customer_id IS NOT NULL AND amount IS NOT NULL").distinct()
        .groupBy("customer_id").agg(F.sum("amount").alias("_refunded"))
    )
    total, back = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_spent", "_refunded"))
    return spent.join(refunded, "customer_id", "full").select(
        "customer_id", total.alias("total_spent"), back.alias("refunded"), (total - back).alias("net_spent")
    )


def dish_recommendations(purchases: DataFrame, menu: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` dishes a customer has not tried that are bought most with those they have.

    A customer is reduced to the set of their dishes, at most the menu, before dishes
    are paired; the pair counts are as large as the menu squared. Scoring gives a customer up
    to a row per dish, so it runs in parts whose number grows with the purchases: a task
    needs no more memory when there are more customers.
    """
    known = purchases.join(broadcast_if_small(menu.select("product_id"), bound_by=menu), "product_id")
    tried = known.groupBy("customer_id").agg(F.collect_set("product_id").alias("_tried"))
    together = (
        tried.select("_tried", F.explode("_tried").alias("_had"))
        .select("_had", F.explode("_tried").alias("product_id"))
        .groupBy("_had", "product_id").agg(F.count(F.lit(1)).alias("_customers"))
    )
    parts = max(purchases.sparkSession.sparkContext.defaultParallelism, purchases.count() // PURCHASES_PER_PART)
    scores = (
        tried.repartition(parts, "customer_id")
        .select("customer_id", "_tried", F.explode("_tried").alias("_had"))
        .join(broadcast_if_small(together), "_had")
        .where(~F.array_contains("_tried", F.col("product_id")))
        .groupBy("customer_id", "product_id").agg(F.sum("_customers").alias("score"))
    )
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("customer_id", "position", "product_id", "score")


def merged_code(code: str) -> Column:
    """A customer code without outer white space and with a-z in upper case."""
    return F.translate(F.btrim(F.col(code), F.lit(" \t\r\n")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def customer_register(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """One row per merged code: its spellings, purchases and first enrolment."""
    bought = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.lit(None).cast("date").alias("_joined"))
    enrolled = members.groupBy("customer_id").agg(F.lit(0).cast("bigint").alias("_n"), F.min("join_date").alias("_joined"))
    return bought.unionByName(enrolled).groupBy(merged_code("customer_id").alias("customer_id")).agg(
        F.count_distinct(F.col("customer_id")).alias("spellings"),
        F.sum("_n").alias("purchases"), F.min("_joined").alias("first_join_date"),
    )


def merge_customer_codes(spark: SparkSession, purchases: DataFrame, members: DataFrame, dataset_root: str) -> DataFrame:
    """Write the purchases with merged codes and the customer register together; the register as written."""
    tables = {
        "diner_purchases": purchases.withColumn("customer_id", merged_code("customer_id")),
        "customers": customer_register(purchases, members),
    }
    run_id = publish_tables(spark, dataset_root, tables)
    return read_published(spark, dataset_root, "customers", run_id)


def traced_refunds(refunds: DataFrame, purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each refund with the number of purchases it can belong to, and their dish if it is only one.

    Purchases are counted per customer, day, dish and amount that the tills may give back (the
    price, or half of it rounded up). Refunds look these up for each day on which the purchase may lie,
    so even anonymous sales, which are very many, are found by day and amount.
    """
    half = F.ceil(F.col("price") / 2).cast("int")
    given_back = F.explode(F.array_distinct(F.array("price", half))).alias("amount")
    priced = menu.where("price IS NOT NULL").select("product_id", given_back)
    bought = (
        purchases.groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("_n"))
        .join(broadcast_if_small(priced, bound_by=menu), "product_id")
    )
    days = F.explode(F.transform(F.sequence(F.lit(0), F.lit(REFUND_DAYS)), lambda n: F.date_sub("refund_date", n))).alias("order_date")
    dish = F.when(F.min("product_id") == F.max("product_id"), F.min("product_id")).alias("product_id")
    return (
        refunds.distinct().select("*", days).join(bought, ["customer_id", "order_date", "amount"], "left")
        .groupBy("refund_id", "customer_id", "refund_date", "amount")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("purchases"), dish)
    )


def trace_refunds(spark: SparkSession, refunds: DataFrame, purchases: DataFrame, menu: DataFrame, dataset_root: str) -> DataFrame:
    """Write all traced refunds, and once more those that no purchase explains; the former as written."""
    checkpoint_root(spark)
    traced = traced_refunds(refunds, purchases, menu).checkpoint()
    run_id = publish_tables(spark, dataset_root, {"refunds": traced, "unexplained_refunds": traced.where("purchases = 0")})
    return read_published(spark, dataset_root, "refunds", run_id)


def dormant_customers(purchases: DataFrame, refunds: DataFrame, members: DataFrame, days: int = DORMANT_DAYS) -> DataFrame:
    """Merged codes of customers whose last activity is more than ``days`` before the last purchase of all."""
    dated = lambda table, date: table.groupBy("customer_id").agg(F.max(date).alias("_last"))
    seen = dated(purchases, "order_date").unionByName(dated(refunds, "refund_date")).unionByName(dated(members, "join_date"))
    latest = purchases.agg(F.date_sub(F.max("order_date"), days)).scalar()
    return (
        seen.groupBy(merged_code("customer_id").alias("_code")).agg(F.max("_last").alias("_last"))
        .where((F.col("_last") < latest) & (F.col("_code") != ANONYMOUS)).select("_code")
    )


def forget_dormant_customers(
    spark: SparkSession, purchases: DataFrame, refunds: DataFrame, members: DataFrame, dataset_root: str, days: int = DORMANT_DAYS
) -> DataFrame:
    """Write the tables without the identity of dormant customers; the purchases as written.

    Their purchases and refunds become anonymous and their enrolments go. All three tables are
    published together, so readers never see a customer forgotten in one and known in another.
    """
    checkpoint_root(spark)
    dormant = dormant_customers(purchases, refunds, members, days).checkpoint()
    forgotten = broadcast_if_small(dormant.withColumn("_forgotten", F.lit(True)), bound_by=dormant)

    def anonymous(table: DataFrame) -> DataFrame:
        code = F.when(F.col("_forgotten"), F.lit(ANONYMOUS)).otherwise(F.col("customer_id")).alias("customer_id")
        marked = table.join(forgotten, merged_code("customer_id") == F.col("_code"), "left")
        return marked.select(*(code if c == "customer_id" else c for c in table.columns))

    tables = {
        "diner_purchases": anonymous(purchases),
        "diner_refunds": anonymous(refunds),
        "members": members.join(forgotten, merged_code("customer_id") == F.col("_code"), "left_anti"),
    }
    run_id = publish_tables(spark, dataset_root, tables)
    return read_published(spark, dataset_root, "diner_purchases", run_id)


def customer_retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention_cohorts(RawTables(spark, root).diner_purchases)


def member_purchase_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return member_purchase_ranking(t.diner_purchases, t.menu, t.members)


def restaurant_sales_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return restaurant_sales_rollup(t.diner_purchases, t.menu)


def refund_adjusted_spend_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return refund_adjusted_spend(t.diner_purchases, t.menu, t.diner_refunds)


def dish_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return dish_recommendations(t.diner_purchases, t.menu)


def merge_customer_codes_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return merge_customer_codes(spark, t.diner_purchases, t.members, dataset_path(spark, "customer-register", root))


def trace_refunds_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return trace_refunds(spark, t.diner_refunds, t.diner_purchases, t.menu, dataset_path(spark, "traced-refunds", root))


def forget_dormant_customers_job(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return forget_dormant_customers(spark, t.diner_purchases, t.diner_refunds, t.members, dataset_path(spark, "remembered-customers", root))


# Specification SQL (DuckDB dialect) stating what each query returns.

CUSTOMER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM diner_purchases),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2"""

MEMBER_PURCHASE_RANKING_SQL = """
WITH j AS (SELECT customer_id, min(join_date) AS joined FROM members GROUP BY 1),
p AS (SELECT p.customer_id, order_date, product_name, price, coalesce(order_date >= joined, false) AS member
      FROM diner_purchases p JOIN menu USING (product_id) LEFT JOIN j ON j.customer_id = p.customer_id)
SELECT *, CASE WHEN member THEN dense_rank() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS ranking FROM p"""

RESTAURANT_SALES_ROLLUP_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_name, coalesce(price, 0) AS price
           FROM diner_purchases JOIN menu USING (product_id))
SELECT 'dish' AS level, month, product_name, count(*) AS dishes, sum(price) AS revenue FROM p GROUP BY 2, 3
UNION ALL SELECT 'month', month, NULL, count(*), sum(price) FROM p GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*), coalesce(sum(price), 0) FROM p"""

REFUND_ADJUSTED_SPEND_SQL = """
WITH s AS (SELECT customer_id, coalesce(sum(price), 0) AS spent FROM diner_purchases JOIN menu USING (product_id) GROUP BY 1),
r AS (SELECT customer_id, sum(amount) AS back FROM (SELECT DISTINCT * FROM diner_refunds)
      WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
SELECT customer_id, coalesce(spent, 0) AS total_spent, coalesce(back, 0) AS refunded, coalesce(spent, 0) - coalesce(back, 0) AS net_spent
FROM s FULL JOIN r USING (customer_id)"""

DISH_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_id FROM diner_purchases JOIN menu USING (product_id)),
t AS (SELECT x.product_id AS a, y.product_id AS d, count(*) AS n FROM b x JOIN b y USING (customer_id) GROUP BY 1, 2),
s AS (SELECT customer_id, d AS product_id, sum(n) AS score FROM b JOIN t ON a = product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS position
      FROM s ANTI JOIN b USING (customer_id, product_id))
SELECT customer_id, position, product_id, score FROM r WHERE position <= {SUGGESTIONS}"""

MERGE_CUSTOMER_CODES_SQL = r"""
WITH c AS (SELECT customer_id, 1 AS n, NULL AS joined FROM diner_purchases
           UNION ALL SELECT customer_id, 0, join_date FROM members)
SELECT upper(trim(customer_id, E' \t\r\n')) AS customer_id, count(DISTINCT c.customer_id) AS spellings,
       sum(n) AS purchases, min(joined) AS first_join_date
FROM c GROUP BY upper(trim(c.customer_id, E' \t\r\n'))"""

TRACE_REFUNDS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM diner_refunds),
p AS (SELECT customer_id, order_date, product_id, price FROM diner_purchases JOIN menu USING (product_id) WHERE price IS NOT NULL)
SELECT refund_id, r.customer_id, refund_date, amount, count(p.product_id) AS purchases,
       CASE WHEN min(p.product_id) = max(p.product_id) THEN min(p.product_id) END AS product_id
FROM r LEFT JOIN p ON p.customer_id = r.customer_id AND order_date BETWEEN refund_date - {REFUND_DAYS} AND refund_date
                  AND amount IN (price, (price + 1) // 2)
GROUP BY ALL"""

FORGET_DORMANT_CUSTOMERS_SQL = rf"""
WITH a AS (SELECT customer_id, order_date AS seen FROM diner_purchases UNION ALL SELECT customer_id, refund_date FROM diner_refunds
           UNION ALL SELECT customer_id, join_date FROM members),
d AS (SELECT upper(trim(customer_id, E' \t\r\n')) AS code FROM a GROUP BY 1
      HAVING max(seen) < (SELECT max(order_date) FROM diner_purchases) - {DORMANT_DAYS})
SELECT CASE WHEN upper(trim(customer_id, E' \t\r\n')) IN (SELECT code FROM d WHERE code <> '{ANONYMOUS}') THEN '{ANONYMOUS}'
            ELSE customer_id END AS customer_id, order_date, product_id
FROM diner_purchases"""
