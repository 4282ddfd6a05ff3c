"""Counts, sums, sorts and top-k over the order lines and delivery records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.tokens import is_delivered
from ovenline.operators import relational as rel
from ovenline.operators.reports import PRODUCT_COLUMNS


def delivery_record_count(deliveries: DataFrame) -> DataFrame:
    """All delivery records, duplicates and undelivered ones included."""
    return rel.count_rows(deliveries, "count")


COUNT_ROWS_SQL = 'SELECT count(*) AS "count" FROM runner_orders'


def distinct_couriers(deliveries: DataFrame) -> DataFrame:
    """Distinct ``runner_id`` values in the delivery records; null counts as a value."""
    return rel.count_distinct_with_null(deliveries, "runner_id", "count")


COUNT_DISTINCT_VALUES_SQL = 'SELECT count(*) AS "count" FROM (SELECT DISTINCT runner_id FROM runner_orders)'


def lines_per_customer(lines: DataFrame) -> DataFrame:
    """Order lines per customer.  One customer may hold a large share of the lines; the
    partial aggregation before the shuffle reduces it to one row per task."""
    return rel.group_count(lines, "customer_id")


GROUP_COUNT_SQL = 'SELECT customer_id, count(*) AS "count" FROM customer_orders GROUP BY customer_id'


def lines_per_customer_and_product(lines: DataFrame) -> DataFrame:
    """Order lines per (customer, product) pair; nulls form their own values."""
    return rel.group_count(lines, "customer_id", "pizza_id")


GROUP_COUNT_MULTI_KEY_SQL = (
    'SELECT customer_id, pizza_id, count(*) AS "count" FROM customer_orders GROUP BY customer_id, pizza_id'
)


def product_indicator_sums(lines: DataFrame, products: dict[str, int] | None = None) -> DataFrame:
    """Per order, the number of lines of each listed product: 0/1 indicators summed."""
    products = products or PRODUCT_COLUMNS
    flagged = rel.indicator_columns(lines.select("order_id", "pizza_id"), "pizza_id", products)
    return rel.group_sum(flagged, "order_id", list(products))


GROUP_SUM_SQL = """
SELECT order_id,
       count(*) FILTER (WHERE pizza_id = 1) AS Meat_Lovers_count,
       count(*) FILTER (WHERE pizza_id = 2) AS Vegetarian_count
FROM customer_orders GROUP BY order_id
"""


def headline_counts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One typed row: line, delivery-record and delivered-record counts; zeros on empty input.

    Both tables are scanned once and combined by a union into a single
    aggregation, so no join of the two is needed.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = lines.select(one.alias("l"), zero.alias("d"), zero.alias("dd")).unionByName(
        deliveries.select(zero.alias("l"), one.alias("d"), is_delivered("duration").cast("bigint").alias("dd"))
    )
    return parts.agg(
        F.coalesce(F.sum("l"), zero).alias("line_count"),
        F.coalesce(F.sum("d"), zero).alias("delivery_count"),
        F.coalesce(F.sum("dd"), zero).alias("delivered_count"),
    )


SCALAR_RESULT_TABLE_SQL = """
SELECT (SELECT count(*) FROM customer_orders) AS line_count,
       (SELECT count(*) FROM runner_orders) AS delivery_count,
       (SELECT count(*) FROM runner_orders
         WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')) AS delivered_count
"""


def busiest_customer(lines: DataFrame) -> DataFrame:
    """The customer with the most lines; ties go to the lowest id.  No row when no line has a customer."""
    counts = rel.group_count(lines.where(F.col("customer_id").isNotNull()), "customer_id")
    return rel.top_one(counts, "count", "customer_id")


TOP_ONE_SQL = """
SELECT customer_id, count(*) AS "count" FROM customer_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id ORDER BY 2 DESC, 1 LIMIT 1
"""


def deliveries_by_courier_and_order(deliveries: DataFrame) -> DataFrame:
    """``runner_id``, ``order_id`` of every record, sorted ascending, nulls first."""
    return rel.sort_ascending(deliveries.select("runner_id", "order_id"), "runner_id", "order_id")


SORT_MULTI_KEY_SQL = (
    "SELECT runner_id, order_id FROM runner_orders ORDER BY runner_id NULLS FIRST, order_id NULLS FIRST"
)


def customer_repeat_orders(lines: DataFrame) -> DataFrame:
    """Per known customer: orders placed, first and last order day, and average days between orders.

    Orders are de-duplicated per (customer, order) before counting, which
    spreads a customer holding many lines over many shuffle keys.  The
    average gap is the span between first and last order day divided by the
    number of gaps (4 decimals); null for a customer with one order.
    """
    orders = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min(F.to_date("order_time")).alias("order_day"))
    )
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_day").alias("first_order_day"),
        F.max("order_day").alias("last_order_day"),
    )
    gaps = F.col("orders") - F.lit(1)
    return per_customer.withColumn(
        "avg_days_between_orders",
        F.when(gaps > 0, F.round(F.datediff("last_order_day", "first_order_day") / gaps, 4)),
    )


CUSTOMER_REPEAT_ORDERS_SQL = """
WITH orders AS (
  SELECT customer_id, order_id, min(CAST(order_time AS DATE)) AS order_day
  FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id
), per_customer AS (
  SELECT customer_id, count(*) AS orders, min(order_day) AS first_order_day, max(order_day) AS last_order_day
  FROM orders GROUP BY customer_id
)
SELECT customer_id, orders, first_order_day, last_order_day,
       CASE WHEN orders > 1 THEN round(date_diff('day', first_order_day, last_order_day) / (orders - 1), 4) END
         AS avg_days_between_orders
FROM per_customer
"""
