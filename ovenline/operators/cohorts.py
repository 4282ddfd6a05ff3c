"""How customers come back, and how the shop has grown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.tokens import is_delivered


def customer_retention_cohorts(lines: DataFrame) -> DataFrame:
    """Per month of customers' first order and number of months since, how many and what share of them ordered.

    One scan reduces the lines to the months of each customer; the first month is found among those.
    """
    month = F.trunc(F.col("order_time").cast("date"), "month")
    months = lines.where("customer_id IS NOT NULL AND order_time IS NOT NULL").select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count("*").alias("active_customers"))
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_later"))
    return active.withColumn("retention", F.col("active_customers") / size)


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH known AS (
  SELECT customer_id, date_trunc('month', order_time) AS month FROM customer_orders WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS first FROM known GROUP BY 1
), sizes AS (
  SELECT first, count(*) AS size FROM cohorts GROUP BY 1
)
SELECT CAST(first AS DATE) AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS months_later,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(size) AS retention
FROM known JOIN cohorts USING (customer_id) JOIN sizes USING (first) GROUP BY ALL
"""


def daily_headline_history(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day with orders, the shop's totals as they stood at its end.

    A customer or order counts from the first day it appears.  Lines are counted per order and day before
    they meet the delivery records, which are counted per order, and running sums go over days only.
    """
    timed = lines.where("order_time IS NOT NULL").select("customer_id", "order_id", F.col("order_time").cast("date").alias("day"))
    new_customers = timed.groupBy("customer_id").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("customers"))
    per_order = timed.groupBy("order_id", "day").agg(F.count("*").alias("pizzas"))
    records = deliveries.where(is_delivered("duration")).groupBy("order_id").agg(F.count("*").alias("records"))
    first_day = F.min("day").over(Window.partitionBy("order_id")) == F.col("day")
    days = per_order.withColumn("new", first_day.cast("int")).join(records, "order_id", "left").groupBy("day").agg(
        F.sum("pizzas").alias("pizzas"), F.sum("new").alias("orders"), F.sum(F.col("pizzas") * F.coalesce("records", F.lit(0))).alias("delivered")
    )
    so_far = Window.orderBy("day")  # one row per calendar day
    totals = {"pizza_order_count": "pizzas", "unique_customer_count": "customers", "unique_order_count": "orders", "delivered_pizza_count": "delivered"}
    return days.join(new_customers, "day", "left").select("day", *[F.sum(F.coalesce(of, F.lit(0))).over(so_far).alias(name) for name, of in totals.items()])


DAILY_HEADLINE_HISTORY_SQL = """
WITH timed AS (
  SELECT *, CAST(order_time AS DATE) AS day FROM customer_orders WHERE order_time IS NOT NULL
), records AS (
  SELECT order_id, count(*) AS records FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL') GROUP BY 1
), days AS (
  SELECT day, count(*) AS pizzas, sum(coalesce(records, 0)) AS delivered FROM timed LEFT JOIN records USING (order_id) GROUP BY 1
), customers AS (
  SELECT day, count(*) AS n FROM (SELECT customer_id, min(day) AS day FROM timed GROUP BY 1) GROUP BY 1
), orders AS (
  SELECT day, count(*) AS n FROM (SELECT order_id, min(day) AS day FROM timed GROUP BY 1) GROUP BY 1
)
SELECT day, CAST(sum(pizzas) OVER w AS BIGINT) AS pizza_order_count, CAST(sum(coalesce(customers.n, 0)) OVER w AS BIGINT) AS unique_customer_count,
       CAST(sum(coalesce(orders.n, 0)) OVER w AS BIGINT) AS unique_order_count, CAST(sum(delivered) OVER w AS BIGINT) AS delivered_pizza_count
FROM days LEFT JOIN customers USING (day) LEFT JOIN orders USING (day) WINDOW w AS (ORDER BY day)
"""
