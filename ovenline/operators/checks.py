"""Rules that raw rows must keep before a refresh, and the rows that break them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.functions.temporal import parse_timestamp_text
from ovenline.operators import relational as rel

#: The faults of a row: each rule that it breaks, with the value that breaks it.
FAULTS = "faults"


def _faults(*rules: tuple[str, Column, str]) -> Column:
    """The rules whose condition holds, as an array of ``rule`` and ``value``."""
    broken = [F.when(fails, F.struct(F.lit(rule).alias("rule"), F.col(value).cast("string").alias("value"))) for rule, fails, value in rules]
    return F.array_compact(F.array(*broken)).alias(FAULTS)


def with_faults(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The order lines, recipes and delivery records with an array ``faults``, empty for good rows.

    * ``unknown_product``: a line's or recipe's ``pizza_id`` isn't in ``pizza_names``;
    * ``unknown_order``: a record's ``order_id`` isn't in ``customer_orders``;
    * ``unknown_courier``: a record's ``runner_id`` isn't in ``runners``;
    * ``pickup_before_order``: a record's pickup is earlier than the earliest time of its order.

    Null ids are unknown.  No row is regrouped: what a rule looks up has one row per id.
    """
    found = F.lit(True)
    products = raw["pizza_names"].select("pizza_id").distinct().withColumn("_product", found)
    couriers = raw["runners"].select("runner_id").distinct().withColumn("_courier", found)
    orders = raw["customer_orders"].groupBy("order_id").agg(F.min("order_time").alias("_ordered")).withColumn("_order", found)
    checked = {}
    for name in ("customer_orders", "pizza_recipes"):
        rows = rel.join_bounded_dimension(raw[name], products, "pizza_id", "left")
        checked[name] = rows.select(*raw[name].columns, _faults(("unknown_product", F.col("_product").isNull(), "pizza_id")))
    deliveries = raw["runner_orders"]
    rows = rel.join_bounded_dimension(deliveries.join(orders, "order_id", "left"), couriers, "runner_id", "left")
    early = F.coalesce(parse_timestamp_text("pickup_time") < F.col("_ordered"), F.lit(False))
    checked["runner_orders"] = rows.select(*deliveries.columns, _faults(
        ("unknown_order", F.col("_order").isNull(), "order_id"),
        ("unknown_courier", F.col("_courier").isNull(), "runner_id"),
        ("pickup_before_order", early, "pickup_time"),
    ))
    return checked


def broken_rules(rows: DataFrame, table_name: str) -> DataFrame:
    """One row per row and rule that it breaks: ``table_name``, ``rule``, ``id`` (of the order or recipe) and ``value``."""
    key = "pizza_id" if table_name == "pizza_recipes" else "order_id"
    return rows.select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"), F.explode(FAULTS).alias("fault")).select(
        "table_name", "fault.rule", "id", "fault.value"
    )


BROKEN_RULES_SQL = r"""
WITH firsts AS (
  SELECT order_id, min(order_time) AS ordered FROM customer_orders GROUP BY 1
), records AS (
  SELECT r.*, CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(pickup_time AS TIMESTAMP) END < ordered AS early
  FROM runner_orders r LEFT JOIN firsts USING (order_id)
)
SELECT 'customer_orders' AS table_name, 'unknown_product' AS rule, order_id AS id, CAST(pizza_id AS VARCHAR) AS value
FROM customer_orders WHERE pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL
SELECT 'pizza_recipes', 'unknown_product', pizza_id, CAST(pizza_id AS VARCHAR)
FROM pizza_recipes WHERE pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL
SELECT 'runner_orders', 'unknown_order', order_id, CAST(order_id AS VARCHAR) FROM records WHERE order_id NOT IN (SELECT order_id FROM customer_orders)
UNION ALL
SELECT 'runner_orders', 'unknown_courier', order_id, CAST(runner_id AS VARCHAR)
FROM records WHERE runner_id IS NULL OR runner_id NOT IN (SELECT runner_id FROM runners)
UNION ALL
SELECT 'runner_orders', 'pickup_before_order', order_id, pickup_time FROM records WHERE early
"""
