"""Delivered records and delivered order lines.

A line is delivered once for every delivered record of its order: an order
handed to two couriers who both delivered counts its lines twice, exactly as a
plain inner join does.  Both sides are hash-partitioned on ``order_id``, one
exchange each.  The join is a plain shuffle join on purpose: adaptive
execution can then split the partition of an order that holds a large share of
the lines (skew-join handling needs plain shuffles under both sides).  Neither
side is forced into a broadcast: the delivery table grows with the orders, and
the planner (or adaptive execution, from measured sizes) only broadcasts a
side that is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.tokens import is_delivered


def delivered_records(deliveries: DataFrame) -> DataFrame:
    """Delivery records whose duration is present; all columns, repeated rows kept."""
    return deliveries.where(is_delivered("duration"))


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every pairing of a line with a delivered record of its order (inner equi-join).

    Returns the line's columns; a line appears once per delivered record.
    """
    keys = delivered_records(deliveries).select("order_id")
    return lines.join(keys, "order_id", "inner")


def delivered_lines_semi(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order has at least one delivered record, each line once."""
    keys = delivered_records(deliveries).select("order_id")
    return lines.join(keys, "order_id", "left_semi")


def delivered_lines_with_records(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines joined with their delivered records, one ``order_id`` column, then the record's columns."""
    return lines.join(delivered_records(deliveries), "order_id", "inner")


def delivered_counts_per_order(deliveries: DataFrame) -> DataFrame:
    """``order_id`` and ``weight``: the number of delivered records of each order.

    Partial aggregation runs before the shuffle, so an order with many records
    is combined map-side.
    """
    return (
        delivered_records(deliveries)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


# SQL statements of the three join forms over tables named after the raw tables.
JOIN_DELIVERED_INNER_SQL = """
SELECT c.* FROM customer_orders c
JOIN (SELECT order_id FROM runner_orders
      WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')) d ON c.order_id = d.order_id
"""

JOIN_DELIVERED_SEMI_SQL = """
SELECT c.* FROM customer_orders c
WHERE c.order_id IN (SELECT order_id FROM runner_orders
                     WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL'))
"""

JOIN_DROP_DUPLICATE_KEY_SQL = """
SELECT c.order_id, c.customer_id, c.pizza_id, c.exclusions, c.extras, c.order_time,
       d.runner_id, d.pickup_time, d.distance, d.duration, d.cancellation
FROM customer_orders c
JOIN runner_orders d ON c.order_id = d.order_id
WHERE d.duration IS NOT NULL AND d.duration NOT IN ('', 'NULL')
"""

FILTER_DELIVERED_SQL = """
SELECT * FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
"""
