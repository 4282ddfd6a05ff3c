"""One account of every order: what was ordered, by whom, and what became of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.text import strip_quotes_and_spaces
from ovenline.functions.tokens import is_delivered


def order_ledger(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order found in either table.

    ``ordered_at`` is its earliest line's time, ``pizzas`` its lines, ``outcome`` tells whether any record was
    delivered, and ``customers``, ``couriers`` (of delivered records) and ``reasons`` (for cancelling) are
    ascending lists of different values.  Both tables are reduced to one row per order before they meet.
    """
    ordered = lines.groupBy("order_id").agg(F.min("order_time").alias("ordered_at"), F.count("*").alias("pizzas"), F.collect_set("customer_id").alias("customers"))
    reason = strip_quotes_and_spaces("cancellation")
    handled = deliveries.groupBy("order_id").agg(
        F.max(is_delivered("duration")).alias("delivered"),
        F.collect_set(F.when(is_delivered("duration"), F.col("runner_id"))).alias("couriers"),
        F.collect_set(F.when(~F.lower(reason).isin("", "null"), reason)).alias("reasons"),
    )
    outcome = F.when(F.col("delivered"), "delivered").when(F.col("delivered").isNull(), "no record").otherwise("not delivered")

    def listed(name: str, of: str):
        return F.sort_array(F.coalesce(name, F.array().cast(f"array<{of}>"))).alias(name)

    return ordered.join(handled, "order_id", "full").select(
        "order_id", "ordered_at", F.coalesce("pizzas", F.lit(0)).alias("pizzas"), listed("customers", "bigint"), outcome.alias("outcome"),
        listed("couriers", "bigint"), listed("reasons", "string"),
    )


ORDER_LEDGER_SQL = """
WITH ordered AS (
  SELECT order_id, min(order_time) AS ordered_at, count(*) AS pizzas,
         list_sort(list(DISTINCT customer_id) FILTER (customer_id IS NOT NULL)) AS customers
  FROM customer_orders GROUP BY 1
), records AS (
  SELECT *, duration IS NOT NULL AND duration NOT IN ('', 'NULL') AS delivered, trim(cancellation, ' ''') AS reason FROM runner_orders
), handled AS (
  SELECT order_id, bool_or(delivered) AS delivered,
         list_sort(list(DISTINCT runner_id) FILTER (delivered AND runner_id IS NOT NULL)) AS couriers,
         list_sort(list(DISTINCT reason) FILTER (lower(reason) NOT IN ('', 'null'))) AS reasons
  FROM records GROUP BY 1
)
SELECT order_id, ordered_at, coalesce(pizzas, 0) AS pizzas, coalesce(customers, []) AS customers,
       CASE WHEN delivered THEN 'delivered' WHEN delivered IS NULL THEN 'no record' ELSE 'not delivered' END AS outcome,
       coalesce(couriers, []) AS couriers, coalesce(reasons, []) AS reasons
FROM ordered FULL JOIN handled USING (order_id)
"""
