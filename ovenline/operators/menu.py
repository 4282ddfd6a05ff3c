"""Menu lookups: product names and recipe toppings.

The menu tables are small dimensions.  Joins against them are left to the
planner, which broadcasts a side only when its measured size is under the
broadcast threshold; lookups are done after aggregation, so the large side is
reduced to one row per product before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.text import strip_quotes_and_spaces, topping_ids
from ovenline.operators.delivery import delivered_lines


def product_names(names: DataFrame) -> DataFrame:
    """``pizza_id`` and its cleaned display name."""
    return names.select("pizza_id", strip_quotes_and_spaces("pizza_name").alias("pizza_name"))


def product_name_lookup(lines: DataFrame, deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas per product, with the product's display name (null when not on the menu)."""
    counts = delivered_lines(lines, deliveries).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(product_names(names), "pizza_id", "left").select("pizza_id", "pizza_name", "count")


PRODUCT_NAME_LOOKUP_SQL = """
WITH delivered AS (
  SELECT order_id FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
), counts AS (
  SELECT c.pizza_id, count(*) AS "count"
  FROM customer_orders c JOIN delivered d ON c.order_id = d.order_id GROUP BY c.pizza_id
)
SELECT counts.pizza_id, regexp_replace(n.pizza_name, '^[ '']+|[ '']+$', '', 'g') AS pizza_name, counts."count"
FROM counts LEFT JOIN pizza_names n ON counts.pizza_id = n.pizza_id
"""


def recipe_toppings(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per distinct (product, topping) of the standard recipes, with the topping's name."""
    pairs = (
        recipes.select("pizza_id", F.explode(topping_ids("toppings")).alias("topping_id"))
        .where(F.col("topping_id").isNotNull())
        .distinct()
    )
    names = toppings.select("topping_id", strip_quotes_and_spaces("topping_name").alias("topping_name"))
    return pairs.join(names, "topping_id", "left").select("pizza_id", "topping_id", "topping_name")


RECIPE_TOPPINGS_EXPLODED_SQL = """
WITH pieces AS (
  SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS piece FROM pizza_recipes
), pairs AS (
  SELECT DISTINCT pizza_id, CAST(piece AS BIGINT) AS topping_id
  FROM pieces WHERE regexp_full_match(piece, '[0-9]+')
)
SELECT p.pizza_id, p.topping_id, regexp_replace(t.topping_name, '^[ '']+|[ '']+$', '', 'g') AS topping_name
FROM pairs p LEFT JOIN pizza_toppings t ON p.topping_id = t.topping_id
"""
