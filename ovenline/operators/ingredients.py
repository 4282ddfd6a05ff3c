"""Ingredient analytics: which toppings customers add and remove, and how much of each is used.

Changes are parsed from the order lines' ``exclusions`` and ``extras`` text:
split at commas, each piece stripped of spaces and single quotes, whole
numbers kept as topping ids (notes and absent-value tokens hold none).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.functions.text import strip_quotes_and_spaces, topping_ids
from ovenline.operators import relational as rel
from ovenline.operators.delivery import delivered_lines


def topping_names(toppings: DataFrame) -> DataFrame:
    """``topping_id`` and its cleaned name."""
    return toppings.select("topping_id", strip_quotes_and_spaces("topping_name").alias("topping_name"))


def topping_change_counts(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per change (``exclusion`` or ``extra``) and topping: how often it is listed over all lines."""
    listed = lines.select(
        F.explode(
            F.array(
                F.struct(F.lit("exclusion").alias("change"), topping_ids("exclusions", True).alias("ids")),
                F.struct(F.lit("extra").alias("change"), topping_ids("extras", True).alias("ids")),
            )
        ).alias("c")
    ).select("c.change", F.explode("c.ids").alias("topping_id"))
    counts = listed.groupBy("change", "topping_id").agg(F.count(F.lit(1)).alias("times"))
    return counts.join(topping_names(toppings), "topping_id", "left").select(
        "change", "topping_id", "topping_name", "times"
    )


TOPPING_CHANGE_COUNTS_SQL = r"""
WITH pieces AS (
  SELECT 'exclusion' AS change, trim(unnest(string_split(exclusions, ',')), ' ''') AS piece FROM customer_orders
  UNION ALL
  SELECT 'extra', trim(unnest(string_split(extras, ',')), ' ''') FROM customer_orders
), counts AS (
  SELECT change, CAST(piece AS BIGINT) AS topping_id, count(*) AS times
  FROM pieces WHERE regexp_full_match(piece, '[0-9]+') GROUP BY 1, 2
)
SELECT c.change, c.topping_id, regexp_replace(t.topping_name, '^[ '']+|[ '']+$', '', 'g') AS topping_name, c.times
FROM counts c LEFT JOIN pizza_toppings t ON c.topping_id = t.topping_id
"""


def recipe_arrays(recipes: DataFrame) -> DataFrame:
    """``pizza_id`` and the distinct topping ids of its standard recipe (a repeated recipe row adds none)."""
    return (
        recipes.select("pizza_id", F.explode(topping_ids("toppings")).alias("topping_id"))
        .groupBy("pizza_id")
        .agg(F.array_distinct(F.collect_list("topping_id")).alias("recipe"))
    )


def ingredient_usage(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Total quantity of each topping used in delivered pizzas, largest first.

    Per delivered pizza, a topping's quantity is 1 if the recipe has it, plus
    each time it is listed as an extra, minus each time it is listed as an
    exclusion, and never below zero.  The arithmetic runs on arrays inside
    each row (one row per candidate topping), so no per-pizza key or grouping
    is needed; only the final per-topping counts are shuffled (after map-side
    combining).  Only native array functions are used (no per-element
    lambdas), so the work stays in generated code.
    """
    paired = delivered_lines(lines, deliveries).select(
        "pizza_id", topping_ids("extras", True).alias("extra_ids"), topping_ids("exclusions", True).alias("excluded_ids")
    )
    with_recipe = rel.join_bounded_dimension(paired, recipe_arrays(recipes), "pizza_id", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<bigint>"))
    )

    def occurrences(array_col: str) -> Column:
        # How often the exploded topping appears in the list, without a per-element lambda.
        return F.size(array_col) - F.size(F.array_remove(F.col(array_col), F.col("topping_id")))

    candidates = with_recipe.select(
        "recipe", "extra_ids", "excluded_ids",
        F.explode(F.array_distinct(F.concat("recipe", "extra_ids"))).alias("topping_id"),
    )
    used = candidates.select(
        "topping_id",
        F.greatest(
            F.lit(0),
            F.array_contains("recipe", F.col("topping_id")).cast("int")
            + occurrences("extra_ids")
            - occurrences("excluded_ids"),
        ).alias("quantity"),
    )
    totals = used.groupBy("topping_id").agg(F.sum("quantity").cast("bigint").alias("quantity")).where(
        F.col("quantity") > 0
    )
    return (
        totals.join(topping_names(toppings), "topping_id", "left")
        .select("topping_id", "topping_name", "quantity")
        .orderBy(F.col("quantity").desc(), F.col("topping_id").asc())
    )


INGREDIENT_USAGE_SQL = r"""
WITH recipe AS (
  SELECT pizza_id, list(DISTINCT CAST(p AS BIGINT)) AS rec
  FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ',')), ' ') AS p FROM pizza_recipes)
  WHERE regexp_full_match(p, '[0-9]+') GROUP BY pizza_id
), delivered_lines AS (
  SELECT c.* FROM customer_orders c
  JOIN runner_orders d ON c.order_id = d.order_id
  WHERE d.duration IS NOT NULL AND d.duration NOT IN ('', 'NULL')
), lines_x AS (
  SELECT row_number() OVER () AS line_key, coalesce(r.rec, []) AS rec,
         [CAST(x AS BIGINT) FOR x IN list_transform(string_split(coalesce(l.extras, ''), ','), lambda s: trim(s, ' '''))
          IF regexp_full_match(x, '[0-9]+')] AS ext,
         [CAST(x AS BIGINT) FOR x IN list_transform(string_split(coalesce(l.exclusions, ''), ','), lambda s: trim(s, ' '''))
          IF regexp_full_match(x, '[0-9]+')] AS exc
  FROM delivered_lines l LEFT JOIN recipe r ON l.pizza_id = r.pizza_id
), contributions AS (
  SELECT line_key, unnest(rec) AS t, 1 AS q FROM lines_x
  UNION ALL SELECT line_key, unnest(ext), 1 FROM lines_x
  UNION ALL SELECT line_key, unnest(exc), -1 FROM lines_x
), per_line AS (
  SELECT line_key, t, greatest(sum(q), 0) AS qty FROM contributions GROUP BY line_key, t
), totals AS (
  SELECT t AS topping_id, CAST(sum(qty) AS BIGINT) AS quantity FROM per_line GROUP BY t HAVING sum(qty) > 0
)
SELECT totals.topping_id, regexp_replace(pt.topping_name, '^[ '']+|[ '']+$', '', 'g') AS topping_name, totals.quantity
FROM totals LEFT JOIN pizza_toppings pt ON totals.topping_id = pt.topping_id
ORDER BY quantity DESC, topping_id
"""
