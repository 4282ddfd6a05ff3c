"""Kitchen tickets: what goes on every ordered pizza, and what the customer asked for in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.functions.text import strip_quotes_and_spaces
from ovenline.operators import relational as rel

#: Whole numbers between commas, with or without spaces.
ID_LIST = r"^[0-9]+(?: *, *[0-9]+)*\z"
#: Words that mean nothing, in any case, besides null and empty text.
NOTHING = ("", "null", "nan")


def listed_ids(text: Column) -> Column:
    """The distinct topping ids of a stripped list; an empty array for anything else."""
    ids = F.array_distinct(F.array_compact(F.split(F.replace(text, F.lit(" "), F.lit("")), ",").try_cast("array<bigint>")))
    return F.when(text.rlike(ID_LIST), ids).otherwise(F.array().cast("array<bigint>"))


def notes_of(*texts: Column) -> Column:
    """The stripped texts that are neither a list of ids nor nothing."""
    return F.array_compact(F.array(*[F.when(~text.rlike(ID_LIST) & ~F.lower(text).isin(*NOTHING), text) for text in texts]))


def standard_toppings(recipes: DataFrame) -> DataFrame:
    """``pizza_id`` and ``standard``, the topping ids in any of its recipe rows."""
    listed = recipes.select("pizza_id", F.explode(listed_ids(strip_quotes_and_spaces("toppings"))).alias("id"))
    return listed.groupBy("pizza_id").agg(F.collect_set("id").alias("standard"))


def kitchen_tickets(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One ticket per order line: ``order_id``, ``order_time``, ``pizza_name``, ``toppings`` and ``notes``.

    A topping goes on once if standard and once more if extra, minus one if excluded; its name stands on the
    ticket that often, in the order of topping ids.  Lists are empty rather than null.  Lines are never
    regrouped: the menu comes to them by a join on the few products, and topping names as one value.
    """
    menu = names.select("pizza_id", strip_quotes_and_spaces("pizza_name").alias("pizza_name")).join(standard_toppings(recipes), "pizza_id", "full")
    named = F.struct("topping_id", strip_quotes_and_spaces("topping_name"))
    known = toppings.agg(F.map_from_entries(F.collect_list(named)).alias("names")).scalar()
    rows = rel.join_bounded_dimension(lines, menu, "pizza_id", "left").withColumns({
        "_names": known, "_out": strip_quotes_and_spaces("exclusions"), "_in": strip_quotes_and_spaces("extras"),
        "_standard": F.coalesce("standard", F.array().cast("array<bigint>")),
    })
    rows = rows.withColumns({"_less": listed_ids(F.col("_out")), "_more": listed_ids(F.col("_in"))})

    def times(one: Column) -> Column:
        return sum(F.coalesce(F.array_contains(ids, one).cast("int"), F.lit(0)) * sign for ids, sign in (("_standard", 1), ("_more", 1), ("_less", -1)))

    possible = F.filter(F.array_sort(F.array_union("_standard", "_more")), lambda one: F.map_contains_key("_names", one))
    put_on = F.flatten(F.transform(possible, lambda one: F.array_repeat(F.try_element_at("_names", one), times(one))))
    return rows.select("order_id", "order_time", "pizza_name", put_on.alias("toppings"), notes_of(F.col("_out"), F.col("_in")).alias("notes"))


KITCHEN_TICKETS_SQL = r"""
WITH lines AS (
  SELECT row_number() OVER () AS n, *, trim(exclusions, ' ''') AS gone, trim(extras, ' ''') AS more FROM customer_orders
), recipe AS (
  SELECT DISTINCT pizza_id, CAST(trim(unnest(string_split(trim(toppings, ' '''), ','))) AS BIGINT) AS id
  FROM pizza_recipes WHERE regexp_full_match(trim(toppings, ' '''), '[0-9]+( *, *[0-9]+)*')
), changes AS (
  SELECT n, id, 1 AS q FROM lines JOIN recipe USING (pizza_id)
  UNION ALL SELECT DISTINCT n, CAST(trim(unnest(string_split(more, ','))) AS BIGINT), 1 FROM lines WHERE regexp_full_match(more, '[0-9]+( *, *[0-9]+)*')
  UNION ALL SELECT DISTINCT n, CAST(trim(unnest(string_split(gone, ','))) AS BIGINT), -1 FROM lines WHERE regexp_full_match(gone, '[0-9]+( *, *[0-9]+)*')
), put_on AS (
  SELECT n, id, sum(q) AS q FROM changes GROUP BY ALL HAVING sum(q) > 0
), named AS (
  SELECT n, list(trim(topping_name, ' ''') ORDER BY id) AS toppings
  FROM (SELECT n, id, unnest(range(CAST(q AS BIGINT))) FROM put_on) JOIN pizza_toppings ON topping_id = id GROUP BY n
)
SELECT order_id, order_time, trim(pizza_name, ' ''') AS pizza_name, coalesce(toppings, []) AS toppings,
       list_filter([gone, more], lambda x: x IS NOT NULL AND lower(x) NOT IN ('', 'null', 'nan') AND NOT regexp_full_match(x, '[0-9]+( *, *[0-9]+)*')) AS notes
FROM lines LEFT JOIN named USING (n) LEFT JOIN pizza_names USING (pizza_id)
"""


def custom_pizza_popularity(lines: DataFrame, names: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Sets of toppings that customers made up, with how many pizzas and different customers had them.

    A pizza has its standard toppings without the excluded ones, and the extra ones.  Sets that are the
    standard of a product are left out, as are lines of products off the menu.  Returns ``toppings`` (ids
    ascending), ``pizza_count`` and ``customer_count`` (null customers don't count).
    """
    real = toppings.agg(F.collect_set("topping_id").alias("ids")).scalar()
    menu = names.select("pizza_id").join(standard_toppings(recipes), "pizza_id", "left")
    menu = menu.withColumn("_real", real).withColumn("standard", F.array_intersect(F.coalesce("standard", F.array().cast("array<bigint>")), "_real"))
    menu = menu.select("pizza_id", F.sort_array("standard").alias("standard"), "_real")
    out, extra = (listed_ids(strip_quotes_and_spaces(name)) for name in ("exclusions", "extras"))
    rows = rel.join_bounded_dimension(lines, menu, "pizza_id").select("customer_id", "standard", out.alias("out"), F.array_intersect(extra, "_real").alias("extra"))
    # A topping that is both excluded and extra stays as it is: on if standard, else off.
    put_on = F.array_union(F.array_except("standard", "out"), F.array_except("extra", F.array_except("out", "standard")))
    sets = rows.select("customer_id", F.sort_array(put_on).alias("toppings"))
    # Each customer's pizzas are counted first, so a customer with many lines is one row when customers are.
    counts = sets.groupBy("toppings", "customer_id").agg(F.count("*").alias("n")).groupBy("toppings").agg(
        F.sum("n").alias("pizza_count"), F.count("customer_id").alias("customer_count")
    )
    return counts.join(menu.select(F.col("standard").alias("toppings")).distinct(), "toppings", "left_anti")
