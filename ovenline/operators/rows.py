"""Row-level derived tables: flags, labels, time parts, text forms and parsed measures.

Each is a single projection (or a projection plus filter) over one scan, so it
runs inside one whole-stage-codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.temporal import (
    day_of_week,
    hour_of_day,
    parse_timestamp_text,
    timestamp_text,
    week_of_year,
)
from ovenline.functions.text import distance_km, duration_min, pipe_lists
from ovenline.functions.tokens import (
    any_change_label,
    both_changes_label,
    no_exclusions,
    no_extras,
)

LINE_COLUMNS = ("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def flag_no_exclusions(lines: DataFrame) -> DataFrame:
    """``order_id``, ``exclusions`` and ``no_exclusions`` of every line."""
    return lines.select("order_id", "exclusions", no_exclusions().alias("no_exclusions"))


FLAG_NO_EXCLUSIONS_SQL = """
SELECT order_id, exclusions, coalesce(exclusions, '') IN ('', '''null''') AS no_exclusions
FROM customer_orders
"""


def flag_no_extras(lines: DataFrame) -> DataFrame:
    """``order_id``, ``extras`` and ``no_extras`` of every line."""
    return lines.select("order_id", "extras", no_extras().alias("no_extras"))


FLAG_NO_EXTRAS_SQL = """
SELECT order_id, extras, coalesce(extras, '') IN ('', '''null''', '''NaN''') AS no_extras
FROM customer_orders
"""


def label_any_change(lines: DataFrame) -> DataFrame:
    """Every line plus ``ischange``: change when it has any exclusion or extra."""
    return lines.select(*LINE_COLUMNS, any_change_label().alias("ischange"))


LABEL_ANY_CHANGE_SQL = """
SELECT *, CASE WHEN coalesce(exclusions, '') IN ('', '''null''')
                AND coalesce(extras, '') IN ('', '''null''', '''NaN''')
               THEN 'nochange' ELSE 'change' END AS ischange
FROM customer_orders
"""


def label_both_changes(lines: DataFrame) -> DataFrame:
    """Every line plus ``ischange``: change only when it has an exclusion and an extra."""
    return lines.select(*LINE_COLUMNS, both_changes_label().alias("ischange"))


LABEL_BOTH_CHANGES_SQL = """
SELECT *, CASE WHEN coalesce(exclusions, '') NOT IN ('', '''null''')
                AND coalesce(extras, '') NOT IN ('', '''null''', '''NaN''')
               THEN 'change' ELSE 'nochange' END AS ischange
FROM customer_orders
"""


def filter_on_label(lines: DataFrame, value: str = "change") -> DataFrame:
    """Lines whose both-changes label equals ``value``.  The label folds into a plain predicate."""
    return label_both_changes(lines).where(F.col("ischange") == F.lit(value))


FILTER_ON_LABEL_SQL = """
SELECT *, 'change' AS ischange FROM customer_orders
WHERE coalesce(exclusions, '') NOT IN ('', '''null''')
  AND coalesce(extras, '') NOT IN ('', '''null''', '''NaN''')
"""


def project_columns(lines: DataFrame, columns=("order_id", "customer_id", "pizza_id")) -> DataFrame:
    """Keep some columns; rows that become identical all stay."""
    return lines.select(*columns)


PROJECT_COLUMNS_SQL = "SELECT order_id, customer_id, pizza_id FROM customer_orders"


def hour_of_day_rows(lines: DataFrame) -> DataFrame:
    """``order_id``, ``order_time`` and its ``order_hour`` for every line."""
    return lines.select("order_id", "order_time", hour_of_day("order_time").alias("order_hour"))


HOUR_OF_DAY_SQL = (
    "SELECT order_id, order_time, CAST(hour(order_time) AS INTEGER) AS order_hour FROM customer_orders"
)


def day_of_week_rows(lines: DataFrame) -> DataFrame:
    """``order_id``, ``order_time`` and its ``day_of_week`` (1 = Sunday) for every line."""
    return lines.select("order_id", "order_time", day_of_week("order_time").alias("day_of_week"))


DAY_OF_WEEK_SQL = (
    "SELECT order_id, order_time, CAST(dayofweek(order_time) + 1 AS INTEGER) AS day_of_week "
    "FROM customer_orders"
)


def week_of_year_rows(lines: DataFrame) -> DataFrame:
    """``order_id``, ``order_time`` and its ISO ``week_of_year`` for every line."""
    return lines.select("order_id", "order_time", week_of_year("order_time").alias("week_of_year"))


WEEK_OF_YEAR_SQL = (
    "SELECT order_id, order_time, CAST(weekofyear(order_time) AS INTEGER) AS week_of_year "
    "FROM customer_orders"
)


def order_time_text(lines: DataFrame) -> DataFrame:
    """``order_id`` and the order time as text for every line."""
    return lines.select("order_id", timestamp_text("order_time").alias("order_time"))


TEMPORAL_TO_STRING_SQL = "SELECT order_id, CAST(order_time AS VARCHAR) AS order_time FROM customer_orders"


def pickup_times(deliveries: DataFrame) -> DataFrame:
    """Pickup text and its strict parse; placeholders and impossible values become null."""
    return deliveries.select(
        "order_id", "pickup_time", parse_timestamp_text("pickup_time").alias("pickup_ts")
    )


PARSE_TIMESTAMP_SQL = r"""
SELECT order_id, pickup_time,
       CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_ts
FROM runner_orders
"""


def delivery_measures(deliveries: DataFrame) -> DataFrame:
    """Distance in km and duration in minutes, parsed from the typed text; null when unparseable."""
    return deliveries.select(
        "order_id",
        "runner_id",
        distance_km("distance").alias("distance_km"),
        duration_min("duration").alias("duration_min"),
    )


def list_delimiters_replaced(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Lines and recipe rows with every comma in their lists replaced by a pipe."""
    null_text = F.lit(None).cast("string")
    line_rows = lines.select(
        F.lit("customer_orders").alias("source"),
        F.col("order_id").alias("id"),
        pipe_lists("exclusions").alias("exclusions"),
        pipe_lists("extras").alias("extras"),
        null_text.alias("toppings"),
    )
    recipe_rows = recipes.select(
        F.lit("pizza_recipes").alias("source"),
        F.col("pizza_id").alias("id"),
        null_text.alias("exclusions"),
        null_text.alias("extras"),
        pipe_lists("toppings").alias("toppings"),
    )
    return line_rows.unionByName(recipe_rows)


REPLACE_LIST_DELIMITER_SQL = """
SELECT 'customer_orders' AS source, order_id AS id, replace(exclusions, ',', '|') AS exclusions,
       replace(extras, ',', '|') AS extras, CAST(NULL AS VARCHAR) AS toppings
FROM customer_orders
UNION ALL
SELECT 'pizza_recipes', pizza_id, NULL, NULL, replace(toppings, ',', '|') FROM pizza_recipes
"""
