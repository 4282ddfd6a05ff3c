"""Schemas of the six raw tables and the report outputs.

Ids are 64-bit integers.  Every free-text field stays a string: distances,
durations and pickup times are typed by hand in the courier app and carry their
own placeholders, so they are only parsed by the functions that need them.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]
)

RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]
)

RUNNERS = T.StructType(
    [
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

PIZZA_NAMES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]
)

PIZZA_RECIPES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("toppings", T.StringType()),
    ]
)

PIZZA_TOPPINGS = T.StructType(
    [
        T.StructField("topping_id", T.LongType()),
        T.StructField("topping_name", T.StringType()),
    ]
)

# The six raw tables, in the order a refresh stages them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}

# Columns holding comma lists of topping ids; staging turns their commas into pipes.
LIST_COLUMNS: dict[str, tuple[str, ...]] = {
    "customer_orders": ("exclusions", "extras"),
    "pizza_recipes": ("toppings",),
}

# Id column of each raw table, used to split parallel reads into ranges.
ID_COLUMNS: dict[str, str] = {
    "customer_orders": "order_id",
    "runner_orders": "order_id",
    "runners": "runner_id",
    "pizza_names": "pizza_id",
    "pizza_recipes": "pizza_id",
    "pizza_toppings": "topping_id",
}


def staging_text_schema(name: str) -> T.StructType:
    """Schema of a staged text table: ids stay bigint, everything else is text.

    Staged folders hold dates and times as text, so a catalog table declared
    over them reads those columns as strings.
    """
    fields = []
    for field in RAW_SCHEMAS[name].fields:
        dtype = field.dataType if isinstance(field.dataType, T.LongType) else T.StringType()
        fields.append(T.StructField(field.name, dtype))
    return T.StructType(fields)
