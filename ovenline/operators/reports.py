"""The delivery reports, as DataFrame plans over order lines and delivery records.

``lines`` is the ``customer_orders`` table (one row per pizza ordered) and
``deliveries`` the ``runner_orders`` table (one row per order handed to a
courier).  Reports over delivered pizzas count the rows of
:func:`~ovenline.operators.delivery.delivered_lines`, one row per pairing of a
line with a delivered record of its order.  That join has plain shuffles on
both sides, so adaptive execution can split the partition of an order holding
many lines; reports that group by order instead count lines per order before
joining (see :func:`delivered_pizzas_per_order`).

Each report has a SQL statement stating the same result over tables registered
under their raw names (``*_SQL`` constants); the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.temporal import day_of_week, hour_of_day, timestamp_text, week_of_year
from ovenline.functions.text import pipe_lists
from ovenline.functions.tokens import any_change_label, has_both_changes
from ovenline.operators import relational as rel
from ovenline.operators.delivery import delivered_counts_per_order, delivered_lines, delivered_records

# Products counted by the per-customer product report: report column -> pizza_id.
PRODUCT_COLUMNS = {"Meat_Lovers_count": 1, "Vegetarian_count": 2}

# Shared SQL definitions of delivered records and lines, for the statements below.
DELIVERED_LINES_CTE = """
WITH delivered AS (
  SELECT * FROM runner_orders
  WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
), delivered_lines AS (
  SELECT c.*,
         coalesce(c.exclusions, '') NOT IN ('', '''null''') AS has_exclusions,
         coalesce(c.extras, '') NOT IN ('', '''null''', '''NaN''') AS has_extras
  FROM customer_orders c JOIN delivered d ON c.order_id = d.order_id
)
"""


def _count(name: str = "count"):
    return F.count(F.lit(1)).alias(name)


def pizza_order_count(lines: DataFrame) -> DataFrame:
    """All pizzas ordered, cancelled or not: one row, ``count``."""
    return rel.count_rows(lines, "count")


PIZZA_ORDER_COUNT_SQL = 'SELECT count(*) AS "count" FROM customer_orders'


def unique_customer_count(lines: DataFrame) -> DataFrame:
    """Distinct customers; a null customer counts as one more value."""
    return rel.count_distinct_with_null(lines, "customer_id", "unique_customer_count")


UNIQUE_CUSTOMER_COUNT_SQL = (
    "SELECT count(*) AS unique_customer_count FROM (SELECT DISTINCT customer_id FROM customer_orders)"
)


def unique_order_count(lines: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return lines.agg(F.count_distinct("order_id").alias("unique_order_count"))


UNIQUE_ORDER_COUNT_SQL = "SELECT count(DISTINCT order_id) AS unique_order_count FROM customer_orders"


def successful_order_by_runner(deliveries: DataFrame) -> DataFrame:
    """Delivered records per courier; the courier register is not read."""
    return rel.group_count(delivered_records(deliveries), "runner_id")


SUCCESSFUL_ORDER_BY_RUNNER_SQL = """
SELECT runner_id, count(*) AS "count" FROM runner_orders
WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
GROUP BY runner_id
"""


def type_pizza_delivered(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per product id (names are not looked up)."""
    return delivered_by_product(delivered_lines(lines, deliveries))


def delivered_by_product(paired: DataFrame) -> DataFrame:
    """Delivered pizzas per product id, from delivered pairings."""
    return paired.groupBy("pizza_id").agg(_count())


TYPE_PIZZA_DELIVERED_SQL = (
    DELIVERED_LINES_CTE + 'SELECT pizza_id, count(*) AS "count" FROM delivered_lines GROUP BY pizza_id'
)


def pizza_type_ordercount(lines: DataFrame, products: dict[str, int] | None = None) -> DataFrame:
    """Per customer, lines of each listed product, delivered or not; zero when none."""
    products = products or PRODUCT_COLUMNS
    return lines.groupBy("customer_id").agg(
        *[F.count_if(F.col("pizza_id") == F.lit(pid)).alias(name) for name, pid in products.items()]
    )


PIZZA_TYPE_ORDERCOUNT_SQL = """
SELECT customer_id,
       count(*) FILTER (WHERE pizza_id = 1) AS Meat_Lovers_count,
       count(*) FILTER (WHERE pizza_id = 2) AS Vegetarian_count
FROM customer_orders GROUP BY customer_id
"""


def delivered_pizzas_per_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``order_id``, ``count``: delivered pizzas of each order with any.

    Lines are counted per order before the join, so even an order holding a
    large share of all lines reaches the join as one row per task; both join
    sides are then aggregates partitioned on ``order_id`` and the join adds
    no exchange.  count = lines of the order x its delivered records.
    """
    lines_per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return lines_per_order.join(delivered_counts_per_order(deliveries), "order_id").select(
        "order_id", (F.col("lines") * F.col("weight")).cast("bigint").alias("count")
    )


def delivered_order_sizes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How many delivered orders have 1, 2, ... delivered pizzas: ``pizzas``, ``orders``."""
    per_order = delivered_pizzas_per_order(lines, deliveries)
    return per_order.groupBy(F.col("count").alias("pizzas")).agg(_count("orders"))


DELIVERED_ORDER_SIZES_SQL = (
    DELIVERED_LINES_CTE
    + """SELECT pizzas, count(*) AS orders
FROM (SELECT order_id, count(*) AS pizzas FROM delivered_lines GROUP BY order_id) GROUP BY pizzas"""
)


def per_order_counts(paired: DataFrame) -> DataFrame:
    """Delivered pizzas per order, from delivered pairings."""
    return paired.groupBy("order_id").agg(_count())


def max_delivery_pizza_count(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The delivered order with the most delivered pizzas; ties go to the lowest order_id."""
    return rel.top_one(delivered_pizzas_per_order(lines, deliveries), "count", "order_id")


def busiest_order(paired: DataFrame) -> DataFrame:
    """The order with the most delivered pizzas (lowest id on ties), from delivered pairings."""
    return rel.top_one(per_order_counts(paired), "count", "order_id")


MAX_DELIVERY_PIZZA_COUNT_SQL = (
    DELIVERED_LINES_CTE
    + 'SELECT order_id, count(*) AS "count" FROM delivered_lines GROUP BY order_id ORDER BY 2 DESC, 1 LIMIT 1'
)


def sort_descending(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders ranked by delivered pizzas, largest first (equal counts by order id)."""
    return rel.sort_descending(delivered_pizzas_per_order(lines, deliveries), "count", spread_by="order_id")


SORT_DESCENDING_SQL = (
    DELIVERED_LINES_CTE + 'SELECT order_id, count(*) AS "count" FROM delivered_lines GROUP BY order_id'
)


def order_with_change_nochange(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with at least one change and with none (long form)."""
    return changes_per_customer(delivered_lines(lines, deliveries))


def changes_per_customer(paired: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas with and without a change, from delivered pairings."""
    return paired.groupBy("customer_id", any_change_label().alias("ischange")).agg(_count())


ORDER_WITH_CHANGE_NOCHANGE_SQL = DELIVERED_LINES_CTE + """
SELECT customer_id,
       CASE WHEN has_exclusions OR has_extras THEN 'change' ELSE 'nochange' END AS ischange,
       count(*) AS "count"
FROM delivered_lines GROUP BY 1, 2
"""


def order_with_exclusions_extras(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra, one row per delivered pairing.

    Lists are re-delimited with pipes and the time rendered as text; the line
    filter is applied below the join by the optimizer.
    """
    return both_changes_rows(delivered_lines(lines.where(has_both_changes()), deliveries))


def both_changes_rows(paired: DataFrame) -> DataFrame:
    """As :func:`order_with_exclusions_extras`, from delivered pairings."""
    return paired.where(has_both_changes()).select(
        "order_id",
        "customer_id",
        "pizza_id",
        pipe_lists("exclusions").alias("exclusions"),
        pipe_lists("extras").alias("extras"),
        timestamp_text("order_time").alias("order_time"),
        F.lit("change").alias("ischange"),
    )


ORDER_WITH_EXCLUSIONS_EXTRAS_SQL = DELIVERED_LINES_CTE + """
SELECT order_id, customer_id, pizza_id,
       replace(exclusions, ',', '|') AS exclusions, replace(extras, ',', '|') AS extras,
       CAST(order_time AS VARCHAR) AS order_time, 'change' AS ischange
FROM delivered_lines WHERE has_exclusions AND has_extras
"""


def both_changes_count(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Number of delivered pizzas with both an exclusion and an extra; one row, 0 when none."""
    return delivered_lines(lines.where(has_both_changes()), deliveries).agg(_count("pizza_count"))


BOTH_CHANGES_COUNT_SQL = (
    DELIVERED_LINES_CTE
    + "SELECT count(*) AS pizza_count FROM delivered_lines WHERE has_exclusions AND has_extras"
)


def order_hour_wise(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per exact order time (as text), with that time's hour as ``houre``."""
    return per_order_time(delivered_lines(lines, deliveries))


def per_order_time(paired: DataFrame) -> DataFrame:
    """Delivered pizzas per exact order time and its hour, from delivered pairings."""
    # Group on the 8-byte timestamp and render it afterwards: the text form is
    # one-to-one with the timestamp, and the shuffle keys stay small.
    counts = paired.groupBy("order_time").agg(_count())
    return counts.select(
        timestamp_text("order_time").alias("order_time"),
        hour_of_day("order_time").alias("houre"),
        "count",
    )


ORDER_HOUR_WISE_SQL = DELIVERED_LINES_CTE + """
SELECT CAST(order_time AS VARCHAR) AS order_time, CAST(hour(order_time) AS INTEGER) AS houre,
       count(*) AS "count"
FROM delivered_lines GROUP BY 1, 2
"""


def order_dayofweek(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per ISO week and weekday (years merged), sorted by both, nulls first."""
    return per_week_and_weekday(delivered_lines(lines, deliveries))


def per_week_and_weekday(paired: DataFrame) -> DataFrame:
    """Delivered pizzas per ISO week and weekday, sorted, from delivered pairings."""
    counts = (
        paired
        .groupBy(
            week_of_year("order_time").alias("weekofyear"),
            day_of_week("order_time").alias("dayoftheweek"),
        )
        .agg(_count())
    )
    return rel.sort_ascending(counts, "weekofyear", "dayoftheweek")


ORDER_DAYOFWEEK_SQL = DELIVERED_LINES_CTE + """
SELECT CAST(weekofyear(order_time) AS INTEGER) AS weekofyear,
       CAST(dayofweek(order_time) + 1 AS INTEGER) AS dayoftheweek, count(*) AS "count"
FROM delivered_lines GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def ordered_by_hour(lines: DataFrame) -> DataFrame:
    """All pizzas ordered per hour of day, delivered or not; null times form a row."""
    return lines.groupBy(hour_of_day("order_time").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("pizza_count")
    )


ORDERED_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, count(*) AS pizza_count
FROM customer_orders GROUP BY 1
"""


def ordered_by_weekday(lines: DataFrame) -> DataFrame:
    """Orders and pizzas per weekday (1 = Sunday), delivered or not."""
    return lines.groupBy(day_of_week("order_time").alias("day_of_week")).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("pizza_count"),
    )


ORDERED_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(order_time) + 1 AS INTEGER) AS day_of_week,
       count(DISTINCT order_id) AS order_count, count(*) AS pizza_count
FROM customer_orders GROUP BY 1
"""


# The ten reports the daily refresh publishes, in publishing order.
PUBLISHED_REPORTS = (
    "pizza_order_count",
    "unique_customer_count",
    "successful_order_by_runner",
    "type_pizza_delivered",
    "pizza_type_ordercount",
    "max_delivery_pizza_count",
    "order_with_change_nochange",
    "order_with_exclusions_extras",
    "order_hour_wise",
    "order_dayofweek",
)


def published_reports(
    lines: DataFrame, deliveries: DataFrame, paired: DataFrame | None = None, customers: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The ten published reports as plans, keyed by table name.

    ``paired`` may pass delivered lines that were already materialised, so the
    six delivered reports share one join; ``customers`` a table of these lines' customers, such as the
    per-customer product report, which is far shorter than the lines.
    """
    if paired is None:
        paired = delivered_lines(lines, deliveries)
    return {
        "pizza_order_count": pizza_order_count(lines),
        "unique_customer_count": unique_customer_count(lines if customers is None else customers),
        "successful_order_by_runner": successful_order_by_runner(deliveries),
        "type_pizza_delivered": delivered_by_product(paired),
        "pizza_type_ordercount": pizza_type_ordercount(lines),
        "max_delivery_pizza_count": busiest_order(paired),
        "order_with_change_nochange": changes_per_customer(paired),
        "order_with_exclusions_extras": both_changes_rows(paired),
        "order_hour_wise": per_order_time(paired),
        "order_dayofweek": per_week_and_weekday(paired),
    }
