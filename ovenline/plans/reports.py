"""Report jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables as
``<name>.parquet`` and returns the report as a DataFrame.  The ten reports the
shop publishes are also written to the catalog database ``pizza_reports`` of
the default warehouse (replacing the earlier version atomically) and returned
as read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenline.operators import approx, counts, couriers, delivery, ingredients, menu, quality, reports, rows
from ovenline.plans.warehouse import default_warehouse
from ovenline.session import run_token
from ovenline.sources.tables import deliveries, order_lines, read_raw


def publish_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Publish one report into the default warehouse and return it as read back from the catalog."""
    warehouse = default_warehouse(spark)
    return warehouse.publish(warehouse.report_database, "reports", name, report, run_token())


# ---- the ten published reports -------------------------------------------------


def pizza_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pizzas ordered, cancelled or not."""
    return publish_report(spark, "pizza_order_count", reports.pizza_order_count(order_lines(spark, base_dir)))


def unique_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers, a null customer counting as one value."""
    return publish_report(
        spark, "unique_customer_count", reports.unique_customer_count(order_lines(spark, base_dir))
    )


def successful_order_by_runner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered records per courier."""
    return publish_report(
        spark, "successful_order_by_runner", reports.successful_order_by_runner(deliveries(spark, base_dir))
    )


def type_pizza_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas per product id."""
    return publish_report(
        spark,
        "type_pizza_delivered",
        reports.type_pizza_delivered(order_lines(spark, base_dir), deliveries(spark, base_dir)),
    )


def pizza_type_ordercount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, lines of products 1 and 2, delivered or not."""
    return publish_report(
        spark, "pizza_type_ordercount", reports.pizza_type_ordercount(order_lines(spark, base_dir))
    )


def max_delivery_pizza_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered order with the most delivered pizzas."""
    return publish_report(
        spark,
        "max_delivery_pizza_count",
        reports.max_delivery_pizza_count(order_lines(spark, base_dir), deliveries(spark, base_dir)),
    )


def order_with_change_nochange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, delivered pizzas with and without a change."""
    return publish_report(
        spark,
        "order_with_change_nochange",
        reports.order_with_change_nochange(order_lines(spark, base_dir), deliveries(spark, base_dir)),
    )


def order_with_exclusions_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    return publish_report(
        spark,
        "order_with_exclusions_extras",
        reports.order_with_exclusions_extras(order_lines(spark, base_dir), deliveries(spark, base_dir)),
    )


def order_hour_wise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas per exact order time, with its hour."""
    return publish_report(
        spark,
        "order_hour_wise",
        reports.order_hour_wise(order_lines(spark, base_dir), deliveries(spark, base_dir)),
    )


def order_dayofweek(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas per ISO week and weekday, sorted by both."""
    published = publish_report(
        spark,
        "order_dayofweek",
        reports.order_dayofweek(order_lines(spark, base_dir), deliveries(spark, base_dir)),
    )
    return published.orderBy(published["weekofyear"].asc_nulls_first(), published["dayoftheweek"].asc_nulls_first())


# ---- the question-as-asked variants --------------------------------------------


def unique_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders placed."""
    return reports.unique_order_count(order_lines(spark, base_dir))


def both_changes_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of delivered pizzas with both an exclusion and an extra."""
    return reports.both_changes_count(order_lines(spark, base_dir), deliveries(spark, base_dir))


def ordered_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pizzas ordered per hour of day, delivered or not."""
    return reports.ordered_by_hour(order_lines(spark, base_dir))


def ordered_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and pizzas per weekday (1 = Sunday), delivered or not."""
    return reports.ordered_by_weekday(order_lines(spark, base_dir))


# ---- operators over the raw tables ---------------------------------------------


def join_delivered_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pairing of an order line with a delivered record of its order."""
    return delivery.delivered_lines(order_lines(spark, base_dir), deliveries(spark, base_dir))


def join_delivered_semi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines whose order has a delivered record, each line once."""
    return delivery.delivered_lines_semi(order_lines(spark, base_dir), deliveries(spark, base_dir))


def join_drop_duplicate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines joined with their delivered records, one order_id column."""
    return delivery.delivered_lines_with_records(order_lines(spark, base_dir), deliveries(spark, base_dir))


def filter_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery records that count as delivered."""
    return delivery.delivered_records(deliveries(spark, base_dir))


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of delivery records."""
    return counts.delivery_record_count(deliveries(spark, base_dir))


def count_distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct courier ids in the delivery records, null counting as a value."""
    return counts.distinct_couriers(deliveries(spark, base_dir))


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per customer."""
    return counts.lines_per_customer(order_lines(spark, base_dir))


def group_count_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines per customer and product."""
    return counts.lines_per_customer_and_product(order_lines(spark, base_dir))


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, lines of product 1 and of product 2."""
    return counts.product_indicator_sums(order_lines(spark, base_dir))


def scalar_result_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line, delivery-record and delivered-record counts as one row."""
    return counts.headline_counts(order_lines(spark, base_dir), deliveries(spark, base_dir))


def sort_descending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered orders ranked by delivered pizzas, largest first."""
    return reports.sort_descending(order_lines(spark, base_dir), deliveries(spark, base_dir))


def top_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer with the most order lines."""
    return counts.busiest_customer(order_lines(spark, base_dir))


def sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery records' courier and order ids, sorted by both."""
    return counts.deliveries_by_courier_and_order(deliveries(spark, base_dir))


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order, customer and product ids of every line."""
    return rows.project_columns(order_lines(spark, base_dir))


def flag_no_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's exclusions and whether it has none."""
    return rows.flag_no_exclusions(order_lines(spark, base_dir))


def flag_no_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's extras and whether it has none."""
    return rows.flag_no_extras(order_lines(spark, base_dir))


def label_any_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line labelled change when it has any exclusion or extra."""
    return rows.label_any_change(order_lines(spark, base_dir))


def label_both_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line labelled change only when it has both an exclusion and an extra."""
    return rows.label_both_changes(order_lines(spark, base_dir))


def filter_on_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose both-changes label is change."""
    return rows.filter_on_label(order_lines(spark, base_dir))


def replace_list_delimiter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and recipes with pipes instead of commas in their lists."""
    return rows.list_delimiters_replaced(order_lines(spark, base_dir), read_raw(spark, base_dir, "pizza_recipes"))


def temporal_to_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order times as text."""
    return rows.order_time_text(order_lines(spark, base_dir))


def hour_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour of day of each line's order time."""
    return rows.hour_of_day_rows(order_lines(spark, base_dir))


def day_of_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday (1 = Sunday) of each line's order time."""
    return rows.day_of_week_rows(order_lines(spark, base_dir))


def week_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """ISO week of each line's order time."""
    return rows.week_of_year_rows(order_lines(spark, base_dir))


def parse_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup times parsed strictly from their text."""
    return rows.pickup_times(deliveries(spark, base_dir))


def delivery_measures_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances in km and durations in minutes parsed from the typed text."""
    return rows.delivery_measures(deliveries(spark, base_dir))


def absent_token_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per absent-value token in the fields the reports read."""
    return quality.absent_token_profile(order_lines(spark, base_dir), deliveries(spark, base_dir))


def approx_unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers."""
    return approx.approx_unique_customers(order_lines(spark, base_dir))


def approx_unique_orders_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders and customers per day."""
    return approx.approx_unique_orders_per_day(order_lines(spark, base_dir))


def product_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered pizzas per product with the product's name."""
    return menu.product_name_lookup(
        order_lines(spark, base_dir), deliveries(spark, base_dir), read_raw(spark, base_dir, "pizza_names")
    )


def recipe_toppings_exploded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's standard toppings with their names."""
    return menu.recipe_toppings(read_raw(spark, base_dir, "pizza_recipes"), read_raw(spark, base_dir, "pizza_toppings"))


# ---- courier reports -------------------------------------------------------------


def runner_signups_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Couriers registered per week."""
    return couriers.runner_signups_per_week(read_raw(spark, base_dir, "runners"))


def runner_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier, records handed over, delivered, and the delivered share."""
    return couriers.runner_success_rate(deliveries(spark, base_dir))


def runner_pickup_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier, average minutes from order to pickup."""
    return couriers.runner_pickup_minutes(order_lines(spark, base_dir), deliveries(spark, base_dir))


def runner_delivery_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier, kilometres driven and average speed."""
    return couriers.runner_delivery_speed(deliveries(spark, base_dir))


def runner_activation_per_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registration week, couriers registered and couriers who delivered."""
    return couriers.runner_activation_per_week(read_raw(spark, base_dir, "runners"), deliveries(spark, base_dir))


def courier_workload_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per courier and pickup day, delivered records and kilometres."""
    return couriers.courier_workload_per_day(deliveries(spark, base_dir))


def customer_repeat_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer, orders placed, first and last order day, and average days between orders."""
    return counts.customer_repeat_orders(order_lines(spark, base_dir))


def delivered_order_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many delivered orders have 1, 2, ... delivered pizzas."""
    return reports.delivered_order_sizes(order_lines(spark, base_dir), deliveries(spark, base_dir))


# ---- ingredient reports ----------------------------------------------------------


def topping_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each topping is added or excluded."""
    return ingredients.topping_change_counts(order_lines(spark, base_dir), read_raw(spark, base_dir, "pizza_toppings"))


def ingredient_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity of each topping used in delivered pizzas."""
    return ingredients.ingredient_usage(
        order_lines(spark, base_dir),
        deliveries(spark, base_dir),
        read_raw(spark, base_dir, "pizza_recipes"),
        read_raw(spark, base_dir, "pizza_toppings"),
    )
