"""Every query with a SQL statement of its result agrees with that statement run in DuckDB.

Runs over the sf0.01 tables and over the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from ovenline.operators import approx, checks, cohorts, counts, couriers, delivery, ingredients, ledger, menu, quality, reports, rows, tickets, trips, waiting
from ovenline.sources.tables import read_all_raw
from tests.conftest import duck_over, normalised

L, R = "customer_orders", "runner_orders"

CASES = {
    "order_to_delivery_minutes": (lambda t: waiting.order_to_delivery_minutes(t[L], t[R]), waiting.ORDER_TO_DELIVERY_MINUTES_SQL),
    "overdue_pickups": (
        lambda t: waiting.overdue_pickups(t[L].select("order_id", "order_time"), waiting.pickup_times(t[R])), waiting.OVERDUE_PICKUPS_SQL
    ),
    "couriers_out_per_hour": (lambda t: trips.couriers_out_per_hour(t[R]), trips.COURIERS_OUT_PER_HOUR_SQL),
    "courier_shifts": (lambda t: trips.courier_shifts(t[R]), trips.COURIER_SHIFTS_SQL),
    "kitchen_tickets": (
        lambda t: tickets.kitchen_tickets(t[L], t["pizza_names"], t["pizza_recipes"], t["pizza_toppings"]), tickets.KITCHEN_TICKETS_SQL
    ),
    "customer_retention_cohorts": (lambda t: cohorts.customer_retention_cohorts(t[L]), cohorts.CUSTOMER_RETENTION_COHORTS_SQL),
    "daily_headline_history": (lambda t: cohorts.daily_headline_history(t[L], t[R]), cohorts.DAILY_HEADLINE_HISTORY_SQL),
    "order_ledger": (lambda t: ledger.order_ledger(t[L], t[R]), ledger.ORDER_LEDGER_SQL),
    "pizza_order_count": (lambda t: reports.pizza_order_count(t[L]), reports.PIZZA_ORDER_COUNT_SQL),
    "unique_customer_count": (lambda t: reports.unique_customer_count(t[L]), reports.UNIQUE_CUSTOMER_COUNT_SQL),
    "successful_order_by_runner": (lambda t: reports.successful_order_by_runner(t[R]), reports.SUCCESSFUL_ORDER_BY_RUNNER_SQL),
    "type_pizza_delivered": (lambda t: reports.type_pizza_delivered(t[L], t[R]), reports.TYPE_PIZZA_DELIVERED_SQL),
    "pizza_type_ordercount": (lambda t: reports.pizza_type_ordercount(t[L]), reports.PIZZA_TYPE_ORDERCOUNT_SQL),
    "max_delivery_pizza_count": (lambda t: reports.max_delivery_pizza_count(t[L], t[R]), reports.MAX_DELIVERY_PIZZA_COUNT_SQL),
    "order_with_change_nochange": (lambda t: reports.order_with_change_nochange(t[L], t[R]), reports.ORDER_WITH_CHANGE_NOCHANGE_SQL),
    "order_with_exclusions_extras": (lambda t: reports.order_with_exclusions_extras(t[L], t[R]), reports.ORDER_WITH_EXCLUSIONS_EXTRAS_SQL),
    "order_hour_wise": (lambda t: reports.order_hour_wise(t[L], t[R]), reports.ORDER_HOUR_WISE_SQL),
    "order_dayofweek": (lambda t: reports.order_dayofweek(t[L], t[R]), reports.ORDER_DAYOFWEEK_SQL),
    "unique_order_count": (lambda t: reports.unique_order_count(t[L]), reports.UNIQUE_ORDER_COUNT_SQL),
    "both_changes_count": (lambda t: reports.both_changes_count(t[L], t[R]), reports.BOTH_CHANGES_COUNT_SQL),
    "ordered_by_hour": (lambda t: reports.ordered_by_hour(t[L]), reports.ORDERED_BY_HOUR_SQL),
    "ordered_by_weekday": (lambda t: reports.ordered_by_weekday(t[L]), reports.ORDERED_BY_WEEKDAY_SQL),
    "sort_descending": (lambda t: reports.sort_descending(t[L], t[R]), reports.SORT_DESCENDING_SQL),
    "join_delivered_inner": (lambda t: delivery.delivered_lines(t[L], t[R]), delivery.JOIN_DELIVERED_INNER_SQL),
    "join_delivered_semi": (lambda t: delivery.delivered_lines_semi(t[L], t[R]), delivery.JOIN_DELIVERED_SEMI_SQL),
    "join_drop_duplicate_key": (lambda t: delivery.delivered_lines_with_records(t[L], t[R]), delivery.JOIN_DROP_DUPLICATE_KEY_SQL),
    "filter_delivered": (lambda t: delivery.delivered_records(t[R]), delivery.FILTER_DELIVERED_SQL),
    "count_rows": (lambda t: counts.delivery_record_count(t[R]), counts.COUNT_ROWS_SQL),
    "count_distinct_values": (lambda t: counts.distinct_couriers(t[R]), counts.COUNT_DISTINCT_VALUES_SQL),
    "group_count": (lambda t: counts.lines_per_customer(t[L]), counts.GROUP_COUNT_SQL),
    "group_count_multi_key": (lambda t: counts.lines_per_customer_and_product(t[L]), counts.GROUP_COUNT_MULTI_KEY_SQL),
    "group_sum": (lambda t: counts.product_indicator_sums(t[L]), counts.GROUP_SUM_SQL),
    "scalar_result_table": (lambda t: counts.headline_counts(t[L], t[R]), counts.SCALAR_RESULT_TABLE_SQL),
    "top_one": (lambda t: counts.busiest_customer(t[L]), counts.TOP_ONE_SQL),
    "sort_multi_key": (lambda t: counts.deliveries_by_courier_and_order(t[R]), counts.SORT_MULTI_KEY_SQL),
    "project_columns": (lambda t: rows.project_columns(t[L]), rows.PROJECT_COLUMNS_SQL),
    "flag_no_exclusions": (lambda t: rows.flag_no_exclusions(t[L]), rows.FLAG_NO_EXCLUSIONS_SQL),
    "flag_no_extras": (lambda t: rows.flag_no_extras(t[L]), rows.FLAG_NO_EXTRAS_SQL),
    "label_any_change": (lambda t: rows.label_any_change(t[L]), rows.LABEL_ANY_CHANGE_SQL),
    "label_both_changes": (lambda t: rows.label_both_changes(t[L]), rows.LABEL_BOTH_CHANGES_SQL),
    "filter_on_label": (lambda t: rows.filter_on_label(t[L]), rows.FILTER_ON_LABEL_SQL),
    "replace_list_delimiter": (lambda t: rows.list_delimiters_replaced(t[L], t["pizza_recipes"]), rows.REPLACE_LIST_DELIMITER_SQL),
    "temporal_to_string": (lambda t: rows.order_time_text(t[L]), rows.TEMPORAL_TO_STRING_SQL),
    "hour_of_day": (lambda t: rows.hour_of_day_rows(t[L]), rows.HOUR_OF_DAY_SQL),
    "day_of_week": (lambda t: rows.day_of_week_rows(t[L]), rows.DAY_OF_WEEK_SQL),
    "week_of_year": (lambda t: rows.week_of_year_rows(t[L]), rows.WEEK_OF_YEAR_SQL),
    "parse_timestamp": (lambda t: rows.pickup_times(t[R]), rows.PARSE_TIMESTAMP_SQL),
    "absent_token_profile": (lambda t: quality.absent_token_profile(t[L], t[R]), quality.ABSENT_TOKEN_PROFILE_SQL),
    "product_name_lookup": (lambda t: menu.product_name_lookup(t[L], t[R], t["pizza_names"]), menu.PRODUCT_NAME_LOOKUP_SQL),
    "recipe_toppings_exploded": (lambda t: menu.recipe_toppings(t["pizza_recipes"], t["pizza_toppings"]), menu.RECIPE_TOPPINGS_EXPLODED_SQL),
    "delivery_measures_parse": (lambda t: rows.delivery_measures(t[R]), couriers.DELIVERY_MEASURES_PARSE_SQL),
    "runner_signups_per_week": (lambda t: couriers.runner_signups_per_week(t["runners"]), couriers.RUNNER_SIGNUPS_PER_WEEK_SQL),
    "runner_success_rate": (lambda t: couriers.runner_success_rate(t[R]), couriers.RUNNER_SUCCESS_RATE_SQL),
    "runner_pickup_minutes": (lambda t: couriers.runner_pickup_minutes(t[L], t[R]), couriers.RUNNER_PICKUP_MINUTES_SQL),
    "runner_delivery_speed": (lambda t: couriers.runner_delivery_speed(t[R]), couriers.RUNNER_DELIVERY_SPEED_SQL),
    "runner_activation_per_week": (
        lambda t: couriers.runner_activation_per_week(t["runners"], t[R]), couriers.RUNNER_ACTIVATION_PER_WEEK_SQL
    ),
    "courier_workload_per_day": (lambda t: couriers.courier_workload_per_day(t[R]), couriers.COURIER_WORKLOAD_PER_DAY_SQL),
    "customer_repeat_orders": (lambda t: counts.customer_repeat_orders(t[L]), counts.CUSTOMER_REPEAT_ORDERS_SQL),
    "delivered_order_sizes": (lambda t: reports.delivered_order_sizes(t[L], t[R]), reports.DELIVERED_ORDER_SIZES_SQL),
    "topping_change_counts": (
        lambda t: ingredients.topping_change_counts(t[L], t["pizza_toppings"]), ingredients.TOPPING_CHANGE_COUNTS_SQL
    ),
    "ingredient_usage": (
        lambda t: ingredients.ingredient_usage(t[L], t[R], t["pizza_recipes"], t["pizza_toppings"]),
        ingredients.INGREDIENT_USAGE_SQL,
    ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return read_all_raw(spark, folder), duck_over(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(tables, name):
    spark_tables, duck = tables
    build, sql = CASES[name]
    df = build(spark_tables)
    expected = duck.sql(sql)
    assert df.columns == expected.columns
    assert normalised(df.collect()) == normalised(expected.fetchall())


def test_sorted_outputs_keep_their_order(tables):
    spark_tables, duck = tables
    got = [tuple(r) for r in reports.order_dayofweek(spark_tables[L], spark_tables[R]).collect()]
    assert got == duck.sql(reports.ORDER_DAYOFWEEK_SQL).fetchall()
    ranked = [r["count"] for r in reports.sort_descending(spark_tables[L], spark_tables[R]).collect()]
    assert ranked == sorted(ranked, reverse=True)
    used = [r.quantity for r in ingredients.ingredient_usage(
        spark_tables[L], spark_tables[R], spark_tables["pizza_recipes"], spark_tables["pizza_toppings"]).collect()]
    assert used == sorted(used, reverse=True)
    keys = [(r.runner_id, r.order_id) for r in counts.deliveries_by_courier_and_order(spark_tables[R]).collect()]
    assert keys == sorted(keys, key=lambda k: [(v is not None, v or 0) for v in k])


def test_approximate_counts_within_bounds(tables):
    spark_tables, duck = tables
    exact = duck.sql("SELECT count(DISTINCT customer_id) FROM customer_orders").fetchall()[0][0]
    estimate = approx.approx_unique_customers(spark_tables[L]).collect()[0][0]
    assert abs(estimate - exact) <= 0.02 * exact
    truth = {
        d: (o, c)
        for d, o, c in duck.sql(
            "SELECT CAST(order_time AS DATE), count(DISTINCT order_id), count(DISTINCT customer_id) "
            "FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    got = {r.order_date: (r.orders_estimate, r.customers_estimate)
           for r in approx.approx_unique_orders_per_day(spark_tables[L]).collect()}
    assert set(got) == set(truth)
    for day, pair in truth.items():
        for exact_count, estimate in zip(pair, got[day]):
            if exact_count < 20:
                assert estimate == exact_count
            else:
                assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_report_invariants(tables):
    spark_tables, _ = tables
    lines, deliveries = spark_tables[L], spark_tables[R]
    delivered = delivery.delivered_lines(lines, deliveries).count()
    for df in (reports.type_pizza_delivered(lines, deliveries), reports.order_with_change_nochange(lines, deliveries),
               reports.order_hour_wise(lines, deliveries), reports.order_dayofweek(lines, deliveries)):
        assert sum(r["count"] for r in df.collect()) == delivered
    total = lines.count()
    assert sum(r.pizza_count for r in reports.ordered_by_hour(lines).collect()) == total
    assert sum(r.pizza_count for r in reports.ordered_by_weekday(lines).collect()) == total
    assert reports.both_changes_count(lines, deliveries).collect()[0][0] == \
        reports.order_with_exclusions_extras(lines, deliveries).count()
