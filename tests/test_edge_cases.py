"""Edge cases the sample does not cover: repeated deliveries, odd tokens, empty inputs, ties."""

from __future__ import annotations

import datetime as dt

import pytest

from ovenline.functions import temporal, text, tokens
from ovenline.operators import counts, delivery, reports, rows
from ovenline.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS

T0 = dt.datetime(2021, 3, 14, 2, 30, 0)


def lines_df(spark, data):
    return spark.createDataFrame(data, CUSTOMER_ORDERS)


def deliveries_df(spark, data):
    return spark.createDataFrame(data, RUNNER_ORDERS)


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_two_delivered_records_double_the_lines(spark):
    lines = lines_df(spark, [(1, 7, 1, None, None, T0), (1, 7, 2, None, None, T0)])
    deliveries = deliveries_df(spark, [(1, 1, None, None, "'10'", None), (1, 2, None, None, "'12'", None)])
    assert collect(reports.type_pizza_delivered(lines, deliveries)) == [(1, 2), (2, 2)]
    assert delivery.delivered_lines(lines, deliveries).count() == 4
    assert delivery.delivered_lines_semi(lines, deliveries).count() == 2
    assert collect(reports.max_delivery_pizza_count(lines, deliveries)) == [(1, 4)]


def test_duration_tokens(spark):
    data = [
        (1, 1, None, None, None, None),        # SQL null: not delivered
        (2, 1, None, None, "", None),          # empty: not delivered
        (3, 1, None, None, "NULL", None),      # NULL text: not delivered
        (4, 1, None, None, "null", None),      # lower case: delivered
        (5, 1, None, None, "'null'", None),    # quoted: delivered
        (6, 1, None, None, " NULL", "'x'"),    # untrimmed, with a reason: delivered
    ]
    got = [r.order_id for r in delivery.delivered_records(deliveries_df(spark, data)).collect()]
    assert sorted(got) == [4, 5, 6]


def test_change_tokens(spark):
    data = [
        (1, 1, 1, "'NaN'", None, T0),      # 'NaN' is an exclusion
        (2, 1, 1, None, "null", T0),       # bare null is an extra
        (3, 1, 1, " 'null'", None, T0),    # leading space: present
        (4, 1, 1, "'null'", "'NaN'", T0),  # nothing
        (5, 1, 1, "", "", T0),             # nothing
        (6, 1, 1, "NULL", "NULL", T0),     # both present
    ]
    labelled = {r.order_id: r.ischange for r in rows.label_any_change(lines_df(spark, data)).collect()}
    assert labelled == {1: "change", 2: "change", 3: "change", 4: "nochange", 5: "nochange", 6: "change"}
    both = {r.order_id: r.ischange for r in rows.label_both_changes(lines_df(spark, data)).collect()}
    assert both == {1: "nochange", 2: "nochange", 3: "nochange", 4: "nochange", 5: "nochange", 6: "change"}
    flags = rows.flag_no_exclusions(lines_df(spark, data)).collect()
    assert all(r.no_exclusions is not None for r in flags)


def test_null_customer_counts_once(spark):
    lines = lines_df(spark, [(1, None, 1, None, None, T0), (2, None, 1, None, None, T0), (3, 5, 3, None, None, T0)])
    assert collect(reports.unique_customer_count(lines)) == [(2,)]
    assert collect(reports.pizza_type_ordercount(lines)) == [(5, 0, 0), (None, 2, 0)]


def test_empty_inputs(spark):
    lines = lines_df(spark, [])
    deliveries = deliveries_df(spark, [])
    for df in (reports.pizza_order_count(lines), reports.unique_customer_count(lines),
               reports.unique_order_count(lines), reports.both_changes_count(lines, deliveries),
               counts.headline_counts(lines, deliveries)):
        assert all(v == 0 for v in df.collect()[0])
    for df in (reports.max_delivery_pizza_count(lines, deliveries), reports.order_dayofweek(lines, deliveries),
               counts.busiest_customer(lines)):
        assert df.count() == 0


def test_ties_go_to_lowest_id(spark):
    lines = lines_df(spark, [(9, 1, 1, None, None, T0), (9, 1, 1, None, None, T0),
                             (4, 2, 1, None, None, T0), (4, 2, 1, None, None, T0)])
    deliveries = deliveries_df(spark, [(9, 1, None, None, "'5'", None), (4, 1, None, None, "'5'", None)])
    assert collect(reports.max_delivery_pizza_count(lines, deliveries)) == [(4, 2)]
    assert collect(counts.busiest_customer(lines)) == [(1, 2)]


def test_same_week_and_weekday_in_two_years_merge(spark):
    lines = lines_df(spark, [(1, 1, 1, None, None, dt.datetime(2021, 1, 6, 10)),
                             (2, 1, 1, None, None, dt.datetime(2022, 1, 5, 10)),
                             (3, 1, 1, None, None, None)])
    deliveries = deliveries_df(spark, [(1, 1, None, None, "'5'", None), (2, 1, None, None, "'5'", None),
                                       (3, 1, None, None, "'5'", None)])
    got = [tuple(r) for r in reports.order_dayofweek(lines, deliveries).collect()]
    assert got == [(None, None, 1), (1, 4, 2)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        lines = lines_df(spark, [(1, 1, 1, None, None, T0)])
        assert collect(reports.ordered_by_hour(lines)) == [(2, 1)]
        assert collect(rows.order_time_text(lines)) == [(1, "2021-03-14 02:30:00")]
        starts = lines.select(temporal.hour_window_start("order_time").alias("w")).collect()
        assert [r.w for r in starts] == [dt.datetime(2021, 3, 14, 2, 0)]
        monday = spark.createDataFrame([(dt.date(2021, 3, 14),), (dt.date(2021, 3, 8),)], "d date")
        assert {r.w for r in monday.select(temporal.week_start("d").alias("w")).collect()} == {dt.date(2021, 3, 8)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_pickup_time_parsing(spark):
    data = [(i, 1, p, None, None, None) for i, p in enumerate(
        ["2021-08-16 11:14:44.0", "NULL", "", "0000-00-00 00:00:00", "2021-02-30 10:00:00",
         "2021-01-01T10:00:00", "2021-01-01 10:00:00.1234567", None, "2021-01-01 10:00:00.000123"])]
    got = {r.order_id: r.pickup_ts for r in rows.pickup_times(deliveries_df(spark, data)).collect()}
    assert got[0] == dt.datetime(2021, 8, 16, 11, 14, 44)
    assert got[8] == dt.datetime(2021, 1, 1, 10, 0, 0, 123)
    assert all(got[i] is None for i in (1, 2, 3, 4, 5, 6, 7))


def test_fraction_rendering(spark):
    lines = lines_df(spark, [(1, 1, 1, None, None, dt.datetime(2021, 1, 1, 4, 7, 3, 500000)),
                             (2, 1, 1, None, None, dt.datetime(2021, 1, 1, 4, 7, 3, 55238))])
    assert collect(rows.order_time_text(lines)) == [(1, "2021-01-01 04:07:03.5"), (2, "2021-01-01 04:07:03.055238")]


def test_measures(spark):
    data = [(i, 1, None, d, u, None) for i, (d, u) in enumerate([
        ("'20km'", "'32 minutes'"), ("'13.4'", "'20 mins'"), ("'7.5 km'", "'40'"), ("?", "'25mins'"),
        ("NULL", "'15minute'"), (None, "'58 min'"), ("  '3KM' ", "NULL"), ("'1.5.2'", "'10 hours'"),
    ])]
    got = {r.order_id: (r.distance_km, r.duration_min) for r in rows.delivery_measures(deliveries_df(spark, data)).collect()}
    assert got == {0: (20.0, 32.0), 1: (13.4, 20.0), 2: (7.5, 40.0), 3: (None, 25.0), 4: (None, 15.0),
                   5: (None, 58.0), 6: (3.0, None), 7: (None, None)}


def test_token_predicates_never_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",)], "v string")
    got = df.select(tokens.no_extras("v").alias("a"), tokens.is_delivered("v").alias("b")).collect()
    assert all(r.a is not None and r.b is not None for r in got)


def test_order_without_delivery_and_delivery_without_lines(spark):
    lines = lines_df(spark, [(1, 7, 1, None, None, T0), (2, 8, 2, None, None, T0)])
    # Order 2 has no delivery record; order 3 was delivered but has no lines.
    deliveries = deliveries_df(spark, [(1, 4, None, None, "'10'", None), (3, 5, None, None, "'12'", None)])
    assert collect(reports.pizza_order_count(lines)) == [(2,)]
    assert collect(reports.unique_customer_count(lines)) == [(2,)]
    assert collect(reports.pizza_type_ordercount(lines)) == [(7, 1, 0), (8, 0, 1)]
    assert collect(reports.type_pizza_delivered(lines, deliveries)) == [(1, 1)]
    assert collect(reports.successful_order_by_runner(deliveries)) == [(4, 1), (5, 1)]
    assert collect(reports.order_with_change_nochange(lines, deliveries)) == [(7, "nochange", 1)]
    assert collect(reports.max_delivery_pizza_count(lines, deliveries)) == [(1, 1)]



def test_ingredient_quantities_per_pizza(spark):
    from ovenline.operators import ingredients

    recipes = spark.createDataFrame([(1, "1, 2,3"), (1, "1, 2,3"), (2, "2,x"), (3, None)], "pizza_id bigint, toppings string")
    toppings = spark.createDataFrame([(1, "'Ham'"), (2, " 'Cheese' "), (3, "'Onion'"), (4, "'Olives'")],
                                     "topping_id bigint, topping_name string")
    lines = lines_df(spark, [
        (1, 1, 1, "'3', 4", "2,2", T0),      # no onion (and no olives, which it never had); double cheese extra
        (1, 1, 2, None, "'4'", T0),          # olives added
        (1, 1, 3, "1", "note, 'hot'", T0),   # a product with no recipe; a note is not a topping
        (2, 1, 1, None, None, T0),           # never delivered
    ])
    deliveries = deliveries_df(spark, [(1, 1, None, None, "'20'", None)])
    got = [tuple(r) for r in ingredients.ingredient_usage(lines, deliveries, recipes, toppings).collect()]
    assert got == [(2, "Cheese", 4), (1, "Ham", 1), (4, "Olives", 1)]
    changes = {(r.change, r.topping_id): r.times for r in ingredients.topping_change_counts(lines, toppings).collect()}
    assert changes == {("exclusion", 3): 1, ("exclusion", 4): 1, ("exclusion", 1): 1, ("extra", 2): 2, ("extra", 4): 1}


def test_a_final_line_break_is_part_of_the_text(spark):
    """Made-up values that would be right without the line break at their end."""
    row = spark.createDataFrame([("2021-01-01 18:15:34\n", "20km\n", "20 mins\n", "1,2\n", "'Meat'\n")], "time string, km string, minutes string, ids string, name string")
    got = row.select(
        temporal.parse_timestamp_text("time"), text.distance_km("km"), text.duration_min("minutes"), text.topping_ids("ids"), text.strip_quotes_and_spaces("name")
    ).first()
    assert tuple(got) == (None, None, None, [1], "Meat'\n")
