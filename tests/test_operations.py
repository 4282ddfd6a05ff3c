"""Jobs for running the shop, on small made-up tables and against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ovenline.operators import checks, forecast, tickets, trips, waiting
from ovenline.operators.exports import export_changes
from ovenline.operators.medians import exact_medians
from ovenline.plans.quarantine import clean_tables, quarantine
from ovenline.schemas import CUSTOMER_ORDERS, RAW_SCHEMAS, RUNNER_ORDERS
from ovenline.sources.tables import read_all_raw
from ovenline.streaming import pickups
from tests.conftest import duck_over, normalised

NOON = dt.datetime(2022, 5, 1, 12)
START = dt.date(2022, 12, 4)


def line(order: int, minute: float | None = 0, pizza: int | None = 1, customer: int = 7, out: str | None = None, extra: str | None = None) -> tuple:
    return order, customer, pizza, out, extra, None if minute is None else NOON + dt.timedelta(minutes=minute)


def record(order: int, minute: float | None, runner: int | None = 1, minutes: str | None = "20") -> tuple:
    return order, runner, None if minute is None else f"{NOON + dt.timedelta(minutes=minute)}", None, minutes, None


def test_medians_of_ties_and_even_counts(spark):
    draw = random.Random(2)
    groups = {g: [draw.choice([0.25, 7.5, draw.uniform(-50, 900)]) for _ in range(n)] for g, n in enumerate((1, 2, 3, 10, 501, 1000))}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values] + [(1, None), (99, None)], "g int, v double")
    for width in (1.0, 1e6):
        found = {r.g: (r.n, r.average, r.median) for r in exact_medians(rows, "g", "v", width).collect()}
        assert found.keys() == groups.keys()
        for g, values in groups.items():
            assert found[g] == (len(values), pytest.approx(statistics.fmean(values)), pytest.approx(statistics.median(values)))


def test_shortest_wait_counts_and_early_pickups_do_not(spark):
    lines = spark.createDataFrame([line(1, 5), line(1, 0), line(2, None), line(3, 61)], CUSTOMER_ORDERS)
    records = [record(1, 10), record(1, 9, minutes="'30 mins'"), record(1, -1), record(2, 5), record(3, 60), record(3, 70, minutes="soon"), record(3, 70, minutes="0.5 min")]
    found = waiting.order_to_delivery_minutes(lines, spark.createDataFrame(records + records, RUNNER_ORDERS)).collect()
    assert sorted(map(tuple, found)) == [(12, 1, 30.0, 30.0), (13, 1, 9.5, 9.5)]


def test_couriers_on_several_trips_count_once(spark):
    records = [
        record(1, 0, 1), record(2, 5, 1), record(3, 10, 2), record(4, 20, 3),  # courier 1 returns at 12:25; the third leaves at 12:20
        record(5, 30, 4, "40"), record(6, 70, 5), record(7, 0, None), record(8, 0, 6, "0"), record(9, None, 7), record(10, 60 * 24, 8, "125 minutes"),
    ]
    deliveries = spark.createDataFrame(records + records[:4], RUNNER_ORDERS)
    found = {r.hour_start: r.peak_couriers for r in trips.couriers_out_per_hour(deliveries).collect()}
    hour = dt.timedelta(hours=1)
    assert found == {NOON: 3, NOON + hour: 1, **{NOON + n * hour: 1 for n in (24, 25, 26)}}


def test_shifts_cross_midnight_and_count_overlaps_once(spark):
    late = 12 * 60 - 10
    records = [record(1, late, minutes="30"), record(2, late + 5, minutes="10"), record(3, late + 30 + 240), record(4, late + 30 + 240 + 20 + 241), record(4, late, 2)]
    found = sorted(map(tuple, trips.courier_shifts(spark.createDataFrame(records + records, RUNNER_ORDERS)).collect()))
    at = [NOON + dt.timedelta(minutes=late + m) for m in (0, 290, 531, 551, 20)]
    assert found == [(1, at[0], at[1], 3, 50.0), (1, at[2], at[3], 1, 20.0), (2, at[0], at[4], 1, 20.0)]


def test_shifts_of_several_days_against_plain_python(spark):
    """Made-up trips: some last for days, orders come again, some have no number, and records are repeated."""
    draw = random.Random(5)
    records = [record(draw.choice([None, *range(40)]), draw.randrange(60 * 24 * 40), runner, str(draw.choice([5, 50, 200, 3000]))) for runner in (1, 1, 1, 2, 3) for _ in range(50)]
    expected = []
    for runner in (1, 2, 3):
        shifts, reached = [], None
        for start, end, order in sorted(((at := dt.datetime.fromisoformat(r[2])), at + dt.timedelta(minutes=int(r[4])), -1 if r[0] is None else r[0]) for r in records if r[1] == runner):
            if reached is None or start > reached + dt.timedelta(hours=4):
                shifts.append([start, end, set(), 0.0])
            shift, reached = shifts[-1], max(start, reached or start)
            shift[3] += max((end - reached).total_seconds() / 60, 0)
            shift[1] = reached = max(end, reached)
            shift[2] |= {order} - {-1}
        expected += [(runner, start, end, len(orders), minutes) for start, end, orders, minutes in shifts]
    found = trips.courier_shifts(spark.createDataFrame(records + records[::3], RUNNER_ORDERS)).collect()
    assert normalised(map(tuple, found)) == normalised(expected)


def menu(spark):
    names = spark.createDataFrame([(1, "'Meat'"), (2, " 'Plain' ")], RAW_SCHEMAS["pizza_names"])
    recipes = spark.createDataFrame([(1, "1, 2"), (1, "2,3"), (9, "3"), (2, None)], RAW_SCHEMAS["pizza_recipes"])
    toppings = spark.createDataFrame([(1, "'Ham'"), (2, "'Egg'"), (3, "'Oil'"), (10, "'Fig'")], RAW_SCHEMAS["pizza_toppings"])
    return names, recipes, toppings


def test_tickets(spark):
    """Made-up changes and notes."""
    rows = [
        (line(1), ("Meat", ["Ham", "Egg", "Oil"], [])), (line(2, out="'2'", extra=" 10,1 , 1"), ("Meat", ["Ham", "Ham", "Oil", "Fig"], [])),
        (line(3, out="3", extra="'3'"), ("Meat", ["Ham", "Egg", "Oil"], [])), (line(4, pizza=2, out="NaN", extra="'no, thanks'"), ("Plain", [], ["no, thanks"])),
        (line(5, pizza=9, out="'cut in 4'", extra="77, 10"), (None, ["Oil", "Fig"], ["cut in 4"])), (line(6, None, None, out="NULL", extra="10,"), (None, [], ["10,"])),
        (line(7, pizza=2, extra="99999999999999999999,2"), ("Plain", ["Egg"], [])), (line(7, pizza=2, extra="2\n"), ("Plain", [], ["2\n"])),
    ]
    found = tickets.kitchen_tickets(spark.createDataFrame([r for r, _ in rows], CUSTOMER_ORDERS), *menu(spark)).collect()
    assert normalised(map(tuple, found)) == normalised((r[0], r[5], *ticket) for r, ticket in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_custom_pizzas_against_plain_python(spark, data_dir, folder):
    tables = read_all_raw(spark, f"{data_dir}/{folder}")
    lines, *rest = (tables[n].collect() for n in ("customer_orders", "pizza_names", "pizza_recipes", "pizza_toppings"))

    def ids(text):
        text = (text or "").strip(" '")
        return {int(part) for part in text.split(",")} if re.fullmatch("[0-9]+( *, *[0-9]+)*", text) else set()

    real = {t.topping_id for t in rest[2]}
    standard = {n.pizza_id: set().union(*(ids(r.toppings) for r in rest[1] if r.pizza_id == n.pizza_id)) & real for n in rest[0]}
    pizzas = defaultdict(list)
    for row in lines:
        if row.pizza_id in standard:
            own, out, extra = standard[row.pizza_id], ids(row.exclusions), ids(row.extras) & real
            pizzas[tuple(sorted((own - (out - extra)) | (extra - (out - own))))].append(row.customer_id)
    expected = {s: (len(c), len(set(c) - {None})) for s, c in pizzas.items() if set(s) not in standard.values()}
    found = tickets.custom_pizza_popularity(*(tables[n] for n in ("customer_orders", "pizza_names", "pizza_recipes", "pizza_toppings"))).collect()
    assert {tuple(r.toppings): (r.pizza_count, r.customer_count) for r in found} == expected


def test_export_changes(spark):
    rows = [record(1, 0), record(1, 0), record(2, 0), record(3, None, None, None), record(4, 0, minutes=""), record(5, 0, minutes="A")]
    before = spark.createDataFrame(rows, RUNNER_ORDERS)
    after = spark.createDataFrame([rows[0], rows[3], rows[3], record(4, 0, minutes=None), record(5, 0, minutes="a"), rows[2]], RUNNER_ORDERS)
    found = {(r.order_id, r.duration): (r.rows_before, r.rows_after) for r in export_changes(before, after).collect()}
    assert found == {(1, "20"): (2, 1), (3, None): (1, 2), (4, ""): (1, 0), (4, None): (0, 1), (5, "A"): (1, 0), (5, "a"): (0, 1)}
    assert export_changes(before, before.orderBy(F.desc("order_id"))).collect() == []


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_all_raw(spark, f"{data_dir}/odd")


def rmse(pairs) -> float:
    return math.sqrt(statistics.fmean((a - b) ** 2 for a, b in pairs))


def test_demand_forecast_beats_repeating_the_last_month(raw):
    found = forecast.hourly_demand_forecast(raw["customer_orders"], START).collect()
    counts = defaultdict(int)
    for row in raw["customer_orders"].where("order_time IS NOT NULL").select(F.date_trunc("hour", "order_time").alias("h")).collect():
        counts[row.h] += 1
    hours = [dt.datetime(2022, 12, 4) + dt.timedelta(hours=h) for h in range(672)]
    assert sorted((r.hour_start, r.pizza_count) for r in found) == [(h, counts[h]) for h in hours]
    assert all(r.forecast >= 0 for r in found)
    assert rmse((r.forecast, r.pizza_count) for r in found) < rmse((counts[r.hour_start - dt.timedelta(days=28)], r.pizza_count) for r in found)


def test_return_forecast_beats_the_true_share(raw):
    found = forecast.customer_return_forecast(raw["customer_orders"], START).collect()
    known = raw["customer_orders"].where("customer_id IS NOT NULL AND order_time < '2022-12-04'").select("customer_id").distinct()
    back = raw["customer_orders"].where("order_time >= '2022-12-04' AND order_time < '2023-01-01'").select("customer_id").distinct()
    assert {r.customer_id for r in found} == {r[0] for r in known.collect()}
    assert {r.customer_id for r in found if r.returned} == {r[0] for r in known.join(back, "customer_id").collect()}
    share = statistics.fmean(r.returned for r in found)
    assert statistics.fmean((r.probability - r.returned) ** 2 for r in found) <= 0.97 * share * (1 - share)


def test_later_lines_change_no_forecast(spark, raw):
    lines = raw["customer_orders"]
    past = lines.where("order_time < '2022-12-04'")
    later = past.limit(500).withColumn("order_time", F.lit(dt.datetime(2022, 12, 9, 3, 30)).cast("timestamp_ntz"))
    for job, key, value in ((forecast.hourly_demand_forecast, "hour_start", "forecast"), (forecast.customer_return_forecast, "customer_id", "probability")):
        of = [{r[key]: r[value] for r in job(rows, START).collect()} for rows in (lines, past, past.union(later).repartition(7))]
        assert of[0] == pytest.approx(of[1]) and of[0] == pytest.approx(of[2])


def test_forecasts_without_a_past(spark):
    none = spark.createDataFrame([], CUSTOMER_ORDERS)
    assert [(r.pizza_count, r.forecast) for r in forecast.hourly_demand_forecast(none, START).collect()] == [(0, 0.0)] * 672
    assert forecast.customer_return_forecast(none, START).collect() == []
    first = spark.createDataFrame([(1, 5, 1, None, None, dt.datetime(2022, 12, 1))], CUSTOMER_ORDERS)
    assert [r.returned for r in forecast.customer_return_forecast(first, START).collect()] == [False]


def test_quarantine_keeps_every_raw_row(spark, data_dir, scratch, raw):
    found = quarantine(raw, f"{scratch}/checked", "odd_quarantine", "odd_clean")
    assert normalised(found.collect()) == normalised(duck_over(f"{data_dir}/odd").sql(checks.BROKEN_RULES_SQL).fetchall())
    for name in ("customer_orders", "runner_orders", "pizza_recipes"):
        halves = spark.table(f"odd_quarantine.{name}").union(spark.table(f"odd_clean.{name}"))
        assert halves.exceptAll(raw[name]).isEmpty() and raw[name].exceptAll(halves).isEmpty()
    again = quarantine(clean_tables(raw, "odd_clean"), f"{scratch}/checked-again", "again_quarantine", "again_clean")
    # Orders can lose lines, and with them their earliest time, but no unknown product or courier is left.
    assert again.where("rule IN ('unknown_product', 'unknown_courier')").isEmpty()


def test_quarantine_of_repeated_and_null_ids(spark, scratch):
    raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    raw |= dict(zip(("pizza_names", "pizza_recipes", "pizza_toppings"), menu(spark)))
    raw["runners"] = spark.createDataFrame([(1, None), (1, None)], RAW_SCHEMAS["runners"])
    raw["customer_orders"] = spark.createDataFrame([line(1), line(1, -5), line(2, None, None), line(3, pizza=9), line(3, pizza=9)], CUSTOMER_ORDERS)
    bad = record(1, -6, None)
    raw["runner_orders"] = spark.createDataFrame([bad, bad, record(1, -5), record(2, -99), record(8, 0, 5)], RUNNER_ORDERS)
    found = quarantine(raw, f"{scratch}/small", "small_quarantine", "small_clean").drop("table_name").collect()
    assert normalised(found) == normalised([
        ("unknown_product", 2, None), *[("unknown_product", 3, "9")] * 2, ("unknown_product", 9, "9"), *[("unknown_courier", 1, None)] * 2,
        *[("pickup_before_order", 1, bad[2])] * 2, ("unknown_order", 8, "8"), ("unknown_courier", 8, "5"),
    ])
    assert spark.table("small_quarantine.runner_orders").count() == 3 and spark.table("small_clean.runner_orders").count() == 2
    assert spark.table("small_clean.customer_orders").count() == 2
    raw["customer_orders"], raw["runner_orders"] = raw["customer_orders"].limit(2), raw["runner_orders"].limit(0)
    quarantine(raw, f"{scratch}/small", "small_quarantine", "small_clean")
    assert spark.table("small_quarantine.customer_orders").count() == 0 and spark.table("small_clean.runner_orders").count() == 0


def test_overdue_list_is_corrected_by_what_arrives_later(spark, scratch):
    folders = [f"{scratch}/overdue/{name}" for name in ("lines", "deliveries", "checkpoint", "facts")]

    def after(lines: list[tuple], records: list[tuple]) -> dict:
        spark.createDataFrame(lines, CUSTOMER_ORDERS).write.mode("append").parquet(folders[0])
        spark.createDataFrame(records, RUNNER_ORDERS).write.mode("append").parquet(folders[1])
        pickups.stream_pickup_facts(spark, *folders).awaitTermination()
        found = pickups.current_overdue_pickups(spark, folders[3]).collect()
        return {r.order_id: r.picked_up_at and (r.picked_up_at - NOON).total_seconds() / 60 for r in found}

    assert after([line(1), line(2), line(3), line(4, None)], [record(3, 30), record(5, 40), record(2, -1)]) == {1: None, 2: None}
    # A pickup in time comes after the stop, order 5 gets its line, and an earlier line makes order 3 late.
    assert after([line(5, 5), line(3, -1)], [record(1, 12), record(1, 12), record(2, 31)]) == {2: 31, 3: 30, 5: 40}
    assert after([line(2, -10)], [record(5, 35)]) == {3: 30}
    assert after([], []) == {3: 30}


def test_return_forecast_shuffles_customers_not_periods(spark):
    """Made-up customers who order on one day each: a row per customer is shuffled, however many periods are looked at."""
    lines = spark.range(1000).selectExpr("id AS customer_id", "timestamp_ntz'2022-06-01 12:00:00' AS order_time")
    plan = forecast.customer_return_forecast(lines, START)._jdf.queryExecution().optimizedPlan().toString()
    explode, grouping = plan.index("Generate explode"), plan.index("collect_set")
    assert explode < grouping  # the plan lists what comes later first


def test_the_lines_of_an_order_are_one_fact(spark, tmp_path):
    lines = [(1, 7, 1, "", "", dt.datetime(2021, 1, 1, 18, minute)) for minute in range(5)]
    spark.createDataFrame(lines, CUSTOMER_ORDERS).write.parquet(f"{tmp_path}/lines")
    spark.createDataFrame([], RUNNER_ORDERS).write.parquet(f"{tmp_path}/deliveries")
    pickups.stream_pickup_facts(spark, *(f"{tmp_path}/{name}" for name in ("lines", "deliveries", "checkpoint", "facts"))).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/facts").collect()] == [(1, dt.datetime(2021, 1, 1, 18), None)]
