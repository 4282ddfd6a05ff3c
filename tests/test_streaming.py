"""Streaming running totals end equal to the batch reports, across stops and replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ovenline.operators import reports
from ovenline.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS
from ovenline.streaming import history, jobs
from tests.conftest import normalised
from tests.sample import DELIVERIES, LINES


def write_parts(spark, rows, schema, folder, sizes):
    start = 0
    for k, size in enumerate(sizes):
        spark.createDataFrame(rows[start:start + size], schema).write.parquet(f"{folder}/part={k:03d}")
        start += size


def test_totals_skip_a_replayed_batch(spark, tmp_path):
    totals = jobs.ordered_by_hour_totals(spark, str(tmp_path / "totals"))
    batch = spark.createDataFrame([(1, 1), (1, 1), (None, 1)], "order_hour int, pizza_count bigint")
    totals.apply(batch, 0)
    totals.apply(batch, 0)
    totals.apply(batch, 1)
    assert normalised(totals.current().collect()) == normalised([(1, 4), (None, 2)])


def test_totals_ignore_a_half_written_version(spark, tmp_path):
    totals = jobs.ordered_by_hour_totals(spark, str(tmp_path / "totals"))
    batch = spark.createDataFrame([(3, 2)], "order_hour int, pizza_count bigint")
    totals.apply(batch, 0)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        # A version whose write never finished: its files exist but no commit marker does.
        batch.write.parquet(str(tmp_path / "totals" / "v000000000001-deadbeef"))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert [tuple(r) for r in totals.current().collect()] == [(3, 2)]
    totals.apply(batch, 1)
    assert [tuple(r) for r in totals.current().collect()] == [(3, 4)]


def test_streams_resume_and_match_batch_reports(spark, tmp_path):
    lines_dir, deliveries_dir = str(tmp_path / "lines"), str(tmp_path / "deliveries")
    # Late arrivals: the last lines come after every delivery record, the last deliveries after most lines.
    write_parts(spark, LINES, CUSTOMER_ORDERS, lines_dir, [3, 4])
    write_parts(spark, DELIVERIES, RUNNER_ORDERS, deliveries_dir, [2])
    run = dict(available_now=True)

    def queries():
        return [
            jobs.stream_ordered_by_hour(spark, lines_dir, f"{tmp_path}/c1", f"{tmp_path}/t1", 1, **run),
            jobs.stream_deliveries_by_runner(spark, deliveries_dir, f"{tmp_path}/c2", f"{tmp_path}/t2", 1, **run),
            jobs.stream_delivered_by_product(
                spark, lines_dir, deliveries_dir, f"{tmp_path}/c3", f"{tmp_path}/t3", 1, **run
            ),
            jobs.stream_hourly_windows(spark, lines_dir, f"{tmp_path}/c4", f"{tmp_path}/t4", 1, **run),
        ]

    for q in queries():
        q.awaitTermination()
    spark.createDataFrame(LINES[7:], CUSTOMER_ORDERS).write.parquet(f"{lines_dir}/part=100")
    spark.createDataFrame(DELIVERIES[2:], RUNNER_ORDERS).write.parquet(f"{deliveries_dir}/part=100")
    for q in queries():
        q.awaitTermination()

    lines = spark.createDataFrame(LINES, CUSTOMER_ORDERS)
    deliveries = spark.createDataFrame(DELIVERIES, RUNNER_ORDERS)
    assert normalised(jobs.ordered_by_hour_totals(spark, f"{tmp_path}/t1").current().collect()) == \
        normalised(reports.ordered_by_hour(lines).collect())
    assert normalised(jobs.deliveries_by_runner_totals(spark, f"{tmp_path}/t2").current().collect()) == \
        normalised(reports.successful_order_by_runner(deliveries).collect())
    assert normalised(jobs.delivered_by_product_totals(spark, f"{tmp_path}/t3").current().collect()) == \
        normalised(reports.type_pizza_delivered(lines, deliveries).collect())
    windows = lines.groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("pizza_count"), F.count_distinct("order_id").alias("order_count"))
    assert normalised(jobs.hourly_windows_totals(spark, f"{tmp_path}/t4").current().collect()) == \
        normalised(windows.collect())
    assert dt.datetime(2021, 1, 4, 13) in {r.window_start for r in windows.collect()}


def test_looking_back_survives_a_replayed_batch(spark, tmp_path):
    """A batch that is run again, after its history was stored but not its totals, counts once."""
    pairs = jobs.History(spark, str(tmp_path / "pairs"), "order_id bigint, pizza_id bigint, is_line boolean, n bigint")
    schema = "order_id bigint, pizza_id bigint, is_line boolean"
    batches = [[(1, 5, True), (1, 5, True), (2, 6, True)], [(1, None, False), (1, None, False), (3, None, False)], [(1, 7, True), (3, 5, True), (2, None, False)]]
    found = []
    for n, rows in enumerate(batches):
        for _ in range(2):
            counts = jobs.product_contributions(spark.createDataFrame(rows, schema), n, pairs).groupBy("pizza_id").agg(F.sum("count"))
            found.append({r[0]: r[1] for r in counts.collect()})
    assert found == [{}, {}, {5: 4}, {5: 4}, {7: 2, 5: 1, 6: 1}, {7: 2, 5: 1, 6: 1}]


def test_hours_count_a_replayed_batch_once(spark, tmp_path):
    """A batch that is run again counts the same lines and orders, and its orders are known to the next batch once."""
    seen = jobs.History(spark, str(tmp_path / "seen"), "window_start timestamp_ntz, order_id bigint, pizza_count bigint")
    hour, later = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 11)
    found = []
    for n, rows in enumerate([[(hour, 1), (hour, 1), (hour, 2)], [(hour, 2), (hour, 3), (later, 1)]]):
        for _ in range(2):
            batch = spark.createDataFrame(rows, "window_start timestamp_ntz, order_id bigint")
            sums = jobs.window_contributions(batch, n, seen).groupBy("window_start").agg(F.sum("pizza_count"), F.sum("order_count"))
            found.append({r[0]: (r[1], r[2]) for r in sums.collect()})
    assert found == [{hour: (3, 2)}] * 2 + [{hour: (2, 1), later: (1, 1)}] * 2


def test_nothing_gathers_in_the_state_store(spark, tmp_path):
    for name, rows, schema in (("lines", LINES, CUSTOMER_ORDERS), ("deliveries", DELIVERIES, RUNNER_ORDERS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}")
    for query in (
        jobs.stream_delivered_by_product(spark, f"{tmp_path}/lines", f"{tmp_path}/deliveries", f"{tmp_path}/c1", f"{tmp_path}/t1"),
        jobs.stream_hourly_windows(spark, f"{tmp_path}/lines", f"{tmp_path}/c2", f"{tmp_path}/t2"),
    ):
        query.awaitTermination()
        assert query.recentProgress and all(not progress.stateOperators for progress in query.recentProgress)


@pytest.mark.parametrize("contributions, schema, stored", [
    (jobs.product_contributions, "order_id bigint, pizza_id bigint, is_line boolean", "order_id bigint, pizza_id bigint, is_line boolean, n bigint"),
    (jobs.window_contributions, "window_start timestamp_ntz, order_id bigint", "window_start timestamp_ntz, order_id bigint, pizza_count bigint"),
], ids=["products", "windows"])
def test_large_batches_move_their_history_once(spark, tmp_path, monkeypatch, contributions, schema, stored):
    monkeypatch.setattr(history, "FEW_ROWS", 0)
    counts = contributions(spark.createDataFrame([], schema), 0, jobs.History(spark, str(tmp_path / "rows"), stored))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert 1 <= plan.count("Exchange hashpartitioning(") <= 2
