"""Applying batches gives the same sixteen tables as a full rebuild over all rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ovenline.operators import reports
from ovenline.plans import incremental
from ovenline.plans.incremental import apply_batch
from ovenline.plans.refresh import Warehouse, full_refresh
from ovenline.schemas import RAW_SCHEMAS
from tests.sample import DELIVERIES, LINES

T1 = dt.datetime(2021, 1, 12, 9, 0, 0)

# Made-up later rows: a late line of an old order, a second delivery of an old order,
# a new order delivered in the batch, a new customer and a null customer.
BATCH_LINES = [
    (4, 103, 2, "1,2", "'3'", dt.datetime(2021, 1, 4, 13, 23, 46)),
    (11, 106, 1, None, None, T1),
    (11, 106, 1, None, None, T1),
    (12, None, 2, "'5'", "9, 10", T1),
]
BATCH_DELIVERIES = [
    (10, 3, "2021-01-11 19:00:00", "'5km'", "'12 mins'", None),
    (11, 2, "2021-01-12 09:10:00", "'3km'", "'9'", None),
    (12, 1, "NULL", "NULL", "NULL", "'Customer Cancellation'"),
]


def tables(spark, lines, deliveries):
    out = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    out["customer_orders"] = spark.createDataFrame(lines, RAW_SCHEMAS["customer_orders"])
    out["runner_orders"] = spark.createDataFrame(deliveries, RAW_SCHEMAS["runner_orders"])
    return out


def contents(spark, database):
    return {
        name: sorted(map(tuple, spark.table(f"{database}.{name}").collect()), key=str)
        for name in reports.PUBLISHED_REPORTS
    }


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    clean = Warehouse(spark, str(tmp_path_factory.mktemp("clean")), "ic_staging", "ic_reports")
    counts = full_refresh(tables(spark, LINES + BATCH_LINES, DELIVERIES + BATCH_DELIVERIES), clean)
    return sorted(map(tuple, counts.collect())), contents(spark, "ic_reports")


def test_batch_applied_twice_equals_rebuild(spark, tmp_path, rebuilt):
    warehouse = Warehouse(spark, str(tmp_path), "ib_staging", "ib_reports")
    full_refresh(tables(spark, LINES, DELIVERIES), warehouse, run_id="day-1")
    batch = tables(spark, BATCH_LINES, BATCH_DELIVERIES)
    first = sorted(map(tuple, apply_batch(batch, warehouse, "day-2").collect()))
    second = sorted(map(tuple, apply_batch(batch, warehouse, "day-2").collect()))
    assert first == second == rebuilt[0]
    assert contents(spark, "ib_reports") == rebuilt[1]


def test_customers_are_counted_without_reading_old_lines(spark, tmp_path, rebuilt, monkeypatch):
    read, publish = [], Warehouse.publish

    def noted(self, database, layer, name, df, *more):
        if name == "unique_customer_count":
            read.append({file.split(f"{tmp_path}/")[1].rsplit("/", 2)[0] for file in df.inputFiles()})
        return publish(self, database, layer, name, df, *more)

    monkeypatch.setattr(Warehouse, "publish", noted)
    # The report that names the customers is replaced before they are counted.
    monkeypatch.setattr(incremental, "run_concurrently", lambda spark, steps, *_: [step() for step in reversed(steps)])
    warehouse = Warehouse(spark, str(tmp_path), "iu_staging", "iu_reports")
    full_refresh(tables(spark, LINES, DELIVERIES), warehouse, run_id="day-1")
    apply_batch(tables(spark, BATCH_LINES, BATCH_DELIVERIES), warehouse, "day-2")
    assert read == [{"reports/pizza_type_ordercount"}, {"reports/pizza_type_ordercount", "reports/unique_customer_count", "loads/customer_orders"}]
    found = warehouse.table("iu_reports", "unique_customer_count").first()[0]
    assert found == len({customer for _, customer, *_ in LINES + BATCH_LINES})
    assert contents(spark, "iu_reports") == rebuilt[1]


def test_two_batches_in_any_split_equal_rebuild(spark, tmp_path, rebuilt):
    warehouse = Warehouse(spark, str(tmp_path), "i2_staging", "i2_reports")
    full_refresh(tables(spark, LINES[:5], DELIVERIES[:3]), warehouse, run_id="day-1")
    apply_batch(tables(spark, LINES[5:] + BATCH_LINES[:2], DELIVERIES[3:]), warehouse, "day-2")
    counts = apply_batch(tables(spark, BATCH_LINES[2:], BATCH_DELIVERIES), warehouse, "day-3")
    assert sorted(map(tuple, counts.collect())) == rebuilt[0]
    assert contents(spark, "i2_reports") == rebuilt[1]


def test_batch_during_a_stopped_refresh_is_counted_once(spark, tmp_path, rebuilt):
    class Stop(Exception):
        pass

    def stop_after_staging(name):
        if name == "pizza_toppings":
            raise Stop(name)

    warehouse = Warehouse(spark, str(tmp_path), "is_staging", "is_reports")
    with pytest.raises(Stop):
        full_refresh(tables(spark, LINES, DELIVERIES), warehouse, run_id="day-1", on_published=stop_after_staging,
                     parallelism=1)
    apply_batch(tables(spark, BATCH_LINES[:2], BATCH_DELIVERIES[:1]), warehouse, "day-2")
    full_refresh(tables(spark, LINES, DELIVERIES), warehouse, run_id="day-1")
    counts = apply_batch(tables(spark, BATCH_LINES[2:], BATCH_DELIVERIES[1:]), warehouse, "day-3")
    assert sorted(map(tuple, counts.collect())) == rebuilt[0]
    assert contents(spark, "is_reports") == rebuilt[1]


def test_batch_after_an_upsert_rebuilds_instead_of_double_counting(spark, tmp_path):
    from ovenline.plans.upsert import upsert_deliveries

    warehouse = Warehouse(spark, str(tmp_path / "wh"), "iu_staging", "iu_reports")
    full_refresh(tables(spark, LINES, DELIVERIES), warehouse, run_id="day-1")
    # Made-up correction: order 6 was delivered after all.
    correction = [(6, 3, "2021-01-08 21:30:00", "'4km'", "'12'", None)]
    spark.createDataFrame(correction, RAW_SCHEMAS["runner_orders"]).write.parquet(str(tmp_path / "fix"))
    upsert_deliveries(warehouse, str(tmp_path / "fix"))
    counts = apply_batch(tables(spark, BATCH_LINES, BATCH_DELIVERIES), warehouse, "day-2")

    merged = {r[0]: r for r in DELIVERIES}
    merged.update({r[0]: r for r in correction})
    clean = Warehouse(spark, str(tmp_path / "clean"), "iuc_staging", "iuc_reports")
    expected = full_refresh(tables(spark, LINES + BATCH_LINES, list(merged.values()) + BATCH_DELIVERIES), clean)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))
    assert contents(spark, "iu_reports") == contents(spark, "iuc_reports")
