"""Load ids with colons, stops between catalog statements, reruns of a finished run, arrival order."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from ovenline.plans import warehouse as storage
from ovenline.plans.incremental import apply_batch
from ovenline.plans.refresh import full_refresh
from ovenline.plans.upsert import upsert_deliveries
from ovenline.plans.warehouse import Warehouse
from ovenline.schemas import RAW_SCHEMAS, RUNNER_ORDERS
from tests.sample import sample_tables


@pytest.fixture()
def raw(spark):
    lines, deliveries = sample_tables(spark)
    return {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()} | {
        "customer_orders": lines, "runner_orders": deliveries,
    }


def counts(df) -> dict[str, int]:
    return {r.table_name: r.row_count for r in df.collect()}


def ordered(warehouse) -> int:
    return warehouse.table(warehouse.report_database, "pizza_order_count").first()[0]


def test_ids_with_colons_and_a_rerun_with_new_input(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"), "colon_staging", "colon_reports")
    full_refresh(raw, warehouse, run_id="2027-01-09T10:00")
    assert ordered(warehouse) == 14
    apply_batch({"customer_orders": raw["customer_orders"].limit(1)}, warehouse, "b10:30")
    assert ordered(warehouse) == 15
    corrected = raw | {"customer_orders": raw["customer_orders"].limit(5)}
    full_refresh(corrected, warehouse, run_id="2027-01-09T10:00")
    assert ordered(warehouse) == 5


def test_stop_before_each_catalog_statement(spark, raw, tmp_path, monkeypatch):
    class Stopped(Exception):
        pass

    plain = SparkSession.sql
    clean = counts(full_refresh(raw, Warehouse(spark, str(tmp_path / "clean"), "clean_staging", "clean_reports")))
    for word in ("CREATE TABLE", "RECOVER PARTITIONS", "DROP TABLE", "RENAME TO"):
        warehouse = Warehouse(spark, str(tmp_path / word[:4]), "stop_staging", "stop_reports")
        stopped = []

        def sql(self, query, *args, word=word, stopped=stopped, **more):
            old_table = word == "DROP TABLE" and "__coming" in query  # only clears the way
            if word in query and "customer_orders" in query and not old_table and not stopped:
                stopped.append(query)
                raise Stopped(query)
            return plain(self, query, *args, **more)

        monkeypatch.setattr(SparkSession, "sql", sql)
        with pytest.raises(Stopped):
            full_refresh(raw, warehouse, run_id="day", parallelism=1)
        assert counts(full_refresh(raw, warehouse, run_id="day", parallelism=1)) == clean
        monkeypatch.setattr(SparkSession, "sql", plain)


def test_last_arrival_wins_over_files_and_batches(spark, tmp_path, raw):
    def delivery(courier: int, folder: str) -> None:  # made-up records of one order
        row = [(1, courier, None, None, "'9'", None)]
        spark.createDataFrame(row, RUNNER_ORDERS).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))

    warehouse = Warehouse(spark, str(tmp_path / "wh"), "arrival_staging", "arrival_reports")
    delivery(1, "day/a")
    delivery(2, "day/b")
    first = spark.read.schema(RUNNER_ORDERS).parquet(str(tmp_path / "day/a"), str(tmp_path / "day/b"))
    full_refresh(raw | {"runner_orders": first}, warehouse, run_id="zz-day")
    none = str(tmp_path / "none-left")
    spark.createDataFrame([], RUNNER_ORDERS).write.parquet(none)
    delivery(3, "batch")
    later = spark.read.schema(RUNNER_ORDERS).parquet(str(tmp_path / "batch"))
    apply_batch({"runner_orders": later}, warehouse, "a-batch")
    assert [r.runner_id for r in upsert_deliveries(warehouse, none).collect()] == [3]


def test_records_stay_where_they_are_read_while_their_files_are_numbered(spark, tmp_path, monkeypatch):
    for name, first in (("b c", 10), ("a%20", 0)):
        spark.range(first, first + 3).coalesce(1).write.parquet(str(tmp_path / name))
    records = spark.read.parquet(str(tmp_path / "b c"), str(tmp_path / "a%20"))
    expected = [(1, row, row) for row in range(3)] + [(2, row, 10 + row) for row in range(3)]
    for longest, join in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
        monkeypatch.setattr(storage, "MAX_BROADCAST_FILES", longest)
        numbered = storage.with_arrival(records)
        assert join in numbered._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.arrival.file, r.arrival.row, r.id) for r in numbered.collect()) == expected
