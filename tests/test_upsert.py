"""Corrections replace staged delivery records; the last arrival wins; merging twice changes nothing."""

from __future__ import annotations

from ovenline.plans.refresh import Warehouse
from ovenline.plans.upsert import upsert_deliveries
from ovenline.schemas import RUNNER_ORDERS


def test_upsert(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"), "u_staging", "u_reports")
    staged = spark.createDataFrame(
        [(1, 1, None, None, "'10'", None), (1, 2, None, None, "'12'", None), (2, 1, None, None, "NULL", None),
         (3, 3, None, None, "'5'", None)],
        RUNNER_ORDERS,
    )
    warehouse.publish("u_staging", "staging", "runner_orders", staged.coalesce(1), "day-1")
    # Made-up corrections: order 2 was delivered after all, order 4 is new and sent twice.
    spark.createDataFrame(
        [(2, 5, None, None, "'30'", None), (4, 6, None, None, "'7'", None), (4, 7, None, None, "'8'", None)],
        RUNNER_ORDERS,
    ).coalesce(1).write.parquet(str(tmp_path / "corrections"))
    first = sorted(tuple(r) for r in upsert_deliveries(warehouse, str(tmp_path / "corrections")).collect())
    second = sorted(tuple(r) for r in upsert_deliveries(warehouse, str(tmp_path / "corrections")).collect())
    assert first == second == [
        (1, 2, None, None, "'12'", None),
        (2, 5, None, None, "'30'", None),
        (3, 3, None, None, "'5'", None),
        (4, 7, None, None, "'8'", None),
    ]
