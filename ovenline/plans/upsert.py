"""Merge corrected delivery records into the staged delivery table.

The staged table keeps one current row per order.  A correction replaces
every staged row of its order; among several rows of one order the one that
arrived last wins.  Staging numbers the records as they arrive (when they were
staged, the place of their file, their place in it), and corrections come last.

The merge is one aggregation on ``order_id`` (an order has a handful of rows
at most, so no key is hot); the result is published as a new version of the
staged table, and merging the same corrections again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.plans.warehouse import ARRIVAL, LOAD, Warehouse, with_arrival
from ovenline.schemas import RUNNER_ORDERS
from ovenline.session import run_token


def current_rows(arrived: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``arrival``."""
    columns = [c for c in arrived.columns if c not in (key, ARRIVAL)]
    latest = arrived.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.col(ARRIVAL)).alias("_row"), F.max(ARRIVAL).alias(ARRIVAL)
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns], ARRIVAL)


def upsert_deliveries(warehouse: Warehouse, corrections_path: str, run_id: str | None = None) -> DataFrame:
    """Merge the delivery records in ``corrections_path`` (Parquet) into the staged ``runner_orders``.

    Returns the new staged table as read back through the catalog.
    """
    spark = warehouse.spark
    staged = warehouse.table(warehouse.staging_database, "runner_orders")
    corrections = spark.read.schema(RUNNER_ORDERS).parquet(corrections_path)
    if ARRIVAL not in staged.columns:
        staged = with_arrival(staged)
    merged = current_rows(staged.select(*RUNNER_ORDERS.fieldNames(), ARRIVAL).unionByName(with_arrival(corrections)))
    run_id = run_id or run_token()
    return warehouse.publish_staging("runner_orders", merged, run_id, run_id).drop(LOAD, ARRIVAL)
