"""Streaming versions of the running report counts.

Each job turns an input stream into contribution rows (keys plus counts) and
adds every micro-batch to a :class:`~ovenline.streaming.totals.RunningTotals`
table.  Sources are folders of Parquet files read in arrival order; the
caller gives the checkpoint folder and the totals folder, both on shared
storage.  ``available_now=True`` processes what has arrived and stops (a
scheduled catch-up run); otherwise the query keeps running with a
processing-time trigger.

Lateness is unbounded by design: every row counts however late it arrives,
so no watermark drops rows.  Two jobs have to look back: lines and deliveries of an
order arrive in any order, and an order counts once per hour.  They keep what
arrived in a :class:`~ovenline.streaming.history.History` table and read only the orders of
the batch from it, so nothing gathers in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ovenline.functions.temporal import hour_of_day, hour_window_start
from ovenline.functions.tokens import is_delivered
from ovenline.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS
from ovenline.streaming.history import History
from ovenline.streaming.totals import RunningTotals


def _one():
    return F.lit(1).cast("bigint")


HOURLY_SCHEMA = T.StructType(
    [T.StructField("order_hour", T.IntegerType()), T.StructField("pizza_count", T.LongType())]
)
RUNNER_SCHEMA = T.StructType(
    [T.StructField("runner_id", T.LongType()), T.StructField("count", T.LongType())]
)
PRODUCT_SCHEMA = T.StructType(
    [T.StructField("pizza_id", T.LongType()), T.StructField("count", T.LongType())]
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("pizza_count", T.LongType()),
        T.StructField("order_count", T.LongType()),
    ]
)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# ---- contribution streams --------------------------------------------------------


def hourly_contributions(lines: DataFrame) -> DataFrame:
    """One row per line: its hour of day and a count of one."""
    return lines.select(hour_of_day("order_time").alias("order_hour"), _one().alias("pizza_count"))


def courier_contributions(deliveries: DataFrame) -> DataFrame:
    """One row per delivered record: its courier and a count of one."""
    return deliveries.where(is_delivered("duration")).select("runner_id", _one().alias("count"))


def product_contributions(batch: DataFrame, batch_id: int, history: History) -> DataFrame:
    """Pairings of lines with delivered records of their orders that a batch makes possible, counted per product.

    ``batch`` has ``order_id``, ``pizza_id`` and ``is_line``.  Its lines meet all records so far, and its records
    the lines from before.  Equal rows are counted first, so an order with many lines is a few rows.
    """
    rows = history.add(batch.groupBy("order_id", "pizza_id", "is_line").agg(F.count("*").alias("n")), batch_id).distinct()
    new, old = (F.sum(F.when(F.col("now") == now, F.col("n")).otherwise(0)) for now in (True, False))
    lines = rows.where("is_line").groupBy("order_id", "pizza_id").agg(new.alias("new_lines"), old.alias("old_lines"))
    records = rows.where("NOT is_line").groupBy("order_id").agg(new.alias("new_records"), old.alias("old_records"))
    pairings = F.expr("new_lines * (new_records + old_records) + old_lines * new_records")
    return lines.join(records, "order_id").select("pizza_id", pairings.alias("count")).where("count > 0")


def window_contributions(batch: DataFrame, batch_id: int, history: History) -> DataFrame:
    """Per hour window of a batch, its pizzas, and its orders that no earlier batch had in that window.

    ``batch`` has ``window_start`` and ``order_id``.
    """
    rows = history.add(batch.groupBy("window_start", "order_id").agg(F.count("*").alias("pizza_count")), batch_id)
    pizzas = F.sum(F.when(F.col("now"), F.col("pizza_count"))).alias("pizza_count")
    counted = rows.groupBy("window_start", "order_id").agg(pizzas, F.every("now").cast("bigint").alias("order_count"))
    return counted.where("pizza_count IS NOT NULL").select("window_start", "pizza_count", "order_count")


# ---- running queries ------------------------------------------------------------


def run_into_totals(
    contributions: DataFrame,
    totals: RunningTotals,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
    name: str | None = None,
    look_back: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that adds each micro-batch of ``contributions`` to ``totals``, after ``look_back`` if given."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        totals.apply(look_back(batch, batch_id) if look_back else batch, batch_id)

    writer = contributions.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ordered_by_hour_totals(spark: SparkSession, root: str) -> RunningTotals:
    """Running pizzas per hour of day, stored under ``root``."""
    return RunningTotals(spark, root, ["order_hour"], ["pizza_count"], HOURLY_SCHEMA)


def deliveries_by_runner_totals(spark: SparkSession, root: str) -> RunningTotals:
    """Running delivered records per courier, stored under ``root``."""
    return RunningTotals(spark, root, ["runner_id"], ["count"], RUNNER_SCHEMA)


def delivered_by_product_totals(spark: SparkSession, root: str) -> RunningTotals:
    """Running delivered pizzas per product, stored under ``root``."""
    return RunningTotals(spark, root, ["pizza_id"], ["count"], PRODUCT_SCHEMA)


def hourly_windows_totals(spark: SparkSession, root: str) -> RunningTotals:
    """Running pizzas and distinct orders per hour window, stored under ``root``."""
    return RunningTotals(spark, root, ["window_start"], ["pizza_count", "order_count"], WINDOW_SCHEMA)


def stream_ordered_by_hour(
    spark: SparkSession, lines_folder: str, checkpoint: str, totals_root: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Pizzas per hour of day, kept current as order lines arrive."""
    lines = read_stream(spark, lines_folder, CUSTOMER_ORDERS, files_per_batch)
    return run_into_totals(hourly_contributions(lines), ordered_by_hour_totals(spark, totals_root), checkpoint, **trigger)


def stream_deliveries_by_runner(
    spark: SparkSession, deliveries_folder: str, checkpoint: str, totals_root: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Delivered records per courier, kept current as delivery records arrive."""
    deliveries = read_stream(spark, deliveries_folder, RUNNER_ORDERS, files_per_batch)
    return run_into_totals(
        courier_contributions(deliveries), deliveries_by_runner_totals(spark, totals_root), checkpoint, **trigger
    )


def stream_delivered_by_product(
    spark: SparkSession,
    lines_folder: str,
    deliveries_folder: str,
    checkpoint: str,
    totals_root: str,
    files_per_batch: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Delivered pizzas per product, kept current as lines and delivery records arrive in any order."""
    lines = read_stream(spark, lines_folder, CUSTOMER_ORDERS, files_per_batch)
    deliveries = read_stream(spark, deliveries_folder, RUNNER_ORDERS, files_per_batch).where(is_delivered("duration"))
    both = lines.select("order_id", "pizza_id", F.lit(True).alias("is_line")).union(
        deliveries.select("order_id", F.lit(None).cast("bigint"), F.lit(False))
    )
    history = History(spark, f"{totals_root}/history", "order_id bigint, pizza_id bigint, is_line boolean, n bigint")
    totals = delivered_by_product_totals(spark, totals_root)
    return run_into_totals(both, totals, checkpoint, look_back=lambda batch, n: product_contributions(batch, n, history), **trigger)


def stream_hourly_windows(
    spark: SparkSession, lines_folder: str, checkpoint: str, totals_root: str, files_per_batch: int | None = None, **trigger
) -> StreamingQuery:
    """Pizzas and distinct orders per clock hour of order time, late lines included."""
    lines = read_stream(spark, lines_folder, CUSTOMER_ORDERS, files_per_batch).where("order_time IS NOT NULL")
    timed = lines.select(hour_window_start("order_time").alias("window_start"), "order_id")
    history = History(spark, f"{totals_root}/history", "window_start timestamp_ntz, order_id bigint, pizza_count bigint")
    totals = hourly_windows_totals(spark, totals_root)
    return run_into_totals(timed, totals, checkpoint, look_back=lambda batch, n: window_contributions(batch, n, history), **trigger)
