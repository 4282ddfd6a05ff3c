"""A current list of overdue pickups, while order lines and delivery records arrive in any order.

An order leaves the list when a pickup in time arrives, and its time can still move when an earlier line
does, so nothing about it is ever final.  The stream therefore keeps facts, not verdicts: a line adds its
order's time and a record its pickup to one table, and the list follows from the earliest ones of each
order.  No state is kept between batches, lateness has no bound, and repeated facts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ovenline.operators.waiting import PICKUP_MINUTES, overdue_pickups, pickup_times
from ovenline.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS
from ovenline.streaming.jobs import read_stream

FACTS = "order_id bigint, order_time timestamp_ntz, pickup timestamp_ntz"


def pickup_facts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What lines and delivery records tell about orders: ``order_id``, ``order_time`` or ``pickup``."""
    times = lines.where("order_time IS NOT NULL").select("order_id", "order_time", F.lit(None).cast("timestamp_ntz").alias("pickup"))
    return times.union(pickup_times(deliveries).select("order_id", F.lit(None).cast("timestamp_ntz"), "pickup"))


def stream_pickup_facts(
    spark: SparkSession, lines_folder: str, deliveries_folder: str, checkpoint: str, facts_folder: str,
    files_per_batch: int | None = None, available_now: bool = True, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Add what arrives in the two folders to the table of facts.

    A batch reaches the table once, with the earliest time and each pickup of its orders, and a query
    started again with the same checkpoint goes on where the last one stopped.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop repeats its facts, which changes no earliest time.
        first = batch.groupBy("order_id", "pickup").agg(F.min("order_time").alias("order_time"))
        first.select(*batch.columns).write.mode("append").parquet(facts_folder)

    facts = pickup_facts(read_stream(spark, lines_folder, CUSTOMER_ORDERS, files_per_batch), read_stream(spark, deliveries_folder, RUNNER_ORDERS, files_per_batch))
    writer = facts.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def current_overdue_pickups(spark: SparkSession, facts_folder: str, minutes: int = PICKUP_MINUTES) -> DataFrame:
    """Orders that no courier picked up within ``minutes``, as far as is known: ``order_id``, ``order_time``, ``picked_up_at``."""
    facts = spark.read.schema(FACTS).parquet(facts_folder)
    return overdue_pickups(facts.select("order_id", "order_time"), facts.where("pickup IS NOT NULL").select("order_id", "pickup"), minutes)
