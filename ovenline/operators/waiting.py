"""How long customers wait: from the order to its delivery, and for a courier to pick it up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.temporal import hour_of_day, parse_timestamp_text
from ovenline.functions.text import duration_min
from ovenline.operators.medians import exact_medians

#: An order is overdue when no courier picked it up within so many minutes.
PICKUP_MINUTES = 30


def order_times(lines: DataFrame) -> DataFrame:
    """``order_id`` and its time, the earliest of its lines; orders without one are left out."""
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time")).where("order_time IS NOT NULL")


def order_to_delivery_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per hour of day, how many orders were delivered and the average and median minutes from order to delivery.

    An order delivered several times counts with its shortest time.
    """
    trips = deliveries.select("order_id", parse_timestamp_text("pickup_time").alias("pickup"), duration_min("duration").alias("minutes"))
    trips = trips.where("pickup IS NOT NULL AND minutes IS NOT NULL").distinct()
    timed = order_times(lines).join(trips, "order_id").where("pickup >= order_time")
    to_pickup = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup")) / 60_000_000
    waits = timed.groupBy("order_id", "order_time").agg(F.min(to_pickup + F.col("minutes")).alias("waited"))
    found = exact_medians(waits.select(hour_of_day("order_time").alias("order_hour"), "waited"), "order_hour", "waited")
    return found.select("order_hour", F.col("n").alias("order_count"), F.col("average").alias("avg_minutes"), F.col("median").alias("median_minutes"))


ORDER_TO_DELIVERY_MINUTES_SQL = r"""
WITH ordered AS (
  SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id
), trips AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup,
         CASE WHEN regexp_full_match(trim(duration, ' '''), '[0-9]+(\.[0-9]+)? ?(min|mins|minute|minutes)?', 'i')
              THEN CAST(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) END AS minutes
  FROM runner_orders
), waits AS (
  SELECT order_id, order_time, min((epoch_us(pickup) - epoch_us(order_time)) / 60000000.0 + minutes) AS waited
  FROM ordered JOIN trips USING (order_id) WHERE pickup >= order_time AND minutes IS NOT NULL GROUP BY ALL
)
SELECT CAST(hour(order_time) AS INTEGER) AS order_hour, count(*) AS order_count, avg(waited) AS avg_minutes, median(waited) AS median_minutes
FROM waits GROUP BY 1
"""


def pickup_times(deliveries: DataFrame) -> DataFrame:
    """``order_id`` and ``pickup`` of the delivery records with a real pickup time."""
    return deliveries.select("order_id", parse_timestamp_text("pickup_time").alias("pickup")).where("pickup IS NOT NULL")


def overdue_pickups(times: DataFrame, pickups: DataFrame, minutes: int = PICKUP_MINUTES) -> DataFrame:
    """Orders whose first pickup came more than ``minutes`` after the order, or never.

    ``times`` has ``order_id`` and ``order_time`` and ``pickups`` has ``order_id`` and ``pickup``, repeated or not.
    Pickups before the order don't count.  Returns ``order_id``, ``order_time`` and ``picked_up_at``.
    """
    orders = order_times(times)
    made = orders.join(pickups.distinct(), "order_id").where("pickup >= order_time").groupBy("order_id").agg(F.min("pickup").alias("picked_up_at"))
    due = F.col("order_time") + F.make_dt_interval(mins=F.lit(minutes))
    return orders.join(made, "order_id", "left").where(F.col("picked_up_at").isNull() | (F.col("picked_up_at") > due))


OVERDUE_PICKUPS_SQL = r"""
WITH ordered AS (
  SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id HAVING min(order_time) IS NOT NULL
), pickups AS (
  SELECT order_id, TRY_CAST(pickup_time AS TIMESTAMP) AS pickup FROM runner_orders
  WHERE regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
), first_pickups AS (
  SELECT o.order_id, o.order_time, min(p.pickup) AS picked_up_at
  FROM ordered o LEFT JOIN pickups p ON p.order_id = o.order_id AND p.pickup >= o.order_time GROUP BY ALL
)
SELECT * FROM first_pickups WHERE picked_up_at IS NULL OR picked_up_at > order_time + INTERVAL 30 MINUTE
"""
