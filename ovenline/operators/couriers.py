"""Courier reports: sign-ups, success rate, pickup delay and speed.

These answer the courier questions a delivery shop asks next, from the same
tables and the same token rules as the order reports.  Each is one scan (or
one join on ``order_id``) followed by a hash aggregation per courier, so the
busiest courier is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.functions.temporal import parse_timestamp_text, week_start
from ovenline.functions.text import distance_km, duration_min
from ovenline.functions.tokens import is_delivered
from ovenline.operators.delivery import delivered_records


def runner_signups_per_week(runners: DataFrame) -> DataFrame:
    """Couriers who registered in each week (weeks start on Monday); a repeated row counts once."""
    return (
        runners.select(week_start("registration_date").alias("week_start"), "runner_id")
        .groupBy("week_start")
        .agg(F.count_distinct("runner_id").alias("runners"))
    )


RUNNER_SIGNUPS_PER_WEEK_SQL = """
SELECT CAST(date_trunc('week', registration_date) AS DATE) AS week_start, count(DISTINCT runner_id) AS runners
FROM runners GROUP BY 1
"""


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Per courier: records handed over, records delivered, and the delivered share in percent."""
    delivered = is_delivered("duration").cast("bigint")
    return (
        deliveries.groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(delivered).alias("delivered"))
        .withColumn("delivered_pct", F.round(F.col("delivered") * 100.0 / F.col("records"), 2))
    )


RUNNER_SUCCESS_RATE_SQL = """
SELECT runner_id, count(*) AS records,
       sum(CASE WHEN duration IS NOT NULL AND duration NOT IN ('', 'NULL') THEN 1 ELSE 0 END) AS delivered,
       round(sum(CASE WHEN duration IS NOT NULL AND duration NOT IN ('', 'NULL') THEN 1 ELSE 0 END)
             * 100.0 / count(*), 2) AS delivered_pct
FROM runner_orders GROUP BY runner_id
"""


def runner_pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per courier: average minutes from order to pickup over delivered records (4 decimals).

    The order time is the earliest line time of the order; records whose
    pickup text does not parse, or lies before the order (a mistyped year),
    are left out.
    """
    ordered = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    pickups = delivered_records(deliveries).select(
        "order_id", "runner_id", parse_timestamp_text("pickup_time").alias("pickup_ts")
    )
    waited = pickups.join(ordered, "order_id").select(
        "runner_id",
        (F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup_ts")) / 60_000_000.0).alias("minutes"),
    )
    return (
        waited.where(F.col("minutes") >= 0)
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("pickups"), F.round(F.avg("minutes"), 4).alias("avg_pickup_minutes"))
    )


RUNNER_PICKUP_MINUTES_SQL = r"""
WITH ordered AS (
  SELECT order_id, min(order_time) AS order_time FROM customer_orders GROUP BY order_id
), pickups AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_ts
  FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
), waited AS (
  SELECT p.runner_id, (epoch_us(p.pickup_ts) - epoch_us(o.order_time)) / 60000000.0 AS minutes
  FROM pickups p JOIN ordered o ON p.order_id = o.order_id
)
SELECT runner_id, count(*) AS pickups, round(avg(minutes), 4) AS avg_pickup_minutes
FROM waited WHERE minutes >= 0 GROUP BY runner_id
"""


def runner_delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Per courier: delivered records with a parsed distance and a positive duration, their total
    kilometres (3 decimals) and the average speed in km/h (4 decimals)."""
    measured = delivered_records(deliveries).select(
        "runner_id", distance_km("distance").alias("km"), duration_min("duration").alias("minutes")
    ).where(F.col("km").isNotNull() & (F.col("minutes") > 0))
    return measured.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("measured"),
        F.round(F.sum("km"), 3).alias("total_km"),
        F.round(F.avg(F.col("km") / (F.col("minutes") / 60.0)), 4).alias("avg_speed_kmh"),
    )


RUNNER_DELIVERY_SPEED_SQL = r"""
WITH stripped AS (
  SELECT runner_id,
         regexp_replace(distance, '^[ '']+|[ '']+$', '', 'g') AS d,
         regexp_replace(duration, '^[ '']+|[ '']+$', '', 'g') AS t
  FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
), measured AS (
  SELECT runner_id,
         CASE WHEN regexp_full_match(d, '([0-9]+(\.[0-9]+)?) ?(km)?', 'i')
              THEN CAST(regexp_extract(d, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS km,
         CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]+)?) ?(min|mins|minute|minutes)?', 'i')
              THEN CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS minutes
  FROM stripped
)
SELECT runner_id, count(*) AS measured, round(sum(km), 3) AS total_km,
       round(avg(km / (minutes / 60.0)), 4) AS avg_speed_kmh
FROM measured WHERE km IS NOT NULL AND minutes > 0 GROUP BY runner_id
"""

# Parsed measures per delivery record, as stated for the measures job.
DELIVERY_MEASURES_PARSE_SQL = r"""
WITH stripped AS (
  SELECT order_id, runner_id,
         regexp_replace(distance, '^[ '']+|[ '']+$', '', 'g') AS d,
         regexp_replace(duration, '^[ '']+|[ '']+$', '', 'g') AS t
  FROM runner_orders
)
SELECT order_id, runner_id,
       CASE WHEN regexp_full_match(d, '([0-9]+(\.[0-9]+)?) ?(km)?', 'i')
            THEN CAST(regexp_extract(d, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS distance_km,
       CASE WHEN regexp_full_match(t, '([0-9]+(\.[0-9]+)?) ?(min|mins|minute|minutes)?', 'i')
            THEN CAST(regexp_extract(t, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END AS duration_min
FROM stripped
"""


def runner_activation_per_week(runners: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per registration week: couriers registered, and how many of them delivered at least once.

    The courier register is de-duplicated per courier (earliest registration),
    and the delivered couriers are reduced to distinct ids before the join, so
    the busiest courier is one row on each side.
    """
    registered = runners.groupBy("runner_id").agg(F.min("registration_date").alias("registration_date"))
    active = delivered_records(deliveries).select("runner_id").distinct().withColumn("delivered", F.lit(1))
    return (
        registered.join(active, "runner_id", "left")
        .groupBy(week_start("registration_date").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("runners"),
            F.count("delivered").alias("runners_delivered"),
        )
    )


RUNNER_ACTIVATION_PER_WEEK_SQL = """
WITH registered AS (
  SELECT runner_id, min(registration_date) AS registration_date FROM runners GROUP BY runner_id
), active AS (
  SELECT DISTINCT runner_id FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
)
SELECT CAST(date_trunc('week', r.registration_date) AS DATE) AS week_start, count(*) AS runners,
       count(a.runner_id) AS runners_delivered
FROM registered r LEFT JOIN active a ON r.runner_id = a.runner_id
GROUP BY 1
"""


def courier_workload_per_day(deliveries: DataFrame) -> DataFrame:
    """Per courier and calendar day of pickup: delivered records and kilometres (3 decimals).

    Only delivered records whose pickup time parses take part; a distance that
    does not parse adds no kilometres.  Grouping is map-side combined, so the
    busiest courier sends one row per day and task.
    """
    delivered = delivered_records(deliveries).select(
        "runner_id",
        F.to_date(parse_timestamp_text("pickup_time")).alias("pickup_day"),
        distance_km("distance").alias("km"),
    ).where(F.col("pickup_day").isNotNull())
    return delivered.groupBy("runner_id", "pickup_day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.round(F.coalesce(F.sum("km"), F.lit(0.0)), 3).alias("total_km"),
    )


COURIER_WORKLOAD_PER_DAY_SQL = r"""
WITH delivered AS (
  SELECT runner_id,
         CAST(CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                   THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS DATE) AS pickup_day,
         regexp_replace(distance, '^[ '']+|[ '']+$', '', 'g') AS d
  FROM runner_orders WHERE duration IS NOT NULL AND duration NOT IN ('', 'NULL')
)
SELECT runner_id, pickup_day, count(*) AS deliveries,
       round(coalesce(sum(CASE WHEN regexp_full_match(d, '([0-9]+(\.[0-9]+)?) ?(km)?', 'i')
                               THEN CAST(regexp_extract(d, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END), 0.0), 3)
         AS total_km
FROM delivered WHERE pickup_day IS NOT NULL GROUP BY runner_id, pickup_day
"""
