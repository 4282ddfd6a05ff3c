"""Couriers' trips: how many couriers are out at once, and the shifts they work."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.temporal import hour_window_start, parse_timestamp_text
from ovenline.functions.text import duration_min


def courier_trips(deliveries: DataFrame) -> DataFrame:
    """Trips: ``runner_id``, ``order_id``, ``start`` (the pickup) and ``end``; a repeated record repeats its trip.

    A trip needs a courier, a real pickup time and a duration above zero.
    """
    parsed = deliveries.select("runner_id", "order_id", parse_timestamp_text("pickup_time").alias("start"), duration_min("duration").alias("minutes"))
    known = parsed.where("runner_id IS NOT NULL AND start IS NOT NULL AND minutes > 0")
    end = F.timestamp_add("MICROSECOND", F.round(F.col("minutes") * 60_000_000).cast("long"), F.col("start"))
    return known.select("runner_id", "order_id", "start", end.alias("end"))


def split_by_hour(trips: DataFrame, *keep: str) -> DataFrame:
    """Trips cut at full hours: ``runner_id``, ``keep``, ``hour_start``, ``start`` and ``end`` (excluded) of each piece."""
    hour = F.make_dt_interval(hours=F.lit(1))
    hours = F.sequence(hour_window_start("start"), hour_window_start(F.col("end") - F.make_dt_interval(secs=F.lit(0.000001))), hour)
    pieces = trips.select("runner_id", *keep, "start", "end", F.explode(hours).alias("hour_start"))
    return pieces.select("runner_id", *keep, "hour_start", F.greatest("start", "hour_start").alias("start"), F.least("end", F.col("hour_start") + hour).alias("end"))


def couriers_out_per_hour(deliveries: DataFrame) -> DataFrame:
    """Per clock hour with anyone out, the most couriers that were out at one moment.

    Trips are cut at full hours first.  Then a courier's overlapping pieces are joined within one hour,
    and each hour counts who leaves and returns at each moment, so no task sees all trips of a busy
    courier or of the whole fleet.
    """
    pieces = split_by_hour(courier_trips(deliveries)).distinct()
    earlier = Window.partitionBy("hour_start", "runner_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # A courier is out from the start of a piece, or from the end of the earlier ones if that is later.
    out = pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    moves = out.select("hour_start", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("move"))
    moments = moves.groupBy("hour_start", "move.at").agg(F.sum("move.change").alias("change"))
    so_far = Window.partitionBy("hour_start").orderBy("at")
    return moments.withColumn("out", F.sum("change").over(so_far)).groupBy("hour_start").agg(F.max("out").alias("peak_couriers"))


COURIERS_OUT_PER_HOUR_SQL = r"""
WITH parsed AS (
  SELECT runner_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS s,
         CASE WHEN regexp_full_match(trim(duration, ' '''), '[0-9]+(\.[0-9]+)? ?(min|mins|minute|minutes)?', 'i')
              THEN CAST(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) END AS minutes
  FROM runner_orders
), trips AS (
  SELECT DISTINCT runner_id, s, s + to_microseconds(CAST(round(minutes * 60000000) AS BIGINT)) AS e
  FROM parsed WHERE runner_id IS NOT NULL AND s IS NOT NULL AND minutes > 0
), pieces AS (
  SELECT runner_id, h, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS h FROM trips)
)
SELECT a.h AS hour_start, max(n) AS peak_couriers
FROM (SELECT a.h, a.s, count(DISTINCT b.runner_id) AS n
      FROM (SELECT DISTINCT h, s FROM pieces) a JOIN pieces b ON a.h = b.h AND b.s <= a.s AND b.e > a.s GROUP BY ALL) a
GROUP BY 1
"""


def courier_shifts(deliveries: DataFrame, rest_hours: int = 4) -> DataFrame:
    """Each courier's shifts: ``runner_id``, ``shift_start``, ``shift_end``, ``orders`` and ``minutes_out``.

    A trip belongs to the shift before it if it begins at most ``rest_hours`` after the end of all earlier
    trips.  Trips are cut at full hours, so each piece lies within one day, and the pieces are dealt by courier and
    day.  There they are gathered into stretches without a longer rest, and minutes are counted once where trips
    overlap.  One row a day then tells which stretches continue the shift of an earlier day.
    """
    rest = F.make_dt_interval(hours=F.lit(rest_hours))
    pieces = split_by_hour(courier_trips(deliveries), "order_id").withColumn("day", F.col("hour_start").cast("date")).drop("hour_start")

    in_day = Window.partitionBy("runner_id", "day").orderBy("start", "end", "order_id")
    reached = F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("reached").isNull() | (F.col("start") > F.col("reached") + rest)
    stretch = F.max(F.when(begins, F.col("start"))).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    alone = F.greatest(F.timestamp_diff("MICROSECOND", F.greatest("start", "reached"), F.col("end")), F.lit(0))
    worked = pieces.withColumn("reached", reached).withColumn("stretch", stretch).withColumn("alone", alone)

    days = worked.groupBy("runner_id", "day").agg(F.min("stretch").alias("first"), F.max("stretch").alias("last"), F.max("end").alias("end"))
    by_day = Window.partitionBy("runner_id").orderBy("day")
    days = days.withColumn("continues", F.coalesce(F.col("first") <= F.lag("end").over(by_day) + rest, F.lit(False)))
    begun = F.when(~F.col("continues") | (F.col("last") > F.col("first")), F.col("last"))
    shift_before = F.last(begun, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    overnight = days.withColumn("shift_before", shift_before).where("continues").select("runner_id", "day", "first", "shift_before")

    # Joined on the day alone, which the pieces are dealt by already.
    shift_start = F.when(F.col("stretch") == F.col("first"), F.col("shift_before")).otherwise(F.col("stretch"))
    shifts = worked.join(overnight, ["runner_id", "day"], "left").groupBy("runner_id", shift_start.alias("shift_start"))
    return shifts.agg(F.max("end").alias("shift_end"), F.count_distinct("order_id").alias("orders"), (F.sum("alone") / 60_000_000).alias("minutes_out"))


COURIER_SHIFTS_SQL = r"""
WITH parsed AS (
  SELECT runner_id, order_id,
         CASE WHEN regexp_full_match(pickup_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS s,
         CASE WHEN regexp_full_match(trim(duration, ' '''), '[0-9]+(\.[0-9]+)? ?(min|mins|minute|minutes)?', 'i')
              THEN CAST(regexp_extract(duration, '[0-9]+(\.[0-9]+)?') AS DOUBLE) END AS minutes
  FROM runner_orders
), trips AS (
  SELECT DISTINCT runner_id, order_id, s, s + to_microseconds(CAST(round(minutes * 60000000) AS BIGINT)) AS e
  FROM parsed WHERE runner_id IS NOT NULL AND s IS NOT NULL AND minutes > 0
), reached AS (
  SELECT *, max(e) OVER (PARTITION BY runner_id ORDER BY s, e, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM trips
), numbered AS (
  SELECT *, sum(CASE WHEN s <= before + INTERVAL 4 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY runner_id ORDER BY s, e, order_id ROWS UNBOUNDED PRECEDING) AS shift
  FROM reached
)
SELECT runner_id, min(s) AS shift_start, max(e) AS shift_end, count(DISTINCT order_id) AS orders,
       sum(greatest(epoch_us(e) - epoch_us(greatest(s, before)), 0)) / 60000000.0 AS minutes_out
FROM numbered GROUP BY runner_id, shift
"""
