"""Forecasts from past orders: pizzas per hour, and customers who will return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenline.functions.temporal import hour_window_start


def days_between(lines: DataFrame, first: Column, last: Column) -> DataFrame:
    """Every day from ``first`` to ``last`` (dates aggregated from ``lines``) as ``day``."""
    return lines.agg(first.alias("first"), last.alias("last")).where("first <= last").select(F.explode(F.sequence("first", "last")).alias("day"))


def hourly_demand_forecast(lines: DataFrame, start: dt.date, days: int = 28, recent_days: int = 56) -> DataFrame:
    """Pizzas ordered in each hour of ``days`` days from ``start``, and what past orders led to expect.

    The forecast is the average number a day over the ``recent_days`` before ``start``, times the weekday's
    and the hour's usual share over all earlier days.  Days without orders count.  Only lines ordered
    before ``start`` have a say in it; without any, zero is forecast.  Returns ``hour_start``,
    ``pizza_count`` and ``forecast``.
    """
    timed = lines.where("order_time IS NOT NULL").select(hour_window_start("order_time").alias("hour_start")).groupBy("hour_start").agg(F.count("*").alias("n"))
    begin = F.lit(start)
    past = timed.where(F.col("hour_start") < begin.cast("timestamp_ntz"))
    per_day = past.groupBy(F.col("hour_start").cast("date").alias("day")).agg(F.sum("n").alias("n"))
    calendar = days_between(per_day, F.min("day"), F.date_sub(begin, 1)).join(per_day, "day", "left").fillna(0, "n")
    level = calendar.agg(F.avg(F.when(F.col("day") >= F.date_sub(begin, recent_days), F.col("n"))).alias("level"), F.avg("n").alias("usual"))
    weekdays = calendar.groupBy(F.dayofweek("day").alias("weekday")).agg(F.avg("n").alias("on_weekday"))
    total = F.sum("in_hour").over(Window.partitionBy())  # 24 rows
    hours = past.groupBy(F.hour("hour_start").alias("hour")).agg(F.sum("n").alias("in_hour")).withColumn("share", F.col("in_hour") / total)

    ahead = F.sequence(begin.cast("timestamp_ntz"), F.date_add(begin, days - 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(23)), F.make_dt_interval(hours=F.lit(1)))
    coming = lines.sparkSession.range(1).select(F.explode(ahead).alias("hour_start"))
    usual = F.col("level").getField("usual")
    known = coming.withColumns({"weekday": F.dayofweek("hour_start"), "hour": F.hour("hour_start"), "level": level.select(F.struct("level", "usual")).scalar()})
    known = known.join(weekdays, "weekday", "left").join(hours, "hour", "left").join(timed, "hour_start", "left")
    expected = F.col("level").getField("level") * F.coalesce(F.col("on_weekday") / usual, F.lit(1.0)) * F.col("share")
    return known.select("hour_start", F.coalesce("n", F.lit(0)).alias("pizza_count"), F.coalesce(expected, F.lit(0.0)).alias("forecast"))


def customer_return_forecast(lines: DataFrame, start: dt.date, days: int = 28, rounds: int = 12) -> DataFrame:
    """How likely each earlier customer is to order within ``days`` days from ``start``, and whether they did.

    Customers are grouped by how long ago they last ordered and on how many days they ordered in the last
    year, both in doubling steps.  The share of a group that returned in each of the last ``rounds`` periods
    before ``start`` is the probability; groups seen rarely lean towards the overall share.  Returns
    ``customer_id``, ``returned`` and ``probability``.
    """
    known = lines.where("customer_id IS NOT NULL AND order_time IS NOT NULL")
    # One row per customer is shuffled, not one per period: the calendar bounds the number of days.
    visits = known.groupBy("customer_id").agg(F.collect_set(F.col("order_time").cast("date")).alias("on"))
    begins = F.explode(F.array(*[F.lit(start - dt.timedelta(days=days * back)) for back in range(rounds + 1)])).alias("begin")
    begin = F.col("begin")
    standing = visits.select("customer_id", "on", begins).select(
        "customer_id", "begin",
        F.datediff(begin, F.array_max(F.filter("on", lambda day: day < begin))).alias("since"),
        F.size(F.filter("on", lambda day: (day < begin) & (day >= F.date_sub(begin, 364)))).alias("visits"),
        F.exists("on", lambda day: (day >= begin) & (day < F.date_add(begin, days))).alias("returned"),
    ).where("since IS NOT NULL")
    group = {"last": F.floor(F.log2("since") * 2).cast("int"), "often": F.floor(F.log2(F.col("visits") + 1) * 3).cast("int")}
    standing = standing.withColumns(group)
    past = standing.where(F.col("begin") < F.lit(start))
    overall = past.agg(F.avg(F.col("returned").cast("double"))).scalar()
    groups = past.groupBy("last", "often").agg(F.count("*").alias("n"), F.count_if("returned").alias("came"))
    # Doubling steps of days keep the groups to some hundreds, however many customers there are.
    now = standing.where(F.col("begin") == F.lit(start)).join(F.broadcast(groups), ["last", "often"], "left")
    usual = F.coalesce(overall, F.lit(0.5))
    share = (F.coalesce("came", F.lit(0)) + 5 * usual) / (F.coalesce("n", F.lit(0)) + 5)
    return now.select("customer_id", "returned", share.alias("probability"))
