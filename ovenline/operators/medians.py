"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, group: str, value: str, width: float = 1.0) -> DataFrame:
    """``group``, ``n``, ``average`` and ``median`` of the numbers ``value``; the middle two are averaged for an even count.

    Equal values are counted together before they are shuffled, and then counted again in steps of
    ``width``.  Only the steps that hold the middle of a group are searched, so no task sorts a whole
    group.  Nulls are left out.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_step", F.floor(F.col("_value") / width))
    steps = counts.groupBy(group, "_step").agg(F.sum("_n").alias("_in_step"), F.sum(F.col("_value") * F.col("_n")).alias("_sum"))
    whole = Window.partitionBy(group)
    steps = steps.select(
        group, "_step", F.sum("_in_step").over(whole).alias("n"), F.sum("_sum").over(whole).alias("_sum"),
        (F.sum("_in_step").over(whole.orderBy("_step")) - F.col("_in_step")).alias("_before"), "_in_step",
    )
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = steps.where((F.col("_before") < high) & (F.col("_before") + F.col("_in_step") >= low))
    within = Window.partitionBy(group, "_step").orderBy("_value")
    ranked = counts.join(middle, [group, "_step"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
    reached = ranked.groupBy(group, "n", "_sum").agg(
        F.min(F.when(F.col("_upto") >= low, F.col("_value"))).alias("_low"), F.min(F.when(F.col("_upto") >= high, F.col("_value"))).alias("_high")
    )
    return reached.select(group, "n", (F.col("_sum") / F.col("n")).alias("average"), ((F.col("_low") + F.col("_high")) / 2).alias("median"))
