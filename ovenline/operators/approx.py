"""Distinct counts with bounded error, from mergeable HLL sketches.

Values are first split into hash buckets (``xxhash64`` modulo a bucket
count), so the buckets hold disjoint sets of values and the distinct count is
the sum of the buckets' distinct counts.  ``hll_sketch_agg`` builds a
DataSketches HLL sketch per bucket (and group): sketches are built map-side
and merged after the shuffle, so one task only ever merges the partial
sketches of its own bucket, never one per map task of the whole job.
Repeated values and a customer holding many lines do not change a sketch.

While a bucket holds few distinct values its sketch keeps their hashes
individually (list and set modes) and the estimate is the exact count; in the
dense mode the relative standard error is about ``0.8 / sqrt(2**lg_k)`` per
bucket, and summing independent buckets shrinks it further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch size per bucket (4 KiB dense) and bucket count for one global count.  A task keeps up to 128
# groups of sketches in memory; beyond that it would sort its rows instead.
GLOBAL_LG_K = 12
GLOBAL_BUCKETS = 64
# Sketch size per day and measure.
PER_DAY_LG_K = 14


def _bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets))


def _estimate(column: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_unique_customers(
    lines: DataFrame, lg_k: int = GLOBAL_LG_K, buckets: int = GLOBAL_BUCKETS
) -> DataFrame:
    """One row: estimated distinct non-null ``customer_id``; 0 on empty input."""
    per_bucket = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy(_bucket("customer_id", buckets).alias("bucket"))
        .agg(_estimate("customer_id", lg_k).alias("estimate"))
    )
    return per_bucket.agg(
        F.coalesce(F.sum("estimate"), F.lit(0)).cast("bigint").alias("unique_customers_estimate")
    )


def approx_unique_orders_per_day(lines: DataFrame, lg_k: int = PER_DAY_LG_K) -> DataFrame:
    """Per calendar day of ``order_time``: estimated distinct orders and customers.

    One group a day holds both sketches, so lines are neither doubled nor shuffled; tasks that read
    lines in time order see few days each.
    """
    return (
        lines.where(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time").alias("order_date"))
        .agg(
            F.coalesce(_estimate("order_id", lg_k), F.lit(0)).cast("bigint").alias("orders_estimate"),
            F.coalesce(_estimate("customer_id", lg_k), F.lit(0)).cast("bigint").alias("customers_estimate"),
        )
    )
