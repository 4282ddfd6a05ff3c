"""Generic table operators: naming, projection, indicators, counts, sorts and top-k.

Where one Spark call is enough the reports call it directly; these helpers
exist where an operator carries semantics worth naming (null as a distinct
value, zero-filled indicator sums, deterministic tie-breaks).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position (for headerless reads whose columns are ``_c0``, ``_c1``...)."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row holding the number of rows; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_distinct_with_null(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Distinct values of ``column``, where null counts as one more value when present.

    ``count(DISTINCT c)`` skips null, so the distinct rows are counted instead;
    Spark deduplicates map-side before the shuffle.
    """
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per key; null keys form their own group.  Partial aggregation runs map-side,
    so a key holding a large share of the rows is combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def indicator_columns(df: DataFrame, column: str, mapping: Mapping[str, object]) -> DataFrame:
    """Add one 0/1 column per ``name -> value``; other values and null give 0."""
    return df.withColumns(
        {name: F.when(F.col(column) == F.lit(value), 1).otherwise(0) for name, value in mapping.items()}
    )


def group_sum(df: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sum each of ``columns`` per key, as bigint."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*[F.sum(F.col(c)).cast("bigint").alias(c) for c in columns])


def top_one(df: DataFrame, by: str, tie_break: str) -> DataFrame:
    """The row with the largest ``by``; ties go to the lowest ``tie_break``.  No row on empty input.

    Planned as a per-partition top-1 followed by a merge, never a full sort.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie_break).asc_nulls_last()).limit(1)


def sort_descending(df: DataFrame, by: str, spread_by: str | None = None) -> DataFrame:
    """Global sort, largest first (range-partitioned).

    ``spread_by`` adds a secondary ascending key: many rows sharing one value
    of ``by`` are then split across range partitions instead of one task.
    """
    keys = [F.col(by).desc()] + ([F.col(spread_by).asc_nulls_first()] if spread_by else [])
    return df.orderBy(*keys)


def sort_ascending(df: DataFrame, *by: str) -> DataFrame:
    """Global sort on several keys, ascending, nulls first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in by])


def restrict_to_keys(
    big: DataFrame, keys: DataFrame, key: str, max_broadcast_rows: int = 5_000_000, null_safe: bool = False
) -> DataFrame:
    """Rows of ``big`` whose ``key`` occurs in ``keys`` (a semi-join).

    The distinct keys are counted first, with their smallest and largest
    value.  The range becomes a filter that reaches the scan of ``big``, so
    file and row-group statistics can skip data that cannot match (ids that
    grow over time make this selective).  When there are at most
    ``max_broadcast_rows`` keys they are broadcast, so ``big`` is probed
    without being shuffled; beyond that bound the semi-join shuffles both sides.
    """
    distinct = keys.select(F.col(key).alias("_key")).distinct()
    stats = distinct.agg(
        F.count(F.lit(1)).alias("n"), F.min("_key").alias("lo"), F.max("_key").alias("hi")
    ).first()
    if stats["lo"] is not None:
        in_range = F.col(key).between(F.lit(stats["lo"]), F.lit(stats["hi"]))
        big = big.where(in_range | F.col(key).isNull() if null_safe else in_range)
    side = F.broadcast(distinct) if stats["n"] <= max_broadcast_rows else distinct
    condition = F.col(key).eqNullSafe(F.col("_key")) if null_safe else F.col(key) == F.col("_key")
    return big.join(side, condition, "left_semi")


def join_bounded_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner", max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Join facts with a dimension table that has few distinct keys (products, toppings).

    Few keys would put each key's facts into one task in a shuffle join, so
    the dimension is broadcast when its row count is within the bound (it is
    counted first).  Beyond the bound it falls back to a shuffle join, where
    adaptive execution can split a hot key's partition.
    """
    small = dimension.count() <= max_broadcast_rows
    return facts.join(F.broadcast(dimension) if small else dimension, key, how)
