"""The difference between two full exports of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that occur a different number of times in two exports with the same columns.

    Returns each such row once, with ``rows_before`` and ``rows_after``.  Nulls equal each other and text is
    compared exactly.  Both exports go through one grouping over whole rows, so repeated rows are
    counted before they are shuffled and neither export has to have a key.
    """
    both = before.select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select("*", F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    counts = both.groupBy(*after.columns).agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"))
    return counts.where("rows_before <> rows_after")
