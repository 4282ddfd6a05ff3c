"""Data-quality profile of the absent-value tokens the reports depend on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.functions.tokens import ABSENT_BY_COLUMN, REAL_VALUE, token_of


def _profile(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    # One scan; each row is unpivoted into (column, token) pairs, then counted.
    # Partial aggregation collapses the pairs map-side to a handful of rows per task.
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), token_of(c).alias("token")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.token")
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "column_name", "token", "rows")
    )


def _absent_flag() -> Column:
    token = F.col("token")
    flag = F.lit(False)
    for column, tokens in ABSENT_BY_COLUMN.items():
        flag = F.when(F.col("column_name") == column, token.isin(*tokens)).otherwise(flag)
    # SQL null is absent in every field; a real value never is.
    return F.when(token.isNull(), F.lit(True)).when(token == F.lit(REAL_VALUE), F.lit(False)).otherwise(flag)


def absent_token_profile(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows per token in ``exclusions``/``extras`` and ``duration``, and whether reports treat it as absent.

    ``token`` is null for SQL null, the exact text for the named tokens, and
    ``<value>`` for anything else; a real value is never absent.
    """
    counts = _profile(lines, "customer_orders", ("exclusions", "extras")).unionByName(
        _profile(deliveries, "runner_orders", ("duration",))
    )
    return counts.select("table_name", "column_name", "token", "rows", _absent_flag().alias("absent"))


ABSENT_TOKEN_PROFILE_SQL = """
WITH tokens AS (
  SELECT 'customer_orders' AS table_name, 'exclusions' AS column_name, exclusions AS v FROM customer_orders
  UNION ALL SELECT 'customer_orders', 'extras', extras FROM customer_orders
  UNION ALL SELECT 'runner_orders', 'duration', duration FROM runner_orders
), classified AS (
  SELECT table_name, column_name,
         CASE WHEN v IS NULL THEN NULL
              WHEN v IN ('', 'NULL', 'null', '''null''', '''NaN''') THEN v
              ELSE '<value>' END AS token
  FROM tokens
)
SELECT table_name, column_name, token, count(*) AS "rows",
       CASE WHEN token IS NULL THEN true
            WHEN token = '<value>' THEN false
            WHEN column_name = 'duration' THEN token IN ('', 'NULL')
            WHEN column_name = 'exclusions' THEN token IN ('', '''null''')
            ELSE token IN ('', '''null''', '''NaN''') END AS absent
FROM classified GROUP BY 1, 2, 3
"""
