"""Relational databases over JDBC: loading raw tables and importing them for staging.

The caller passes the JDBC URL and connection properties (user, password,
driver); nothing is hard-coded.  No SQL text is written here: projections and
the ``min``/``max`` of a split column are expressed as DataFrame operations
and Spark pushes them into the database with that database's quoting rules.
Imports can be split into parallel range reads on an id column, one range
per Spark task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.schemas import ID_COLUMNS, LIST_COLUMNS, RAW_SCHEMAS
from ovenline.functions.temporal import timestamp_text
from ovenline.functions.text import pipe_lists


def load_table(df: DataFrame, url: str, name: str, properties: Mapping[str, str]) -> None:
    """Drop, recreate and fill ``name`` with the rows of ``df``, unchanged."""
    df.write.jdbc(url, name, mode="overwrite", properties=dict(properties))


def _bounds(spark: SparkSession, url: str, source: str, column: str, properties: Mapping[str, str]):
    """Smallest and largest value of ``column``, computed by the database."""
    bounds = f"(SELECT min({column}), max({column}) FROM {source}) b"
    low, high = spark.read.jdbc(url, bounds, properties=dict(properties)).first()
    return low, high


def import_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str],
    id_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a whole table; with ``id_column`` and ``num_partitions > 1`` the read is split by id range.

    Rows with a null id are read by the first range, so a split read returns
    the same rows as a single one.
    """
    # Times are wall clock: without this option they would be moved through the session's time zone.
    props = {**dict(properties), "preferTimestampNTZ": "true"}
    if id_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, name, properties=props)
    lo, hi = _bounds(spark, url, name, id_column, props)
    if lo is None:
        return spark.read.jdbc(url, name, properties=props)
    return spark.read.jdbc(
        url, name, column=id_column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=num_partitions, properties=props,
    )


def import_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str],
    id_column: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Import the result of a caller's SELECT (in the database's own dialect), optionally split by id range."""
    return import_table(spark, url, f"({query}) q", properties, id_column, num_partitions)


def load_raw_tables(
    raw: Mapping[str, DataFrame], url: str, properties: Mapping[str, str]
) -> DataFrame:
    """Write each raw table to a database table of the same name; return row counts read back."""
    spark = next(iter(raw.values())).sparkSession
    counted = []
    for name, df in raw.items():
        load_table(df, url, name, properties)
        counted.append(
            spark.read.jdbc(url, name, properties=dict(properties))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    result = counted[0]
    for df in counted[1:]:
        result = result.unionByName(df)
    return result


def import_for_staging(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    num_partitions: int = 1,
) -> dict[str, DataFrame]:
    """Import the six tables as staging expects them: lists with pipes, times and dates as text.

    The projection to the raw columns is pushed into the database's query by
    Spark; the text rewrites run in Spark, where they do not depend on the
    database's dialect.
    """
    imported = {}
    for name, schema in RAW_SCHEMAS.items():
        df = import_table(spark, url, name, properties, ID_COLUMNS[name], num_partitions).select(
            *schema.fieldNames()
        )
        exprs = []
        for field in schema.fields:
            c = F.col(field.name)
            if field.name in LIST_COLUMNS.get(name, ()):
                c = pipe_lists(c)
            elif field.dataType.typeName() in ("timestamp_ntz", "timestamp"):
                c = timestamp_text(c.cast("timestamp_ntz"))
            elif field.dataType.typeName() == "date":
                c = c.cast("date").cast("string")
            else:
                c = c.cast(field.dataType)
            exprs.append(c.alias(field.name))
        imported[name] = df.select(*exprs)
    return imported
