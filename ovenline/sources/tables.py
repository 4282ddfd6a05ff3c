"""Raw tables in Parquet folders.

Every read passes the table's explicit schema, so no inference job runs and the
scan reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ovenline.schemas import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table, ``<base_dir>/<name>.parquet``, with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``customer_orders`` table."""
    return read_raw(spark, base_dir, "customer_orders")


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``runner_orders`` table."""
    return read_raw(spark, base_dir, "runner_orders")


def read_all_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All six raw tables, keyed by name."""
    return {name: read_raw(spark, base_dir, name) for name in RAW_SCHEMAS}
