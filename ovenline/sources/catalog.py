"""Catalog tables: staging registration and report publishing.

Published tables are written to a fresh folder per run and only then is the
catalog entry pointed at it (``ALTER TABLE ... SET LOCATION``).  A run that
stops halfway therefore never leaves a table reading a half-written folder:
readers keep seeing the previous complete version until the switch.
Superseded version folders are left in place; removing them is a retention
decision for whoever operates the warehouse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ovenline.session import run_token

# Text tables keep leading and trailing spaces of values (Spark's CSV writer trims by default).
TEXT_WRITE_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def quote_ident(name: str) -> str:
    """A name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, name: str) -> str:
    """``database.name``, both quoted for Spark SQL."""
    return f"{quote_ident(database)}.{quote_ident(name)}"


def create_database(spark: SparkSession, database: str) -> None:
    """Create the database when it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")


def _provider(spark: SparkSession, table: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Provider":
            return (row[1] or "").strip().lower()
    return None


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def point_table_at(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Make ``database.name`` read ``location``, replacing any earlier definition.

    An existing table of the same format and columns is re-pointed in one
    catalog operation; otherwise it is dropped (its files stay) and declared
    again over the folder.
    """
    options = dict(options or {})
    create_database(spark, database)
    table = qualified(database, name)
    if spark.catalog.tableExists(f"{database}.{name}"):
        existing = spark.table(table).schema
        if _provider(spark, table) == fmt and _same_columns(existing, schema) and not options:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(f"{database}.{name}")
            return spark.table(table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(f"{database}.{name}", path=location, source=fmt, schema=schema, **options)
    return spark.table(table)


def publish_table(
    df: DataFrame,
    database: str,
    name: str,
    root: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Write ``df`` to ``<root>/<name>/<version>`` and switch the catalog table to it.

    Returns the table as read back through the catalog.
    """
    location = f"{root.rstrip('/')}/{name}/{version or run_token()}"
    write_options = dict(TEXT_WRITE_OPTIONS if fmt == "csv" else {})
    write_options.update(options or {})
    df.write.format(fmt).options(**write_options).mode("errorifexists").save(location)
    return point_table_at(df.sparkSession, database, name, location, df.schema, fmt, options)


def replace_table_in_place(
    df: DataFrame,
    database: str,
    name: str,
    location: str,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish ``df`` as ``database.name`` stored at exactly ``location``, replacing table and files.

    The folder's earlier files are overwritten.  For text formats the header
    option is stored with the table, so the header line is never read as data.
    """
    spark = df.sparkSession
    create_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    write_options = dict(TEXT_WRITE_OPTIONS if fmt == "csv" else {})
    write_options.update(options or {})
    (
        df.write.format(fmt)
        .options(**write_options)
        .option("path", location)
        .mode("overwrite")
        .saveAsTable(f"{database}.{name}")
    )
    return spark.table(qualified(database, name))


def register_staging_table(
    spark: SparkSession,
    database: str,
    name: str,
    location: str,
    schema: T.StructType,
    fmt: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Declare a table over an existing staging folder; no data is copied.

    Creates the database if missing and replaces any earlier table of the
    same name (dropping an external table leaves its files untouched).
    """
    create_database(spark, database)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")
    spark.catalog.createTable(
        f"{database}.{name}", path=location, source=fmt, schema=schema, **dict(options or {})
    )
    return spark.table(qualified(database, name))
