"""Setting bad raw rows aside before a refresh.

Every checked table is written once, cut in two by whether a row breaks a rule.  A table in the quarantine
database and one in the clean database then each read their half, so together they always hold
exactly the raw rows.  The raw tables are only read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.operators.checks import FAULTS, broken_rules, with_faults
from ovenline.plans.warehouse import default_warehouse
from ovenline.session import run_token
from ovenline.sources import catalog
from ovenline.sources.tables import read_all_raw

QUARANTINE_DATABASE, CLEAN_DATABASE = "pizza_quarantine", "pizza_clean"


def quarantine(raw: Mapping[str, DataFrame], root: str, quarantine_database: str = QUARANTINE_DATABASE, clean_database: str = CLEAN_DATABASE) -> DataFrame:
    """Split the checked tables below ``root`` and return the broken rules, one row per row and rule.

    Both databases get a table of the same name and columns for each checked table; a later run replaces
    them.  ``clean_tables`` gives what a refresh should read.
    """
    run, reports = run_token(), []
    for name, rows in with_faults(raw).items():
        spark, folder = rows.sparkSession, f"{root.rstrip('/')}/{name}/{run}"
        rows.withColumn("bad", F.size(FAULTS) > 0).write.partitionBy("bad").parquet(folder)
        for database, bad in ((quarantine_database, "true"), (clean_database, "false")):
            # A half without rows has no folder yet, which reads as an empty table.
            catalog.point_table_at(spark, database, name, f"{folder}/bad={bad}", raw[name].schema)
        written = spark.read.schema(rows.schema.add("bad", "boolean")).parquet(folder)
        reports.append(broken_rules(written.where("bad"), name))
    found = reports[0]
    for more in reports[1:]:
        found = found.unionByName(more)
    return found


def clean_tables(raw: Mapping[str, DataFrame], clean_database: str = CLEAN_DATABASE) -> dict[str, DataFrame]:
    """The raw tables with the checked ones replaced by their clean rows."""
    spark = next(iter(raw.values())).sparkSession
    clean = {name: catalog.qualified(clean_database, name) for name in raw}
    return {name: spark.table(clean[name]) if spark.catalog.tableExists(clean[name]) else table for name, table in raw.items()}


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the raw tables of a folder into quarantined and clean ones under the default warehouse."""
    return quarantine(read_all_raw(spark, base_dir), f"{default_warehouse(spark).root}/checked")
