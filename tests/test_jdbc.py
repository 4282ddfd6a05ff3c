"""JDBC loading and importing, against an in-memory stand-in for Spark's JDBC reader and writer.

No database is started: the stand-in keeps written tables as DataFrames and
answers reads of a whole table or of a caller's projecting query.  Projections
and the min/max bounds of a split read are DataFrame operations on top of it,
as Spark would push them into a real database.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from ovenline.schemas import RAW_SCHEMAS
from ovenline.sources import jdbc
from tests.sample import sample_tables

URL = "jdbc:example://made-up-host/shop"  # made up for the test; never contacted
PROPS = {"user": "tester", "password": "not-a-real-password"}  # made up for the test


@pytest.fixture()
def database(monkeypatch, spark):
    tables: dict[str, DataFrame] = {}
    reads: list[dict] = []

    def write(self, url, table, mode=None, properties=None):
        assert url == URL and mode == "overwrite"
        tables[table] = self._df

    def read(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
             predicates=None, properties=None):
        reads.append(dict(properties=properties, table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions))
        query = re.match(r'\(SELECT (.+) FROM (\w+)\) q$', table)
        if query:
            columns = [c.strip().strip('"') for c in query.group(1).split(",")]
            return tables[query.group(2)].select(*columns)
        bounds = re.match(r"\(SELECT min\((\w+)\), max\(\1\) FROM (\w+)\) b$", table)
        if bounds:
            return tables[bounds.group(2)].selectExpr(f"min({bounds.group(1)})", f"max({bounds.group(1)})")
        return tables[table]

    monkeypatch.setattr(DataFrameWriter, "jdbc", write)
    monkeypatch.setattr(DataFrameReader, "jdbc", read)
    return tables, reads


def raw_tables(spark):
    lines, deliveries = sample_tables(spark)
    raw = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    raw["customer_orders"] = lines
    raw["runner_orders"] = deliveries
    raw["pizza_recipes"] = spark.createDataFrame([(1, "1,2,3"), (2, "4, 6")], RAW_SCHEMAS["pizza_recipes"])
    raw["runners"] = spark.createDataFrame([(1, dt.date(2021, 1, 1))], RAW_SCHEMAS["runners"])
    return raw


def test_load_then_count_back(spark, database):
    counts = jdbc.load_raw_tables(raw_tables(spark), URL, PROPS)
    assert dict((r.table_name, r.row_count) for r in counts.collect())["customer_orders"] == 14
    assert set(database[0]) == set(RAW_SCHEMAS)


def test_split_import_reads_id_ranges_with_bounds_from_the_database(spark, database):
    tables, reads = database
    jdbc.load_raw_tables(raw_tables(spark), URL, PROPS)
    df = jdbc.import_table(spark, URL, "customer_orders", PROPS, id_column="order_id", num_partitions=4)
    assert df.count() == 14
    split = [r for r in reads if r["parts"] == 4]
    assert split and split[-1]["column"] == "order_id" and split[-1]["lower"] == 1 and split[-1]["upper"] == 11
    assert split[-1]["properties"]["preferTimestampNTZ"] == "true"


def test_import_for_staging_uses_pipes_and_time_text(spark, database):
    jdbc.load_raw_tables(raw_tables(spark), URL, PROPS)
    staged = jdbc.import_for_staging(spark, URL, PROPS)
    lines = {(r.order_id, r.extras, r.order_time) for r in staged["customer_orders"].collect()}
    assert (10, "1|4", "2021-01-11 18:34:49") in lines
    assert {r.toppings for r in staged["pizza_recipes"].collect()} == {"1|2|3", "4| 6"}
    assert [r.registration_date for r in staged["runners"].collect()] == ["2021-01-01"]
    assert dict(staged["customer_orders"].dtypes)["order_time"] == "string"


def test_query_import_returns_the_database_result(spark, database):
    jdbc.load_raw_tables(raw_tables(spark), URL, PROPS)
    df = jdbc.import_query(spark, URL, 'SELECT "order_id", "extras" FROM customer_orders', PROPS)
    assert df.columns == ["order_id", "extras"] and df.count() == 14
