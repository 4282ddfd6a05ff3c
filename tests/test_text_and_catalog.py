"""Text folders and catalog tables: round trips keep values, reruns replace instead of appending."""

from __future__ import annotations

import datetime as dt
import os
from ovenline.sources import catalog
from tests.conftest import normalised

T0 = dt.datetime(2021, 1, 1, 4, 7, 3, 123456)

# Made-up rows with the awkward values the apps write: spaces, quotes, commas, empty text.
LINES = [
    (1, 10, 1, "2,6", "1, 4", T0),
    (1, 10, 1, "2,6", "1, 4", T0),
    (2, None, 99, " 'null' ", "", None),
    (3, 11, 2, "'4'", 'no "onion", thanks', dt.datetime(2022, 12, 31, 23, 59, 59)),
    (4, 12, None, None, "'NaN'", dt.datetime(2021, 6, 1, 0, 0, 0, 500000)),
]
DELIVERIES = [
    (1, 1, "2021-01-01 18:15:34.0", "'20km'", "'32 minutes'", None),
    (2, None, "", " ? ", "NULL", "'Customer  Cancellation' "),
    (3, 2, "NULL", "NULL", "", "'Crème brûlée'"),
    (3, 2, "NULL", "NULL", "", "'Crème brûlée'"),
]


def as_null(v):
    return None if v == "" else v


def test_publish_switches_versions_atomically(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = spark.createDataFrame([(1, 1)], "pizza_id bigint, count bigint")
    second = spark.createDataFrame([(1, 5), (2, 7)], "pizza_id bigint, count bigint")
    catalog.publish_table(first, "test_pub", "t", root)
    back = catalog.publish_table(second, "test_pub", "t", root)
    assert sorted(tuple(r) for r in back.collect()) == [(1, 5), (2, 7)]
    assert len(os.listdir(f"{tmp_path}/wh/t")) == 2  # the earlier version stays untouched on disk


def test_replace_table_in_place_with_header(spark, tmp_path):
    location = str(tmp_path / "csv_table")
    df = spark.createDataFrame([(1, 9), (None, 1)], "pizza_id bigint, count bigint")
    catalog.replace_table_in_place(df, "test_csv", "t", location, "csv", {"header": "true"})
    back = catalog.replace_table_in_place(df, "test_csv", "t", location, "csv", {"header": "true"})
    assert normalised(back.collect()) == normalised([(1, 9), (None, 1)])
