"""The shop's documented sample: ten orders, fourteen pizzas and ten delivery records.

Values are written as the apps export them: single quotes are part of the
text, the four letters NULL are text, and None is an empty field.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ovenline.schemas import CUSTOMER_ORDERS, RUNNER_ORDERS


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


LINES = [
    (1, 101, 1, None, None, t("2021-01-01 18:05:02")),
    (2, 101, 1, None, None, t("2021-01-01 19:00:52")),
    (3, 102, 1, None, None, t("2021-01-02 23:51:23")),
    (3, 102, 2, None, "'NaN'", t("2021-01-02 23:51:23")),
    (4, 103, 1, "'4'", None, t("2021-01-04 13:23:46")),
    (4, 103, 1, "'4'", None, t("2021-01-04 13:23:46")),
    (4, 103, 2, "'4'", None, t("2021-01-04 13:23:46")),
    (5, 104, 1, "'null'", "'1'", t("2021-01-08 21:00:29")),
    (6, 101, 2, "'null'", "'null'", t("2021-01-08 21:03:13")),
    (7, 105, 2, "'null'", "'1'", t("2021-01-08 21:20:29")),
    (8, 102, 1, "'null'", "'null'", t("2021-01-09 23:54:33")),
    (9, 103, 1, "'4'", "1,5", t("2021-01-10 11:22:59")),
    (10, 104, 1, "'null'", "'null'", t("2021-01-11 18:34:49")),
    (10, 104, 1, "2,6", "1,4", t("2021-01-11 18:34:49")),
]

DELIVERIES = [
    (1, 1, "2021-01-01 18:15:34", "'20km'", "'32 minutes'", None),
    (2, 1, "2021-01-01 19:10:54", "'20km'", "'27 minutes'", None),
    (3, 1, "2021-01-03 00:12:37", "'13.4km'", "'20 mins'", "NULL"),
    (4, 2, "2021-01-04 13:53:03", "'23.4'", "'40'", "NULL"),
    (5, 3, "2021-01-08 21:10:57", "'10'", "'15'", "NULL"),
    (6, 3, "NULL", "NULL", "NULL", "'Restaurant Cancellation'"),
    (7, 2, "2020-01-08 21:30:45", "'25km'", "'25mins'", "NULL"),
    (8, 2, "2020-01-10 00:15:02", "'23.4km'", "'15minute'", "NULL"),
    (9, 2, "NULL", "NULL", "NULL", "'Customer Cancellation'"),
    (10, 1, "2020-01-11 18:50:20", "'10km'", "'10minutes'", "NULL"),
]


def sample_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame(LINES, CUSTOMER_ORDERS),
        spark.createDataFrame(DELIVERIES, RUNNER_ORDERS),
    )
