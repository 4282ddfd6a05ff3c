"""The reports over the shop's documented sample give the documented answers."""

from __future__ import annotations

import pytest

from ovenline.operators import reports
from tests.sample import sample_tables


@pytest.fixture(scope="module")
def sample(spark):
    return sample_tables(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pizza_order_count(sample):
    lines, _ = sample
    assert rows(reports.pizza_order_count(lines)) == [(14,)]


def test_unique_customer_count(sample):
    lines, _ = sample
    assert rows(reports.unique_customer_count(lines)) == [(5,)]


def test_successful_order_by_runner(sample):
    _, deliveries = sample
    assert rows(reports.successful_order_by_runner(deliveries)) == [(1, 4), (2, 3), (3, 1)]


def test_type_pizza_delivered(sample):
    assert rows(reports.type_pizza_delivered(*sample)) == [(1, 9), (2, 3)]


def test_pizza_type_ordercount(sample):
    lines, _ = sample
    assert rows(reports.pizza_type_ordercount(lines)) == [
        (101, 2, 1), (102, 2, 1), (103, 3, 1), (104, 3, 0), (105, 0, 1)
    ]


def test_max_delivery_pizza_count(sample):
    assert rows(reports.max_delivery_pizza_count(*sample)) == [(4, 3)]


def test_order_with_change_nochange(sample):
    assert rows(reports.order_with_change_nochange(*sample)) == [
        (101, "nochange", 2), (102, "nochange", 3), (103, "change", 3),
        (104, "change", 2), (104, "nochange", 1), (105, "change", 1),
    ]


def test_order_with_exclusions_extras(sample):
    assert rows(reports.order_with_exclusions_extras(*sample)) == [
        (10, 104, 1, "2|6", "1|4", "2021-01-11 18:34:49", "change")
    ]


def test_order_hour_wise(sample):
    assert rows(reports.order_hour_wise(*sample)) == [
        ("2021-01-01 18:05:02", 18, 1), ("2021-01-01 19:00:52", 19, 1),
        ("2021-01-02 23:51:23", 23, 2), ("2021-01-04 13:23:46", 13, 3),
        ("2021-01-08 21:00:29", 21, 1), ("2021-01-08 21:20:29", 21, 1),
        ("2021-01-09 23:54:33", 23, 1), ("2021-01-11 18:34:49", 18, 2),
    ]


def test_order_dayofweek_is_sorted(sample):
    got = [tuple(r) for r in reports.order_dayofweek(*sample).collect()]
    assert got == [(1, 2, 3), (1, 6, 2), (1, 7, 1), (2, 2, 2), (53, 6, 2), (53, 7, 2)]


def test_variants(sample):
    lines, deliveries = sample
    assert rows(reports.unique_order_count(lines)) == [(10,)]
    assert rows(reports.both_changes_count(lines, deliveries)) == [(1,)]
    assert rows(reports.ordered_by_hour(lines)) == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert rows(reports.ordered_by_weekday(lines)) == [(1, 1, 1), (2, 2, 5), (6, 5, 5), (7, 2, 3)]


def test_published_reports_from_shared_join_match_single_reports(sample):
    lines, deliveries = sample
    shared = reports.published_reports(lines, deliveries)
    assert rows(shared["order_with_exclusions_extras"]) == rows(reports.order_with_exclusions_extras(lines, deliveries))
    assert rows(shared["max_delivery_pizza_count"]) == [(4, 3)]
