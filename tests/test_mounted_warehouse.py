"""Jobs that publish tables work on a cluster whose warehouse is a mounted folder with a local path."""

from __future__ import annotations

import pytest

from ovenline.plans import quarantine, refresh, reports

JOBS = [
    refresh.full_refresh_from_folder,
    reports.max_delivery_pizza_count,
    reports.order_hour_wise,
    reports.order_dayofweek,
    reports.order_with_change_nochange,
    reports.order_with_exclusions_extras,
    reports.pizza_order_count,
    reports.pizza_type_ordercount,
    quarantine.quarantine_bad_rows,
    reports.successful_order_by_runner,
    reports.type_pizza_delivered,
    reports.unique_customer_count,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_publishes_into_a_mounted_warehouse(spark, monkeypatch, data_dir, job):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")  # made up for the test; nothing connects to it
    assert job(spark, f"{data_dir}/sf0.001").count() > 0
