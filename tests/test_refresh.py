"""The full refresh publishes sixteen tables, replaces them on rerun and resumes after a stop."""

from __future__ import annotations

import pytest

from ovenline.operators import reports
from ovenline.plans import refresh
from ovenline.plans.refresh import Warehouse, full_refresh
from ovenline.sources.tables import read_all_raw


class Stop(Exception):
    pass


def stop_after(n):
    seen = []

    def hook(name):
        seen.append(name)
        if len(seen) == n:
            raise Stop(name)

    return hook


def counts(df):
    return dict((r.table_name, r.row_count) for r in df.collect())


def contents(spark, warehouse):
    return {
        name: sorted(map(tuple, warehouse.table(warehouse.report_database, name).collect()), key=str)
        for name in reports.PUBLISHED_REPORTS
    }


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_all_raw(spark, f"{data_dir}/sf0.001")


def test_refresh_twice_gives_same_tables(spark, raw, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("wh")), "t_staging", "t_reports")
    first = counts(full_refresh(raw, warehouse))
    first_contents = contents(spark, warehouse)
    second = counts(full_refresh(raw, warehouse))
    assert first == second
    assert contents(spark, warehouse) == first_contents
    assert len(first) == 16
    assert first["customer_orders"] == raw["customer_orders"].count()
    assert first["pizza_order_count"] == 1


def test_resume_after_stops_equals_clean_run(spark, raw, tmp_path_factory):
    clean = Warehouse(spark, str(tmp_path_factory.mktemp("clean")), "c_staging", "c_reports")
    expected = counts(full_refresh(raw, clean))
    expected_contents = contents(spark, clean)

    resumed = Warehouse(spark, str(tmp_path_factory.mktemp("resumed")), "r_staging", "r_reports")
    for n in (2, 7, 12, 16):
        with pytest.raises(Stop):
            full_refresh(raw, resumed, run_id="day-1", on_published=stop_after(n))
    assert counts(full_refresh(raw, resumed, run_id="day-1")) == expected
    assert contents(spark, resumed) == expected_contents


def test_missing_raw_table_fails_the_run(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "m_staging", "m_reports")
    partial = dict(raw)
    partial.pop("runners")
    with pytest.raises(ValueError):
        full_refresh(partial, warehouse)


def test_command_line_refresh_then_batch(spark, data_dir, tmp_path, capsys):
    from ovenline import cli

    cli.main(["refresh", "--raw", f"{data_dir}/sf0.001", "--warehouse", str(tmp_path), "--run-id", "day-1"])
    cli.main(["batch", "--raw", f"{data_dir}/sf0.001", "--warehouse", str(tmp_path), "--batch-id", "day-2"])
    corrections = tmp_path / "corrections"
    read_all_raw(spark, f"{data_dir}/sf0.001")["runner_orders"].limit(5).write.parquet(str(corrections))
    cli.main(["upsert", "--corrections", str(corrections), "--warehouse", str(tmp_path)])
    printed = capsys.readouterr().out
    assert printed.count("pizza_order_count") == 2
    orders = spark.table("pizza_staging.runner_orders")
    assert orders.count() == orders.select("order_id").distinct().count()


def test_a_resumed_run_does_not_join_again(spark, raw, tmp_path, monkeypatch):
    joins, join = [], refresh.delivered_lines
    monkeypatch.setattr(refresh, "delivered_lines", lambda *tables: joins.append(1) or join(*tables))
    warehouse = Warehouse(spark, str(tmp_path), "j_staging", "j_reports")
    with pytest.raises(Stop):
        full_refresh(raw, warehouse, run_id="day", on_published=stop_after(14), parallelism=1)
    assert len(counts(full_refresh(raw, warehouse, run_id="day"))) == 16
    assert len(joins) == 1
