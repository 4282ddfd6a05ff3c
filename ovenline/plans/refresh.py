"""The daily full refresh: stage the six raw tables, compute the ten reports, publish all sixteen.

Every table is written to a new folder and only then switched in the catalog,
so readers never see a half-written table, and a rerun replaces every table
instead of appending to it.  Independent tables are written concurrently and
the first error stops the run.

A refresh is identified by a ``run_id`` (for example the business date).  If a
run with the same id stopped partway, running it again resumes it: a table
whose catalog entry already points at a complete folder written by that run
is kept, every other table is written again into a fresh folder.  Reports are
computed only from staging tables of the current run, never from a folder an
interrupted attempt left behind.  The result is the same sixteen tables and
contents one uninterrupted run gives, however often the run was stopped.

The six delivered-pizza reports share one join: the delivered lines (one row
per pairing of a line with a delivered record) are written once to a work
folder under the session's ``spark.checkpoint.dir`` and each report scans that
table.  A stopped run leaves that table, once complete, for the run that resumes it.
An uninterrupted run removes the folder when it is done; one that a stopped run left stays, as
superseded table versions do.

Staging tables are partitioned by ``load``: the refresh writes one load named
after its run id, and :mod:`ovenline.plans.incremental` adds later batches as
further loads (see :mod:`ovenline.plans.warehouse` for the storage layout).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.functions.text import pipe_lists
from ovenline.operators import reports
from ovenline.operators.delivery import delivered_lines
from ovenline.plans.warehouse import (
    Warehouse,
    default_warehouse,
    hadoop_path,
    run_concurrently,
)
from ovenline.schemas import LIST_COLUMNS, RAW_SCHEMAS
from ovenline.session import run_token, shared_work_root
from ovenline.sources.tables import read_all_raw

__all__ = ["DELIVERED_REPORTS", "FULL_REFRESH_SQL", "Warehouse", "full_refresh", "full_refresh_from_folder", "staged_rows"]

# Called after each table is published, with the table's name.
ProgressHook = Callable[[str], None]

# Reports computed from the delivered lines (the join of lines and delivered records).
DELIVERED_REPORTS = (
    "type_pizza_delivered",
    "max_delivery_pizza_count",
    "order_with_change_nochange",
    "order_with_exclusions_extras",
    "order_hour_wise",
    "order_dayofweek",
)


def staged_rows(df: DataFrame, table: str) -> DataFrame:
    """A raw table as staged: every comma in its list columns becomes a pipe; nothing else changes."""
    lists = LIST_COLUMNS.get(table, ())
    return df.select(*[pipe_lists(c).alias(c) if c in lists else F.col(c) for c in df.columns])


def full_refresh(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_id: str | None = None,
    on_published: ProgressHook | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Rebuild the six staging tables and the ten report tables from ``raw``.

    ``raw`` maps each raw table name to a DataFrame read with its fixed schema
    (from Parquet, CSV exports or JDBC).  Returns ``table_name``,
    ``row_count`` for the sixteen published tables.

    Independent tables are written by up to ``parallelism`` concurrent steps:
    the six staging tables, then the ten reports, after the join that six of them share.  The first
    error cancels the run's remaining jobs and is raised.
    """
    spark = warehouse.spark
    run_id = run_id or run_token()
    missing = set(RAW_SCHEMAS) - set(raw)
    if missing:
        raise ValueError(f"raw tables missing: {sorted(missing)}")

    version = warehouse.begin_run(run_id)
    warehouse.create_databases()
    group = f"ovenline-refresh-{run_id}-{uuid.uuid4().hex[:8]}"

    def stage(name: str) -> Callable[[], None]:
        def step() -> None:
            if not warehouse.done_in_run(warehouse.staging_database, name, version):
                warehouse.publish_staging(name, staged_rows(raw[name], name), version, run_id)
            if on_published:
                on_published(name)

        return step

    run_concurrently(spark, [stage(name) for name in RAW_SCHEMAS], parallelism, group)

    loads = warehouse.fact_loads()
    bases = warehouse.fact_bases()
    lines = warehouse.staged("customer_orders", loads)
    deliveries = warehouse.staged("runner_orders", loads)
    pending = [
        name
        for name in reports.PUBLISHED_REPORTS
        if not warehouse.done_in_run(warehouse.report_database, name, version)
    ]
    needs_join = any(name in pending for name in DELIVERED_REPORTS)
    # The folder is named after the staging tables that are joined, so a resumed run finds what fits its own.
    inputs = hashlib.sha256(repr((loads, sorted(bases.items()))).encode()).hexdigest()[:32]
    joins = f"{shared_work_root(spark)}/ovenline-work/refresh/{inputs}"
    path, fs = hadoop_path(spark, f"{joins}/*/_SUCCESS")
    complete = [found.getPath().getParent().toString() for found in fs.globStatus(path) or []]
    work = complete[0] if complete else f"{joins}/{run_token()}"
    shared: dict[str, DataFrame] = {}

    def publish(name: str) -> Callable[[], None]:
        def step() -> None:
            if name in pending:
                customers = None
                if name == "unique_customer_count" and warehouse.reflects("pizza_type_ordercount", loads, bases):
                    customers = warehouse.table(warehouse.report_database, "pizza_type_ordercount")
                plan = reports.published_reports(lines, deliveries, shared.get("paired"), customers)[name]
                warehouse.publish(warehouse.report_database, "reports", name, plan, version, loads, bases)
            if on_published:
                on_published(name)

        return step

    def publish_customers() -> None:
        # Customers are counted from the report that has a row for each.
        publish("pizza_type_ordercount")()
        publish("unique_customer_count")()

    def write_shared_join() -> None:
        # Cut the lineage of the shared join: write it once, scan it per report.
        delivered_lines(lines, deliveries).write.mode("errorifexists").parquet(work)

    if needs_join:
        if not complete:
            run_concurrently(spark, [write_shared_join], parallelism, group)
        shared["paired"] = spark.read.parquet(work)
    others = [name for name in reports.PUBLISHED_REPORTS if name not in ("pizza_type_ordercount", "unique_customer_count")]
    run_concurrently(spark, [publish_customers, *map(publish, others)], parallelism, group)
    if needs_join and not complete:
        # The intermediate was made by this run and nothing published reads it.
        path, fs = hadoop_path(spark, work)
        fs.delete(path, True)
    warehouse.finish_run(run_id)

    names = {name: warehouse.staging_database for name in RAW_SCHEMAS}
    names.update({name: warehouse.report_database for name in reports.PUBLISHED_REPORTS})
    return warehouse.row_counts(names)


def full_refresh_from_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of the raw Parquet tables in ``base_dir`` into the default warehouse."""
    return full_refresh(read_all_raw(spark, base_dir), default_warehouse(spark))


# Row counts of the sixteen published tables, over the raw tables and the report statements.
FULL_REFRESH_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_SCHEMAS]
        + [
            f"SELECT '{name}', count(*) FROM ({getattr(reports, name.upper() + '_SQL')}) r"
            for name in reports.PUBLISHED_REPORTS
        ]
    )
    + "\n)"
)
