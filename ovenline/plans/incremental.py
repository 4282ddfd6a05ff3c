"""Incremental refresh: add a batch of raw rows and bring the ten reports up to date.

A batch becomes one more ``load`` partition of each staging table (an atomic
catalog operation, skipped when the load is already there).  Each report then
folds in every staging load it does not reflect yet.  For a report that
reflects the loads ``S`` and a new load ``b``, the new delivered pairings are

* lines of ``b`` with delivered records of ``S + b``, and
* lines of ``S`` with delivered records of ``b``,

one row per pairing, as in the full refresh.  Count reports add the counts of those pairings to their rows; the
distinct-customer count adds the batch's customers not seen before; the
busiest order is re-decided among the previous winner and the orders the
batch touched (counts only grow); the both-changes listing appends its new
rows.  Only the batch and the old rows of the orders and customers it touches
take part in joins: old rows are reached through semi-joins on the batch's
keys, broadcast behind a row-count check (a shuffle semi-join beyond it), and
the staging tables are scanned with partition pruning on ``load``.  The new
pairings are written once per step to the work folder and shared by the six
delivered reports.

A report version is switched only after it is completely written together
with its list of loads, so applying the same batch again, or resuming after a
stop, never counts a row twice.  Each version also records the staging table
versions it was computed from; when a refresh or an upsert has replaced one
of them since, the report is rebuilt from the staging tables instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenline.operators import reports
from ovenline.operators.delivery import delivered_records
from ovenline.operators import relational as rel
from ovenline.plans.refresh import DELIVERED_REPORTS, staged_rows
from ovenline.plans.warehouse import LOAD, Warehouse, check_load_id, hadoop_path, run_concurrently
from ovenline.schemas import RAW_SCHEMAS
from ovenline.session import new_work_dir, run_token


def _loads(df: DataFrame, loads: Sequence[str]) -> DataFrame:
    return df.where(F.col(LOAD).isin(*loads)).drop(LOAD)


def new_pairings(lines: DataFrame, deliveries: DataFrame, prior: Sequence[str], new: str) -> DataFrame:
    """Delivered pairings (line columns, one row per pairing) that load ``new`` adds to loads ``prior``.

    Old rows are reached only through semi-joins on the batch's order ids, which
    are broadcast when their number is within a checked bound.
    """
    new_lines = _loads(lines, [new])
    old_lines = _loads(lines, prior)
    new_records = delivered_records(_loads(deliveries, [new])).select("order_id")
    all_records = delivered_records(_loads(deliveries, [*prior, new])).select("order_id")
    with_any = new_lines.join(rel.restrict_to_keys(all_records, new_lines, "order_id"), "order_id")
    old_with_new = rel.restrict_to_keys(old_lines, new_records, "order_id").join(new_records, "order_id")
    return with_any.unionByName(old_with_new)


def merge_sums(previous: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``delta`` to ``previous`` per key; both have the key columns and bigint sums."""
    sums = [c for c in previous.columns if c not in keys]
    merged = previous.unionByName(delta.select(*previous.columns)).groupBy(*keys).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums]
    )
    return merged.select(*previous.columns)


def _new_customers(lines: DataFrame, prior: Sequence[str], new: str, customers: DataFrame | None = None) -> DataFrame:
    """One row: distinct customers of load ``new`` (null as a value) not in loads ``prior``.

    ``customers`` may pass a table of the customers of ``prior``.  Without it, old lines are reduced to
    distinct customers first, map-side, so no join sees a customer's many lines; only the batch's
    customers are then looked for.
    """
    old = _loads(lines, prior) if customers is None else customers
    batch = _loads(lines, [new]).select("customer_id").distinct()
    seen = (
        rel.restrict_to_keys(old.select("customer_id").distinct(), batch, "customer_id", null_safe=True)
        .withColumnRenamed("customer_id", "s")
    )
    unseen = batch.join(seen, F.col("customer_id").eqNullSafe(F.col("s")), "left_anti")
    return unseen.agg(F.count(F.lit(1)).alias("unique_customer_count"))


def updated_report(
    name: str,
    previous: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    prior: Sequence[str],
    new: str,
    paired: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Report ``name`` over loads ``prior + [new]``, from its version over ``prior``.

    ``lines`` and ``deliveries`` are the staging tables with their ``load``
    column; ``paired`` may pass :func:`new_pairings` already materialised, and ``customers`` a table of
    the customers of ``prior``.
    """
    if name == "pizza_order_count":
        both = previous.unionByName(reports.pizza_order_count(_loads(lines, [new])))
        return both.agg(F.sum("count").cast("bigint").alias("count"))
    if name == "unique_customer_count":
        both = previous.unionByName(_new_customers(lines, prior, new, customers))
        return both.agg(F.sum("unique_customer_count").cast("bigint").alias("unique_customer_count"))
    if name == "successful_order_by_runner":
        return merge_sums(previous, reports.successful_order_by_runner(_loads(deliveries, [new])), ["runner_id"])
    if name == "pizza_type_ordercount":
        return merge_sums(previous, reports.pizza_type_ordercount(_loads(lines, [new])), ["customer_id"])

    if paired is None:
        paired = new_pairings(lines, deliveries, prior, new)
    if name == "type_pizza_delivered":
        return merge_sums(previous, reports.delivered_by_product(paired), ["pizza_id"])
    if name == "order_with_change_nochange":
        return merge_sums(previous, reports.changes_per_customer(paired), ["customer_id", "ischange"])
    if name == "order_hour_wise":
        return merge_sums(previous, reports.per_order_time(paired), ["order_time", "houre"])
    if name == "order_dayofweek":
        merged = merge_sums(previous, reports.per_week_and_weekday(paired), ["weekofyear", "dayoftheweek"])
        return rel.sort_ascending(merged, "weekofyear", "dayoftheweek")
    if name == "order_with_exclusions_extras":
        return previous.unionByName(reports.both_changes_rows(paired))
    if name == "max_delivery_pizza_count":
        # Counts only grow, so the winner is the previous one or an order the batch touched.
        touched = paired.select("order_id")
        everything = [*prior, new]
        counts = reports.delivered_pizzas_per_order(
            rel.restrict_to_keys(_loads(lines, everything), touched, "order_id"),
            rel.restrict_to_keys(_loads(deliveries, everything), touched, "order_id"),
        )
        return rel.top_one(previous.unionByName(counts), "count", "order_id")
    raise ValueError(f"unknown report {name}")


def apply_batch(
    batch: Mapping[str, DataFrame],
    warehouse: Warehouse,
    batch_id: str,
    parallelism: int = 4,
) -> DataFrame:
    """Add a batch of raw rows (any of the six tables) and update the ten reports.

    Returns ``table_name``, ``row_count`` of the sixteen tables, read back
    through the catalog.  Applying the same ``batch_id`` again changes nothing.
    Staging tables, then reports, are updated by up to ``parallelism``
    concurrent steps; the first error cancels the rest and is raised.
    """
    check_load_id(batch_id)
    unknown = set(batch) - set(RAW_SCHEMAS)
    if unknown:
        raise ValueError(f"unknown raw tables: {sorted(unknown)}")
    spark = warehouse.spark
    warehouse.create_databases()
    group = f"ovenline-batch-{batch_id}-{run_token()}"
    run_concurrently(
        spark,
        [lambda name=name: warehouse.add_staging_load(name, staged_rows(batch[name], name), batch_id) for name in batch],
        parallelism,
        group,
    )

    lines = warehouse.table(warehouse.staging_database, "customer_orders")
    deliveries = warehouse.table(warehouse.staging_database, "runner_orders")
    staged = warehouse.fact_loads()
    bases = warehouse.fact_bases()

    reflected = {name: warehouse.loads_of(warehouse.report_database, name) for name in reports.PUBLISHED_REPORTS}
    stale = [
        name
        for name, loads in reflected.items()
        if not loads
        or not set(loads) <= set(staged)
        or warehouse.bases_of(warehouse.report_database, name) != bases
    ]

    def rebuild(name: str) -> None:
        # The report was not computed from these staging tables (a refresh or an upsert
        # replaced one of them since): rebuild it from all of their loads.
        full = reports.published_reports(
            warehouse.staged("customer_orders", staged), warehouse.staged("runner_orders", staged)
        )[name]
        warehouse.publish(warehouse.report_database, "reports", name, full, run_token(), staged, bases)

    run_concurrently(spark, [lambda name=name: rebuild(name) for name in stale], parallelism, group)

    current = {name: loads for name, loads in reflected.items() if name not in stale}
    work_dirs = []
    try:
        for load in staged:
            behind: dict[tuple[str, ...], list[str]] = {}
            for name, loads in current.items():
                if load not in loads:
                    behind.setdefault(tuple(loads), []).append(name)
            for prior, names in behind.items():
                paired = None
                if any(name in DELIVERED_REPORTS for name in names):
                    # The new pairings are shared by the delivered reports: write them once.
                    work = new_work_dir(spark, "batch")
                    work_dirs.append(work)
                    new_pairings(lines, deliveries, list(prior), load).write.parquet(f"{work}/pairings")
                    paired = spark.read.parquet(f"{work}/pairings")

                # The report with a row per customer, as it is before this load joins it.
                customers = None
                if "pizza_type_ordercount" in names:
                    customers = warehouse.table(warehouse.report_database, "pizza_type_ordercount")

                def update(name: str, prior=prior, load=load, paired=paired, customers=customers) -> None:
                    previous = warehouse.table(warehouse.report_database, name)
                    result = updated_report(name, previous, lines, deliveries, list(prior), load, paired, customers)
                    warehouse.publish(
                        warehouse.report_database, "reports", name, result, run_token(), [*prior, load], bases
                    )

                run_concurrently(spark, [lambda name=name: update(name) for name in names], parallelism, group)
                for name in names:
                    current[name] = [*prior, load]
    finally:
        for work in work_dirs:
            # Made by this run; the published reports do not read it.
            path, fs = hadoop_path(spark, work)
            fs.delete(path, True)

    names = {name: warehouse.staging_database for name in RAW_SCHEMAS}
    names.update({name: warehouse.report_database for name in reports.PUBLISHED_REPORTS})
    return warehouse.row_counts(names)
