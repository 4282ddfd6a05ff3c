"""The physical plans keep the properties large runs depend on."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ovenline.operators import ingredients, relational, reports, trips
from ovenline.sources.tables import read_all_raw


def executed(df) -> str:
    """The final adaptive plan, after running ``df`` (a small result) through its own execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_all_raw(spark, f"{data_dir}/sf0.01")


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_delivered_filter_and_columns_reach_the_scan(tables):
    plan = planned(reports.type_pizza_delivered(tables["customer_orders"], tables["runner_orders"]))
    assert "PushedFilters: [IsNotNull(duration), Not(In(duration, [,NULL]))" in plan
    assert "ReadSchema: struct<order_id:bigint,pizza_id:bigint>" in plan


def test_per_order_counts_join_without_an_extra_exchange(tables, no_auto_broadcast):
    plan = planned(reports.max_delivery_pizza_count(tables["customer_orders"], tables["runner_orders"]))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "TakeOrderedAndProject" in plan


def test_shifts_deal_the_delivery_records_once(tables, no_auto_broadcast):
    """One shuffle of the trips serves days and shifts; the others carry a row a day, an order or a shift."""
    final = executed(trips.courier_shifts(tables["runner_orders"])).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
    assert final.count("- Exchange hashpartitioning") == 5


def test_hot_order_is_split_by_adaptive_execution(spark, no_auto_broadcast):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up lines: one order holds a third of them; values are hashed so they do not compress away.
        lines = spark.range(1_500_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("order_id"),
            F.xxhash64("id").alias("customer_id"),
            F.pmod(F.xxhash64("id", F.lit(7)), F.lit(8)).alias("pizza_id"),
            F.lit(None).cast("string").alias("exclusions"),
            F.sha2(F.col("id").cast("string"), 256).alias("extras"),
            F.lit(None).cast("timestamp_ntz").alias("order_time"),
        )
        deliveries = spark.range(1_500_000).select(
            F.col("id").alias("order_id"), F.lit(1).cast("bigint").alias("runner_id"),
            F.lit(None).cast("string").alias("pickup_time"), F.lit(None).cast("string").alias("distance"),
            F.lit("'10'").alias("duration"), F.lit(None).cast("string").alias("cancellation"),
        )
        plan = executed(reports.type_pizza_delivered(lines, deliveries))
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_size_checked_broadcasts_fall_back_to_shuffles(spark, tables, no_auto_broadcast):
    lines, recipes = tables["customer_orders"], tables["pizza_recipes"]
    broadcast = planned(relational.join_bounded_dimension(lines, recipes, "pizza_id"))
    shuffled = planned(relational.join_bounded_dimension(lines, recipes, "pizza_id", max_broadcast_rows=0))
    assert "BroadcastHashJoin" in broadcast and "BroadcastHashJoin" not in shuffled
    keys = tables["runner_orders"].select("order_id")
    small = relational.restrict_to_keys(lines, keys, "order_id")
    large = relational.restrict_to_keys(lines, keys, "order_id", max_broadcast_rows=0)
    assert "BroadcastHashJoin" in planned(small) and "BroadcastHashJoin" not in planned(large)
    assert small.count() == large.count()
    assert "PushedFilters: [IsNotNull(order_id), GreaterThanOrEqual(order_id," in planned(small)
    usage = ingredients.ingredient_usage(lines, tables["runner_orders"], recipes, tables["pizza_toppings"])
    assert "BroadcastHashJoin [pizza_id" in planned(usage)
