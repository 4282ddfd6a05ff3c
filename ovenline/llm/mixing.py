"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates that meet the targets, the ones
closest to 1 in relative entropy are exponential in a document's share of the constraint; Newton
steps on the convex dual find one multiplier per source, and the rates are then rounded to copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, read_table, word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def source_key(source: str = "source"):
    """A source as a non-null key that sorts by code point with null last."""
    return F.when(F.col(source).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sources`` (one saved row per source: ``key``, ``source_size``).

    Sources in key order weigh ``weights``, repeating, and share the total size by weight.  A target
    stops at ``most`` times its source's size; what is cut off is shared again by weight among the
    others until no target is above.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1  # one row per source, never documents
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    )
    limit, level, full = F.col("source_size") * F.lit(float(most)), 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * F.lit(level)
        now = weighed.agg(
            F.count_if(at_limit).alias("full"),
            F.sum("source_size").alias("total"),
            F.sum(F.when(at_limit, limit)).alias("cut"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("open"),
        ).first()
        if now.full == full or not now.open:
            return weighed.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        full, level = now.full, (now.total - (now.cut or 0.0)) / now.open


def balance(sizes: DataFrame, targets: DataFrame, tables: WorkTables, most: int = MOST_COPIES, tolerance: float = 1e-6) -> DataFrame:
    """The multiplier of each source: ``key``, ``source_size``, ``target``, ``mean``, ``tilt``.

    ``sizes`` counts the documents (``n``) of each ``key`` and ``size``.  A document's rate is
    ``exp(tilt * size / (size + mean))``, at most ``most``: long documents follow the source's rate,
    very short ones stay near 1.  A Newton step that leaves the bracket is replaced by bisection.
    """
    share = F.col("size") / (F.col("size") + F.col("mean"))
    words = F.col("n") * F.col("size")
    start = sizes.where("size > 0").groupBy("key").agg(
        (F.sum(words) / F.sum("n")).alias("mean"), F.min("size").alias("least")
    )
    state = tables.save(
        targets.join(start, "key").select(
            "key", "source_size", "target", "mean", F.lit(0.0).alias("tilt"), F.lit(-1e6).alias("low"),
            (math.log(most) * (F.col("least") + F.col("mean")) / F.col("least") + 1).alias("high"),
            F.lit(1.0).alias("off"),
        ),
        "state-0",
    )
    for step in range(1, 60):
        rate = F.exp(F.least(F.col("tilt") * share, F.lit(math.log(most))))
        slope = F.when(F.col("tilt") * share < math.log(most), words * share * rate).otherwise(0.0)
        sums = sizes.where("size > 0").join(state, "key").groupBy("key").agg(
            F.sum(words * rate).alias("got"), F.sum(slope).alias("slope")
        )
        above = F.col("got") > F.col("target")
        newton = F.col("tilt") - (F.col("got") - F.col("target")) / F.nullif("slope", F.lit(0.0))
        moved = (
            state.join(sums, "key")
            .withColumn("off", F.abs(F.col("got") / F.col("target") - 1))
            .withColumn("low", F.when(above, F.col("low")).otherwise(F.col("tilt")))
            .withColumn("high", F.when(above, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise((F.col("low") + F.col("high")) / 2))
            .withColumn("tilt", F.when(F.col("off") < tolerance, F.col("tilt")).otherwise(F.col("next")))
        )
        state = tables.save(moved.select("key", "source_size", "target", "mean", "tilt", "low", "high", "off"), f"state-{step}")
        tables.remove(f"state-{step - 1}")
        if (state.agg(F.max("off")).first()[0] or 0.0) < tolerance:
            break
    return state


def copies(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, group: int = 256, spread: int = 64
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns one row per distinct ``key`` (the
    source), ``doc_id`` and ``size`` (words), with ``rows`` (how many documents share them, normally
    one), ``source_size``, ``target`` and ``copies`` (0 to ``most``).  A null source is a source of its
    own, a null text has no words, and documents without words are taken once.

    Rounding goes through hashed groups of about ``group`` documents of one source, largest first,
    and carries what each rounding missed to the next document, so a source misses its target by
    about the smallest document of each group.  Each source's rates are repeated ``spread`` times, so the
    documents of a source that holds much of the corpus meet them in as many tasks.
    """
    tables = WorkTables(docs.sparkSession, "mixing")
    units = tables.save(
        docs.select(source_key().alias("key"), "doc_id", word_count(F.col("text")).alias("size"))
        .groupBy("key", "doc_id", "size").agg(F.count("*").alias("rows")),
        "units",
    )
    sizes = tables.save(units.groupBy("key", "size").agg(F.sum("rows").alias("n"), F.count("*").alias("units")), "sizes")
    sources = tables.save(
        sizes.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("units").alias("units")), "sources"
    )
    state = balance(sizes, source_targets(sources, weights, most), tables, most)
    rates = sources.join(state.select("key", "target", "mean", "tilt"), "key", "left").withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))

    share = F.col("size") / (F.col("size") + F.col("mean"))
    rate = F.when(F.col("size") > 0, F.exp(F.least(F.col("tilt") * share, F.lit(math.log(most))))).otherwise(1.0)
    one = F.struct("size", "doc_id", "rows", rate.alias("rate"))
    grouped = (
        units.withColumn("lane", F.pmod(F.xxhash64("size", "doc_id"), F.lit(spread)).cast("int"))
        .join(rates.withColumnRenamed("units", "source_units"), ["key", "lane"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_units") / group)))
        .groupBy("key", "part", "source_size", "target")
        .agg(F.sort_array(F.collect_list(one), asc=False).alias("all"))
    )
    taken = "array<struct<doc_id:{0},size:bigint,rows:bigint,copies:int>>".format(units.schema["doc_id"].dataType.simpleString())

    def take(done, doc):
        weight = (doc["size"] * doc["rows"]).cast("double")
        wanted = doc["rate"] + F.when(weight > 0, done["missed"] / weight).otherwise(0.0)
        n = F.greatest(F.lit(0), F.least(F.lit(most), F.round(wanted).cast("int")))
        chosen = F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), doc["rows"].alias("rows"), n.alias("copies")))
        return F.struct((done["missed"] + (doc["rate"] - n) * weight).alias("missed"), F.concat(done["taken"], chosen.cast(taken)).alias("taken"))

    begin = F.struct(F.lit(0.0).alias("missed"), F.array().cast(taken).alias("taken"))
    # No group is empty; the outer form spares a filter on that, which would go through every group twice.
    return grouped.select(
        "key", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.explode_outer(F.aggregate("all", begin, take)["taken"]).alias("doc"),
    ).select("key", "source_size", "target", "doc.*")


def mix(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them: none, one or several rows each, with all their columns."""
    chosen = copies(docs).where("copies > 0").select(F.struct("key", "doc_id", "size").alias("unit"), "copies")
    unit = F.struct(source_key().alias("key"), F.col("doc_id"), word_count(F.col("text")).alias("size"))
    return (
        docs.select(F.struct("*").alias("doc"), unit.alias("unit"))
        .join(chosen, "unit")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes of it."""
    chosen = copies(read_table(spark, folder, "documents"))
    each = chosen.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    return each.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
