"""The prefix trie of a corpus of conversations: what prompts share, and what caching a prefix would save.

A node is a distinct sequence of first turns.  It is known by a hash that joins the hashes of its turns
and their places, so all prefixes of a conversation come from one running sum.

Totals over subtrees are rolled up in bands of 16 levels.  A node counts towards its ancestors in its own
band only.  The roots of the bands form a trie of a sixteenth of the height, which is rolled up in the
same way, and its totals are then handed to the band above each root.  So nodes multiply by at most 16,
and the number of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, numbered, word_count

BAND = 16
#: Turns whose hashes one task joins, and ids joined into one text.
STRETCH, CHUNK = 4096, 1000


def prefixes(turns: DataFrame, members: DataFrame, tables: WorkTables) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, ``node``, ``parent``, ``words`` (of its last turn), ``last``.

    ``node`` and ``parent`` are pairs of 64-bit hashes.  ``last`` marks the whole conversation.
    """
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"), word_count(F.col("text")).alias("words")
    )
    placed = numbered(tables.save(hashed, "turns"), "conv_id", ["turn", "a", "b"], tables, "ordered-turns")
    own = placed.select(
        "conv_id", "place", "total", "words", F.floor(F.col("place") / STRETCH).alias("stretch"), *[F.xxhash64("place", x).alias(x) for x in "ab"]
    )
    running = Window.partitionBy("conv_id", "stretch").orderBy("place")
    own = tables.save(own.select("*", *[F.bit_xor(x).over(running).alias(f"to_{x}") for x in "ab"]), "stretches")
    # Only conversations longer than a stretch have anything to carry over.
    ends = own.where(F.col("total") > STRETCH).groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("conv_id", "stretch", *[F.bit_xor(x).over(earlier).alias(f"from_{x}") for x in "ab"])
    whole = own.join(carried, ["conv_id", "stretch"], "left")
    node = {x: F.col(f"to_{x}").bitwiseXOR(F.coalesce(f"from_{x}", F.lit(0))) for x in "ab"}
    long = whole.select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.struct(*[node[x].alias(x) for x in "ab"]).alias("node"),
        F.struct(*[node[x].bitwiseXOR(F.col(x)).alias(x) for x in "ab"]).alias("parent"), "words", (F.col("place") + 1 == F.col("total")).alias("last"),
    )
    silent = members.where("conv_id IS NOT NULL").select("conv_id").distinct().join(turns.select("conv_id").distinct().withColumn("speaks", F.lit(True)), "conv_id", "left")
    start = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = silent.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), start.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        F.lit(0).cast("long").alias("words"), F.col("speaks").isNull().alias("last"),
    )
    return tables.save(long.unionByName(roots), "prefixes")


def within_bands(own: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the part of each node's subtree that lies in its band of ``width`` levels."""
    band = F.floor(F.col("depth") / width).alias("band")
    line = paths.select("conv_id", band, F.col("depth").alias("up"), F.col("node").alias("above"))
    met = own.select("conv_id", band, "depth", "leaves", "saved").join(line, ["conv_id", "band"]).where("up <= depth")
    return met.groupBy(F.col("above").alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def subtree_totals(own: DataFrame, paths: DataFrame, deepest: int, tables: WorkTables, unit: int = 1) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the whole subtree of each node: ``node``, ``leaves``, ``saved``.

    ``own`` has ``node``, one of its conversations as ``conv_id``, ``depth``, ``leaves`` and ``saved``;
    ``paths`` has the prefixes of those conversations.  Depths are multiples of ``unit``.
    """
    width = unit * BAND
    if deepest >= width:
        heads = paths.where(F.col("depth") % width == 0)
        start = heads.select("conv_id", F.col("depth").alias("start"), F.col("node").alias("head"))
        to_head = own.withColumn("start", F.col("depth") - F.col("depth") % width).join(start, ["conv_id", "start"])
        sums = to_head.groupBy(F.col("head").alias("node")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        tops = tables.save(own.where(F.col("depth") % width == 0).select("node", "conv_id", "depth").join(sums, "node"), f"heads-{width}")
        done = subtree_totals(tops, heads, deepest, tables, width)
        before = paths.select("conv_id", (F.col("depth") + unit).alias("depth"), F.col("node").alias("above"))
        handed = tops.where("depth > 0").select("node", "conv_id", "depth").join(done, "node").join(before, ["conv_id", "depth"])
        handed = handed.groupBy(F.col("above").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        more = [(F.col(x) + F.coalesce(f"more_{x}", F.lit(0))).alias(x) for x in ("leaves", "saved")]
        own = own.join(handed, "node", "left").select("node", "conv_id", "depth", *more)
    return tables.save(within_bands(own, paths, width), f"totals-{unit}")


def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's texts joined by commas; rows come sorted by node and chunk, and none is kept."""
    node, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, text in zip(batch.a, batch.b, batch.text):
            if (a, b) == node:
                state.update(b"," + text.encode())
                continue
            if node is not None:
                done.append((*node, state.hexdigest()))
            node, state = (a, b), hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])


def end_digests(paths: DataFrame, tables: WorkTables) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    A hash reads its text in order, so the ids of one node are hashed by one task, which gets them as
    texts of a thousand and holds none of them.
    """
    ends = numbered(tables.save(paths.where("last").select("node", "conv_id"), "ends"), "node", ["conv_id"], tables, "ordered-ends")
    chunks = ends.groupBy("node", F.floor(F.col("place") / CHUNK).alias("chunk"), "total").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    texts = tables.save(chunks.select("node", "chunk", "total", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text")), "end-texts")
    short = texts.where(F.col("total") <= CHUNK).select("node", F.sha2("text", 256).alias("ends_sha256"))
    long = texts.where(F.col("total") > CHUNK).repartition("node").sortWithinPartitions("node", "chunk")
    hashed = long.select("node.a", "node.b", "text").mapInPandas(hash_texts, "a long, b long, ends_sha256 string")
    return short.union(hashed.select(F.struct("a", "b").alias("node"), "ends_sha256"))


def with_parent(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of over a thousandth of all nodes, so a thousand at most, are broadcast."""
    parents = nodes.select("node", "conv_id").join(children, "node").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = nodes.count() / 1000
    large = parents.where(F.col("n_children") > many).select("parent", F.col("parent_conv_id").alias("large_parent"))
    told = nodes.join(F.broadcast(large), "parent", "left")
    rest = told.where("large_parent IS NULL").drop("large_parent").join(parents.where(F.col("n_children") <= many).drop("n_children"), "parent", "left")
    return rest.unionByName(told.where("large_parent IS NOT NULL").withColumnRenamed("large_parent", "parent_conv_id"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``members`` may name more conversations (``conv_id``), which have no turns.  Turns are ordered by
    ``turn``, null first; turns that share a place are ordered by a hash of what they say, and repeated
    rows are turns of their own.  A null role or text counts as empty, and rows without a ``conv_id``
    belong to no conversation.  Returns one row per node:

    * ``conv_id``, the smallest of the ``n_convs`` conversations that start with it, and its ``depth``;
    * ``parent_conv_id``, its parent's ``conv_id`` (null for the root, which has no turns);
    * ``n_children``, and ``n_leaves``, the childless nodes of its subtree;
    * ``saved_tokens``, the words that need not be read again below it if each node is read once;
    * ``ends_sha256``, the SHA-256 of the ids of the conversations that end there.

    Without any conversation there are no nodes.
    """
    tables = WorkTables(turns.sparkSession, "prefix-trie")
    everyone = turns.select("conv_id") if members is None else turns.select("conv_id").union(members.select("conv_id"))
    paths = prefixes(turns, everyone, tables)
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.struct(F.max("parent.a").alias("a"), F.max("parent.b").alias("b")).alias("parent"),
    )
    nodes = tables.save(nodes.withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))), "nodes")
    children = tables.save(nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")), "children")
    own = nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(tables.save(own, "own"), paths, deepest, tables)
    found = with_parent(nodes, children).join(children, "node", "left").join(totals, "node").join(end_digests(paths, tables), "node", "left")
    none: Column = F.sha2(F.lit(""), 256)
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
