"""Placing documents in shards by a weighted hash tree.

A document descends from region to rack to shard.  At each level every node draws a number from the
document's key and its own name, scaled by its weight, and the smallest draw wins.  A node's draw
changes only with its own weight, so documents move only into or out of subtrees whose weight changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, read_table

#: A shard's place in the tree: region, rack, shard.
Leaf = tuple[int, int, int]


#: Shards of a full region.
REGION = 12


def shard_tree(shards: int, per_rack: int = 4, racks: int = 3) -> dict[Leaf, float]:
    """Equal shards in racks of ``per_rack`` and regions of ``racks``; a further shard opens new ones when all are full."""
    return {(i // (per_rack * racks), i // per_rack, i): 1.0 for i in range(shards)}


def draw(key: Column, depth: int, node: Column, weight: Column) -> Column:
    """An exponential draw of a node for a key: the chance to be smallest is proportional to the weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(depth), node), 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def place(df: DataFrame, key: str, tree: Mapping[Leaf, float], into: str) -> DataFrame:
    """Add ``into``, the shard of each row by its ``key`` column, descending ``tree`` level by level."""
    chosen = F.lit(-1)
    for depth in range(3):
        below: dict[int, dict[int, float]] = {}
        for leaf, weight in tree.items():
            nodes = below.setdefault(leaf[depth - 1] if depth else -1, {})
            nodes[leaf[depth]] = nodes.get(leaf[depth], 0.0) + weight
        children = [
            (F.lit(parent), F.array(*[F.struct(F.lit(n).alias("node"), F.lit(w).alias("weight")) for n, w in nodes.items()]))
            for parent, nodes in below.items()
        ]
        own = F.element_at(F.create_map(*[column for pair in children for column in pair]), chosen)
        draws = F.transform(own, lambda x: F.struct(draw(F.col(key), depth, x["node"], x["weight"]).alias("draw"), x["node"].alias("node")))
        chosen = F.array_min(draws)["node"]
    return df.withColumn(into, chosen)


def number_rows(placed: DataFrame, tables: WorkTables, chunks: int = 1024) -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each ``shard``, to a saved table.

    A shard is numbered in ``chunks`` hashed parts: each part counts its own rows, and starts where the
    parts before it end.
    """
    parts = placed.withColumn("_chunk", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(chunks)))
    counts = parts.groupBy("shard", "_chunk").count()
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = tables.save(counts.select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")), "starts")
    own = Window.partitionBy("shard", "_chunk").orderBy("doc_id", "text_crc32", "size")
    # At most one row per shard and chunk, whatever the size of the corpus.
    return (
        parts.withColumn("_own", F.row_number().over(own) - 1)
        .join(F.broadcast(starts), ["shard", "_chunk"])
        .withColumn("slot", (F.col("_start") + F.col("_own")).cast("long"))
        .drop("_chunk", "_own", "_start")
    )


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` shards by its ``doc_id``.

    Returns ``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``, the document's shard if there were one more.  A null text counts as empty;
    documents without an id share one shard.  An empty table gives no rows.

    ``shards`` has to fill whole regions of 12.  One more then opens a region of its own and takes documents
    only into itself; inside a region that is half full, it would also move some between old shards.
    """
    if shards % REGION:
        raise ValueError(f"shards must be a multiple of {REGION}, not {shards}")
    tables = WorkTables(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = place(place(rows, "doc_id", shard_tree(shards), "shard"), "doc_id", shard_tree(shards + 1), "grown_shard")
    return number_rows(tables.save(placed, "placed"), tables)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 24 by key, its slot there, and its shard among 25."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
