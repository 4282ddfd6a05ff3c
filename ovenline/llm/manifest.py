"""A Merkle manifest of a corpus: one digest vouches for every document, and a short proof for each.

The documents of a source are the leaves of a tree, in the order of their ids; every three neighbours
hash to one node of the next level.  The roots of all sources are the leaves of one more tree.

A tree is built from blocks of 729 neighbours.  Within a block, each level is one string of joined hex
digests: a parent is the hash of a fixed-width piece of it, and a node's siblings are the pieces beside
it.  What a block comes to is a node of the next round, so a tree of any size takes a few rounds, each
729 times smaller than the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, numbered

#: Nodes hashed into one, levels of a block, and characters of a digest.
FAN, HEIGHT, DIGEST = 3, 6, 64
BLOCK = FAN**HEIGHT

STEP = "struct<before:binary,after:binary>"


def field(value: Column) -> Column:
    """A value as text that shows where it ends: its length in bytes, a colon and itself; a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def document_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """The SHA-256 of a document, as lower-case hex."""
    return F.sha2(F.concat(*map(field, (doc_id, source, lang, n_chars, text))), 256)


def digest(parts: Column) -> Column:
    """The SHA-256 of joined hex digests, as the bytes of its lower-case hex text."""
    return F.sha2(parts, 256).cast("binary")


def parents(level: Column) -> Column:
    """The next level above a level string."""
    width = FAN * DIGEST
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(width)), 256)), "").cast("binary")


def siblings(levels: Column, place: Column) -> Column:
    """What stands before and after a leaf's ancestor in its run of three, for each level but the last."""

    def step(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(FAN), height)).cast("int")
        within = node % FAN
        return F.struct(
            F.substring(level, (node - within) * DIGEST + 1, within * DIGEST).alias("before"),
            F.substring(level, (node + 1) * DIGEST + 1, (FAN - 1 - within) * DIGEST).alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings in its proof."""
    return F.aggregate(proof, leaf.cast("binary"), lambda node, step: digest(F.concat(step["before"], node, step["after"]))).cast("string")


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings of a proof in a row."""
    joined = F.aggregate(proof, F.lit("").cast("binary"), lambda text, step: F.concat(text, step["before"], step["after"]))
    return F.sha2(joined, 256)


def build(nodes: DataFrame, tables: WorkTables, name: str) -> list[DataFrame]:
    """The blocks of every round, lowest first.

    ``nodes`` has ``tree``, ``place``, ``total`` (the tree's nodes), ``digest`` and ``own``.  A block has
    ``tree``, ``place``, ``total`` (the tree's blocks), ``levels``, ``digest`` and ``leaves``.
    """
    rounds: list[DataFrame] = []
    while True:
        leaf = F.struct("place", "digest", "own")
        grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "total").agg(F.sort_array(F.collect_list(leaf)).alias("leaves"))
        levels = grouped.withColumn("level-0", F.array_join("leaves.digest", "").cast("binary"))
        for height in range(HEIGHT):
            below = F.col(f"`level-{height}`")
            # A tree of one block ends at its root; in a larger one every block reaches full height.
            ends = (F.col("total") <= BLOCK) & (F.octet_length(below) <= DIGEST)
            levels = levels.withColumn(f"level-{height + 1}", F.when(~ends, parents(below)))
        all_levels = F.array_compact(F.array(*[F.col(f"`level-{height}`") for height in range(HEIGHT + 1)]))
        blocks = levels.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), all_levels.alias("levels"),
            F.element_at(all_levels, -1).alias("digest"), "leaves",
        )
        rounds.append(tables.save(blocks, f"{name}-{len(rounds)}"))
        higher = rounds[-1].where("total > 1").select("tree", "place", "total", F.col("digest").cast("string").alias("digest"), F.lit(None).cast("int").alias("own"))
        if higher.isEmpty():
            return rounds
        nodes = higher


def proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The proof of every leaf: ``tree``, ``place``, ``digest``, ``own``, ``proof``, ``subroot`` and ``root``.

    ``tops`` has the ``proof`` of each tree's own root, and the ``root`` it leads to.
    """
    above = None
    for blocks in reversed(rounds):
        roots = blocks.where("total = 1").select("tree", "place", F.col("digest").cast("string").alias("subroot")).join(tops, "tree")
        above = roots if above is None else roots.unionByName(above.select(*roots.columns))
        steps = F.transform("leaves", lambda leaf: F.struct(leaf.alias("leaf"), siblings(F.col("levels"), leaf["place"] % BLOCK).alias("proof")))
        leaves = blocks.join(above, ["tree", "place"]).select("tree", "subroot", "root", F.col("proof").alias("above"), F.explode(steps).alias("at"))
        above = leaves.select("tree", "at.leaf.*", F.concat("at.proof", "above").alias("proof"), "subroot", "root")
    return above


def manifest(docs: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """The manifest of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    Returns one row per document: ``doc_id``, ``leaf`` (its digest), ``subroot`` (its source's), ``root``
    (the corpus's), ``proof`` (for each level the siblings before and after) and the columns ``keep``.
    Sources are ordered by code point with null, a source of its own, first.  Documents with the same id
    are ordered by their digests, null ids come first, and an empty corpus gives no rows.
    """
    tables = WorkTables(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaf = document_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    leaves = tables.save(docs.select(tree.alias("tree"), leaf.alias("digest"), F.struct("doc_id", *keep).alias("own"), F.col("doc_id").alias("id")), "leaves")
    placed = numbered(leaves, "tree", ["id", "digest"], tables, "ordered")
    rounds = build(placed, tables, "sources")
    tables.remove("leaves")
    tables.remove("ordered")

    roots = [blocks.where("total = 1").select("tree", F.col("digest").cast("string").alias("digest")) for blocks in rounds]
    subroots = roots[0]
    for more in roots[1:]:
        subroots = subroots.union(more)
    sources = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("own"))
    corpus = build(numbered(tables.save(sources, "subroots"), "tree", ["own"], tables, "ordered-subroots"), tables, "corpus")
    top = corpus[-1].select("tree", F.array().cast(f"array<{STEP}>").alias("proof"), F.col("digest").cast("string").alias("root"))
    tops = tables.save(proofs(corpus, top).select(F.col("own").alias("tree"), "proof", "root"), "tops")
    return proofs(rounds, tops).select("own.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", *[f"own.`{name}`" for name in leaves.schema["own"].dataType.names[1:]])
