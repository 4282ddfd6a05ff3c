"""Exact duplicates, found by progressive refinement.

Texts are compared by length, then by a hash of their first characters, and only the texts that still
share both with another are hashed in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, read_table, single_spaced


def mark_copies(
    docs: DataFrame, carry: Sequence[Column | str], prefix_chars: int = 256, slots: int = 1 << 20
) -> DataFrame:
    """One row per document with the document that stays for its text.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are equal when they are identical after each run of
    white space became one space; null counts as empty.  Returns ``doc`` (a struct of the ``carry``
    columns, so their names cannot clash), ``keep_id``, ``group_size`` and ``kept``.  The smallest
    ``doc_id`` of a group stays, a null one only if there is no other; of rows that repeat the id,
    exactly one stays.  An empty table gives an empty result.

    The first scan groups texts by length and prefix hash.  Groups of two or more are folded into at
    most ``slots`` slot numbers, so the table that is broadcast to the second scan has a fixed
    largest size; texts that only share a slot are told apart by the full hash.
    """
    tables = WorkTables(docs.sparkSession, "exact-copies")
    text = single_spaced(F.col("text"))
    length, prefix = F.octet_length("_text"), F.xxhash64(F.substring("_text", 1, prefix_chars))
    shapes = docs.select(text.alias("_text")).groupBy(length.alias("length"), prefix.alias("prefix")).count()
    slot = lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(slots))
    shared = tables.save(shapes.where("count > 1").select(slot("length", "prefix").alias("slot")).distinct(), "shared")

    rows = docs.select(F.struct(*carry).alias("doc"), F.col("doc_id").alias("id"), text.alias("_text"))
    marked = tables.save(
        rows.withColumn("slot", slot(length, prefix))
        .join(F.broadcast(shared.withColumn("again", F.lit(True))), "slot", "left")
        .select(
            "doc",
            F.struct(F.col("id").isNull().alias("absent"), "id", F.monotonically_increasing_id().alias("row")).alias("rank"),
            F.when(F.col("again"), F.sha2("_text", 256)).alias("full"),
        ),
        "marked",
    )
    groups = tables.save(
        marked.where("full IS NOT NULL")
        .groupBy("full")
        .agg(F.min("rank").alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "groups",
    )
    # Rows meet their group by a plain join of two tables, which Spark can split at a hot group.
    repeated = marked.where("full IS NOT NULL").join(groups, "full", "left").select(
        "doc",
        F.when(F.col("first").isNull(), F.col("rank.id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("rank.row"), F.lit(True)).alias("kept"),
    )
    single = marked.where("full IS NULL").select(
        "doc", F.col("rank.id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return single.union(repeated)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    return mark_copies(docs, docs.columns).where("kept").select("doc.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and the hash of its text."""
    docs = read_table(spark, folder, "documents")
    digest = F.sha2(single_spaced(F.col("text")), 256).alias("text_sha256")
    marked = mark_copies(docs, ["doc_id", digest])
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")


# The result of exact_copies over the view documents (DuckDB dialect).
EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
WINDOW same AS (PARTITION BY norm)
"""
