"""Near-duplicates by SimHash fingerprints, linked through multi-index hashing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ovenline.llm.components import connected
from ovenline.llm.tables import WorkTables, join_few, read_table

SEED = 42
SHINGLE_WORDS = 3
MOST_BITS = 3


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, signed: bit i is set when over half the shingle hashes set it.

    Only A-Z are lower-cased, and words end at ASCII white space.  A text with fewer words than a
    shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory of a very long text
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def simhash_column(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A column function: the SimHash of each text."""

    @F.pandas_udf(LongType())
    def make(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in text], dtype="int64")

    return make


def link_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a`` > ``b`` of distinct fingerprints that differ in at most ``most_bits`` bits.

    Each fingerprint is a table entry under both of its 32-bit halves.  If two fingerprints are close,
    one half differs in at most half of the bits allowed, so each half looks up every value in that
    small Hamming ball, and the full distance of what it meets is checked.  Partners in the same half
    number at most the fingerprints in a ball of ``most_bits``, however many documents there are.
    """
    flips = [sum(1 << b for b in bits) for n in range(most_bits // 2 + 1) for bits in combinations(range(32), n)]
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    halves = F.explode(F.array(F.struct(F.lit(0).alias("half"), low.alias("bits")), F.struct(F.lit(1).alias("half"), high.alias("bits"))))
    entries = fingerprints.select("fingerprint", halves.alias("at"))
    table = entries.select(F.col("fingerprint").alias("b"), "at.half", "at.bits")
    ball = F.explode(F.array(*[F.lit(f).cast("long") for f in flips]))
    probes = entries.select(F.col("fingerprint").alias("a"), "at", ball.alias("flip")).select(
        "a", "at.half", F.col("at.bits").bitwiseXOR(F.col("flip")).alias("bits")
    )
    near = (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    # Probes are many times more than the file they come from suggests, so no side may be broadcast.
    return probes.hint("merge").join(table, ["half", "bits"]).where(near).select("a", "b").distinct()


def mark_near_copies(
    docs: DataFrame, carry: Sequence[Column | str], shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """One row per document with its group of near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``.  Documents are linked when their fingerprints differ in at
    most ``most_bits`` bits, and a group is everything that links reach.  Returns ``doc`` (a struct of
    the ``carry`` columns), ``fingerprint`` (signed), ``component_id`` (the group's smallest
    ``doc_id``) and ``kept``, true for exactly one row of each group: the one with the smallest id.
    Null and empty texts have fingerprint 0 and are linked like any other; a null id counts as the
    largest.  An empty table gives an empty result.
    """
    tables = WorkTables(docs.sparkSession, "simhash")
    text = F.coalesce("text", F.lit(""))
    rank = F.struct(F.col("doc_id").isNull().alias("absent"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    make = simhash_column(shingle_words)
    rows = tables.save(docs.select(F.struct(*carry).alias("doc"), make(text).alias("fingerprint"), rank.alias("rank")), "rows")
    prints = tables.save(rows.groupBy("fingerprint").agg(F.min("rank").alias("first"), F.count("*").alias("n")), "prints")
    groups = connected(link_fingerprints(prints, most_bits), tables)
    linked = prints.join(groups, prints["fingerprint"] == groups["node"])
    firsts = linked.groupBy("root").agg(F.min("first").alias("first"))
    reached = tables.save(linked.drop("first").join(firsts, "root").select("fingerprint", "first"), "reached")
    copies = prints.where("n > 1").join(reached, "fingerprint", "left_anti").select("fingerprint", "first")
    few = tables.save(reached.union(copies), "first")
    return join_few(rows, few, "fingerprint").select(
        "doc",
        "fingerprint",
        F.when(F.col("first").isNull(), F.col("rank.id")).otherwise(F.col("first.id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("rank.row"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    return mark_near_copies(docs, docs.columns).where("kept").select("doc.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicates."""
    marked = mark_near_copies(read_table(spark, folder, "documents"), ["doc_id"])
    return marked.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
