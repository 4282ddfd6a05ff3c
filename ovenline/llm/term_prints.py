"""Document fingerprints from terms of medium frequency (I-Match), over several random lexicons.

Very common terms say nothing about a document and very rare ones change with every typo, so only
terms within a band of inverse document frequency count.  Each random subset of that lexicon turns a
document into the hash of its distinct terms there; documents are alike in the share of equal hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, read_table, single_spaced

#: Hashes are kept as 16-bit lanes, four to a word; a lane of word i holds each term with chance 2^-(i // 2 + 2).
WORDS, LANES = 16, 4
#: Texts with fewer terms of the lexicon are fingerprinted by all their terms.
LEAST_TERMS = 4
#: A lexicon of more terms (some 150 bytes each) is joined by a shuffle.
MOST_BROADCAST = 1_000_000


def terms(text: Column) -> Column:
    """The distinct lower-case words of a text."""
    return F.array_remove(F.array_distinct(F.split(F.lower(single_spaced(text)), " ")), "")


def lexicon(docs: DataFrame, tables: WorkTables, rarest: float = 0.001, commonest: float = 0.1) -> DataFrame:
    """The terms that between ``rarest`` and ``commonest`` of all documents hold, and at least two do.

    Returns ``term`` and ``p0``, ``p1`` and so on, its hash in the lanes of the subsets that hold it.  A
    document has only so many distinct terms, so the lexicon has at most that average over ``rarest``
    terms, however large the corpus.
    """
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.where(F.col("count").between(max(2.0, rarest * total), max(2.0, commonest * total)))
    lanes = []
    for i in range(WORDS):
        held = F.lit(0).cast("long")
        for lane in range(LANES):
            out = F.xxhash64("term", F.lit(f"{i}/{lane}")).bitwiseAND((1 << (i // 2 + 2)) - 1) != 0
            held = held.bitwiseOR(F.when(out, 0).otherwise(F.shiftleft(F.lit(0xFFFF).cast("long"), 16 * lane)))
        lanes.append(F.xxhash64("term", F.lit(i)).bitwiseAND(held).alias(f"p{i}"))
    return tables.save(band.select("term", *lanes), "lexicon")


def with_next(docs: DataFrame, tables: WorkTables, per_range: int = 2000) -> DataFrame:
    """Each document with the next one in descending ``doc_id``, after the last the first.

    Returns ``range``, ``row`` (together unique), ``doc_id``, ``text``, ``next_id`` and ``next_text``.
    Null ids come last; equal ids are ordered by a hash of their text.  Documents are dealt to
    ranges of ids, and the first one of each range is also sent to the range before.
    """
    text = F.coalesce("text", F.lit(""))
    edge = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("known"), F.count("*").alias("all")).first()
    ranges, others = edge.known // per_range + 1, (edge.all - edge.known) // per_range + 1
    width = max(1, -(-((edge.high or 0) - (edge.low or 0) + 1) // ranges))
    by_hash = F.shiftrightunsigned("hash", 11) / float(1 << 53) * others
    part = F.when(F.col("doc_id").isNotNull(), F.floor((F.lit(edge.high) - F.col("doc_id")) / width)).otherwise(ranges + F.floor(by_hash))
    # The hash is shifted to stay in order as a signed number.
    rows = docs.select("doc_id", text.alias("text"), F.shiftrightunsigned(F.xxhash64(text), 1).alias("order"), F.xxhash64(text).alias("hash"))
    rows = rows.withColumn("range", part.cast("long")).drop("hash")
    key = F.struct((-F.col("doc_id")).alias("down"), "order")
    absent = F.col("doc_id").isNull()
    heads = rows.groupBy("range").agg(F.min(F.struct(absent.alias("absent"), key.alias("key"))).alias("head"))
    around = Window.orderBy("range")  # one row per range, never documents
    first_of_all = F.max("range").over(Window.partitionBy())
    heads = tables.save(
        heads.select((-F.col("head.key.down")).alias("doc_id"), F.col("head.key.order").alias("order"), F.coalesce(F.lag("range").over(around), first_of_all).alias("range")),
        "heads",
    )
    guests = rows.drop("range").join(heads, rows["doc_id"].eqNullSafe(heads["doc_id"]) & (rows["order"] == heads["order"])).select(
        rows["doc_id"], "text", rows["order"], "range", F.lit(True).alias("guest")
    )
    down = Window.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "order")
    return (
        rows.select("doc_id", "text", "order", "range", F.lit(False).alias("guest"))
        .union(guests)
        .select(
            "range", "guest", "doc_id", "text", F.row_number().over(down).alias("row"),
            F.lead("doc_id").over(down).alias("next_id"), F.lead("text").over(down).alias("next_text"),
        )
        .where("NOT guest")
        .drop("guest")
    )


def fingerprint(texts: DataFrame, columns: dict[str, Column], words: DataFrame) -> DataFrame:
    """``texts`` (a unique set of plain columns besides ``columns``) with a fingerprint for each of ``columns``.

    ``columns`` names the text columns to fingerprint; ``words`` is the lexicon.  A fingerprint is an
    array of words.  XOR joins the hashes of distinct terms in any order, so no sort is needed
    to hash equal sets alike.
    """
    keys = [c for c in texts.columns if c not in columns]
    sides = F.explode(F.array(*[F.struct(F.lit(name).alias("side"), terms(text).alias("terms")) for name, text in columns.items()]))
    each = texts.select(*keys, sides.alias("_s")).select(*keys, "_s.side", F.explode_outer("_s.terms").alias("term"))
    met = each.join(F.broadcast(words) if words.count() <= MOST_BROADCAST else words, "term", "left")
    sums = []
    for name in columns:
        own = F.col("side") == name
        sums += [F.bit_xor(F.when(own, F.col(f"p{i}"))).alias(f"{name}_{i}") for i in range(WORDS)]
        sums += [F.count(F.when(own, F.col("p0"))).alias(f"{name}_n"), F.bit_xor(F.when(own, F.xxhash64("term"))).alias(f"{name}_all")]
    summed = met.groupBy(*keys).agg(*sums)
    prints = [
        F.array(*[F.when(F.col(f"{name}_n") >= LEAST_TERMS, F.col(f"{name}_{i}")).otherwise(F.xxhash64(f"{name}_all", F.lit(i))) for i in range(WORDS)]).alias(name)
        for name in columns
    ]
    return summed.select(*keys, *prints)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal text, four digits a lane."""
    return F.concat_ws("", F.transform(fingerprint, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")))


def likeness(a: str, b: str) -> Column:
    """The share of equal hashes among the subsets where either text fingerprint has a term; 1 for equal ones."""
    lane = lambda text, k: F.substring(F.col(text), k * 4 + 1, F.lit(4))
    lanes = F.transform(F.sequence(F.lit(0), F.lit(WORDS * LANES - 1)), lambda k: F.struct(lane(a, k).alias("a"), lane(b, k).alias("b")))
    either = F.size(F.filter(lanes, lambda x: (x["a"] != "0000") | (x["b"] != "0000")))
    equal = F.size(F.filter(lanes, lambda x: (x["a"] == x["b"]) & (x["a"] != "0000")))
    return F.when(F.col(a) == F.col(b), 1.0).otherwise(equal / F.greatest(either, F.lit(1)))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a heavily edited version of it, and compare.

    In the edited version the last half of the characters is replaced by as many of the first ones of
    the next document (all if it has fewer), in descending ``doc_id``, after the last the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and
    two likenesses from 0 to 1: ``near_edited``, to the edited version, and ``near_next``, to the next
    document.  A null text counts as empty.  An empty table gives an empty result.
    """
    tables = WorkTables(docs.sparkSession, "term-prints")
    words = lexicon(docs, tables)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = with_next(docs, tables).withColumn("edited", edited)
    texts = pairs.select(
        "range", "row", "doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.xxhash64("text").alias("hash"), F.xxhash64("next_text").alias("next_hash"), F.col("text").alias("own"), "edited",
    )
    found = fingerprint(texts, {"own": F.col("own"), "edited": F.col("edited")}, words)
    prints = tables.save(found.withColumns({name: as_text(name) for name in ("own", "edited")}), "prints")
    following = prints.select(F.struct(F.col("doc_id").alias("id"), "hash").alias("at"), F.col("own").alias("next")).dropDuplicates(["at"])
    joined = prints.withColumn("at", F.struct(F.col("next_id").alias("id"), F.col("next_hash").alias("hash"))).join(following, "at", "left")
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", F.col("own").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"),
    )


def term_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near it is to an edited version and to the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
