"""Removing long passages that occur more than once anywhere in the corpus.

The passages are those a suffix array would put next to each other with a common prefix of
``min_bytes``.  It is built blockwise with a difference cover: of every ``v`` positions only those in
the cover are ranked first.  If two passages are equal, some shift below ``v`` takes both to the cover,
where equal windows have equal rank; so only suffixes shortly before a repeated window can be repeated
themselves.  Those are then sorted one bucket at a time.  Only equality matters here, so windows are
ranked by their fingerprint, which also settles long ties without comparing texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, join_few, read_table

MIN_BYTES = 400
#: Rows that a task gathers before it sends them on.
CHUNK = 1 << 20


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """A modulus ``v = 24r^2 + 36r + 13`` and ``6r + 4`` residues whose differences make up all residues."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


def cover_for(min_bytes: int) -> tuple[int, np.ndarray]:
    """The largest cover whose modulus is at most half of ``min_bytes``; every position for very short passages."""
    r = 0
    while difference_cover(r + 1)[0] <= min_bytes // 2:
        r += 1
    return difference_cover(r) if difference_cover(r)[0] <= min_bytes // 2 else (1, np.zeros(1, np.int64))


class Windows:
    """Fingerprints of windows of a byte string, by a rolling polynomial modulo 2^64."""

    def __init__(self, seed: int) -> None:
        draw = np.random.default_rng(seed)
        self.values = draw.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.base = int(draw.integers(1 << 61, 1 << 62)) * 4 + 3
        self.powers = self.inverses = np.ones(1, np.uint64)

    def at(self, data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """The fingerprints of the windows of ``width`` bytes at ``starts``."""
        if len(self.powers) < len(data):
            n = 2 * len(data)
            grow = lambda b: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))])
            self.powers, self.inverses = grow(self.base % (1 << 64)), grow(pow(self.base, -1, 1 << 64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return (sums[starts + width] - sums[starts]) * self.inverses[starts]


def _sent(parts: list[tuple]) -> pa.RecordBatch:
    """Rows to compare over all tasks.  Windows that repeat within them are known, and meet others only once."""
    code, check, key, at = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((check, code))
    same = (code[order][1:] == code[order][:-1]) & (check[order][1:] == check[order][:-1])
    known = np.zeros(len(code), bool)
    known[order[1:]] |= same
    known[order[:-1]] |= same
    spare = order[1:][same]
    code[spare] = key[spare].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at[spare].astype(np.uint64)
    check[spare] = -1 - at[spare]  # checks of others are not negative
    return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(check), pa.array(key), pa.array(at), pa.array(known)], names=["code", "check", "key", "at", "known"])


ROWS = "code long, check int, key long, at int, known boolean"


def window_rows(width: int, choose: Callable[[np.ndarray, list | None], np.ndarray], bucket: tuple[int, int] = (0, 1)) -> Callable:
    """A function over Arrow batches (``key``, ``text``, perhaps ``marks``): a row for each chosen window in the bucket."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, parts, size = Windows(1), Windows(2), [], 0
        for batch in batches:
            marks = batch.column("marks") if "marks" in batch.schema.names else None
            for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("text"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) < width:
                    continue
                starts = choose(data, marks[i].values.to_numpy() if marks is not None else None)
                code = first.at(data, starts, width)
                own = (code >> np.uint64(40)) % np.uint64(bucket[1]) == bucket[0]
                starts, code = starts[own], code[own]
                check = (second.at(data, starts, width) >> np.uint64(33)).astype(np.int32)
                parts.append((code, check, np.full(len(starts), key, np.int64), starts.astype(np.int32)))
                size += len(starts)
                if size >= CHUNK:
                    yield _sent(parts)
                    parts, size = [], 0
        if parts:
            yield _sent(parts)

    return rows


def repeated(rows: DataFrame) -> DataFrame:
    """The positions whose window occurs more than once: ``key`` and ``marks``, a list of positions."""
    times = F.count("*").over(Window.partitionBy("code", "check"))
    return rows.withColumn("times", times).where("known OR times > 1").groupBy("key").agg(F.collect_list("at").alias("marks"))


def find_repeats(docs: DataFrame, tables: WorkTables, min_bytes: int = MIN_BYTES, buckets: int = 4) -> DataFrame:
    """Where passages of ``min_bytes`` that occur elsewhere start, by text: ``key``, ``copied``, ``starts``.

    ``key`` is a hash of the text.  ``copied`` is true for texts that several rows share: all of such a
    text is repeated, and only one of the rows takes part in the search for others.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64(text).alias("key"), "doc_id", text.alias("text"))
    copies = tables.save(rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1"), "copies")
    one = join_few(rows, copies, "key").where(F.col("n").isNull() | F.col("doc_id").eqNullSafe(F.col("first")))
    texts = one.where(F.octet_length("text") >= min_bytes).select("key", F.col("text").cast("binary").alias("text"))

    v, cover = cover_for(min_bytes)
    width = min_bytes - v + 1

    def sampled(data: np.ndarray, _: None) -> np.ndarray:
        at = (np.arange(0, len(data), v)[:, None] + cover).ravel()
        return at[at <= len(data) - width]

    def before_marks(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, np.maximum(marks - v + 1, 0), 1)
        np.add.at(edges, marks + 1, -1)
        return np.flatnonzero(np.cumsum(edges[: len(data) - min_bytes + 1]))

    ranked = tables.save(repeated(texts.mapInArrow(window_rows(width, sampled), ROWS)), "ranked")
    suspects = tables.save(join_few(texts, ranked, "key").where("marks IS NOT NULL"), "suspects")
    found = None
    for b in range(buckets):
        rows = suspects.mapInArrow(window_rows(min_bytes, before_marks, (b, buckets)), ROWS)
        part = tables.save(repeated(rows), f"bucket-{b}")
        found = part if found is None else found.union(part)
    starts = found.groupBy("key").agg(F.flatten(F.collect_list("marks")).alias("starts"))
    few = copies.select("key", F.lit(True).alias("copied")).join(starts, "key", "full")
    return tables.save(few, "repeats")


def removal(min_bytes: int) -> Callable:
    """A column function: a text without its repeated passages, and how much went."""

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def remove(text: pd.Series, copied: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for data, all_of_it, at in zip(text, copied, starts):
            if all_of_it and len(data) >= min_bytes:
                out.append((b"", len(data), 1))
                continue
            edges = np.zeros(len(data) + 1, np.int32)
            if at is not None:
                edges[at] += 1
                edges[np.asarray(at, np.int64) + min_bytes] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    return remove


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Each document without the bytes of any ``min_bytes`` long string that also starts elsewhere.

    Texts are UTF-8 bytes, null counts as empty, and no string crosses documents.  Every occurrence
    goes, also the first; overlaps count, and strings are judged on the input.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the remaining bytes, which may
    begin or end within a character.  Rows that repeat an id and text are copies like any others.
    """
    tables = WorkTables(docs.sparkSession, "repeats")
    few = find_repeats(docs, tables, min_bytes)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), text.cast("binary").alias("text"))
    met = join_few(rows, few, "key")
    changed = met.where("copied OR starts IS NOT NULL").select("doc_id", "text", removal(min_bytes)("text", F.coalesce("copied", F.lit(False)), "starts").alias("now"))
    whole = met.where("copied IS NULL AND starts IS NULL")
    zero = F.lit(0).cast("long")
    size = F.octet_length("text").cast("long").alias("n_bytes")
    return changed.select("doc_id", size, "now.n_removed", "now.n_spans", "now.kept").union(
        whole.select("doc_id", size, zero, zero, F.col("text"))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document how many bytes of repeated 400-byte strings it holds, and the hash of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
