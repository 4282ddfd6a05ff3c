"""Scoring texts by a language model: online logistic mixing of hashed-context bit predictors.

A text is its lower-case words, each with a space behind it, and an end.  Every byte is coded in a few
bits, and several contexts (the last 2 bytes with the last short word, which tells the language, the last 5,
and the word so far) each predict the next bit from what followed them in the corpus.  Their log-odds are
added up, with other weights where the 5 bytes are known than where they are not.  The weights were refined
step by step over texts that the counts leave out.

The counts of contexts share tables of fixed size by hash, as such models do.  Word counts, which tell how
many words are known and what plain frequencies would make of a text, are complete and reach the texts by a join.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, read_table

#: Lengths of the byte contexts; one more context is the word so far.
ORDERS = (2, 5)
#: Words of at most so many bytes are mostly articles and the like.
SHORT = 3
CONTEXTS = len(ORDERS) + 1
#: Bytes of context before a text, and most bytes that are worked on at a time.
BEFORE, STRETCH = b"\n" * max(ORDERS), 1 << 13
#: Texts are scored in blocks of so many bytes, and contexts are counted by tasks of so many.
BLOCK, TASK = 24 << 20, 96 << 20

#: What turns the log-odds of a 1 into those of the other bit.
SIGNS = np.array([1, -1], np.float32)
MIX = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA6B, 0x2C1B3C6D)]
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.array([1] + [BASE] * (2 * STRETCH), np.uint64), dtype=np.uint64)
#: The inverse of the power before each place.
INVERSES = np.cumprod(np.array([BASE] + [pow(BASE, -1, 1 << 64)] * (2 * STRETCH), np.uint64), dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def content(words: list[bytes]) -> bytes:
    """The bytes that are scored: every word ends with a space and the text with a line break."""
    return b" ".join([*words, b"\n"])


def huffman(counts: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each symbol its path from the root, as pairs of a node and a bit, shorter for symbols with higher ``counts``."""
    heap = [(int(n) + 1, symbol) for symbol, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(2 * len(counts) - 1)]
    above: list[tuple[int, int, int]] = []
    for node in range(len(counts), len(paths)):
        (m, left), (n, right) = heapq.heappop(heap), heapq.heappop(heap)
        above += [(right, node, 1), (left, node, 0)]
        heapq.heappush(heap, (m + n, node))
    for symbol, node, bit in reversed(above):
        paths[symbol] = [*paths[node], (node, bit)]
    return paths[: len(counts)]


@dataclass
class Code:
    """A binary code of bytes, shorter for those that often follow the byte before: a run of nodes and bits for each pair."""

    starts: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, pairs: np.ndarray) -> Code:
        """The code for pairs of bytes that occur so often (256 rows of 256)."""
        paths = [path for counts in pairs for path in huffman(counts)]
        lengths = np.array([len(path) for path in paths], np.int32)
        steps = np.array([step for path in paths for step in path], np.uint32)
        return cls(np.cumsum(lengths, dtype=np.int32) - lengths, lengths, steps[:, 0] * MIX[0], steps[:, 1].astype(np.uint8))


def byte_contexts(data: np.ndarray) -> list[np.ndarray]:
    """A 32-bit hash of each context of every byte."""
    out, state, wide = [], np.zeros(len(data), np.uint32), data.astype(np.uint32)
    high = np.empty_like(state)
    for back in range(1, max(ORDERS) + 1):
        state[back:] += wide[:-back]
        state += np.uint32(back)
        state *= MIX[2]
        state ^= np.right_shift(state, np.uint32(15), out=high)
        if back in ORDERS:
            out.append(state.copy())
    # The word so far, from running sums in which a byte weighs by its place.
    n = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(7)) * POWERS[:n], dtype=np.uint64)])
    places, after_break = np.arange(n), np.concatenate([[False], (data[:-1] == 32) | (data[:-1] == 10)])
    start = np.maximum.accumulate(after_break * places)
    word = (((sums[:n] - sums.take(start)) * INVERSES.take(start)) >> np.uint64(32)).astype(np.uint32)
    length = (places - start)[:-1]
    short = np.concatenate([[False], after_break[1:] & (length > 0) & (length <= SHORT)])
    out[0] ^= (word * MIX[0]).take(np.maximum.accumulate(short * (places - 1)))
    return [*out, word]


def batches_of(contents: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some texts, a stretch at a time, and which of them count; the others are context.

    Texts longer than a stretch are cut, so memory does not depend on their length.
    """
    held, size = [], 0
    for text in contents:
        text = BEFORE + text
        for at in range(len(BEFORE), len(text), STRETCH):
            piece = text[at - len(BEFORE) : at + STRETCH]
            if size + len(piece) > 2 * STRETCH:
                yield join_pieces(held)
                held, size = [], 0
            held.append(piece)
            size += len(piece)
    if held:
        yield join_pieces(held)


def join_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces as one array, and the places after each one's context."""
    counts = np.ones(sum(map(len, pieces)), bool)
    at = 0
    for piece in pieces:
        counts[at : at + len(BEFORE)] = False
        at += len(piece)
    return np.frombuffer(b"".join(pieces), np.uint8), np.flatnonzero(counts)


@dataclass
class Events:
    """The bits of a batch: for each byte how many, for all of them the bits and a table slot for each context."""

    lengths: np.ndarray
    bits: np.ndarray
    slots: list[np.ndarray]

    @classmethod
    def of(cls, code: Code, data: np.ndarray, places: np.ndarray, table_bits: int) -> Events:
        own = (data[:-1].astype(np.int64) << 8 | data[1:]).take(places - 1)
        lengths = code.lengths.take(own)
        ends = np.cumsum(lengths, dtype=np.int64)
        byte = np.zeros(ends[-1], np.int64)  # each bit's byte
        byte[ends[:-1]] = 1
        np.cumsum(byte, out=byte)
        at = (code.starts.take(own) - (ends - lengths)).take(byte)
        at += np.arange(ends[-1])
        nodes = code.nodes.take(at)
        slots = []
        for context in byte_contexts(data):
            slot = context.take(places).take(byte)
            slot += nodes
            slot *= MIX[1]
            slot >>= np.uint32(32 - table_bits)
            slots.append(slot)
        return cls(lengths, code.bits.take(at), slots)


def widened(halves: np.ndarray, out: np.ndarray) -> None:
    """Finite half-precision numbers, or others, in single precision.

    Moving the bits to their new places and scaling by the difference of the exponents' biases is exact, and
    several times faster than a conversion one by one.
    """
    if halves.dtype != np.float16:
        out[:] = halves
        return
    bits = out.view(np.int32)
    bits[:] = halves.view(np.int16)
    bits <<= 13
    bits &= np.int32(-0x70002000)  # the sign, and exponent and fraction
    out *= np.float32(2.0**112)


@dataclass
class Model:
    """Log-odds of a 1 by context and slot; each context's weight without (row 0) and with the longest byte context known."""

    code: Code
    odds: np.ndarray
    weights: np.ndarray

    def mixed(self, slots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each bit, those of each context, and whether the longest byte context is known."""
        each = np.empty((CONTEXTS, len(slots[0])), np.float32)
        for own, odds, slot in zip(each, self.odds, slots):
            widened(odds.take(slot), own)
        known = each[-2] != 0
        # Plain sums: a matrix product would start threads of its own in every task.
        without, with_it = self.weights
        total = with_it[0] * each[0]
        for weight, own in zip(with_it[1:], each[1:]):
            total += weight * own
        new = np.flatnonzero(~known)
        total[new] = sum(weight * own.take(new) for weight, own in zip(without, each))
        return total, each, known

    def token_scores(self, contents: list[bytes]) -> np.ndarray:
        """The natural logarithm of each token's probability, in order, ends included."""
        bits_to = len(self.odds[0]).bit_length() - 1
        done, carried = [], 0.0
        for data, places in batches_of(contents):
            events = Events.of(self.code, data, places, bits_to)
            against = self.mixed(events.slots)[0]
            against *= SIGNS.take(events.bits)
            cost = np.exp(against, out=against)
            cost += np.float32(1)
            np.log(cost, out=cost)
            own = data.take(places)
            ends = np.cumsum(events.lengths, dtype=np.int32)[(own == 32) | (own == 10)]
            starts = np.concatenate([[0], ends[ends < len(cost)]])
            tokens = -np.add.reduceat(cost, starts).astype(np.float64)
            tokens[0] += carried
            carried = 0.0 if len(ends) == len(starts) else tokens[-1]  # a token may go on in the next batch
            done.append(tokens[: len(ends)])
        return np.concatenate(done) if done else np.zeros(0)

    def refine(self, contents: list[bytes], rate: float = 0.1, step: int = 1 << 13) -> int:
        """Move the weights along some texts, one gradient step every ``step`` bits; returns the number of bits."""
        seen = 0
        for data, places in batches_of(contents):
            events = Events.of(self.code, data, places, len(self.odds[0]).bit_length() - 1)
            for at in range(0, len(events.bits), step):
                total, each, known = self.mixed([slot[at : at + step] for slot in events.slots])
                missed = events.bits[at : at + step] - 1 / (1 + np.exp(-total))
                for gate, own in enumerate((~known, known)):
                    self.weights[gate] += rate * (each * (missed * own)).sum(axis=1) / (np.count_nonzero(own) + step / 10)
            seen += len(events.bits)
        return seen


def count_words(block: pa.Table) -> pa.Table:
    """The words of a block of texts, and how often they occur in those to learn from; an end is an empty word."""
    counts: Counter[bytes] = Counter()
    for text, learn in zip(block["text"].to_pylist(), block["learn"].to_pylist()):
        words = words_of(text)
        if learn:
            counts.update(words)
            counts[b""] += 1
        else:
            counts.update(dict.fromkeys([*words, b""], 0))
    return pa.table({"block": pa.array([block["block"][0].as_py()] * len(counts), pa.int64()), "word": pa.array(counts, pa.binary()), "n": pa.array(counts.values(), pa.int64())})


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other, from words and their counts."""
    total = np.zeros(1 << 16)
    for batch in batches:
        words = batch["word"].to_pylist()
        data = np.frombuffer(b" " + content(words), np.uint8).astype(np.int64)
        times = np.repeat(batch["n"].to_numpy(), [len(word) + 1 for word in words])
        total += np.bincount(data[:-2] << 8 | data[1:-1], times, 1 << 16)
    found = np.flatnonzero(total)
    yield pa.record_batch({"pair": found, "n": total[found].astype(np.int64)})


def contents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Texts of Arrow batches as they are scored, some at a time."""
    for batch in batches:
        for at in range(0, len(batch), 100):
            yield [content(words_of(text)) for text in batch["text"][at : at + 100].to_pylist()]


def context_counter(code: Code, table_bits: int, pieces: int = 32) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that counts zeros and ones by context and slot, and returns its tables in pieces."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CONTEXTS, 2 << table_bits), np.uint32)
        for contents in contents_of(batches):
            for data, places in batches_of(contents):
                events = Events.of(code, data, places, table_bits)
                for own, slot in zip(table, events.slots):
                    np.add.at(own, slot * np.uint32(2) + events.bits, np.uint32(1))
        for number, piece in enumerate(table.reshape(CONTEXTS * pieces, -1)):
            if piece.any():
                yield pa.record_batch({"piece": pa.array([number], pa.int32()), "counts": pa.array([piece.tobytes()], pa.binary())})

    return count


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The log-odds of each piece, from its counts in all tasks."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
            counts = np.frombuffer(counts.as_buffer(), np.uint32)
            if number not in totals:
                totals[number] = np.zeros(len(counts), np.uint64)
            totals[number] += counts
    for number, counts in totals.items():
        zeros, ones = counts[::2] + 0.1, counts[1::2] + 0.1
        odds = np.log(ones / zeros).astype(np.float16)
        yield pa.record_batch({"piece": pa.array([number], pa.int32()), "odds": pa.array([odds.tobytes()], pa.binary())})


def learn_contexts(texts: DataFrame, words: DataFrame, tasks: int, table_bits: int) -> Model:
    """Learn from ``texts`` (``text``, ``tune``): contexts are counted in most, and weights refined in those to ``tune``."""
    spark = texts.sparkSession
    pairs = np.zeros(1 << 16, np.int64)
    for row in words.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row.pair] = row.n
    code = Code.of(pairs.reshape(256, 256))
    tables = texts.where("NOT tune").select("text").coalesce(tasks).mapInArrow(context_counter(code, table_bits), "piece int, counts binary")
    odds = np.zeros((CONTEXTS * 32, (1 << table_bits) // 32), np.float16)
    for row in tables.repartition("piece").mapInArrow(add_up, "piece int, odds binary").toLocalIterator():
        odds[row.piece] = np.frombuffer(row.odds, np.float16)
    shared = spark.sparkContext.broadcast(odds.reshape(CONTEXTS, -1))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = Model(code, shared.value, np.full((2, CONTEXTS), 0.3, np.float32)), 0
        for contents in contents_of(batches):
            seen += model.refine(contents)
        yield pa.record_batch({"at": np.arange(model.weights.size), "weight": model.weights.ravel().astype(np.float64) * seen, "seen": np.full(model.weights.size, float(seen))})

    refined = texts.where("tune").select("text").coalesce(tasks).mapInArrow(refine, "at long, weight double, seen double")
    weights = np.full(2 * CONTEXTS, 0.3)
    for row in refined.groupBy("at").agg(F.sum("weight").alias("weight"), F.sum("seen").alias("seen")).where("seen > 0").collect():
        weights[row.at] = row.weight / row.seen
    return Model(code, shared, weights.reshape(2, CONTEXTS).astype(np.float32))


def scorer(model: Model, total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that scores a block of texts, given how often its words occur among ``total``."""

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        own = Model(model.code, model.odds.value, model.weights)
        counts = dict(zip(words["word"].to_pylist(), words["n"].to_pylist()))
        out = []
        for at in range(0, len(texts), 50):
            some = [[*words_of(text), b""] for text in texts["text"][at : at + 50].to_pylist()]
            lengths = np.array([len(words) for words in some])
            starts = np.cumsum(lengths) - lengths
            known = np.fromiter(map(counts.get, chain.from_iterable(some), repeat(0)), np.float64, lengths.sum())
            scores = own.token_scores([content(words[:-1]) for words in some])
            each = known > 0, np.log10(known + 0.5), scores
            out.append((lengths, *(np.add.reduceat(x, starts, dtype=np.float64) for x in each)))
        n_tokens, n_known, base, scores = map(np.concatenate, zip(*out)) if out else [np.zeros(0)] * 4
        scores = scores / np.log(10)
        return pa.table({
            "doc_id": texts["doc_id"], "learned": texts["learn"], "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(texts), total), "base_score": base - n_tokens * np.log10(total + 0.5 * (distinct + 1)), "score": scores,
            "bits_per_byte": -scores / np.log10(2) / np.maximum(1, texts["size"].to_numpy()),
        })

    return score


def score_texts(docs: DataFrame, learn: Column, table_bits: int = 22) -> DataFrame:
    """The probability of each text of ``docs`` (``doc_id``, ``text``), learned from the documents where ``learn`` is true.

    Returns one row per document: ``doc_id``, ``learned``, ``n_tokens`` (words and the end), ``n_known`` (those that
    occur in the texts learned from), ``train_tokens`` (all tokens there), ``base_score`` (log10 of the probability by smoothed
    word counts alone), ``score`` (the model's) and ``bits_per_byte``.  A null text counts as empty and has one token,
    its end.  ``table_bits`` sets how many slots each context has; a task needs some 40 bytes for each.
    A twentieth of the texts to learn from refines the weights and is left out of the context counts.
    """
    tables = WorkTables(docs.sparkSession, "context-mixing")
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chosen = docs.select("doc_id", text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"), F.octet_length(text).cast("long").alias("size"))
    blocked = chosen.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK + 1)))
    needed = tables.save(blocked.select("block", "text", "learn").groupBy("block").applyInArrow(count_words, "block long, word binary, n long"), "block-words")
    words = tables.save(needed.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    to_learn = chosen.where("learn").select("text", (F.pmod(F.xxhash64("doc_id"), F.lit(20)) == 0).alias("tune"))
    model = learn_contexts(to_learn, words, size // TASK + 2, table_bits)
    known = needed.select("block", "word").join(words, "word")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        scorer(model, total, distinct),
        f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double",
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model that never saw a fifth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
