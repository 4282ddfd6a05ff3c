"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: every sentence has a chance to be toxic, and a document is toxic unless all
of its sentences are clean (noisy-or).  Only documents are labelled; fitting that product to their
labels teaches the sentence scores, which then point at the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.llm.tables import WorkTables, read_table

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Besides itself, a word counts by its beginnings of these lengths, which catches inflected forms.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.3


def features(word: str) -> set[str]:
    """A lower-case word and its beginnings (marked by a final dash)."""
    return {word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)}


@dataclass
class Model:
    """Log-odds of a sentence by the features in it, and of a document without any toxic sentence."""

    weights: dict[str, float]
    sentence: float
    document: float

    def scores(self, texts: Iterator[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """For each text the chance that it is toxic, and its sentences more likely toxic than not."""
        known: dict[str, float] = {}
        clean = np.log1p(np.exp(self.sentence))
        for text in texts:
            doubt, found = np.log1p(np.exp(self.document)), []
            for match in SENTENCE.finditer(text or ""):
                odds = 0.0
                for word in WORD.findall(match[0].lower()):
                    weight = known.get(word)
                    if weight is None:
                        if len(known) > 500_000:  # bounds the memory of a worker
                            known.clear()
                        weight = known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
                    odds += weight
                if odds:
                    doubt += np.logaddexp(0.0, self.sentence + odds)
                    if self.sentence + odds > 0:
                        chance = float(1 / (1 + np.exp(-self.sentence - odds)))
                        found.append({"start": match.start(), "end": match.end(), "score": chance})
                else:
                    doubt += clean
            yield float(-np.expm1(-doubt)), found

    def column(self, text: Column) -> Column:
        """``score`` and ``sentences`` (start, end and score of each offending one) of a text column."""

        @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
        def score(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(self.scores(texts), columns=["score", "sentences"])

        return score(text)


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold each feature, within one task."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.text, batch.toxic):
            counts[toxic].update(set().union(*map(features, set(WORD.findall(text.lower())))))
        every = counts[0].keys() | counts[1].keys()
        if every:
            yield pd.DataFrame({"feature": list(every), "clean": [counts[0][f] for f in every], "toxic": [counts[1][f] for f in every]})


def fit(labelled: DataFrame, most_rows: int = 10_000, most_features: int = 1000, steps: int = 400) -> Model:
    """Fit the sentence scores to ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    Learns from ``most_rows`` rows, the first by a hash of their id, and weighs the ``most_features``
    features whose presence differs most between the two labels.  Rows without a label are left out, a
    null text counts as empty, and with no rows at all every document scores about a half.
    """
    tables = WorkTables(labelled.sparkSession, "toxicity")
    usable = labelled.where("toxic IN (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    rows = tables.save(usable.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(most_rows).repartition(32), "rows")
    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    counts = rows.select("text", "toxic").mapInPandas(_count_features, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    a, b = F.col("toxic").cast("double"), F.col("clean").cast("double")
    expected = (a + b) * n1 / max(1, n0 + n1)
    best = counts.where("toxic + clean >= 3").orderBy(((a - expected) * (a - expected) / (expected + 1)).desc(), "feature").limit(most_features)
    names = [r.feature for r in best.select("feature").collect()]
    place = {name: i for i, name in enumerate(names)}

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch.text, batch.toxic):
                held, plain = [], 0
                for sentence in SENTENCE.findall(text):
                    own = sorted(place[f] for w in WORD.findall(sentence.lower()) for f in features(w) if f in place)
                    held, plain = (held + [own], plain) if own else (held, plain + 1)
                out.append((toxic, plain, held))
            yield pd.DataFrame(out, columns=["toxic", "plain", "held"])

    docs = rows.select("text", "toxic").mapInPandas(locate, "toxic int, plain int, held array<array<int>>").collect()
    return _descend(sorted(docs), names, steps)  # sums depend on the order, which differs between runs


def _descend(docs: list, names: list[str], steps: int) -> Model:
    """Minimise the noisy-or's negative log-likelihood over documents (label, plain sentences, features of the others)."""
    toxic, plain = np.array([d[0] for d in docs], bool), np.array([d[1] for d in docs], float)
    of_doc = np.array([i for i, d in enumerate(docs) for _ in d[2]], np.int64)
    held = [s for d in docs for s in d[2]]
    of_sentence = np.repeat(np.arange(len(held)), [len(s) for s in held]) if held else np.zeros(0, np.int64)
    feature = np.array([f for s in held for f in s], np.int64)
    n, k = max(1, len(docs)), len(names)
    at = np.concatenate([np.zeros(k), [-6.0, -4.0]])
    first, second = np.zeros(k + 2), np.zeros(k + 2)
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    for step in range(1, steps + 1 if docs else 0):
        odds = at[k] + np.bincount(of_sentence, at[feature], len(held))
        doubt = np.logaddexp(0, at[k + 1]) + plain * np.logaddexp(0, at[k]) + np.bincount(of_doc, np.logaddexp(0, odds), len(docs))
        pull = np.where(toxic, -1 / np.expm1(np.clip(doubt, 1e-9, 500)), 1.0)
        own = sigmoid(odds) * pull[of_doc]
        slope = np.concatenate([
            np.bincount(feature, own[of_sentence], k) + 0.05 * at[:k],
            [own.sum() + (pull * plain).sum() * sigmoid(at[k]), pull.sum() * sigmoid(at[k + 1])],
        ]) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2  # Adam
        at = at - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    at = at.round(9)  # the last digits of such sums can differ between runs
    return Model({name: float(w) for name, w in zip(names, at) if abs(w) > 1e-3}, float(at[k]), float(at[k + 1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are never learned from, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_from_tables(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> Model:
    """Fit to the labelled documents outside the held-out quarter, ``most_rows`` at most.

    They are chosen by their labels alone, so only their texts leave the scan of the documents.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), most_rows)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    model = fit_from_tables(docs, labels)
    scored = docs.select(F.struct("*").alias("doc"), model.column(F.col("text")).alias("found"))
    return scored.where(F.col("found.score") < threshold).select("doc.*")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the chance that it is toxic, and where its offending sentences are."""
    docs = read_table(spark, folder, "documents")
    model = fit_from_tables(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.column(F.col("text")).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.sentences"
    )
