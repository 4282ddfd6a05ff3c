"""The language model: plain counts, probabilities that add up, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ovenline.llm import context_mixing as cm

SCHEMA = "doc_id long, text string"


def prose(draw: random.Random, syllables: str, words: int) -> str:
    """Made-up words of a few syllables."""
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(8)
    made = {i: prose(draw, "ba ke lo mi" if i % 2 else "tür gho sna pel ri", draw.randrange(30, 300)) for i in range(600)}
    return made | {700: None, 701: "", 702: " \t\n", 703: "Ba KE lo\x1fmi Ünd", 704: "x" * 400_000, 705: "ba ke " * 60_000}


@pytest.fixture(scope="module")
def found(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), SCHEMA).withColumns({name: F.lit("x") for name in ("block", "word", "n", "learn", "size", "tune")})
    scored = cm.score_texts(docs.repartition(5), F.col("doc_id") % 5 != 1, table_bits=18).collect()
    return {r.doc_id: r for r in scored}


def test_counts_and_base_score(texts, found):
    tokens = {i: [*(text or "").encode().lower().split(), b""] for i, text in texts.items()}
    counts = Counter(token for i, own in tokens.items() if i % 5 != 1 for token in own)
    total = sum(counts.values())
    assert found.keys() == texts.keys()
    for i, own in tokens.items():
        r = found[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 != 1, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own))


def test_held_out_texts_are_likelier_than_by_word_counts(found):
    held_out = [r for i, r in found.items() if i % 5 == 1 and i < 600]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in found.values())


def test_unlike_text_is_less_likely(spark, texts):
    draw = random.Random(9)
    odd = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=2000))
    docs = spark.createDataFrame([*texts.items(), (901, odd), (906, prose(draw, "ba ke lo mi", 400))], SCHEMA)
    bits = {r.doc_id: r.bits_per_byte for r in cm.score_texts(docs, F.col("doc_id") % 5 != 1, table_bits=18).where("doc_id > 900").collect()}
    assert bits[906] + 2 < bits[901]


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(1, "some words"), (None, None), (None, "Some")], SCHEMA)
    assert all(r.train_tokens == 0 and r.base_score == 0 and r.score < 0 for r in cm.score_texts(docs, F.lit(False), 12).collect())
    assert len(cm.score_texts(docs, F.lit(None).cast("boolean"), 12).collect()) == 3
    assert cm.score_texts(docs.limit(0), F.lit(True), 12).collect() == []


def test_next_bytes_have_probabilities_that_add_up_to_one():
    """After any beginning, the chances of all 256 next bytes sum to one."""
    draw = np.random.default_rng(4)
    code = cm.Code.of(draw.integers(0, 1000, (256, 256)))
    model = cm.Model(code, draw.normal(size=(cm.CONTEXTS, 1 << 12)).astype(np.float32), np.full((2, cm.CONTEXTS), 0.3, np.float32))
    chances = []
    for byte in range(256):
        data = np.frombuffer(cm.BEFORE + b"the old so" + bytes([byte]), np.uint8)
        events = cm.Events.of(code, data, np.array([len(data) - 1]), 12)
        total = model.mixed(events.slots)[0]
        chances.append(np.prod(1 / (1 + np.exp(np.where(events.bits, -total, total)))))
    assert sum(chances) == pytest.approx(1)


def test_half_precision_numbers_are_widened_exactly():
    halves = np.arange(1 << 16, dtype=np.uint16).view(np.float16)
    halves = halves[np.isfinite(halves)]
    out = np.empty(len(halves), np.float32)
    cm.widened(halves, out)
    assert (out.view(np.int32) == halves.astype(np.float32).view(np.int32)).all()


def test_cutting_long_texts_keeps_every_token():
    text = cm.content([b"a" * 300_000, b"b", *[b"word"] * 70_000])
    model = cm.Model(cm.Code.of(np.ones((256, 256))), np.zeros((cm.CONTEXTS, 16), np.float32), np.zeros((2, cm.CONTEXTS), np.float32))
    scores = model.token_scores([text, cm.content([])])
    lengths = [300_001, 2, *[5] * 70_000, 1, 1]
    assert scores == pytest.approx([-8 * n * math.log(2) for n in lengths])
