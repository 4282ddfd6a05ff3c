"""Every corpus job over odd rows, clashing column names and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ovenline.llm import exact_copies, licenses, mixing, packing, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHES = ("key", "size", "copies", "kept", "row", "fingerprint", "doc", "slot", "n", "count", "_text", "first", "unit")


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls everywhere, empty and blank texts, repeats, equal ids and one very long text."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    rows = [
        (1, "One two three four five six.", "en", "a", 5), (1, "One two three four five six.", "en", "a", 5),
        (1, "Another text of the same id", "en", "a", 5), (2, None, None, None, None), (None, "no id here", "en", None, 1),
        (None, None, None, None, None), (3, "", "en", "b", 0), (4, " \t\n ", "en", "b", 4), (5, long, "en", "b", 1),
        (6, long, "de", "c", 1), (7, "Größe ≠ 𝄞 naïve", "de", "c", 1), (8, "You idiot.\nFine day.", "en", "c", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("x") for name in CLASHES})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i == 8)) for i in range(1, 9)] + [(None, 0, 1), (3, None, None)], "doc_id long, quality int, toxic int")


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_filters_keep_all_columns(odd, labels):
    assert exact_copies.drop_copies(odd).count() == 8
    assert exact_copies.drop_copies(odd).columns == odd.columns
    near = simhash.drop_near_copies(odd)
    assert near.columns == odd.columns and near.count() == 7
    clean = toxicity.drop_toxic(odd, labels)
    assert clean.columns == odd.columns
    assert toxicity.drop_toxic(odd.limit(0), labels).collect() == []
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() <= odd.count()


def test_mix_keeps_columns_and_repeated_rows(odd):
    chosen = mixing.copies(odd)
    assert chosen.agg(F.sum("rows")).first()[0] == odd.count()
    assert mixing.mix(odd).columns == odd.columns
    assert mixing.mix(odd).count() == chosen.agg(F.sum(F.col("rows") * F.col("copies"))).first()[0]
    assert mixing.mix(odd.limit(0)).collect() == []


def test_pack_and_licences(odd):
    packed = packing.pack(odd, TOKENIZER)
    assert packed.where("start = 0").count() == odd.count()
    assert packing.pack(odd.limit(0), TOKENIZER).collect() == []
    assert licenses.find_licenses(odd).collect() == licenses.find_licenses(odd.limit(0)).collect() == []
