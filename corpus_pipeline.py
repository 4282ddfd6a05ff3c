"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on everything its predecessor kept, written as Parquet in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ovenline.llm import exact_copies, mixing, packing, simhash, toxicity
from ovenline.llm.tables import WorkTables, read_table


def clean_of_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, as learned from the labels table."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", clean_of_toxicity),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = read_table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES):
        docs = tables.save(stage(spark, docs, folder), f"stage-{place}")
        if place:
            tables.remove(f"stage-{place - 1}")
    return docs
