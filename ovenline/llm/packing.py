"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  Pieces are dealt into random groups, and each
group is packed on its own by first-fit decreasing: the largest piece first, each into the first
sequence with room, which a tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenline.llm.tables import read_table

SEQUENCE = 2048
END = 1
#: Documents whose token ids a worker holds before it hands them on.
AT_ONCE = 1000
#: A single space between two other characters always starts a new word for a byte-level tokenizer.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"


class WordIds:
    """Token ids (as little-endian 32-bit bytes) of words, each made once while it stays in use.

    A word stands with the space before it.  None marks a part that is no whole word, because more
    white space adjoins it.  When the table is full, a new one starts, and the last one still answers
    for it: frequent words move on and others are forgotten.
    """

    def __init__(self, path: str, most: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.most = most
        self.known: dict[str, bytes | None] = {}
        self.last: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # the ids of tokens that begin with a space
        self.spaced[[n for token, n in vocabulary.items() if token.startswith(SPACE)]] = True

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Add words that are not in the table, all tokenized in one go: each begins at its space."""
        new = []
        for word in words:
            if word in self.last:
                self.known[word] = self.last[word]
            elif word and not word[0].isspace() and not word[-1].isspace():
                new.append(word)
            else:
                self.known[word] = None
        if new:
            ids = self.encode(" " + " ".join(new))
            bounds = [*(4 * np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])).tolist(), len(ids)]
            self.known.update(zip(new, [ids[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text, the same as from tokenizing it at once."""
        first, *rest = text.split(" ")
        if len(self.known) >= self.most:
            self.last, self.known = self.known, {}
        if missing := set(rest).difference(self.known):
            self.learn(missing)
        if not first or first[-1].isspace() or None in (found := list(map(self.known.__getitem__, rest))):
            first, *rest = BETWEEN_WORDS.split(text)
            found = [self.encode(" " + part) for part in rest]
        return self.encode(first) + b"".join(found)


@lru_cache(maxsize=2)
def word_ids(path: str, most: int) -> WordIds:
    """The word table of a tokenizer file, kept by each Python worker."""
    return WordIds(path, most)


def cutter(tokenizer: str, sequence: int, known_words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that tokenizes batches of documents and cuts each into pieces of at most ``sequence`` ids."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer, known_words)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), AT_ONCE):
                docs, out = batch.iloc[first : first + AT_ONCE], []
                for doc_id, text in zip(docs.doc_id, docs.text):
                    ids = words.of_text(text) + end
                    for at in range(0, len(ids), 4 * sequence):
                        piece = ids[at : at + 4 * sequence]
                        out.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    return cut


def first_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each of ``lengths``, given in decreasing order, for bins of ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)  # a node holds the most free room below it
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        node = 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= length else 2 * node + 1
        bins[i], offsets[i] = node - leaves, room - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def packer(sequence: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that packs one group of pieces."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        word_ids.cache_clear()  # all documents are cut by now; the worker's memory is for packing
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable")
        bins, offsets = first_fit(group.length.to_numpy(), sequence)
        return group.assign(sequence_id=(group.group.to_numpy() << 32) + bins, offset=offsets).drop(columns="group")

    return pack


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, group: int = 4096, known_words: int = 400_000, group_bytes: int = 1 << 24) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is a tokenizer file that every executor can
    read.  A document's ids end with id 1; a null text counts as empty and is that id alone.  Returns one row per
    piece: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (the checksum of ``ids``), ``doc_tokens``,
    ``ids`` (its token ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  The ``ids``
    of a sequence's pieces, joined by ``offset``, are the sequence.  Repeated rows are packed each for
    themselves.  Groups hold about ``group`` documents, fewer if their texts exceed ``group_bytes``, so each
    leaves at most a sequence or two part empty.  Each Python worker keeps the ids of the last
    ``known_words`` words and as many older ones while it cuts documents, some 220 MB by default; more save
    time.  An empty table gives no pieces.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    n, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(n // group, size // group_bytes) + 1
    pieces = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cutter(tokenizer, sequence, known_words), columns)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(packer(sequence), f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 ids, with the tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer, known_words=600_000)
