"""Finding licence notices in texts.

The templates' word sequences are fingerprinted by winnowing and kept in an inverted index.  A text's
own sequences look themselves up there, and where enough of a template's fingerprints line up, a banded
alignment of the two word sequences tells how much of the template is there, and where.  The words that
tell a licence from others, its name, version and variant, have to be there in full.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.llm.license_templates import TEMPLATES
from ovenline.llm.tables import read_table

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Words in a fingerprinted sequence, and sequences in a winnowing window.
GRAM, WINDOW = 3, 2
#: How far words may be shifted within a notice.
BAND = 8
#: Templates hold the words that identify a licence between these.
IDENTIFYING = re.compile("«(.*?)»", re.DOTALL)


def words_of(text: str) -> list[str]:
    """The lower-case words of a text; version numbers stay whole."""
    return WORD.findall(text.lower())


def identifying(template: str) -> list[tuple[int, list[str]]]:
    """The marked phrases of a template, each with the place of its first word."""
    return [(len(words_of(template[: m.start()])), words_of(m[1])) for m in IDENTIFYING.finditer(template)]


def winnow(words: Sequence[str]) -> dict[int, tuple[str, ...]]:
    """Places and word sequences picked from a template: the smallest hash of each window."""
    grams = [tuple(words[i : i + GRAM]) for i in range(len(words) - GRAM + 1)]
    rank = [zlib.crc32(" ".join(g).encode()) for g in grams]
    windows = range(max(1, len(grams) - WINDOW + 1))
    picked = {min(range(i, min(i + WINDOW, len(grams))), key=lambda j: (rank[j], -j)) for i in windows} if grams else set()
    return {i: grams[i] for i in sorted(picked)}


def align(template: Sequence[str], text: Sequence[str], shift: int) -> list[int]:
    """Places in ``text`` of the template words found in order, near the diagonal ``shift``.

    The longest common subsequence within a band of ``BAND`` places to either side.
    """
    width = 2 * BAND + 1
    rows = [[0] * (width + 1)]
    for i, word in enumerate(template):
        before, row = rows[-1], [0] * (width + 1)
        for d in range(width):
            j = i + shift + d - BAND
            best = max(before[d + 1], row[d - 1] if d else 0)
            if 0 <= j < len(text) and text[j] == word:
                best = max(best, before[d] + 1)
            row[d] = best
        rows.append(row)
    i, d, found = len(template), max(range(width), key=lambda x: rows[-1][x]), []
    while i > 0 and d >= 0 and rows[i][d]:
        j = i - 1 + shift + d - BAND
        if 0 <= j < len(text) and text[j] == template[i - 1] and rows[i][d] == rows[i - 1][d] + 1:
            found.append(j)
            i -= 1
        elif d and rows[i][d] == rows[i][d - 1]:
            d -= 1
        else:
            i, d = i - 1, d + 1
    return found[::-1]


class Scanner:
    """The inverted index of the templates' fingerprints."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self.templates = [(name, words_of(text)) for name, texts in templates.items() for text in texts]
        self.phrases = [identifying(text) for texts in templates.values() for text in texts]
        self.index: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        self.picked = []
        for t, (_, words) in enumerate(self.templates):
            picked = winnow(words)
            self.picked.append(len(picked))
            for at, gram in picked.items():
                self.index[gram].append((t, at))
        self.starts = {gram[0] for gram in self.index}

    def is_named(self, t: int, words: Sequence[str], shift: int, first: int, last: int) -> bool:
        """Whether each identifying phrase of template ``t`` is in the notice, near its place and with nothing in between."""
        for at, phrase in self.phrases[t]:
            places = range(max(first, at + shift - BAND), min(last + 1 - len(phrase), at + shift + BAND) + 1)
            if not any(words[j : j + len(phrase)] == phrase for j in places):
                return False
        return True

    def scan(self, text: str, least: float) -> Iterator[tuple[str, float, int, int, int]]:
        """Licence, share of its words found, number of words, and first and last character of each notice."""
        words = words_of(text)
        hits: dict[tuple[int, int], int] = defaultdict(int)
        for i, word in enumerate(words):
            if word in self.starts:
                for t, at in self.index.get(tuple(words[i : i + GRAM]), ()):
                    hits[t, i - at] += 1
        groups: dict[int, list[list[int]]] = defaultdict(list)
        for (t, shift), n in sorted(hits.items()):
            last = groups[t][-1] if groups[t] else None
            if last and shift - last[0] <= BAND:
                last[1] += n
            else:
                groups[t].append([shift, n])
        found = []
        for t, candidates in groups.items():
            name, template = self.templates[t]
            for shift, n in candidates:
                if n >= 0.2 * self.picked[t]:
                    at = align(template, words, shift)
                    if len(at) >= least * len(template) and self.is_named(t, words, shift, at[0], at[-1]):
                        found.append((len(at), len(at) / len(template), name, at[0], at[-1]))
        places = [m.span() for m in WORD.finditer(text.lower())] if found else []
        taken: list[tuple[int, int]] = []
        for n, coverage, name, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if all(last < a or first > b for a, b in taken):  # the longest notice at a place counts
                taken.append((first, last))
                yield name, coverage, n, places[first][0], places[last][1]


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """The licence notices in each text: one row per notice of which at least ``least`` of the words are there.

    Words that a template holds between « and » must all be there, as they stand.

    Returns ``doc_id``, ``license``, ``coverage`` (0 to 1), ``n_words`` (found in order), ``start`` and
    ``end`` (characters).  Where notices overlap, the one with most words counts.  Null and empty texts
    have none; rows that repeat are scanned each for themselves.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates)
        for batch in batches:
            rows = [(i, *notice) for i, text in zip(batch.doc_id, batch.text) for notice in scanner.scan(text, least)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "n_words", "start", "end"])

    schema = f"doc_id {id_type}, license string, coverage double, n_words long, start long, end long"
    return docs.where("text IS NOT NULL").select("doc_id", "text").mapInPandas(scan, schema)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, folder, "documents"))
