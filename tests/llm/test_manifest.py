"""The Merkle manifest against a plain version, over made-up documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ovenline.llm.manifest import document_digest, folded, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digest(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``level`` and each leaf's siblings, bottom up."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in level]
    below = [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = range(0, len(level), 3)
        for at, leaves in enumerate(below):
            start = at - at % 3
            for leaf in leaves:
                proofs[leaf].append(("".join(level[start:at]), "".join(level[at + 1 : start + 3])))
        below = [sum(below[r : r + 3], []) for r in runs]
        level = [sha("".join(level[r : r + 3])) for r in runs]
    return level[0], proofs


def check(spark, rows: list[tuple]) -> None:
    """Every row's digests and proof are those of the plain version, and a changed leaf leads to another root."""
    by_source: dict[str | None, list[tuple]] = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        leaves = sorted((r[0] is not None, r[0] or 0, plain_digest(r)) for r in by_source[source])
        trees[source] = leaves, *plain_tree([leaf[2] for leaf in leaves])
    root, tops = plain_tree([trees[s][1] for s in order])
    expected = sorted(
        (leaf[2], trees[s][1], root, sha("".join(a + b for a, b in trees[s][2][i] + tops[n])))
        for n, s in enumerate(order) for i, leaf in enumerate(trees[s][0])
    )
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("x") for name in ("tree", "place", "digest", "proof", "own")})
    changed = document_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.concat("text", F.lit("!")))
    found = manifest(docs.repartition(5), [changed.alias("changed")])
    got = found.select(
        "leaf", "subroot", "root", proof_digest(F.col("proof")),
        (folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("proven"),
        ((folded(F.col("changed"), F.col("proof")) == F.col("root")) == (F.col("changed") == F.col("leaf"))).alias("caught"),
    ).collect()
    assert sorted(tuple(r)[:4] for r in got) == expected
    assert all(r.proven and r.caught for r in got)


def test_large_source_takes_several_blocks(spark):
    rows = [(7 * i, "large", "en", i, f"text {i}\n") for i in range(2200)]
    check(spark, rows + [(7 * i + 1, f"s{i % 5}", None, i, f"größe {i}") for i in range(40)])


def test_one_more_than_a_block(spark):
    check(spark, [(i, "a", "en", 1, "same text") for i in range(730)] + [(i, "b", "en", 1, "") for i in range(729)])


def test_nulls_repeats_and_a_long_text(spark):
    rows = [(None, None, None, None, None), (3, None, "en", 1, None), (3, None, "en", 1, ""), (3, "", "en", 1, "-"), (4, "é", "en", 1, "z" * 300_000)]
    check(spark, rows + rows[:2] + [(5, "z", "en", 1, "lone")])
    check(spark, rows[-1:])


def test_empty_corpus(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
