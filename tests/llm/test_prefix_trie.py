"""The conversation trie against a plain version, over made-up chat turns."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from ovenline.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node, from the turns of each conversation."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, convs = children[node], members[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + ((len(convs) - 1) * len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(convs), len(node), parent, len(convs), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    rows = [(conv, place, role, text) for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("x") for name in ("node", "depth", "place", "a", "total")})
    members = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = trie.prefix_trie(turns.repartition(4), members).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_deep_and_shared_conversations(spark, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 50)
    deep = [("user" if i % 2 else "assistant", f"word {i}") for i in range(600)]
    conversations = {1000: deep, 7: deep[:300] + [("user", "other end")], 8: deep[:300], 9: deep[:257], 10: deep[5:40], 11: []}
    check(spark, conversations | {i: deep[: i % 40] for i in range(20, 140)})


def test_many_copies_end_at_one_node(spark):
    hello = [("user", "hello there"), ("assistant", "hi")]
    check(spark, {i: hello for i in range(1, 2600)} | {3000 + i: hello[:1] + [("assistant", f"answer {i}")] for i in range(300)})


def test_nulls_and_ties(spark):
    rows = [
        (1, None, "user", "first"), (1, 5, None, "then"), (2, 0, "user", "first"), (2, 1, "", "then"), (3, 1, "user", None), (3, 1, "user", ""),
        (4, 0, "user", ""), (4, 2, "user", ""), (None, 1, "user", "nobody"), (5, 1, "a", "x" * 200_000), (6, 1, "b", "tie"), (6, 1, "a", "tie"), (7, 2, "b", "tie"), (7, 2, "a", "tie"),
    ]
    found = {(r.conv_id, r.depth): r for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (3, 1), (3, 2), (5, 1), (6, 1), (6, 2)}
    assert found[1, 0].n_convs == 7 and found[1, 0].n_leaves == 4 and found[1, 0].saved_tokens == 4
    assert found[1, 2].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(none).collect() == []
    silent = trie.prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in silent] == [(2, 0, None, 2, 0, 1, 0)]
