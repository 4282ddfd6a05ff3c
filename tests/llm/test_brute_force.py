"""Corpus jobs against plain Python versions, over a small made-up corpus of copies, edits and shared passages."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ovenline.llm import exact_copies, license_templates, licenses, mixing, packing, repeats, sharding, simhash, term_prints, toxicity

SPACE = re.compile(r"[\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sentence(draw: random.Random, words: int) -> str:
    return " ".join(f"{draw.choice('bcdfgklmnprst')}{draw.choice('aeiouü')}{draw.randrange(60)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents by id."""
    draw = random.Random(3)
    passages = [sentence(draw, 100) for _ in range(3)]
    common = [sentence(draw, 8) for _ in range(6)]
    out: dict[int, str | None] = {}
    for i in range(240):
        body = [sentence(draw, draw.randrange(4, 40)) for _ in range(draw.randrange(1, 9))]
        if i % 5 == 0:
            body.insert(draw.randrange(len(body) + 1), draw.choice(passages))
        if i % 3 == 0:
            line = draw.choice(common).split(" ")
            if i % 2:
                line[draw.randrange(8)] = "changed"
            elif i % 4 == 0:
                line.insert(draw.randrange(8), "added")
            body.append(" ".join(line))
        text = "\n".join(body)
        if i > 20 and i % 7 == 0:
            text = out[3 * draw.randrange(20) + 1] or ""  # an exact copy, or one that differs in its white space
            text = text.replace(" ", "  ") if i % 2 else text
        if i > 20 and i % 11 == 0:
            text = (out[3 * draw.randrange(20) + 1] or "") + " end"
        out[i * 3 + 1] = text
    out[11], out[15], out[18] = None, "", " \n"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 10 == 1 else f"s{i % 4}") for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[SPACE.sub(" ", text or "")].append(i)
    found = by_id(exact_copies.mark_copies(docs, ["doc_id"]).select("doc.doc_id", "keep_id", "group_size", "kept"))
    for ids in groups.values():
        for i in ids:
            assert tuple(found[i]) == (i, min(ids), len(ids), i == min(ids))


def test_removed_passages(docs, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    times = Counter(d[at : at + 400] for d in data.values() for at in range(len(d) - 399))
    found = by_id(repeats.remove_repeats(docs))
    assert any(0 < r.n_removed < r.n_bytes for r in found.values())
    for i, d in data.items():
        gone = bytearray(len(d))
        for at in range(len(d) - 399):
            if times[d[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(d), sum(gone), spans)
        assert bytes(found[i].kept) == bytes(b for b, g in zip(d, gone) if not g)


def test_near_copies(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[b] < least[a]:
                    least[a], changed = least[b], True
    found = by_id(simhash.mark_near_copies(docs, ["doc_id"]).select("doc.doc_id", "fingerprint", "component_id", "kept"))
    assert {i: (r.fingerprint % 2**64, r.component_id, r.kept) for i, r in found.items()} == {
        i: (prints[i], least[i], least[i] == i) for i in texts
    }


def test_links_between_close_fingerprints(spark):
    draw = random.Random(5)
    some = [draw.getrandbits(64) for _ in range(60)]
    some += [x ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))) for x in some for _ in range(4)]
    signed = sorted({x - (x >> 63 << 64) for x in some})
    found = {tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a > b and ((a ^ b) % 2**64).bit_count() <= 3}


def test_mixture_meets_its_targets(docs, texts):
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    size = {i: len([w for w in SPACE.split(text or "") if w]) for i, text in texts.items()}
    totals = Counter()
    for i, n in size.items():
        totals[source[i]] += n
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, open_ones = {}, set(order)
    while True:
        left = sum(totals.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_ones) for s in open_ones}
        above = {s for s in open_ones if share[s] > 3 * totals[s]}
        if not above:
            target |= share
            break
        target |= {s: 3 * totals[s] for s in above}
        open_ones -= above
    found = by_id(mixing.copies(docs))
    taken = Counter()
    for i, r in found.items():
        assert r["size"] == size[i] and r.source_size == totals[source[i]] and 0 <= r.copies <= 3
        assert r.target == pytest.approx(target[source[i]])
        taken[source[i]] += r["size"] * r.copies
    for s in order:
        assert taken[s] == pytest.approx(target[s], rel=0.02)
    assert {i: r.copies for i, r in by_id(mixing.copies(docs.repartition(3))).items()} == {i: r.copies for i, r in found.items()}


def test_shards(docs, texts):
    found = by_id(sharding.assign_shards(docs, 24))
    slots = defaultdict(list)
    for i, r in found.items():
        data = (texts[i] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and len(slots) > 20
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_a_changed_weight_moves_documents_only_within_changed_subtrees(spark):
    ids = spark.range(20_000)
    tree = sharding.shard_tree(24)
    heavier = tree | {(0, 1, 5): 2.0}
    moved = sharding.place(sharding.place(ids, "id", tree, "a"), "id", heavier, "b").where("a <> b")
    # Region 0 and rack 1 grew with the shard: rows enter them, and move to the shard itself inside the rack.
    assert moved.count() > 0
    assert moved.where("b >= 12 OR (a < 12 AND b NOT BETWEEN 4 AND 7) OR (a BETWEEN 4 AND 7 AND b <> 5)").count() == 0
    share = sharding.place(ids, "id", heavier, "b").where("b = 5").count() / 20_000
    assert share == pytest.approx(2 / 25, rel=0.1)


def test_packing_keeps_every_id(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack(docs, TOKENIZER, sequence=256).collect()
    rows, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        rows[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for p in sorted(rows[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256
    assert sum(p.length for p in pieces) > 0.97 * 256 * (len(sequences) - 1)


def test_packed_sequences_hold_the_tokens(docs, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = defaultdict(list)
    for p in sorted(packing.pack(docs, TOKENIZER, sequence=256, group_bytes=100_000).collect(), key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        found[p.doc_id] += ids
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts.items()}


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "a\n b", "it's 12 o'clock", "x \t y", "ü ¨ ́a", "<|endoftext|> a", "a  b 　c", ""])
def test_tokens_of_words_are_those_of_the_text(text):
    words = packing.WordIds(TOKENIZER)
    assert words.of_text(text) == words.encode(text)


def test_new_words_of_a_text_are_tokenized_together(monkeypatch):
    words, plain, calls = packing.WordIds(TOKENIZER, most=3), packing.WordIds(TOKENIZER), []
    monkeypatch.setattr(words, "encode", lambda text: calls.append(text) or plain.encode(text))
    for text in ("one two three, four's <|endoftext|> five", "six two seven", "eight one nine"):
        calls.clear()
        assert words.of_text(text) == plain.encode(text)
        assert len(calls) == 2  # the first word, which has no space before it, and all others


def test_edited_texts_and_fingerprints(docs, texts):
    found = by_id(term_prints.compare_with_edits(docs))
    ids = sorted(texts, reverse=True)
    same = defaultdict(set)
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        same[text].add(found[i].fingerprint)
        same[edited].add(found[i].edited_fingerprint)
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
        if found[i].fingerprint == found[after].fingerprint:
            assert found[i].near_next == 1
    assert all(len(prints) == 1 for prints in same.values())
    long = [r for r in found.values() if r.n_chars > 400]
    assert sum(r.near_edited > r.near_next for r in long) > 0.85 * len(long)


def word_edits(x: list[str], y: list[str]) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row = row, [i]
        for j, b in enumerate(y, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_licence_notices_with_small_changes(spark):
    grant = "permission is hereby granted free of charge to any person who gets a copy of these made up files to deal in them"
    words = grant.split(" ")
    changed = " ".join([*words[:6], "extra", *words[6:12], "other", *words[13:]])
    rows = [(1, f"Before. {grant.upper()}. After."), (2, f"{changed} and more"), (3, " ".join(words[:9])), (4, " ".join(reversed(words)))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"made-up": [grant]}).collect()
    spans = {r.doc_id: (r.license, r.n_words, rows[r.doc_id - 1][1][r.start : r.end]) for r in found}
    assert spans == {1: ("made-up", len(words), grant.upper()), 2: ("made-up", len(words) - 1, changed)}


def names_in(text: str) -> list[str]:
    return [name for name, *_ in licenses.Scanner(license_templates.TEMPLATES).scan(text, 0.8)]


def test_a_notice_of_another_licence_is_not_taken_for_a_known_one():
    gpl = license_templates.GPL_HEADER
    assert names_in(gpl) == ["GPL-3.0"]
    assert names_in("Licensed under the MIT License.") == ["MIT"]
    assert "MIT" not in names_in("Licensed under the BSD License.")
    assert "CC-BY-4.0" not in names_in("Licensed under CC BY 3.0.")
    for other in (gpl.replace("version 3", "version 2"), gpl.replace("GNU\n", "GNU Lesser "), gpl.replace("GNU\n", "GNU Affero ")):
        assert "GPL-3.0" not in names_in(other)


def test_every_template_is_found_as_its_own_licence():
    scanner = licenses.Scanner(license_templates.TEMPLATES)
    assert {"LGPL-2.1", "AGPL-3.0", "GPL-2.0", "BSD-3-Clause", "Unlicense"} <= set(license_templates.TEMPLATES)
    for name, texts in license_templates.TEMPLATES.items():
        for text in texts:
            found = max(scanner.scan(f"Some words before. {text} Some words after.", 0.8), key=lambda x: x[2])
            assert (name, found[1]) == (found[0], 1.0)


def test_toxicity_on_held_out_documents(spark):
    """Made-up sentences; a document is toxic when one of them holds an insult."""
    draw = random.Random(9)
    rows = []
    for i in range(1200):
        body = [sentence(draw, 9) for _ in range(draw.randrange(1, 12))]
        if toxic := int(draw.random() < 0.2):
            body[draw.randrange(len(body))] += draw.choice([" you idiot", " stupid fool", " what idiots"])
        rows.append((i, ". ".join(body), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 800"))
    scored = table.where("doc_id >= 800").select("text", "toxic", model.column(F.col("text")).alias("found")).collect()
    right = sum((r.found.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    assert right > 0.97 * len(scored)
    insults = [r.text[s.start : s.end] for r in scored if r.toxic for s in r.found.sentences]
    assert insults and all(re.search("idiot|stupid", s) for s in insults)


def test_names_of_special_tokens_in_a_text_are_those_tokens(spark):
    """As the tokenizer reads them: made-up texts that name its end marker."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y  z <|endoftext|>\n"]
    packed = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER).collect()
    for p in packed:
        ids = [*tokenizer.encode(texts[p.doc_id], add_special_tokens=False).ids, 1]
        assert (p.doc_tokens, p.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_toxicity_learns_from_chosen_labels_only(spark):
    """Made-up labels: with room for few, only the first by hash are used, and held-out ones never are."""
    docs = spark.createDataFrame([(i, "awful words" if i % 3 == 0 else "kind words") for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_from_tables(docs, labels, most_rows=120)
    scores = {r.text: r.score for r in docs.select("text", model.column(F.col("text"))["score"].alias("score")).distinct().collect()}
    assert scores["awful words"] > 0.8 and scores["kind words"] < 0.2
    flipped = labels.withColumn("toxic", F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert toxicity.fit_from_tables(docs, flipped, most_rows=120) == model


def test_one_more_shard_takes_documents_only_into_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    for shards in (12, 36):
        moved = sharding.assign_shards(docs, shards).where("shard <> grown_shard").select("grown_shard").distinct().collect()
        assert [r[0] for r in moved] == [shards]
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 25)


def test_a_large_lexicon_gives_the_same_fingerprints(docs, monkeypatch):
    small = sorted(map(str, term_prints.compare_with_edits(docs).collect()))
    monkeypatch.setattr(term_prints, "MOST_BROADCAST", 0)
    assert sorted(map(str, term_prints.compare_with_edits(docs).collect())) == small


def test_packing_a_group_frees_the_word_table():
    packing.word_ids(TOKENIZER, 10)
    packing.packer(8)(pd.DataFrame({"doc_id": [1], "start": [0], "length": [3], "group": [0]}))
    assert packing.word_ids.cache_info().currsize == 0
