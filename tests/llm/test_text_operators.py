"""Operators on documents against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from amity.llm import license_scan, packing, quality_cascade, simhash, suffix_dedup, token_records, toxicity
from amity.llm.tokens import tokenizer_path
from tests.conftest import data_root

SCHEMA = "doc_id bigint, text string, source string, _row string"


def words(rng, n):
    return " ".join(rng.choice("the river stone bridge under a grey sky turns slowly home again tonight while".split())
                    + rng.choice(["", "", "s", "ed", str(rng.randrange(99))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    plain = [words(rng, n) for n in (3, 60, 200, 400, 90, 120)]
    near = plain[3].replace("river", "River", 1) + " end"
    odd = [None, "", " \n\t", "a", "ab" * 300, "é " * 90, "line here\n" * 40, "x  y <|endoftext|> 's \xa0z"]
    shared = words(rng, 40)
    return plain + [near, plain[2], plain[0] + " " + shared, shared + " " + plain[4]] + odd + [plain[1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}", "extra") for i, t in enumerate(texts)]
    rows += [(None, texts[1], None, "extra"), (2, texts[2], "s2", "extra")]  # no id; a repeated row
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def simhash_of(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    got = simhash.near_duplicate_groups(docs).collect()
    rows = docs.collect()
    prints = [simhash_of(r["text"]) for r in rows]
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in got) == Counter(
        (r["doc_id"], p) for r, p in zip(rows, prints))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None)
             for g in group}
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter(
        (r["doc_id"], least[g]) for r, g in zip(rows, group))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("radius", [2, 4])
def test_masks_cover_every_pair(radius):
    masks, rng = simhash.covering_masks(radius), random.Random(1)
    for _ in range(2000):
        bits = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not bits & m for m in masks)


def test_crowded_buckets_lose_no_link(spark):
    rng, base = random.Random(2), 0x0123456789ABCDEF
    values = {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for _ in range(150)}
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint bigint")
    links = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in simhash.links_within(frame, 2).collect()}
    assert all(len(link) == 2 and (min(link) ^ max(link)).bit_count() <= 2 for link in links)

    def groups(pairs):
        own = {v: v for v in values}
        for a, b in map(tuple, pairs):
            own = {v: own[a] if g == own[b] else g for v, g in own.items()}
        return {frozenset(v for v in values if own[v] == g) for g in own.values()}

    assert groups(links) == groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])


def test_repeated_strings(docs):
    length, seen, expected = 100, set(), {}
    for doc_id, text in sorted({(r["doc_id"], r["text"] or "") for r in docs.collect()},
                               key=lambda r: (r[0] is not None, r[0] or 0)):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc_id] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    got = suffix_dedup.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected


def test_a_passage_in_many_documents_is_dealt_out(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    rows = [(i, f"{rng.random()} {words(rng, 30)} {rng.random()}{passage}{rng.random()} {words(rng, 30)}") for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id bigint, text string").repartition(4).withColumn(
        "row", F.xxhash64("text")).withColumn("doc", F.col("doc_id")).cache()
    filed = suffix_dedup.filed_windows(docs, 100, "text", crowded=20)
    assert filed.where("end is null").groupBy("key").count().agg(F.max("count")).first()[0] <= 40

    def removed(crowded):
        spans = suffix_dedup.repeated_spans(docs, 100, "text", crowded).collect()
        return {r["doc"]: {i for s in r["spans"] for i in range(s["first"], s["end"])} for r in spans}

    assert len(removed(20)) == 299 and removed(20) == removed(10**9)


def test_prefix_ranks_order_suffixes():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 7, 50, 400):
        symbols = rng.integers(1, 3, n)
        order = np.argsort(suffix_dedup.prefix_ranks(symbols, n), kind="stable").tolist()
        assert order == sorted(range(n), key=lambda i: symbols[i:].tolist())


def ids_of(path, text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_token_records_round_trip(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    manifest = token_records.write_token_records(docs, path)
    got = token_records.read_token_records(manifest).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: -1 if i is None else i)
    expected = {r["doc_id"]: ids_of(path, r["text"]) for r in docs.collect()}
    start = 0
    for r in got:
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected[r["doc_id"]] and r["start"] == start
        start += r["n_tokens"]
    part = manifest.orderBy("part").first()
    again = token_records.read_record(part["folder"], part["data_file"], part["index_file"], part["n_records"] - 1, part["id_bytes"])
    assert again[1] == expected[again[0]]
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(memoryview(token_records.frame(b"payload")[:-1] + b"?"), 0)


def test_packing(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, capacity=64)
    packed = packing.pack_sequences(pieces, capacity=64, part_items=10).collect()
    whole = {}
    for r in sorted(set((r["doc_id"], r["piece"], bytes(r["ids"])) for r in packed), key=lambda r: r[1]):
        whole[r[0]] = whole.get(r[0], b"") + r[2]
    assert {d: np.frombuffer(b, "<u4").tolist() for d, b in whole.items()} == {
        r["doc_id"]: ids_of(path, r["text"]) for r in docs.collect()}
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= packing.lower_bound(np.array([r["length"] for r in packed]), 64) + 2


def test_lower_bound_beats_the_sum():
    assert packing.lower_bound(np.array([51] * 10), 100) == 10
    assert packing.lower_bound(np.array([34] * 9), 100) == 5
    assert packing.lower_bound(np.array([], dtype=int), 100) == 0


def test_quality_counts(docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = quality_cascade.run_cascade(docs, measures=names).collect()
    expected = {}
    for r in docs.collect():
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(found, found[1:], found[2:]))
        inside = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[r["doc_id"]] = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(inside))
    for r in got:
        assert tuple(r[n] for n in names) == expected[r["doc_id"]]
        n, again = r["n_words"], r["n_repeat_words"]
        assert r["base_failed"] == (n < 50 or 100 * again > 50 * n) and not (r["base_failed"] and r["kept"])
        assert r["kept"] == (r["rejected_by"] is None)


def test_license_scan(spark):
    mit = dict((label, notice) for label, notice in reversed(license_scan.TEMPLATES))["mit"]
    rows = [(0, "Free, under the MIT  License! Under-the-MIT-license"), (1, "uses CC BY-NC 4.0."), (2, "the mit of a license"),
            (3, "intro words here. " + mit.replace("hereby ", "") + " more"), (4, None), (5, ""), (5, "Apache License, Version 2.0")]
    got = {(r[0], r["n_words"]): r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert len(got) == len(rows)
    first = got[0, 9]
    assert (first["n_base"], first["first_word"], first["last_word"], first["base_labels"]) == (2, 1, 5, "mit")
    assert got[1, 6]["base_labels"] == "cc-by-nc" and got[2, 5]["labels"] == "" and got[2, 5]["score"] == 0
    assert [r["labels"] for k, r in got.items() if k[0] == 3] == ["mit"]
    assert got[4, 0]["first_word"] is None and got[5, 5]["base_labels"] == "apache-2"


def test_containment_finds_what_a_full_scan_finds():
    rng, notice = random.Random(4), "one two three four five six seven eight"
    template = license_scan.prepare((("t", notice),), {b"one": 5, b"two": 1}, 0.75)[0]
    for _ in range(500):
        text = [rng.choice(notice.split() + ["no", "yes", "maybe"] * 2).encode() for _ in range(rng.randrange(30))]
        best = max((len(template.words & set(text[i:i + template.span])) for i in range(len(text))), default=0)
        assert license_scan.best_containment(text, template) == (best / 8 if best >= template.needed else 0)


def test_toxicity_on_held_out_labels(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    rows = toxicity.score(docs, model).join(labels.where(held_out), "doc_id").select("toxic", "toxicity").collect()
    bad, fine = ([r[1] for r in rows if r[0] == c] for c in (1, 0))
    assert sum((b > f) + 0.5 * (b == f) for b in bad for f in fine) / len(bad) / len(fine) > 0.8
    assert sum(f >= 0.5 for f in fine) < 0.05 * len(fine)


def test_toxic_texts_are_found_in_every_language(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    rows = toxicity.score(docs, model).join(labels.where(held_out), "doc_id").select("lang", "toxic", "toxicity").collect()
    for lang in ("en", "de", "fr", "es"):
        bad, fine = ([r["toxicity"] >= 0.5 for r in rows if r["lang"] == lang and r["toxic"] == c] for c in (1, 0))
        assert sum(bad) >= 0.8 * len(bad) and sum(fine) <= 0.03 * len(fine), lang


def test_toxicity_of_odd_texts(docs):
    assert toxicity.train(docs, docs.selectExpr("doc_id", "1 as toxic")) is None
    model = toxicity.fit(["you awful fool"] * 9, ["a calm day by the sea"] * 9)
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r["toxicity"] < 0.5 for r in rows if not r["text"])
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(none).count() == simhash.keep_one_per_group(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == suffix_dedup.without_repeats(none).count() == 0
    assert token_records.read_token_records(token_records.write_token_records(none, tokenizer_path("byte_bpe_50k.json"))).count() == 0
    assert packing.pack_sequences(packing.token_pieces(none, tokenizer_path("word_bpe_49k.json"))).count() == 0
    assert quality_cascade.run_cascade(none).count() == license_scan.scan_licenses(none).count() == 0


def test_cut_texts_keep_their_columns(docs):
    left = suffix_dedup.without_repeats(docs)
    assert left.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    for r in suffix_dedup.remove_repeats(docs).collect():
        kept = bytes(r["kept"]).decode("utf-8", "ignore")
        assert texts.get(r["doc_id"]) == (kept if r["n_removed"] and kept else None if r["n_removed"] else r["text"])
