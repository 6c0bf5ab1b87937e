"""Word-sequence removal, vector codes and conversation repair against brute-force versions.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.llm import conversation_repair as repair
from amity.llm import vector_codes, word_graph


def words_left(docs, length):
    """Words of each document after the removal, found window by window."""
    seen, left = set(), {}
    for key, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        words = (text or "").encode().split()
        covered = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                covered.update(range(i, i + length))
            seen.add(window)
        left[key] = len(words), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
    return left


def test_repeated_words_match_brute_force(spark):
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(70)]
    docs = [(None, "no id " * 9), (0, None), (1, ""), (2, "one word \t\x0b\n"), (3, "a " * 3000), (4, "x y " * 40)]
    for i in range(5, 60):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 120))]
        at = rng.randint(0, len(words))
        a = rng.randint(0, 40)
        docs.append((i, " ".join(words[:at] + passage[a:a + rng.randint(5, 60)] + words[at:])))
    docs += [(100 + i, docs[20][1]) for i in range(30)] + [docs[7], docs[7]]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("doc", F.lit("kept")).withColumn("paths", F.lit(1))
    for length in (6, 20):
        got = word_graph.remove_repeated_words(table.repartition(5), length).collect()
        assert len(got) == len(docs) and {r["doc"] for r in got} == {"kept"}
        expected = words_left(docs, length)
        for r in got:
            assert (r["n_words"], r["kept_text"]) == expected[r["doc_id"]]
        texts = {k: (t or "").split() for k, t in docs}
        for r in got:
            for s in r["repeats"]:  # each span really stands where it is said to
                own = texts[r["doc_id"]][s["first_word"]:s["first_word"] + s["n_words"]]
                assert own == texts[s["source_id"]][s["source_word"]:s["source_word"] + s["n_words"]] and len(own) >= length


def test_repeated_words_of_an_empty_table_and_replaced_columns(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string, n_words int")
    result = word_graph.remove_repeated_words(table)
    assert result.columns == ["doc_id", "text", "n_words", "n_removed", "kept_text", "repeats"] and result.count() == 0


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    text = " ".join("w" * (i % 50) + str(i) for i in range(2000)).encode() + b"  "
    whole = word_graph.word_hashes(text, 7)
    monkeypatch.setattr(word_graph, "_SLICE", 13)
    assert (word_graph.word_hashes(text, 7) == whole).all() and len(set(whole.tolist())) == 2000


def test_limb_products_are_exact():
    rng = np.random.default_rng(1)
    left, right = (rng.integers(-(1 << 29), 1 << 29, size) for size in ((3, 5, 4), (3, 4, 6)))
    assert (vector_codes.exact_products(left, right) == np.einsum("pij,pjk->pik", left.astype(object), right.astype(object))).all()


def coded_one_by_one(rows, parts, entries, rounds, scale):
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v in kept) // parts)
    cut = {i: [(v + [0] * parts * width)[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for own in cut.values():
            for p in range(parts):
                members[p][nearest(own[p], books[p])[1]].append(own[p])
        books = [[[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members[p], books[p])] for p in range(parts)]
    found = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("entries", [1, 7, 100])
def test_vector_codes_match_brute_force(spark, entries):
    rng = random.Random(entries)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 300)]) for _ in range(6)]) for i in range(60)]
    rows += [(70, None), (71, [1.0, None]), (72, [math.nan] * 6), (73, [math.inf] * 6), (74, []), (75, [5.0]), (76, rows[3][1])]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id bigint, embedding array<double>, error string")
    coded, books = vector_codes.encode_vectors(table.repartition(4), parts=3, entries=entries, rounds=3)
    expected, expected_books = coded_one_by_one(rows, 3, entries, 3, 256)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected
    assert books.tolist() == expected_books
    assert vector_codes.codebook_digest(books) == hashlib.sha256(
        ",".join(str(c) for b in expected_books for e in b for c in e).encode()).hexdigest()


def test_vector_codes_without_vectors_and_with_huge_ones(spark):
    kind = "vec_id bigint, embedding array<double>"
    assert vector_codes.encode_vectors(spark.createDataFrame([(1, None)], kind))[0].count() == 0
    with pytest.raises(ValueError, match="too large"):
        vector_codes.encode_vectors(spark.createDataFrame([(1, [1e300])], kind))


def test_group_errors_keep_nulls_together(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("a", 4)], "label string, error bigint")
    got = vector_codes.with_group_error(rows, "label").collect()
    assert sorted((r["error"], r["group_error"]) for r in got) == [(1, 5), (2, 5), (3, 5), (4, 5)]


def every_repair(roles, faults):
    """Cost and letters of the best repair, from all repairs with up to two inserts in a row."""
    best = {0: (0, "")}
    follow = {0: 2, 1: 2, 2: 3, 3: 2}

    def with_inserts(states):
        for _ in range(2):
            for state, (cost, edits) in list(states.items()):
                way = cost + 2, edits + "I"
                states[follow[state]] = min(states.get(follow[state], way), way)
        return states

    for role, fault in zip(roles, faults):
        after = {}
        for state, (cost, edits) in with_inserts(best).items():
            ways = [(cost + 3, edits + "D", state)]
            if fault != "x":
                paid = cost + (fault == "t")
                ways.append((paid + 2, edits + "R", follow[state]))
                if role == "s" and state == 0:
                    ways.append((paid, edits + "K", 1))
                if role == {2: "u", 3: "a"}[follow[state]]:
                    ways.append((paid, edits + "K", follow[state]))
            for total, letters, end in ways:
                after[end] = min(after.get(end, (total, letters)), (total, letters))
        best = after
    best = with_inserts(best)
    return min(best[s] for s in (0, 3) if s in best)


@pytest.mark.parametrize("block", [1, 3, 256])
def test_cheapest_edits_in_blocks_match_all_repairs(block):
    rng = random.Random(block)
    for _ in range(400):
        n = rng.randint(0, 14)
        roles, faults = ("".join(rng.choice(letters) for _ in range(n)) for letters in ("suuaaa?", "----tx"))
        tables = [{s: repair.cheapest_edits(roles[i:i + block], faults[i:i + block], s) for s in range(4)} for i in range(0, n, block)]
        cost, script = repair.joined_blocks(tables)
        assert (cost, "".join(edits for _, edits in script)) == every_repair(roles, faults), (roles, faults)


def test_long_conversations_are_solved_whole():
    rng = random.Random(9)
    roles, faults = "".join(rng.choice("ua") for _ in range(256)), "".join(rng.choice("--tx") for _ in range(256))
    found = repair.cheapest_edits(roles, faults, 0)
    assert min(found[s] for s in (0, 3) if s in found) == every_repair(roles, faults)


def test_repaired_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Same."), (2, 0, "user", "Same."), (2, 3, "assistant", "cut off"),
        (3, None, None, None), (4, 7, "assistant", "Only me."), (None, 1, "user", "Nobody's."),
    ]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id bigint, turn int, role string, text string, position int")
    got = {r["conversation"]: tuple(r)[1:] for r in repair.repair_report(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello?", "assistant:Hi.")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:Same.", "assistant:cut off")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Only me.")),
    }
    assert repair.repair_report(table.limit(0)).count() == 0


def test_repairs_do_not_depend_on_the_block_size(spark):
    rng = random.Random(2)
    turns = [(1, i, rng.choice(["user", "assistant"]), rng.choice(["", f"Text {i}.", f"open {i}"])) for i in range(60)]
    faults = repair.find_faults(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))
    results = []
    for block in (7, 256):
        plans, steps = repair.plan_repairs(faults, block)
        fixed = repair.repaired_turns(faults, steps).orderBy("position", "step").collect()
        assert [r["role"] for r in fixed] == ["user", "assistant"] * (len(fixed) // 2)
        results.append((plans.first(), [(r["role"], r["text"]) for r in fixed]))
    assert results[0] == results[1]
