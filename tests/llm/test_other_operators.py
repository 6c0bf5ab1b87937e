"""Archives, vector search and source mixing on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from amity.llm import mixing, topk_search, warc
from amity.llm.tokens import tokenizer_path


def test_archives_round_trip(spark):
    rows = [(1, "http://www.a.org/x", "<p>same</p>"), (2, "https://b.org:8080/Y?q=1#top", "<p>same</p>"),
            (3, "http://a.org/x", "line\r\n\r\nline é"), (4, None, None), (5, "not a url", ""), (6, "http://[bad", "one"),
            (None, "http://a.org/no-id", "<p>same</p>"), (2, "https://b.org:8080/Y?q=1#top", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    index = warc.write_index(warc.write_archives(pages), block_entries=2)
    got = warc.read_captures(index, pages).collect()
    largest = {}
    for page_id, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), page_id or -1)

    def expected(page_id, html):
        data = (html or "").encode()
        revisit = largest[html or ""] if largest[html or ""] != page_id else None
        return (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                "revisit" if revisit else "response", revisit, None if revisit else html or "")

    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["html"])
                   for r in got) == Counter(expected(i, h) for i, _, h in rows)
    one = warc.read_captures(index, spark.createDataFrame([("http://a.org/x",), ("http://c.org/",)], "url string")).collect()
    assert [r["page_id"] for r in one] == [3]


def test_empty_archives(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_captures(warc.write_index(warc.write_archives(none)), none).count() == 0


def test_captures_are_found_in_several_indexes_by_many_tasks(spark):
    """Pages made up for the test; one URL is in both indexes and over several blocks and files."""
    pages = [spark.createDataFrame([(i, f"http://h{i % 7}.org/{i if i % 3 else 'same'}", f"<p>{i}</p>") for i in ids],
                                   "page_id long, url string, html string") for ids in (range(60), range(40, 130))]
    index = warc.write_index(warc.write_archives(pages[0]), block_entries=2).unionByName(
        warc.write_index(warc.write_archives(pages[1]), block_entries=3))
    got = warc.read_captures(index, pages[0].unionByName(pages[1]))
    assert sorted(r["page_id"] for r in got.collect()) == sorted([*range(60), *range(40, 130)])
    assert got.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "NestedLoop" not in got._jdf.queryExecution().toString()


@pytest.mark.parametrize("shard_rows", [40, 1000])
def test_nearest_vectors(spark, shard_rows):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    vectors += [(1000 + i, [0.5] * 6) for i in range(60)]  # one frequent vector, full of ties
    odd = [(401, None), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [float("nan")] * 6), (404, [1.0]), (None, [1.0] * 6), (405, [])]
    frame = spark.createDataFrame(vectors + [(20, [0.1] * 6)] + odd, "vec_id bigint, embedding array<double>").repartition(3)
    usable = vectors + [(20, [0.1] * 6)]
    x = np.floor(64 * np.array([v for _, v in usable]))
    got = {}
    for r in topk_search.top_k_neighbours(frame, F.col("vec_id") % 20 == 0, k=5, shard_rows=shard_rows, block_rows=15).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for i, (query, _) in enumerate(usable):
        if query % 20 == 0:
            best = sorted((-int(x[i] @ x[j]), usable[j][0]) for j in range(len(usable)) if j != i)[:5]
            assert {(n + 1, v, -s) for n, (s, v) in enumerate(best)} <= set(got[query])
    assert topk_search.top_k_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_exponent_meets_targets():
    shares = {"a": 0.7, "b": 0.2, "c": 0.1}
    assert mixing.find_exponent(shares, max_passes=1.0) == pytest.approx(1)
    assert max(mixing.passes_at(shares, mixing.find_exponent(shares, max_passes=3)).values()) == pytest.approx(3)
    assert mixing.entropy(mixing.weights_at(shares, mixing.find_exponent(shares, target_entropy=1.0))) == pytest.approx(1)
    assert mixing.find_exponent(shares, target_entropy=9.0) == 0


def test_mix_keeps_all_and_meets_budgets(spark):
    rows = [(i, "big" if i % 4 else "small" if i % 8 else None, "w " * (1 + i % 7), "x") for i in range(4000)]
    rows += [(9000, "silent", "", "x"), (None, "big", None, "x"), (9001, "silent", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, pass_note string")
    got = mixing.mix_sources(docs, max_passes=2.5, block_docs=50).select("doc_id", "source", "text", "pass", "position").collect()
    times = Counter((r["doc_id"], r["source"]) for r in got)
    assert set(times) == {(r[0], r[1]) for r in rows} and all(0 <= r["position"] <= 1 for r in got)
    natural, mixed = Counter(), Counter()
    for _, source, text, _ in rows:
        natural[source] += len((text or "").split())
    for r in got:
        mixed[r["source"]] += len((r["text"] or "").split())
    passes = mixing.passes_at({s: n / sum(natural.values()) for s, n in natural.items() if n},
                              mixing.find_exponent({s: n / sum(natural.values()) for s, n in natural.items() if n}, max_passes=2.5))
    for source, p in passes.items():
        assert mixed[source] == pytest.approx(p * natural[source], abs=8)
    assert mixing.mix_sources(docs.limit(0), max_passes=2).count() == 0


def test_sources_are_weighed_by_token_ids(spark):
    # As many words in both sources, but the numbers take several ids each.
    rows = [(i, "prose" if i % 2 else "numbers", "the sea " * 20 if i % 2 else f"{i * 7919 + 10**11} " * 40) for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, "prose", None)], "doc_id bigint, source string, text string")
    path = tokenizer_path("word_bpe_49k.json")
    counts = {r["doc_id"]: r["n_tokens"] for r in mixing.count_tokens(docs, path).collect()}
    assert counts[1] == 40 and counts[2] > 80 and counts[200] == 0
    times = Counter(r["source"] for r in mixing.mix_sources(docs, max_passes=2.0, tokenizer_file=path).collect())
    assert times["numbers"] == 100 and times["prose"] > 190
