"""A hub holding a large share of all listings, and properties on random graphs.

All graphs here are generated by the tests.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from amity.functions import reports
from amity.operators import graph, profiles
from amity.operators.graph import _pivoted
from amity.sources import adjacency, text
from tests.fixture_graph import lines_df

HUB = 1_000_000


def hub_graph(n=300, seed=7):
    rng = random.Random(seed)
    lists = {u: set() for u in range(1, n + 1)}
    for u in range(1, n + 1):
        for _ in range(rng.randint(0, 6)):
            v = rng.randint(1, n)
            if v != u:
                lists[u].add(v)
                if rng.random() < 0.9:
                    lists[v].add(u)
        lists[u].add(HUB)
    lists[HUB] = set(range(1, n + 1))
    return lists


def as_lines(lists):
    return [f"{u}\t{','.join(map(str, sorted(fs)))}" for u, fs in lists.items()]


def expected_mutual(lists):
    out = {}
    for a in lists:
        for b in lists[a]:
            if a < b and a in lists.get(b, ()):
                shared = lists[a] & lists[b]
                if shared:
                    out[(a, b)] = tuple(sorted(shared))
    return out


def mutual_of(spark, lines):
    e = adjacency.adjacency_edges(lines_df(spark, lines))
    return {(r[0], r[1]): tuple(r[2]) for r in graph.mutual_friends(e).collect()}


def test_hub_mutual_friends_match_sets(spark):
    lists = hub_graph()
    assert mutual_of(spark, as_lines(lists)) == expected_mutual(lists)


def test_hub_is_never_expanded_against_smaller_users(spark):
    lists = hub_graph()
    e = adjacency.adjacency_edges(lines_df(spark, as_lines(lists)))
    pivots = _pivoted(graph.reciprocal_edges(e))
    assert pivots.where(F.col("_pivot") == HUB).count() == 0
    assert pivots.where(F.col("_other") == HUB).count() > 0


def test_hub_set_is_not_sent_with_each_pair(spark, monkeypatch):
    lists = hub_graph()
    e = adjacency.adjacency_edges(lines_df(spark, as_lines(lists)))
    sets = adjacency.friend_sets(e)
    assert graph._with_shorter_sets(e, sets).agg(F.max(F.size("_shorter"))).first()[0] < len(lists[HUB]) / 10
    expected = {(a, b, tuple(sorted(lists[a])), tuple(sorted(lists[b]))) for a in lists for b in lists[a] if a < b and a in lists[b]}
    for part_size in (graph.PART_SIZE, 1000):
        monkeypatch.setattr(graph, "PART_SIZE", part_size)
        rows = graph.reciprocal_pairs(e, sets).collect()
        assert len(rows) == len(expected) and {(r[0], r[1], tuple(r[2]), tuple(r[3])) for r in rows} == expected


def test_copies_of_a_listing_do_not_make_a_friendship(spark):
    listings = [(1, 2), (1, 2), (2, 3), (3, 2), (3, 2), (4, 4), (4, 4)]
    rows = graph.mutual_graph(spark.createDataFrame(listings, "user_id bigint, friend_id bigint")).collect()
    assert sorted(map(tuple, rows)) == [(2, 3), (3, 2)]


def test_shared_friends_are_sent_as_plain_rows(spark):
    edges = adjacency.adjacency_edges(lines_df(spark, as_lines(hub_graph(n=30))))
    labels = spark.createDataFrame([(1, "Ann", "Erie", "PA")], "user_id bigint, first_name string, city string, state string")
    for df in (graph.mutual_friends(edges), profiles.friend_labels(graph.mutual_friend_rows(edges), labels)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "collect_list" in plan and "collect_list" not in plan[plan.index("Exchange hashpartitioning(user_a"):]


graphs = st.dictionaries(st.integers(1, 12), st.sets(st.integers(1, 12), max_size=6),
                         min_size=2, max_size=12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lists=graphs, seed=st.integers(0, 1000))
def test_order_and_split_do_not_matter(spark, lists, seed):
    lines = as_lines(lists)
    shuffled = lines[:]
    random.Random(seed).shuffle(shuffled)
    # Split every list over two lines and repeat one line.
    split = []
    for line in shuffled:
        owner, _, rest = line.partition("\t")
        ids = rest.split(",") if rest else []
        split += [f"{owner}\t{','.join(ids[:1])}", f"{owner}\t{','.join(ids[1:])}"]
    split.append(split[0])
    assert mutual_of(spark, lines) == mutual_of(spark, split) == expected_mutual(
        {u: set(fs) for u, fs in lists.items()})


def test_saved_report_reads_back_exactly(spark, scratch_dir):
    lists = hub_graph(n=80, seed=3)
    e = adjacency.adjacency_edges(lines_df(spark, as_lines(lists)))
    m = graph.mutual_friends(e)
    folder = f"{scratch_dir}/report"
    text.write_lines(m.select(reports.mutual_friends_line(
        F.col("user_a"), F.col("user_b"), F.col("mutual_friends"))), folder, files=5)
    back = text.read_mutual_friends_text(spark, folder).collect()
    assert sorted(map(tuple, back)) == sorted(
        map(tuple, m.select("user_a", "user_b", "mutual_friends").collect()))


def test_repeated_listings_change_no_shared_friends(spark):
    lists = hub_graph(n=120, seed=7)
    e = adjacency.adjacency_edges(lines_df(spark, as_lines(lists)))
    twice = e.unionAll(e)
    assert sorted(graph.mutual_friends(twice).collect()) == sorted(graph.mutual_friends(e).collect())
    assert {(r[0], r[1]): tuple(r[2]) for r in graph.mutual_friends(twice).collect()} == expected_mutual(lists)


def test_a_hub_has_few_later_neighbours(spark):
    from amity.operators.graph import _later_neighbours
    lists = hub_graph(n=400, seed=3)
    pairs = {frozenset((u, v)) for u, friends in lists.items() for v in friends if u != v}
    rows = _later_neighbours(adjacency.adjacency_edges(lines_df(spark, as_lines(lists)))).collect()
    assert sum(len(r["_ids"]) for r in rows) == len(pairs)
    assert max(len(r["_ids"]) for r in rows) <= (2 * len(pairs)) ** 0.5
