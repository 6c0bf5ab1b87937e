"""Loading twice changes nothing, and every input row has one outcome."""

from __future__ import annotations

import os

import pytest

from amity.plans import loading
from amity.sources import tables
from amity.sources.adjacency import adjacency_edges, lines_without_users
from tests.fixture_graph import lines_df

TABLES = {"adjacency": ["user_id"], "profiles": ["user_id"], "events": ["event_id"], "rejected_adjacency": ["file", "line_no"],
          "rejected_profiles": ["file", "line_no"], "rejected_events": ["event_id"]}


def test_erased_users_are_gone_from_odd_lines(spark):
    # Lines made up for the test; user 7 is to go.
    expected = {
        "1\t2,7,3": "1\t2,3", "1\t 007 ,2\t\t\r": "1\t2\t\t\r", "1\t7": "1\t", "1\t2,,77,07\r": "1\t2,,77\r", "1\t70,17": "1\t70,17",
        " 07\t1,2": None, "7": None, "7\t": None, "1\tx,7": None, "1\t2\t7": None, "1,7": None, "1\tx,77": "1\tx,77", "": "", "\t": "\t"}
    got = lines_without_users(lines_df(spark, list(expected)), {7}).collect()
    assert {r["line_no"]: None if r["fate"] == "removed" else r["line"] for r in got} == dict(enumerate(expected.values(), 1))
    assert [r["line_no"] for r in sorted(got) if r["fate"] == "rewritten"] == [1, 2, 3, 4]


def test_erasing_twice_changes_nothing_and_leaves_other_sets_whole(spark, odd, scratch_dir):
    ids = [r[0] for r in adjacency_edges(tables.adjacency_lines(spark, odd)).groupBy("friend_id").count().orderBy("count", ascending=False).limit(3).collect()]
    once = {r["source"]: r for r in loading.erase_users(spark, odd, ids, f"{scratch_dir}/once").collect()}
    again = {r["source"]: r for r in loading.erase_users(spark, f"{scratch_dir}/once", ids, f"{scratch_dir}/again").collect()}
    assert once["adjacency_lines"]["rewritten"] and len(once) == 4
    for source, row in once.items():
        before = tables.load_table(spark, odd, source)
        assert row["removed"] + row["rewritten"] + row["kept"] == before.count()
        assert again[source][1:] == (0, 0, row["rewritten"] + row["kept"])
        assert tables.load_table(spark, f"{scratch_dir}/once", source).columns == before.columns
    left, had = (adjacency_edges(tables.adjacency_lines(spark, d)) for d in (f"{scratch_dir}/once", odd))
    assert set(left.collect()) == {r for r in had.collect() if not set(r) & set(ids)}
