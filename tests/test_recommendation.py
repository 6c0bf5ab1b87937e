"""One user's recommendations agree with everyone's, and the backtest counts what was followed."""

from __future__ import annotations

import os

from amity import cli
from amity.plans import metrics

HUB = 100000000001


def test_first_ranks_are_the_rows_of_the_whole_job(spark, odd):
    everyone = metrics.friend_recommendations(spark, odd).collect()
    counts = {}
    for r in everyone:
        counts[r["user_id"]] = counts.get(r["user_id"], 0) + 1
    for user in {HUB, min(counts), min(counts, key=lambda u: (counts[u], u))}:
        own = metrics.friend_recommendations_for_user(spark, odd, user).orderBy("rank").collect()
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [tuple(r) for r in own[:10]] == sorted((r["rank"], r["candidate_id"], r["mutual_count"]) for r in everyone if r["user_id"] == user)
    assert metrics.friend_recommendations_for_user(spark, odd, 5).count() == 0


def test_recommend_from_the_command_line(spark, scratch_dir):
    source, output = os.path.join(scratch_dir, "lists.txt"), os.path.join(scratch_dir, "out")
    with open(source, "w", encoding="utf-8") as f:
        f.write("1\t2,3\n2\t1,4,5\n3\t1,4\n4\t2,3\n5\t2\n")
    assert cli.run(["recommend", source, output, "1"]) == 0
    assert sorted(r["value"] for r in spark.read.text(output).collect()) == ["1\t4\t2", "2\t5\t1"]
