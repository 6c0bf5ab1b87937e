"""Exact results and report text on the hand-traced seven-user graph, and its variants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from amity import cli
from amity.functions import reports
from amity.operators import graph, profiles as prof, ranking
from amity.plans import classic
from amity.sources import adjacency, profiles as prof_src, text
from tests.fixture_graph import ADJACENCY, PROFILES, lines_df, replace_line


def edges_of(spark, lines):
    return adjacency.adjacency_edges(lines_df(spark, lines))


def profiles_of(spark, lines):
    return prof_src.read_profiles(lines_df(spark, lines))


def mutual_lines(spark, lines):
    m = graph.mutual_friends(edges_of(spark, lines))
    return sorted(r[0] for r in m.select(reports.mutual_friends_line(
        F.col("user_a"), F.col("user_b"), F.col("mutual_friends"))).collect())


def details(spark, adj, people, u1, u2, place="state"):
    e = edges_of(spark, adj).where(F.col("user_id").isin(u1, u2))
    req = spark.createDataFrame([(min(u1, u2), max(u1, u2))], "user_a bigint, user_b bigint")
    d = classic.details_of_pairs(req, e, profiles_of(spark, people), place)
    return [r[0] for r in d.select(reports.pair_details_line(
        F.col("user_a"), F.col("user_b"), F.col("labels"))).collect()]


def youngest_report(spark, adj, people, age_limit=100):
    p = profiles_of(spark, people)
    young = prof.youngest_friend_per_user(
        prof.friend_ages(edges_of(spark, adj), prof.profile_ages(p)), age_limit)
    rows = prof.complete_users(prof.youngest_with_contacts(young, prof.profile_contacts(p)))
    top = ranking.top_k(rows, [F.col("friend_age").desc(), F.col("user_id").asc()])
    out = top.orderBy("rank").select(reports.youngest_friend_line(
        F.col("user_id"), F.col("name"), F.col("address"), F.col("friend_id"), F.col("friend_age")))
    return [r[0] for r in out.collect()]


MUTUAL = sorted(["1,10\t9,", "1,2\t3,9,", "1,3\t2,", "1,9\t2,10,", "2,3\t1,", "2,9\t1,",
                 "9,10\t1,"])

YOUNGEST = [
    "User:\t3\tUserName:\tCy Lane\tAddress:\t3 Ash St, Provo, Utah\tFriend:\t1\tFriend's Age:\t28",
    "User:\t9\tUserName:\tDi Moss\tAddress:\t9 Fir St, Salem, Oregon\tFriend:\t1\tFriend's Age:\t28",
    "User:\t1\tUserName:\tAda Stone\tAddress:\t1 Elm St, Dayton, Ohio\tFriend:\t3\tFriend's Age:\t18",
    "User:\t2\tUserName:\tBo Reed\tAddress:\t2 Oak St, Austin, Texas\tFriend:\t3\tFriend's Age:\t18",
    "User:\t10\tUserName:\tEd Park\tAddress:\t10 Yew St, Reno, Nevada\tFriend:\t9\tFriend's Age:\t18",
]


def test_mutual_friends_report(spark):
    assert mutual_lines(spark, ADJACENCY) == MUTUAL


def test_top_pairs_report_k3(spark):
    m = graph.mutual_friends(edges_of(spark, ADJACENCY))
    top = classic.top_pairs_from_mutual(m, k=3)
    got = [r[0] for r in classic.top_pairs_report_lines(top).orderBy("rank", "line_no")
           .select("line").collect()]
    assert got == ["1,2\t:\t3,9,", "\t2", "1,9\t:\t2,10,", "\t2", "1,3\t:\t2,", "\t1"]


def test_pair_details_either_order(spark):
    assert details(spark, ADJACENCY, PROFILES, 2, 1) == ["1,2\t[Cy:Utah, Di:Oregon]"]
    assert details(spark, ADJACENCY, PROFILES, 1, 9) == ["1,9\t[Bo:Texas, Ed:Nevada]"]
    assert details(spark, ADJACENCY, PROFILES, 10, 9) == ["9,10\t[Ada:Ohio]"]
    assert details(spark, ADJACENCY, PROFILES, 10, 11) == []
    assert details(spark, ADJACENCY, PROFILES, 3, 9) == []


def test_youngest_friend_report(spark):
    assert youngest_report(spark, ADJACENCY, PROFILES) == YOUNGEST


def test_text_order_puts_1_10_before_1_2(spark):
    m = graph.mutual_friends(edges_of(spark, ADJACENCY)).select("user_a", "user_b")
    got = ranking.text_key_positions(m, ["user_a", "user_b"]).orderBy("position").collect()
    assert [(r[0], r[1]) for r in got][:3] == [(1, 10), (1, 2), (1, 3)]
    assert [r["position"] for r in got] == list(range(1, 8))


# -- variants: each changes the fixture in one way ----------------------------------------

def test_list_order_and_repeats_change_nothing(spark):
    assert mutual_lines(spark, replace_line(ADJACENCY, "1\t", "1\t10,9,3,2")) == MUTUAL
    assert mutual_lines(spark, replace_line(ADJACENCY, "1\t", "1\t2,2,,3,9,10,")) == MUTUAL
    split = replace_line(ADJACENCY, "1\t", "1\t2,3") + ["1\t9,10"]
    assert mutual_lines(spark, split) == MUTUAL
    assert mutual_lines(spark, replace_line(ADJACENCY, "2\t", "2\t1,3,009")) == MUTUAL
    assert mutual_lines(spark, replace_line(ADJACENCY, "2\t", " 2 \t 1 , 3,9\r")) == MUTUAL


def test_one_way_repeat_makes_no_pair(spark):
    assert mutual_lines(spark, replace_line(ADJACENCY, "12\t", "12\t1,1")) == MUTUAL


def test_self_listing_counts_as_shared_friend(spark):
    got = mutual_lines(spark, replace_line(ADJACENCY, "3\t", "3\t1,2,3"))
    assert "1,3\t2,3," in got and "2,3\t1,3," in got
    assert not any(line.startswith("3,3") for line in got)


def test_bad_lines_are_skipped_or_quarantined(spark):
    extra = ADJACENCY + ["13", "13\t1\tx", "13\t1,abc", "13\t1,99999999999999999999"]
    assert mutual_lines(spark, extra) == MUTUAL
    q = adjacency.quarantine_adjacency_lines(lines_df(spark, extra)).collect()
    assert sorted((r["line"], r["reason"]) for r in q) == sorted([
        ("12\t", "field_count"), ("13", "field_count"), ("13\t1\tx", "field_count"),
        ("13\t1,abc", "bad_id"), ("13\t1,99999999999999999999", "bad_id")])


def test_unknown_birth_date_and_late_birth(spark):
    unknown = replace_line(PROFILES, "3,", "3,Cy,Lane,3 Ash St,Provo,Utah,x,x,x,unknown")
    got = youngest_report(spark, ADJACENCY, unknown)
    assert any(line.startswith("User:\t1\t") and "Friend:\t9\t" in line for line in got)
    late = replace_line(PROFILES, "3,", "3,Cy,Lane,3 Ash St,Provo,Utah,x,x,x,5/6/2020")
    young = prof.youngest_friend_per_user(prof.friend_ages(
        edges_of(spark, ADJACENCY), prof.profile_ages(profiles_of(spark, late))))
    assert {r[0]: r[2] for r in young.collect()}[1] == -2


def test_missing_and_repeated_profiles(spark):
    missing = [p for p in PROFILES if not p.startswith("3,")]
    assert details(spark, ADJACENCY, missing, 1, 2) == ["1,2\t[Di:Oregon]"]
    assert not any(line.startswith("User:\t3\t") for line in youngest_report(spark, ADJACENCY, missing))
    twice = PROFILES + ["3,Zed,Lane,3 Ash St,Provo,Utah,x,x,x,5/6/2000"]
    rows = profiles_of(spark, twice).where("user_id = 3").collect()
    assert [r["first_name"] for r in rows] == ["Zed"]


def test_friends_are_the_listers(spark):
    one_way = replace_line(ADJACENCY, "12\t", "12\t11")
    got = youngest_report(spark, one_way, PROFILES)
    assert got[0].startswith("User:\t11\tUserName:\tFlo Webb") and "Friend:\t12\tFriend's Age:\t48" in got[0]
    assert not any(line.startswith("User:\t12\t") for line in got)


def test_age_limit_lifted(spark):
    got = youngest_report(spark, ADJACENCY, PROFILES, age_limit=None)
    assert got[0].startswith("User:\t11\t") and got[0].endswith("Friend:\t10\tFriend's Age:\t100")


def test_city_labels_and_empty_state(spark):
    assert details(spark, ADJACENCY, PROFILES, 1, 2, place="city") == ["1,2\t[Cy:Provo, Di:Salem]"]
    no_state = replace_line(PROFILES, "1,", "1,Ada,Stone,1 Elm St,Dayton,,x,x,x,1/2/1990")
    assert details(spark, ADJACENCY, no_state, 2, 3) == ["2,3\t[]"]


def test_saved_table_reads_every_part(spark, scratch_dir):
    fa = prof.friend_ages(edges_of(spark, ADJACENCY), prof.profile_ages(profiles_of(spark, PROFILES)))
    folder = os.path.join(scratch_dir, "friend_ages")
    text.write_lines(text.friend_ages_lines(fa), folder, files=3)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) >= 3
    back = text.read_tab_table(spark, folder, text.FRIEND_AGES_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, fa.collect()))
    assert back.count() == 16


def test_mutual_report_round_trip(spark, scratch_dir):
    m = graph.mutual_friends(edges_of(spark, ADJACENCY))
    folder = os.path.join(scratch_dir, "mutual")
    text.write_lines(m.select(reports.mutual_friends_line(
        F.col("user_a"), F.col("user_b"), F.col("mutual_friends"))), folder, files=3)
    back = text.read_mutual_friends_text(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, m.select("user_a", "user_b", "mutual_friends").collect()))


# -- command line ----------------------------------------------------------------------------

def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _read(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_command_line_jobs(spark, scratch_dir):
    adj, people = os.path.join(scratch_dir, "adj"), os.path.join(scratch_dir, "people")
    _write(adj, "a.txt", ADJACENCY)
    _write(people, "p.txt", PROFILES)
    mutual = os.path.join(scratch_dir, "out-mutual")
    bad = os.path.join(scratch_dir, "out-bad")
    assert cli.run(["mutual-friends", adj, mutual, "--quarantine", bad]) == 0
    assert sorted(_read(mutual)) == MUTUAL
    assert [line.split("\t")[1] for line in _read(bad)] == ["field_count"]
    top = os.path.join(scratch_dir, "out-top")
    cli.run(["top-pairs", mutual, top])
    assert _read(top)[:2] == ["1,2\t:\t3,9,", "\t2"]
    det = os.path.join(scratch_dir, "out-details")
    cli.run(["pair-details", mutual, people, det, "9", "1"])
    assert _read(det) == ["1,9\t[Bo:Texas, Ed:Nevada]"]
    young = os.path.join(scratch_dir, "out-young")
    cli.run(["youngest-friends", adj, people, young])
    assert _read(young) == YOUNGEST


def test_command_line_usage_and_existing_output(spark, scratch_dir):
    with pytest.raises(SystemExit) as exc:
        cli.run(["mutual-friends", "only-input"])
    assert exc.value.code == 2
    adj = os.path.join(scratch_dir, "adj")
    _write(adj, "a.txt", ADJACENCY)
    out = os.path.join(scratch_dir, "exists")
    os.makedirs(out)
    with pytest.raises(Exception, match="already exists"):
        cli.run(["mutual-friends", adj, out])


def test_youngest_table_round_trip(spark, scratch_dir):
    p = profiles_of(spark, PROFILES)
    young = prof.youngest_friend_per_user(
        prof.friend_ages(edges_of(spark, ADJACENCY), prof.profile_ages(p)))
    rows = prof.youngest_with_contacts(young, prof.profile_contacts(p))
    folder = os.path.join(scratch_dir, "youngest")
    text.write_table(rows, folder, files=2)
    back = text.read_tab_table(spark, folder, text.YOUNGEST_SCHEMA)
    # Empty text fields read back as null, so compare with nulls for missing sides.
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_friend_ages_export_refuses_existing_folder(spark, odd, scratch_dir):
    from amity.plans import exports
    out = os.path.join(scratch_dir, "ages")
    first = exports.write_friend_ages_text(spark, odd, output=out).count()
    with pytest.raises(Exception, match="already exists"):
        exports.write_friend_ages_text(spark, odd, output=out)
    assert exports.write_friend_ages_text(spark, odd, output=out, mode="overwrite").count() == first


def test_one_pair_details_equal_the_all_pairs_row(spark, odd):
    everything = classic.all_pair_details(spark, odd)
    sample = everything.orderBy(F.xxhash64("user_a", "user_b")).limit(4).collect()
    assert sample
    for row in sample:
        got = classic.mutual_friend_details(spark, odd, row["user_b"], row["user_a"]).collect()
        assert [tuple(r) for r in got] == [tuple(row)]
