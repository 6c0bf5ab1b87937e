"""Command-line entry points for the four classic jobs and for recommendations.

    python -m amity.cli mutual-friends ADJACENCY OUTPUT
    python -m amity.cli top-pairs MUTUAL_REPORT OUTPUT
    python -m amity.cli pair-details MUTUAL_REPORT PROFILES OUTPUT USER1 USER2
    python -m amity.cli youngest-friends ADJACENCY PROFILES OUTPUT
    python -m amity.cli recommend ADJACENCY OUTPUT USER

Inputs are folders (or files) of export text: adjacency lines, user-data CSV lines
and saved mutual-friends reports. Each job writes its report lines to a new output
folder and refuses one that exists. Missing arguments are a usage error (exit 2).
Jobs that read adjacency text take ``--quarantine DIR`` to keep the lines they skip
(tab-separated file, reason and line; a line may hold tabs of its own), and jobs that
read user data take ``--profile-quarantine DIR`` for lines dropped or read only partly.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from amity.functions import reports
from amity.operators import graph, profiles as prof, ranking
from amity.operators.recommendation import recommendations_for_user
from amity.plans import classic
from amity.session import build_session, saved
from amity.sources import adjacency, profiles as prof_src, text


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="amity", description="Friendship-graph reports on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    m = sub.add_parser("mutual-friends", help="shared friends of every reciprocal pair")
    m.add_argument("adjacency")
    m.add_argument("output")
    m.add_argument("--quarantine", help="folder for adjacency lines that are not used")
    t = sub.add_parser("top-pairs", help="the ten pairs sharing the most friends")
    t.add_argument("mutual_report", help="a saved mutual-friends report folder")
    t.add_argument("output")
    d = sub.add_parser("pair-details", help="names and states of one pair's shared friends")
    d.add_argument("mutual_report")
    d.add_argument("profiles")
    d.add_argument("output")
    d.add_argument("user1", type=int)
    d.add_argument("user2", type=int)
    d.add_argument("--profile-quarantine", help="folder for user-data lines not fully read")
    y = sub.add_parser("youngest-friends", help="ten users whose youngest friend is oldest")
    y.add_argument("adjacency")
    y.add_argument("profiles")
    y.add_argument("output")
    y.add_argument("--quarantine", help="folder for adjacency lines that are not used")
    y.add_argument("--profile-quarantine", help="folder for user-data lines not fully read")
    r = sub.add_parser("recommend", help="everyone whom one user could befriend, by mutual friends")
    r.add_argument("adjacency")
    r.add_argument("output")
    r.add_argument("user", type=int)
    r.add_argument("--quarantine", help="folder for adjacency lines that are not used")
    p.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    return p


def _adjacency_edges(spark, path: str, quarantine: str | None):
    lines = adjacency.adjacency_lines_from_text(spark, path)
    if quarantine:
        text.write_table(adjacency.quarantine_adjacency_lines(lines)
                         .select("file", "reason", "line"), quarantine)
    return adjacency.adjacency_edges(lines)


def _people(spark, path: str, quarantine: str | None):
    if quarantine:
        bad = prof_src.quarantine_profile_lines(prof_src.profile_lines_from_text(spark, path))
        text.write_table(bad.select("file", "reason", "line"), quarantine)
    return prof_src.profiles_from_text_lines(spark, path)


def run(argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, f"amity-{args.job}")
    if args.job == "mutual-friends":
        edges = _adjacency_edges(spark, args.adjacency, args.quarantine)
        m = graph.mutual_friends(edges)
        lines = m.select(reports.mutual_friends_line(F.col("user_a"), F.col("user_b"),
                                                     F.col("mutual_friends")))
        text.write_lines(lines, args.output)
    elif args.job == "top-pairs":
        top = classic.top_pairs_from_mutual(text.read_mutual_friends_text(spark, args.mutual_report))
        lines = classic.top_pairs_report_lines(top).orderBy("rank", "line_no").select("line")
        text.write_lines(lines, args.output, single_file=True)
    elif args.job == "pair-details":
        mutual = text.read_mutual_friends_text(spark, args.mutual_report)
        people = _people(spark, args.profiles, args.profile_quarantine)
        d = classic.details_from_saved_mutual(mutual, people, args.user1, args.user2)
        text.write_lines(d.select(reports.pair_details_line(
            F.col("user_a"), F.col("user_b"), F.col("labels"))), args.output)
    elif args.job == "recommend":
        edges = saved(_adjacency_edges(spark, args.adjacency, args.quarantine))
        text.write_table(recommendations_for_user(edges, graph.mutual_graph(edges), args.user), args.output)
    else:
        edges = _adjacency_edges(spark, args.adjacency, args.quarantine)
        people = _people(spark, args.profiles, args.profile_quarantine)
        ages = prof.profile_ages(people)
        young = prof.youngest_friend_per_user(prof.friend_ages(edges, ages))
        rows = prof.complete_users(prof.youngest_with_contacts(young, prof.profile_contacts(people)))
        top = ranking.top_k(rows, [F.col("friend_age").desc(), F.col("user_id").asc()])
        lines = top.orderBy("rank").select(reports.youngest_friend_line(
            F.col("user_id"), F.col("name"), F.col("address"), F.col("friend_id"),
            F.col("friend_age")))
        text.write_lines(lines, args.output, single_file=True)
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
