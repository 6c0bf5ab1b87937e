"""Loading raw exports and the change log into clean tables, and erasing users from them; every input row is accounted for."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import means_one_of
from amity.plans import changes
from amity.session import shared_folder
from amity.sources import adjacency, profiles, tables
from amity.sources import changes as change_log
from amity.streaming import keyed_log

LINE = ["file", "line_no"]
EVENT = ["event_id"]


def row_outcomes(reasons: DataFrame, keys: list[str]) -> DataFrame:
    """``(outcome, row_count)`` over rows with a ``reason``, which copies of a row share.

    One row of each group of copies counts under its reason, or as ``used`` without one; the others
    are ``repeated``. Only keys and reasons are shuffled, never the lines themselves.
    """
    groups = reasons.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.max("reason").alias("reason"))
    one = F.struct(F.coalesce("reason", F.lit("used")).alias("outcome"), F.lit(1).alias("_n"))
    copies = F.struct(F.lit("repeated").alias("outcome"), (F.col("_rows") - 1).alias("_n"))
    return (groups.select(F.inline(F.array(one, copies))).groupBy("outcome").agg(F.sum("_n").alias("row_count"))
            .where("row_count > 0"))


def load_friendship_graph(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the clean tables in the folder ``target`` up to date; returns what became of every input row.

    ``target`` (a new shared folder by default) gets six keyed tables, which ``keyed_log.read_current``
    reads: ``adjacency`` (each user's current friends, the change log included), ``profiles`` and
    ``events``, and ``rejected_adjacency``, ``rejected_profiles`` and ``rejected_events`` with a reason for each
    row. Only rows that differ are written, so loading the same input again changes nothing.

    The result has ``(source, outcome, row_count)``. Outcomes are ``used``, ``repeated`` (a copy of
    another row) and the reasons; per source they add up to its number of rows. Profile lines with too few or
    too many fields are reported under their reason though what they hold is still read.
    """
    target = (target or shared_folder(spark, "graph")).rstrip("/")
    lines, people, events = (read(spark, data_dir) for read in (
        tables.adjacency_lines, tables.profile_lines, tables.friendship_changes))
    changes.upsert_friend_sets(spark, data_dir, f"{target}/adjacency")
    for name, rows, keys in (
            ("profiles", profiles.read_profiles(people), ["user_id"]),
            ("events", change_log.clean_friendship_changes(events), EVENT),
            ("rejected_adjacency", adjacency.quarantine_adjacency_lines(lines), LINE),
            ("rejected_profiles", profiles.quarantine_profile_lines(people), LINE),
            ("rejected_events", change_log.friendship_change_quarantine(events), EVENT)):
        keyed_log.upsert(rows, f"{target}/{name}", keys)
    outcomes = [row_outcomes(reasons, keys).select(F.lit(source).alias("source"), "outcome", "row_count") for source, reasons, keys in (
        (tables.ADJACENCY_LINES, adjacency.line_reasons(lines), LINE),
        (tables.PROFILE_LINES, profiles.line_reasons(people), LINE),
        (tables.FRIENDSHIP_CHANGES, change_log.event_reasons(events), EVENT))]
    return outcomes[0].unionByName(outcomes[1]).unionByName(outcomes[2])


def _without_rows_of(rows: DataFrame, user_ids: Collection[int], *columns: str) -> DataFrame:
    named = reduce(lambda a, b: a | b, (F.coalesce(F.col(c).isin(list(user_ids)), F.lit(False)) for c in columns))
    return rows.withColumn("fate", F.when(named, "removed").otherwise("kept"))


def erase_users(spark: SparkSession, data_dir: str, user_ids: Collection[int] = (100000000001,),
                target: str | None = None) -> DataFrame:
    """Write the raw tables without the users ``user_ids``; returns ``(source, removed, rewritten, kept)`` row counts.

    The folder ``target`` (a new shared one by default) gets the four tables under their own names and with
    their own columns. It must not hold them yet, and the input stays as it is: replace it only once this job has
    ended. Rows of these users go, and friend lists of others lose just the entries that name them.
    Running the job on its own output changes nothing.
    """
    target = target or shared_folder(spark, "erased")
    raw = {name: tables.load_table(spark, data_dir, name) for name in (
        tables.ADJACENCY_LINES, tables.PROFILE_LINES, tables.FRIENDSHIP_CHANGES, tables.PAIR_LOOKUPS)}
    own_line = F.coalesce(means_one_of(F.substring_index("line", ",", 1), user_ids), F.lit(False))
    judged = {
        tables.ADJACENCY_LINES: adjacency.lines_without_users(raw[tables.ADJACENCY_LINES], user_ids),
        tables.PROFILE_LINES: raw[tables.PROFILE_LINES].withColumn("fate", F.when(own_line, "removed").otherwise("kept")),
        tables.FRIENDSHIP_CHANGES: _without_rows_of(raw[tables.FRIENDSHIP_CHANGES], user_ids, "user_id", "friend_id"),
        tables.PAIR_LOOKUPS: _without_rows_of(raw[tables.PAIR_LOOKUPS], user_ids, "user1", "user2")}
    for name, rows in judged.items():
        rows.where("fate <> 'removed'").drop("fate").write.parquet(tables.table_path(target, name))
    counts = [F.count_if(F.col("fate") == fate).alias(fate) for fate in ("removed", "rewritten", "kept")]
    return reduce(DataFrame.unionByName, (rows.agg(*counts).select(F.lit(name).alias("source"), "removed", "rewritten", "kept")
                                          for name, rows in judged.items()))
