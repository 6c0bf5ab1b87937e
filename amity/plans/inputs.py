"""The parsed inputs every job starts from.

Parsing raw text is the most CPU-heavy step, and most jobs use the parsed edges
several times (degrees, expansion, probes). ``edges`` and ``profiles`` therefore
parse once and checkpoint the result to the session's checkpoint folder: later
stages read the compact parsed table, and a lost executor recovers it from shared
storage instead of re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amity.operators.graph import mutual_graph
from amity.sources import tables
from amity.sources.adjacency import adjacency_edges, adjacency_listings, friend_sets
from amity.sources.changes import clean_friendship_changes
from amity.sources.profiles import read_profiles
from amity.session import saved


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    return saved(df)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings ``(user_id, friend_id)`` parsed from the adjacency lines."""
    return materialized(adjacency_edges(tables.adjacency_lines(spark, data_dir)))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings as often as they stand in the text, not saved: for jobs that read them once and drop copies themselves."""
    return adjacency_listings(tables.adjacency_lines(spark, data_dir))


def sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend sets ``(user_id, friends)``."""
    return friend_sets(edges(spark, data_dir))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user id."""
    return materialized(read_profiles(tables.profile_lines(spark, data_dir)))


def mutual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symmetric mutual-friendship graph N as ``(user_id, friend_id)`` rows."""
    return materialized(mutual_graph(listings(spark, data_dir)))


def clean_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated, clean change log."""
    return materialized(clean_friendship_changes(tables.friendship_changes(spark, data_dir)))
