"""The four classic jobs and their text reports.

* mutual friends of every two users who list each other;
* the ten pairs sharing the most friends;
* the shared friends' first names and states for one pair, or for a batch of
  requested pairs;
* the ten users whose youngest friend is oldest, with name and address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions import reports
from amity.operators import graph, profiles as prof, ranking
from amity.plans import inputs
from amity.sources import tables
from amity.sources.adjacency import adjacency_edges
from amity.sources.profiles import read_profiles

TOP_K = 10


# -- mutual friends ---------------------------------------------------------------------

def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared friends of every reciprocal pair that shares anyone."""
    return graph.mutual_friends(inputs.listings(spark, data_dir))


def intersect_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared friends of every reciprocal pair, empty lists included."""
    return graph.intersect_friend_lists(inputs.listings(spark, data_dir))


def top_pairs_from_mutual(mutual: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` pairs with the longest shared lists (ties: lower ids first)."""
    if "mutual_count" not in mutual.columns:
        mutual = graph.mutual_counts(mutual)
    order = [F.col("mutual_count").desc(), F.col("user_a").asc(), F.col("user_b").asc()]
    return ranking.top_k(mutual, order, k).select(
        "rank", "user_a", "user_b", "mutual_friends", "mutual_count")


def top_mutual_pairs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ten reciprocal pairs sharing the most friends, ranked."""
    return top_pairs_from_mutual(mutual_friends(spark, data_dir), k)


def mutual_friends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual friends as 'a,b<TAB>m1,m2,' lines."""
    m = mutual_friends(spark, data_dir)
    return m.select(reports.mutual_friends_line(
        F.col("user_a"), F.col("user_b"), F.col("mutual_friends")).alias("line"))


def top_pairs_report_lines(top: DataFrame) -> DataFrame:
    """Two lines per ranked pair: the pair and its list, then the count."""
    first = top.select("rank", F.lit(1).alias("line_no"),
                       reports.top_pair_first_line(F.col("user_a"), F.col("user_b"),
                                                   F.col("mutual_friends")).alias("line"))
    second = top.select("rank", F.lit(2).alias("line_no"),
                        reports.top_pair_second_line(F.col("mutual_count")).alias("line"))
    return first.unionByName(second)


def top_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top pairs as two-line text records, keyed by (rank, line_no)."""
    return top_pairs_report_lines(top_mutual_pairs(spark, data_dir))


def mutual_friends_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every mutual-friends pair when the 'a,b' keys sort as text."""
    m = mutual_friends(spark, data_dir).select("user_a", "user_b")
    return ranking.text_key_positions(m, ["user_a", "user_b"]).select(
        "user_a", "user_b", "position")


# -- pair details -----------------------------------------------------------------------

def all_pair_details(spark: SparkSession, data_dir: str, place: str = "state") -> DataFrame:
    """Shared-friend labels ('first_name:state') of every pair with shared friends."""
    rows = graph.mutual_friend_rows(inputs.listings(spark, data_dir))
    # Only what a label needs is saved, not the addresses.
    profiles = inputs.materialized(read_profiles(tables.profile_lines(spark, data_dir)).select("user_id", "first_name", "city", "state"))
    return prof.friend_labels(rows, profiles, place)


def pair_details_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair's labels as 'a,b<TAB>[x:y, x:y]' lines."""
    d = all_pair_details(spark, data_dir)
    return d.select("user_a", "user_b", reports.pair_details_line(
        F.col("user_a"), F.col("user_b"), F.col("labels")).alias("line"))


def details_of_pairs(requested: DataFrame, edges: DataFrame, profiles: DataFrame,
                     place: str = "state") -> DataFrame:
    """Labels for requested pairs ``(user_a < user_b)`` that are reciprocal and share someone.

    Only the requested pairs are examined: reciprocity is two semi-joins keyed by the
    id pair, and shared friends come from the pivot expansion of ``common_neighbors``.
    """
    pairs = requested.select("user_a", "user_b").distinct()
    fwd = edges.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    back = edges.select(F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"))
    recip = (pairs.join(fwd, ["user_a", "user_b"], "left_semi")
             .join(back, ["user_a", "user_b"], "left_semi"))
    deg = inputs.materialized(graph.out_degrees(edges))
    recip = (recip.join(deg.select(F.col("user_id").alias("user_a"),
                                   F.col("degree").alias("degree_a")), "user_a")
             .join(deg.select(F.col("user_id").alias("user_b"),
                              F.col("degree").alias("degree_b")), "user_b"))
    rows = graph.common_neighbors(recip, edges)
    return prof.friend_labels(rows, profiles, place)


def mutual_friend_details(spark: SparkSession, data_dir: str, user1: int, user2: int,
                          place: str = "state") -> DataFrame:
    """Shared-friend labels of one pair, ids in either order; no row if they are not
    reciprocal, share nobody, are unknown or equal."""
    a, b = min(user1, user2), max(user1, user2)
    requested = spark.createDataFrame([(a, b)], "user_a bigint, user_b bigint")
    if a == b:
        requested = requested.where(F.lit(False))
    # Only the two owners' lists matter, so no others are written; profiles are read once.
    e = inputs.materialized(adjacency_edges(tables.adjacency_lines(spark, data_dir))
                            .where(F.col("user_id").isin(a, b)))
    return details_of_pairs(requested, e, read_profiles(tables.profile_lines(spark, data_dir)), place)


def details_from_saved_mutual(mutual: DataFrame, profiles: DataFrame, user1: int, user2: int,
                              place: str = "state") -> DataFrame:
    """The same answer from a saved mutual-friends result instead of adjacency lines."""
    row = graph.select_pair(mutual, user1, user2).where(F.lit(user1 != user2))
    rows = row.select("user_a", "user_b", F.explode("mutual_friends").alias("friend_id"))
    return prof.friend_labels(rows, profiles, place)


def batch_pair_details(spark: SparkSession, data_dir: str, place: str = "state") -> DataFrame:
    """Answer every lookup request with the requested pair's shared-friend labels."""
    requests = tables.pair_lookups(spark, data_dir)
    return answer_lookups(requests, inputs.edges(spark, data_dir),
                          inputs.profiles(spark, data_dir), place)


def answer_lookups(requests: DataFrame, edges: DataFrame, profiles: DataFrame,
                   place: str = "state") -> DataFrame:
    """One answer per request: ``found`` and ``labels`` when the pair has shared friends."""
    valid = F.col("user2").isNotNull()
    req = requests.select(
        "request_id", "requested_at",
        F.when(valid, F.least("user1", "user2")).alias("user_a"),
        F.when(valid, F.greatest("user1", "user2")).alias("user_b"))
    wanted = req.where(F.col("user_a").isNotNull() & (F.col("user_a") != F.col("user_b")))
    details = details_of_pairs(wanted, edges, profiles, place)
    answered = req.join(details, ["user_a", "user_b"], "left")
    return answered.select(
        "request_id", "requested_at", "user_a", "user_b",
        F.col("labels").isNotNull().alias("found"), "labels")


# -- youngest friend --------------------------------------------------------------------

def profile_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_ages(inputs.profiles(spark, data_dir))


def profile_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.profile_contacts(inputs.profiles(spark, data_dir))


def friend_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing, the listed user, the owner and the owner's age."""
    return prof.friend_ages(inputs.edges(spark, data_dir), profile_ages(spark, data_dir))


def youngest_friend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.youngest_friend_per_user(friend_ages(spark, data_dir))


def youngest_with_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = inputs.profiles(spark, data_dir)
    ages = prof.profile_ages(profiles)
    young = prof.youngest_friend_per_user(prof.friend_ages(inputs.edges(spark, data_dir), ages))
    return prof.youngest_with_contacts(young, prof.profile_contacts(profiles))


def top_users_by_youngest_friend(spark: SparkSession, data_dir: str,
                                 k: int = TOP_K) -> DataFrame:
    """The ten users whose youngest friend is oldest, with name, address and that friend."""
    rows = prof.complete_users(youngest_with_contacts(spark, data_dir))
    order = [F.col("friend_age").desc(), F.col("user_id").asc()]
    return ranking.top_k(rows, order, k).select(
        "rank", "user_id", "name", "address", "friend_id", "friend_age")


def youngest_friend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_users_by_youngest_friend(spark, data_dir)
    return top.select("rank", reports.youngest_friend_line(
        F.col("user_id"), F.col("name"), F.col("address"), F.col("friend_id"),
        F.col("friend_age")).alias("line"))
