"""Graph and profile statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import graph, metrics, ranking, recommendation
from amity.operators import profiles as prof
from amity.plans import inputs

TOP_K = 10
#: Whom to answer for when no user is named: the first hub user.
DEFAULT_USER_ID = 100000000001


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    e = inputs.edges(spark, data_dir)
    return metrics.degree_stats(e, graph.mutual_graph(e))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.degree_distribution(degree_stats(spark, data_dir))


def top_listed_users(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ten users listed by the most other owners."""
    e = inputs.edges(spark, data_dir)
    listings = (e.where("user_id <> friend_id").select(F.col("friend_id").alias("user_id"), F.lit(1).alias("n"))
                .unionByName(e.select("user_id", F.lit(0).alias("n"))))
    stats = listings.groupBy("user_id").agg(F.sum("n").alias("in_degree"))
    order = [F.col("in_degree").desc(), F.col("user_id").asc()]
    return ranking.top_k(stats, order, k).select("rank", "user_id", "in_degree")


def triangle_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    per_user = metrics.triangles_per_user(inputs.mutual_edges(spark, data_dir))
    return per_user.select("user_id", "triangles")


def global_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.global_triangles(inputs.mutual_edges(spark, data_dir))


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clustering_coefficient(
        metrics.triangles_per_user(inputs.mutual_edges(spark, data_dir)))


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the raw friend sets of every reciprocal pair."""
    e = inputs.edges(spark, data_dir)
    shared = (graph.mutual_friend_rows(e, every_pair=True).groupBy("user_a", "user_b")
              .agg(F.count("friend_id").alias("mutual_count")))
    # Saved first: then both sides of the joins can be split where one user is very frequent.
    degrees = inputs.materialized(graph.out_degrees(e))
    counted = shared
    for x in "ab":
        counted = counted.join(degrees.toDF(f"user_{x}", f"degree_{x}"), f"user_{x}")
    return metrics.jaccard(counted)


def friends_of_friends_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.friends_of_friends_count(inputs.mutual_edges(spark, data_dir))


def friend_recommendations(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    e = inputs.edges(spark, data_dir)
    return metrics.friend_recommendations(e, graph.mutual_graph(e), k)


def friend_recommendations_for_user(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER_ID) -> DataFrame:
    """Everyone whom one user could befriend, by the number of mutual friends."""
    e = inputs.edges(spark, data_dir)
    return recommendation.recommendations_for_user(e, inputs.materialized(graph.mutual_graph(e)), user_id)


def recommendation_backtest(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Per position in the list, how many recommendations from the snapshot users followed later."""
    return recommendation.followed_recommendations(friend_recommendations(spark, data_dir, k), inputs.clean_changes(spark, data_dir))


def best_friend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_friend_per_user(graph.mutual_friends(inputs.listings(spark, data_dir)))


def age_distribution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile counts and age range per non-empty state text."""
    p = inputs.profiles(spark, data_dir)
    rows = p.where(F.col("state") != "").select(
        "state", prof.age_in(F.col("dob")).alias("age"))
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("users"), F.count("age").alias("aged_users"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.avg("age").alias("avg_age"))


def friend_age_gap_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute age difference to mutual friends with a known age."""
    ages = prof.profile_ages(inputs.profiles(spark, data_dir)).where(F.col("age").isNotNull())
    n = inputs.mutual_edges(spark, data_dir)
    au = ages.select("user_id", F.col("age").alias("age_u"))
    av = ages.select(F.col("user_id").alias("friend_id"), F.col("age").alias("age_v"))
    gaps = n.join(au, "user_id").join(av, "friend_id")
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friends_with_age"),
        F.avg(F.abs(F.col("age_u").cast("bigint") - F.col("age_v")).cast("double")).alias("avg_age_gap"))


def cross_state_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual friendships per unordered pair of (non-empty) states."""
    p = inputs.profiles(spark, data_dir).where(F.col("state") != "").select("user_id", "state")
    n = inputs.mutual_edges(spark, data_dir).where(F.col("user_id") < F.col("friend_id"))
    sa = p.select(F.col("user_id"), F.col("state").alias("sa"))
    sb = p.select(F.col("user_id").alias("friend_id"), F.col("state").alias("sb"))
    rows = n.join(sa, "user_id").join(sb, "friend_id")
    return (rows.groupBy(F.least("sa", "sb").alias("state_1"), F.greatest("sa", "sb").alias("state_2"))
            .agg(F.count(F.lit(1)).alias("pairs")))
