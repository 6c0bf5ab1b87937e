"""Edges, degrees, reciprocal pairs and shared friends.

Everything here works on the distinct edge table ``(user_id, friend_id)`` (user_id
lists friend_id). Friend lists are never carried as whole values through a join:

* Reciprocity and the degrees of both endpoints come out of one aggregation keyed by
  the unordered pair, so no self-join of the edge table is needed.
* Shared friends of all reciprocal pairs are the triangles of the listing graph. Each
  triangle is found once, from its member with the fewest listings, by intersecting two
  short arrays (``mutual_friend_rows``).
* Shared friends of chosen pairs (a, b) are found by expanding the endpoint with the
  smaller list (the *pivot*) and probing the other endpoint's edges by
  ``(other, friend)``. The work is the sum over pairs of the smaller degree, the
  standard bound for wedge enumeration; a hub's list is only expanded for pairs
  with another hub of even larger degree. The probe join is keyed by a pair of ids,
  so it has no hot key. The only join keyed by a single user is the expansion, and
  the adaptive planner splits an oversized key there (skew join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.session import saved

#: About as many friends as one task of ``reciprocal_pairs`` writes out for a single user.
PART_SIZE = 1 << 28


def friend_edges(adjacency: DataFrame) -> DataFrame:
    """Unnest friend sets ``(user_id, friends)`` into one row per listing."""
    return adjacency.select("user_id", F.explode("friends").alias("friend_id"))


def canonical_pairs(edges: DataFrame) -> DataFrame:
    """Add the unordered pair key: ``user_a`` the smaller id, ``user_b`` the larger."""
    return edges.select(
        "user_id", "friend_id",
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every listing; other columns are carried along."""
    others = [c for c in edges.columns if c not in ("user_id", "friend_id")]
    return edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"),
                        *others)


def select_pair(mutual: DataFrame, user1: int, user2: int) -> DataFrame:
    """The row of one pair, ids given in either order (numeric order); none if absent."""
    a, b = min(user1, user2), max(user1, user2)
    return mutual.where((F.col("user_a") == a) & (F.col("user_b") == b))


def drop_empty_pairs(mutual: DataFrame) -> DataFrame:
    """Pairs that share at least one friend."""
    return mutual.where(F.size("mutual_friends") > 0)


def mutual_counts(mutual: DataFrame) -> DataFrame:
    """Add ``mutual_count``, the number of shared friends of each pair."""
    return mutual.withColumn("mutual_count", F.size("mutual_friends").cast("bigint"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(user_id, degree)``: the size of each owner's set (a self-listing counts)."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


def with_owner_degree(edges: DataFrame) -> DataFrame:
    """Attach the owner's out-degree to each edge as ``owner_degree``."""
    # Saved first: then both sides of the join can be split where one owner is very frequent.
    deg = saved(out_degrees(edges).withColumnRenamed("degree", "owner_degree"))
    return edges.join(deg, "user_id")


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Pairs a < b that list each other, with both out-degrees.

    Columns: ``user_a, user_b, degree_a, degree_b``. Edges must be distinct, so a
    pair key seen twice means both directions exist.
    """
    e = with_owner_degree(edges).where(F.col("user_id") != F.col("friend_id"))
    a = F.least("user_id", "friend_id")
    b = F.greatest("user_id", "friend_id")
    return (e.groupBy(a.alias("user_a"), b.alias("user_b"))
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max(F.when(F.col("user_id") == a, F.col("owner_degree"))).alias("degree_a"),
                 F.max(F.when(F.col("user_id") == b, F.col("owner_degree"))).alias("degree_b"))
            .where(F.col("_n") == 2)
            .drop("_n"))


def _pivoted(pairs: DataFrame) -> DataFrame:
    """Choose the endpoint with the smaller degree (ties: smaller id) as the pivot."""
    a_smaller = (F.col("degree_a") < F.col("degree_b")) | (
        (F.col("degree_a") == F.col("degree_b")) & (F.col("user_a") < F.col("user_b")))
    return pairs.select(
        "user_a", "user_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("_pivot"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("_other"),
        F.greatest("degree_a", "degree_b").alias("_other_degree"))


def common_neighbors(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows ``(user_a, user_b, friend_id)`` for every friend_id both endpoints list.

    ``pairs`` needs ``user_a, user_b, degree_a, degree_b`` (out-degrees in ``edges``).
    Each pair expands only its pivot's list, then keeps the friends the other
    endpoint also lists (a semi-join keyed by the id pair).
    """
    p = _pivoted(pairs)
    expand = edges.select(F.col("user_id").alias("_pivot"), "friend_id")
    wedges = p.join(expand, "_pivot")
    probe = edges.select(F.col("user_id").alias("_other"), "friend_id")
    return (wedges.join(probe, ["_other", "friend_id"], "left_semi")
            .select("user_a", "user_b", "friend_id"))


def _later_neighbours(edges: DataFrame) -> DataFrame:
    """``(user_id, _ids, _kinds)``: per user the neighbours that come later in order of (listings, id).

    Neighbours are the users that one lists or is listed by. In this order nobody has more
    later neighbours than the square root of twice the number of neighbouring pairs, so even a hub's
    array is short. ``_kinds`` tells of each neighbour: 1 the user lists it, 2 it lists the user,
    4 the user lists themself, 8 the neighbour lists itself; these are added up.
    """
    listed = F.when(F.col("user_id") <= F.col("friend_id"), 1).otherwise(2)
    pairs = saved(edges.groupBy(F.least("user_id", "friend_id").alias("_a"), F.greatest("user_id", "friend_id").alias("_b"))
                  .agg(F.bit_or(listed).cast("tinyint").alias("_k")))
    # Saved first: then both sides of the joins can be split where one user is very frequent.
    users = saved(pairs.select(F.explode(F.array("_a", "_b")).alias("_id"), (F.col("_a") == F.col("_b")).alias("_self"))
                  .groupBy("_id").agg(F.count(F.lit(1)).alias("_n"), F.max("_self").alias("_self")))
    of_a, of_b = (users.select(F.col("_id").alias(f"_{x}"), F.struct("_n", "_id", "_self").alias(f"_of_{x}")) for x in "ab")
    ends = pairs.where("_a <> _b").join(of_a, "_a").join(of_b, "_b")
    swapped = F.col("_of_a") > F.col("_of_b")
    kind = F.when(swapped & F.col("_k").isin(1, 2), 3 - F.col("_k")).otherwise(F.col("_k"))
    ordered = ends.select(F.least("_of_a", "_of_b").alias("_u"), F.greatest("_of_a", "_of_b").alias("_v"), kind.alias("_k")).select(
        F.col("_u._id").alias("user_id"), F.col("_v._n").alias("_n"), F.col("_v._id").alias("_id"),
        (F.col("_k") + F.when(F.col("_u._self"), 4).otherwise(0) + F.when(F.col("_v._self"), 8).otherwise(0)).cast("tinyint").alias("_k"))
    # Dealt out as plain rows: they take less room than half-built arrays.
    return (ordered.repartition("user_id").groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_n", "_id", "_k"))).alias("_later"))
            .select("user_id", F.col("_later._id").alias("_ids"), F.col("_later._k").alias("_kinds")))


def mutual_friend_rows(edges: DataFrame, every_pair: bool = False) -> DataFrame:
    """``(user_a, user_b, friend_id)`` for every reciprocal pair and shared friend.

    ``edges`` may hold a listing several times. With ``every_pair`` each reciprocal pair
    has one more row, whose ``friend_id`` is null.

    A pair and its shared friend are three users of whom each two are neighbours. The first of
    them (see ``_later_neighbours``) sends the neighbours after the second to the second, who looks for
    them among its own. A pair's member who lists themself is a shared friend too.
    """
    later = saved(_later_neighbours(edges))
    second = later.select(F.col("user_id").alias("_u"), "_ids", "_kinds", F.posexplode("_ids").alias("_i", "_v")).select(
        "_u", "_v", F.get("_kinds", F.col("_i")).alias("_uv"),
        *[F.slice(c, F.col("_i") + 2, F.size(c)).alias(f"{c}_u") for c in ("_ids", "_kinds")])
    found = (second.where(F.size("_ids_u") > 0)
             .join(later.select(F.col("user_id").alias("_v"), F.col("_ids").alias("_ids_v"), F.col("_kinds").alias("_kinds_v")), "_v")
             .select("*", F.explode(F.array_intersect("_ids_u", "_ids_v")).alias("_w"))
             .select("_u", "_v", "_w", "_uv", *[F.get(f"_kinds_{x}", (F.array_position(f"_ids_{x}", F.col("_w")) - 1).cast("int")).alias(f"_{x}w") for x in "uv"]))

    def has(kind: str, bits: int) -> Column:
        return F.col(kind).bitwiseAND(F.lit(bits).cast("tinyint")) == bits

    def row(a: str, b: str, friend: str, shared: Column) -> Column:
        return F.when(shared, F.struct(F.least(a, b).alias("user_a"), F.greatest(a, b).alias("user_b"), F.col(friend).alias("friend_id")))

    triangles = found.select(F.explode(F.array(
        row("_u", "_v", "_w", has("_uv", 3) & has("_uw", 1) & has("_vw", 1)),
        row("_u", "_w", "_v", has("_uw", 3) & has("_uv", 1) & has("_vw", 2)),
        row("_v", "_w", "_u", has("_vw", 3) & has("_uv", 2) & has("_uw", 2)))).alias("_row"))
    pairs = later.select(F.col("user_id").alias("_u"), F.explode(F.arrays_zip("_ids", "_kinds")).alias("_p")).select(
        "_u", F.col("_p._ids").alias("_v"), F.col("_p._kinds").alias("_uv"))
    own = pairs.where(has("_uv", 3)).select(F.explode(F.array(
        row("_u", "_v", "_u", has("_uv", 4)), row("_u", "_v", "_v", has("_uv", 8)),
        F.struct(F.least("_u", "_v").alias("user_a"), F.greatest("_u", "_v").alias("user_b"), F.lit(None).cast("bigint").alias("friend_id"))
        if every_pair else F.lit(None))).alias("_row"))
    return triangles.unionByName(own).where(F.col("_row").isNotNull()).select("_row.*")


def _collect_shared(rows: DataFrame) -> DataFrame:
    # Dealt out as plain rows: they take less room than half-built arrays.
    return (rows.repartition("user_a", "user_b").groupBy("user_a", "user_b")
            .agg(F.sort_array(F.collect_list("friend_id")).alias("mutual_friends"),
                 F.count("friend_id").alias("mutual_count")))


def mutual_friends(edges: DataFrame) -> DataFrame:
    """Shared friends of every reciprocal pair that shares anyone.

    Columns: ``user_a < user_b, mutual_friends ARRAY<BIGINT> (ascending),
    mutual_count BIGINT``. ``edges`` may hold a listing several times.
    """
    return _collect_shared(mutual_friend_rows(edges))


def intersect_friend_lists(edges: DataFrame) -> DataFrame:
    """Like ``mutual_friends`` but every reciprocal pair, with an empty list if none."""
    return _collect_shared(mutual_friend_rows(edges, every_pair=True))


def _parts(degree: Column) -> Column:
    """Into how many parts the pairs of a user with so many friends are dealt."""
    return F.ceil(degree.cast("double") * degree / PART_SIZE).cast("int")


def _with_shorter_sets(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Every reciprocal pair with the shorter of its friend sets, that of ``_pivot``, as ``_shorter``."""
    pairs = _pivoted(reciprocal_edges(edges)).withColumn("_part", F.pmod(F.xxhash64("_pivot"), _parts(F.col("_other_degree"))).cast("int"))
    return pairs.join(sets.select(F.col("user_id").alias("_pivot"), F.col("friends").alias("_shorter")), "_pivot")


def reciprocal_pairs(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Every reciprocal pair with both friend sets side by side.

    ``sets`` is ``(user_id, friends)`` of the same edges. This output carries whole lists by
    design, one pair per row. On the way there only the shorter list moves with its pair, to the
    user with the longer one, so a hub's list is not sent once for each friend. It goes
    to a few tasks instead, which share out the hub's pairs.
    """
    longer = sets.select(F.col("user_id").alias("_other"), F.col("friends").alias("_longer"),
                         F.explode(F.sequence(F.lit(0), _parts(F.size("friends")) - 1)).alias("_part"))
    a_shorter = F.col("user_a") == F.col("_pivot")
    return _with_shorter_sets(edges, sets).join(longer, ["_other", "_part"]).select(
        "user_a", "user_b", F.when(a_shorter, F.col("_shorter")).otherwise(F.col("_longer")).alias("friends_a"),
        F.when(a_shorter, F.col("_longer")).otherwise(F.col("_shorter")).alias("friends_b"))


def mutual_graph(edges: DataFrame) -> DataFrame:
    """The undirected mutual-friendship graph N as symmetric rows ``(user_id, friend_id)``.

    ``y`` is in N(x) when x and y list each other and x != y. ``edges`` may hold a listing several times:
    one aggregation by unordered pair drops the copies and finds the pairs listed both ways.
    """
    # Whoever lists themself has no direction 1. A filter on both ids instead would parse them twice.
    direction = F.when(F.col("user_id") < F.col("friend_id"), 1).otherwise(2).cast("tinyint")
    # Dealt out as plain rows: a table of pairs per input file would grow with the file and drop few of them.
    pairs = (edges.select(F.least("user_id", "friend_id").alias("_a"), F.greatest("user_id", "friend_id").alias("_b"), direction.alias("_listed"))
             .repartition("_a", "_b").groupBy("_a", "_b").agg(F.bit_or("_listed").alias("_listed")).where("_listed = 3"))
    return pairs.select(F.inline(F.array(F.struct(F.col("_a").alias("user_id"), F.col("_b").alias("friend_id")),
                                         F.struct(F.col("_b").alias("user_id"), F.col("_a").alias("friend_id")))))


def undirected_pairs_with_degree(mutual_edges: DataFrame) -> DataFrame:
    """Unordered mutual pairs ``(user_a < user_b, degree_a, degree_b)`` with mutual degrees."""
    deg = saved(out_degrees(mutual_edges))
    da = deg.select(F.col("user_id").alias("user_a"), F.col("degree").alias("degree_a"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("degree").alias("degree_b"))
    pairs = mutual_edges.where(F.col("user_id") < F.col("friend_id")).select(
        F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"))
    return pairs.join(da, "user_a").join(db, "user_b")


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Listings ``(user_id, friend_id)`` whose friend does not list the owner back."""
    e = edges.where(F.col("user_id") != F.col("friend_id"))
    back = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return e.join(back, ["user_id", "friend_id"], "left_anti")
