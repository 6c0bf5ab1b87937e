"""Profile-derived columns and the joins between profiles and the graph.

Joins with the profile table are plain equi-joins: the adaptive planner broadcasts
a side only when its measured size is below the broadcast threshold and otherwise
keeps a sort-merge join, splitting hot keys (a hub listed by many users) when
needed. No side whose size grows with the data is broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import strip_ws
from amity.operators.graph import reverse_edges

#: Ages are counted as of this year, never from the clock.
DEFAULT_AS_OF_YEAR = 2018
#: Only friends strictly younger than this count as a user's youngest friend.
DEFAULT_AGE_LIMIT = 100


def birth_year(dob: Column) -> Column:
    """The trimmed third '/'-separated part of ``dob`` as INT.

    Null when the part is missing, is not an optional minus sign followed by ASCII
    digits, or does not fit a 32-bit integer.
    """
    part = strip_ws(F.get(F.split(dob, "/", -1), 2))
    return F.when(part.rlike(r"^-?[0-9]+\z"), part.try_cast("int"))


def age_in(dob: Column, as_of_year: int = DEFAULT_AS_OF_YEAR) -> Column:
    """``as_of_year`` minus the birth year (month and day ignored); may be negative."""
    return (F.lit(as_of_year).cast("bigint") - birth_year(dob)).try_cast("int")


def profile_ages(profiles: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """``(user_id, age)``: ``as_of_year`` minus the birth year; null if the year is unusable."""
    return profiles.select("user_id", age_in(F.col("dob"), as_of_year).alias("age"))


def display_name(first: Column, last: Column) -> Column:
    return F.concat(first, F.lit(" "), last)


def postal_address(street: Column, city: Column, state: Column) -> Column:
    return F.concat(street, F.lit(", "), city, F.lit(", "), state)


def profile_contacts(profiles: DataFrame) -> DataFrame:
    """``(user_id, name, address)``: 'first last' and 'street, city, state'."""
    return profiles.select(
        "user_id",
        display_name(F.col("first_name"), F.col("last_name")).alias("name"),
        postal_address(F.col("street"), F.col("city"), F.col("state")).alias("address"))


def friend_ages(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """For each listing (owner u lists x): ``user_id = x, friend_id = u, friend_age = age(u)``.

    A user's friends here are the owners who list that user. The age is null when
    the owner has no profile or an unusable birth date.
    """
    owner_age = ages.select(F.col("user_id"), F.col("age").alias("friend_age"))
    return reverse_edges(edges.join(owner_age, "user_id", "left")).select(
        "user_id", "friend_id", "friend_age")


def youngest_friend_per_user(friend_age_rows: DataFrame,
                             age_limit: int | None = DEFAULT_AGE_LIMIT) -> DataFrame:
    """Each user's youngest friend: smallest ``friend_age``, then smallest ``friend_id``.

    Only non-null ages strictly below ``age_limit`` qualify (``None`` lifts the limit).
    The arg-min is a ``min`` over a struct, which aggregates partially before the
    shuffle, so a user listed by very many owners costs one row per map task.
    """
    rows = friend_age_rows.where(F.col("friend_age").isNotNull())
    if age_limit is not None:
        rows = rows.where(F.col("friend_age") < F.lit(age_limit))
    best = F.min(F.struct("friend_age", "friend_id")).alias("best")
    return (rows.groupBy("user_id").agg(best)
            .select("user_id", F.col("best.friend_id").alias("friend_id"),
                    F.col("best.friend_age").alias("friend_age")))


def youngest_with_contacts(youngest: DataFrame, contacts: DataFrame) -> DataFrame:
    """Full outer join of youngest friends with the user's own name and address."""
    return (youngest.join(contacts, "user_id", "full")
            .select("user_id", "name", "address", "friend_id", "friend_age"))


def complete_users(rows: DataFrame) -> DataFrame:
    """Rows that have both a profile (name) and a youngest friend (age)."""
    return rows.where(F.col("name").isNotNull() & F.col("friend_age").isNotNull())


def mutual_friend_profiles(shared_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each shared friend ``(user_a, user_b, friend_id)`` with that friend's first name,
    city and state (nulls when the friend has no profile)."""
    p = profiles.select(F.col("user_id").alias("friend_id"), "first_name", "city", "state")
    return shared_rows.join(p, "friend_id", "left").select(
        "user_a", "user_b", "friend_id", "first_name", "city", "state")


def friend_labels(shared_rows: DataFrame, profiles: DataFrame, place: str = "state") -> DataFrame:
    """Label each pair's shared friends as ``first_name:place`` and collect them per pair.

    ``shared_rows`` is ``(user_a, user_b, friend_id)``. Friends without a profile or with
    an empty ``place`` are left out; a pair keeps its row, with an empty list, when no
    label is left. Labels are ordered by friend id.
    """
    if place not in ("state", "city"):
        raise ValueError("place must be 'state' or 'city'")
    joined = mutual_friend_profiles(shared_rows, profiles).withColumn(
        "_label",
        F.when(F.col(place) != "", F.concat(F.col("first_name"), F.lit(":"), F.col(place))))
    entry = F.when(F.col("_label").isNotNull(), F.struct("friend_id", "_label"))
    # Dealt out as plain rows: they take less room than half-built arrays.
    return (joined.select("user_a", "user_b", "friend_id", "_label").repartition("user_a", "user_b").groupBy("user_a", "user_b")
            .agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
            .select("user_a", "user_b",
                    F.transform("_entries", lambda e: e["_label"]).alias("labels")))
