"""Text layouts of the four classic reports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

#: Labels of the youngest-friend report, in output order.
YOUNGEST_LABELS = ("User:", "UserName:", "Address:", "Friend:", "Friend's Age:")


def ids_each_followed_by_comma(ids: Column) -> Column:
    """'3,9,' for [3, 9]; '' for an empty list."""
    return F.array_join(F.transform(ids, lambda x: F.concat(x.cast("string"), F.lit(","))), "")


def pair_key(a: Column, b: Column) -> Column:
    return F.concat(a.cast("string"), F.lit(","), b.cast("string"))


def mutual_friends_line(a: Column, b: Column, ids: Column) -> Column:
    """'a,b<TAB>m1,m2,' with a comma after every id."""
    return F.concat(pair_key(a, b), F.lit(TAB), ids_each_followed_by_comma(ids))


def top_pair_first_line(a: Column, b: Column, ids: Column) -> Column:
    """'a,b<TAB>:<TAB>m1,m2,'."""
    return F.concat(pair_key(a, b), F.lit(TAB + ":" + TAB), ids_each_followed_by_comma(ids))


def top_pair_second_line(count: Column) -> Column:
    """'<TAB>count'."""
    return F.concat(F.lit(TAB), count.cast("string"))


def pair_details_line(a: Column, b: Column, labels: Column) -> Column:
    """'a,b<TAB>[x:y, x:y]', or '[]' without labels."""
    return F.concat(pair_key(a, b), F.lit(TAB + "["), F.array_join(labels, ", "), F.lit("]"))


def youngest_friend_line(user_id: Column, name: Column, address: Column,
                         friend_id: Column, friend_age: Column) -> Column:
    """Five labels, each followed by its value, all separated by single tabs."""
    values = (user_id.cast("string"), name, address, friend_id.cast("string"),
              friend_age.cast("string"))
    parts: list[Column] = []
    for label, value in zip(YOUNGEST_LABELS, values):
        parts += [F.lit(label), F.coalesce(value, F.lit(""))]
    return F.concat_ws(TAB, *parts)
