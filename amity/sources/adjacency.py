"""Adjacency text: ``owner<TAB>friend,friend,...``, one owner per line.

Line rules (applied to every line independently, so the parse runs where the
line was read and never shuffles text):

* one carriage return at the very end is dropped, then trailing tabs;
* the rest must split at tabs into exactly two fields, otherwise the line is
  skipped (reason ``field_count``);
* the owner and each comma-separated token are trimmed of characters up to
  U+0020; blank tokens are ignored;
* the owner and every non-blank token must be a valid id (ASCII digits, leading
  zeros allowed, at most 2^63-1), otherwise the whole line contributes nothing
  (reason ``bad_id``).

An owner's friend set is the union over all its used lines, so repeated lines,
re-read copies and lists split over several lines change nothing. The central
product is the distinct edge table ``(user_id, friend_id)``: every other job works
on edges, not on whole lists, so a hub's list is never carried as one value
through a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.functions.ids import drop_final_cr, id_value, is_valid_id, means_one_of, strip_ws
from amity.sources.tables import one_row_per_line, spread

REASON_FIELD_COUNT = "field_count"
REASON_BAD_ID = "bad_id"


#: A friend list whose comma-separated tokens are all blank or ASCII digits, each
#: possibly padded with characters up to U+0020. Possessive quantifiers over
#: disjoint classes keep the match linear on 26 KB hub lines.
_DIGIT_LIST = r"^[\x00-\x20]*+[0-9]*+[\x00-\x20]*+(?:,[\x00-\x20]*+[0-9]*+[\x00-\x20]*+)*+\z"
#: Nineteen or more significant digits: the only tokens that may exceed 2^63-1.
_LONG_TOKEN = r"[1-9][0-9]{18}"


def _tokens(list_text: Column) -> Column:
    return F.filter(F.transform(F.split(list_text, ",", -1), strip_ws), lambda t: F.length(t) > 0)


def _parsed(lines: DataFrame) -> DataFrame:
    """Add ``owner_text``, ``list_text`` and ``reason`` (null when the line is used).

    The common case is checked with one regular expression over the whole list; only
    lines holding a very long token check each token's range.
    """
    body = F.expr("trim(TRAILING '\t' FROM _line_nocr)")
    fields = F.split(body, "\t", -1)
    df = (lines
          .withColumn("_line_nocr", drop_final_cr(F.col("line")))
          .withColumn("_fields", fields)
          .withColumn("owner_text", strip_ws(F.get(F.col("_fields"), 0)))
          .withColumn("list_text", F.coalesce(F.get(F.col("_fields"), 1), F.lit(""))))
    list_text = F.col("list_text")
    tokens_ok = list_text.rlike(_DIGIT_LIST) & F.when(
        list_text.rlike(_LONG_TOKEN), F.forall(_tokens(list_text), is_valid_id)
    ).otherwise(F.lit(True))
    reason = (F.when(F.size("_fields") != 2, F.lit(REASON_FIELD_COUNT))
              .when(~(is_valid_id(F.col("owner_text")) & tokens_ok), F.lit(REASON_BAD_ID)))
    return df.withColumn("reason", reason).drop("_line_nocr", "_fields")


def adjacency_listings(lines: DataFrame) -> DataFrame:
    """Directed listings ``(user_id, friend_id)`` as often as they stand in raw adjacency lines."""
    parsed = _parsed(spread(lines.select("line"))).where(F.col("reason").isNull())
    tokens = (parsed
              .select(id_value(F.col("owner_text")).alias("user_id"),
                      F.explode(F.split("list_text", ",", -1)).alias("_token"))
              .select("user_id", strip_ws(F.col("_token")).alias("_token"))
              .where(F.length("_token") > 0))
    return tokens.select("user_id", id_value(F.col("_token")).alias("friend_id"))


def adjacency_edges(lines: DataFrame) -> DataFrame:
    """Distinct directed listings ``(user_id, friend_id)`` from raw adjacency lines.

    A self-listing stays as a row with ``user_id = friend_id``. The distinct step
    aggregates partially before its shuffle, which is keyed by the whole pair, so a
    hub owner's rows spread over all partitions.
    """
    return adjacency_listings(lines).distinct()


def friend_sets(edges: DataFrame) -> DataFrame:
    """One row per owner: ``friends`` = ascending distinct array of listed ids."""
    return (edges.groupBy("user_id")
            .agg(F.sort_array(F.collect_list("friend_id")).alias("friends")))


def read_adjacency(lines: DataFrame) -> DataFrame:
    """Parse raw adjacency lines into one clean friend set per owner.

    Columns: ``user_id BIGINT, friends ARRAY<BIGINT>``; owners whose set is empty
    have no row.
    """
    return friend_sets(adjacency_edges(lines))


def line_reasons(lines: DataFrame) -> DataFrame:
    """``(file, line_no, reason)`` for every line; the reason is null where the reader uses it."""
    return _parsed(lines).select("file", "line_no", "reason")


def quarantine_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Every distinct ``(file, line_no)`` line the reader does not use, with the reason.

    Only rejected lines are de-duplicated, so the shuffle carries just those.
    """
    return (_parsed(lines)
            .where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason")
            .transform(one_row_per_line))


def lines_without_users(lines: DataFrame, user_ids: Collection[int]) -> DataFrame:
    """``lines`` without the users ``user_ids``, and in ``fate`` what became of each line.

    A line owned by such a user is ``removed``, and so is an unusable line that names one anywhere. Other lines
    that list one lose just those entries and are ``rewritten``; the rest is ``kept`` as it is. The text
    of a removed line is left in place for the caller to drop.
    """
    start = F.length(F.substring_index("line", "\t", 1)) + 2
    listed = F.substring(F.col("line"), start, F.length("line"))
    end = F.regexp_extract(listed, r"\t*\r?\z", 0)
    entries = F.split(F.substring(listed, F.lit(1), F.length(listed) - F.length(end)), ",", -1)
    others = F.filter(entries, lambda t: ~means_one_of(t, user_ids))
    rewritten = F.concat(F.substring(F.col("line"), F.lit(1), start - 1), F.array_join(others, ","), end)
    named = F.exists(F.split("line", "[\t,]", -1), lambda t: means_one_of(t, user_ids))
    owned = means_one_of(F.substring_index("line", "\t", 1), user_ids)
    fate = F.when(owned | (named & F.col("reason").isNotNull()), "removed").when(named, "rewritten").otherwise("kept")
    return _parsed(lines).withColumn("fate", fate).withColumn(
        "line", F.when(F.col("fate") == "rewritten", rewritten).otherwise(F.col("line"))).select(*lines.columns, "fate")


def adjacency_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read adjacency export files (a file or a folder) into ``(file, line_no, line)``.

    The text source has the fixed one-string-column schema; the file path comes from
    the scan's metadata. Line numbers are not tracked for text input (null).
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))

