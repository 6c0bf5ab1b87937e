"""The friendship change log: cleaning, quarantine and lateness.

An event edits only ``user_id``'s own list. Redelivered events are identical rows
with the same ``event_id`` and count once. An event is clean when its action,
trimmed and lower-cased, is ``add`` or ``remove``, its ``friend_id`` is present and
differs from ``user_id``. De-duplication is keyed by ``event_id``, so the hub user
that owns a tenth of the log does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import strip_ws

ACTIONS = ("add", "remove")
REASON_BAD_ACTION = "bad_action"
REASON_NULL_FRIEND = "null_friend"
REASON_SELF = "self"

#: Events received more than this long after they happened are late.
DEFAULT_ALLOWED_LATENESS_HOURS = 48


def normalised_action(col: Column) -> Column:
    return F.lower(strip_ws(col))


def _reject_reason() -> Column:
    action = normalised_action(F.col("action"))
    return (F.when(F.col("action").isNull() | ~action.isin(*ACTIONS), F.lit(REASON_BAD_ACTION))
            .when(F.col("friend_id").isNull(), F.lit(REASON_NULL_FRIEND))
            .when(F.col("friend_id") == F.col("user_id"), F.lit(REASON_SELF)))


def _distinct_events(changes: DataFrame) -> DataFrame:
    cols = ["event_id", "user_id", "friend_id", "action", "event_time", "ingest_time"]
    return changes.select(*cols).dropDuplicates(["event_id"])


def usable_events(changes: DataFrame) -> DataFrame:
    """Events that can be applied, as often as they were delivered, action normalised to ``add`` / ``remove``."""
    return (changes.where(_reject_reason().isNull())
            .select("event_id", "user_id", "friend_id",
                    normalised_action(F.col("action")).alias("action"),
                    "event_time", "ingest_time"))


def clean_friendship_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct clean event, action normalised to ``add`` / ``remove``."""
    return usable_events(_distinct_events(changes))


def event_reasons(changes: DataFrame) -> DataFrame:
    """``(event_id, reason)`` for every received event; the reason is null for a clean one."""
    return changes.select("event_id", _reject_reason().alias("reason"))


def friendship_change_quarantine(changes: DataFrame) -> DataFrame:
    """One row per distinct event that cannot be applied, with the first failing reason."""
    events = _distinct_events(changes)
    return (events.withColumn("reason", _reject_reason())
            .where(F.col("reason").isNotNull())
            .select("event_id", "user_id", "friend_id", "action", "reason"))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(time: Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(3_600_000_000)))


def lateness_seconds(event_time: Column, ingest_time: Column) -> Column:
    """Whole seconds from event to ingest, rounded down."""
    micros = F.unix_micros(ingest_time) - F.unix_micros(event_time)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def is_late(event_time: Column, ingest_time: Column,
            hours: int = DEFAULT_ALLOWED_LATENESS_HOURS) -> Column:
    micros = F.unix_micros(ingest_time) - F.unix_micros(event_time)
    return micros > F.lit(hours * 3600 * 1_000_000)


def late_friendship_changes(clean: DataFrame,
                            hours: int = DEFAULT_ALLOWED_LATENESS_HOURS) -> DataFrame:
    """Clean events received more than ``hours`` after they happened."""
    return (clean.where(is_late(F.col("event_time"), F.col("ingest_time"), hours))
            .select("event_id", "user_id", "event_time", "ingest_time",
                    lateness_seconds(F.col("event_time"), F.col("ingest_time"))
                    .alias("lateness_seconds")))


#: Schema of the friendship change log, for streaming file sources.
CHANGES_SCHEMA = (
    "event_id BIGINT, user_id BIGINT, friend_id BIGINT, action STRING, "
    "event_time TIMESTAMP, ingest_time TIMESTAMP, device STRING, note STRING")

#: Schema of the pair lookup requests, for streaming file sources.
PAIR_LOOKUPS_SCHEMA = (
    "request_id BIGINT, user1 BIGINT, user2 BIGINT, requested_at TIMESTAMP, channel STRING")
