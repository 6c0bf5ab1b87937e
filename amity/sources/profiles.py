"""User-data CSV text: ten comma-separated fields, no quoting, no header.

Fields by position: 1 id, 2 first_name, 3 last_name, 4 street, 5 city, 6 state,
10 dob; 7 to 9 and anything past 10 are ignored, missing fields read as the empty
string. Fields keep their exact text except the id, which is trimmed of characters
up to U+0020 and must be a valid id, otherwise the line is dropped (header lines
included). When an id has several lines, the one whose
(first_name, last_name, street, city, state, dob) is greatest in code-point order
wins, so the result never depends on read order. Spark compares strings by their
UTF-8 bytes, which is code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from amity.functions.ids import drop_final_cr, id_value, is_valid_id, strip_ws
from amity.sources.tables import one_row_per_line

#: Names of the ten CSV fields, in file order.
CSV_FIELDS = ["id", "first_name", "last_name", "street", "city", "state",
              "postcode", "country", "handle", "dob"]
#: Explicit schema for reading the CSV export files; nothing is inferred.
CSV_SCHEMA = StructType([StructField(name, StringType(), True) for name in CSV_FIELDS])
#: Profile columns kept after parsing, in tie-break order.
PROFILE_FIELDS = ["first_name", "last_name", "street", "city", "state", "dob"]

REASON_BAD_ID = "bad_id"
REASON_SHORT = "short"
REASON_LONG = "long"


def split_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(drop_final_cr(F.col("line")), ",", -1)
    cols = {name: F.coalesce(F.get(parts, idx), F.lit(""))
            for idx, name in enumerate(CSV_FIELDS) if name == "id" or name in PROFILE_FIELDS}
    return lines.select("*", F.size(parts).alias("n_fields"),
                        *[c.alias(n) for n, c in cols.items()])


def with_user_id(df: DataFrame) -> DataFrame:
    id_text = strip_ws(F.col("id"))
    return df.withColumn("id_ok", is_valid_id(id_text)).withColumn("user_id", id_value(id_text))


def one_row_per_id(rows: DataFrame) -> DataFrame:
    # max over a struct compares field by field: the greatest line wins. The
    # aggregate is partial before the shuffle, so repeated ids collapse map-side.
    best = F.max(F.struct(*[F.col(c) for c in PROFILE_FIELDS])).alias("best")
    return (rows.groupBy("user_id").agg(best)
            .select("user_id", *[F.col(f"best.{c}").alias(c) for c in PROFILE_FIELDS]))


def read_profiles(lines: DataFrame) -> DataFrame:
    """One profile per valid user id from raw profile lines.

    Columns: ``user_id BIGINT, first_name, last_name, street, city, state, dob`` (strings,
    never null). Re-read copies of a line need no de-duplication: they cannot change
    which line is greatest.
    """
    rows = with_user_id(split_fields(lines.select("line"))).where("id_ok")
    return one_row_per_id(rows)


def _with_reason(lines: DataFrame) -> DataFrame:
    reason = (F.when(~F.col("id_ok"), F.lit(REASON_BAD_ID))
              .when(F.col("n_fields") < 10, F.lit(REASON_SHORT))
              .when(F.col("n_fields") > 10, F.lit(REASON_LONG)))
    return with_user_id(split_fields(lines)).withColumn("reason", reason)


def line_reasons(lines: DataFrame) -> DataFrame:
    """``(file, line_no, reason)`` for every line; the reason is null for a line of ten fields with an id."""
    return _with_reason(lines).select("file", "line_no", "reason")


def quarantine_profile_lines(lines: DataFrame) -> DataFrame:
    """Lines dropped or read only partly: ``bad_id``, ``short`` (< 10 fields), ``long`` (> 10)."""
    return (_with_reason(lines)
            .where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason")
            .transform(one_row_per_line))


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read user-data CSV export files with the explicit ten-string schema.

    Quoting is off and empty fields read as the empty string, so the fields keep
    their exact text; the result has the layout of ``read_profiles``.
    """
    raw = (spark.read
           .schema(CSV_SCHEMA)
           .option("sep", ",")
           .option("quote", "\u0000")
           .option("escape", "\u0000")
           .option("header", "false")
           .option("mode", "PERMISSIVE")
           .option("nullValue", "\u0000null\u0000")
           .option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    rows = raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CSV_FIELDS])
    return one_row_per_id(with_user_id(rows).where("id_ok"))


def profile_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read user-data export files as raw ``(file, line_no, line)`` rows (line_no null)."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.lit(None).cast("bigint").alias("line_no"),
                    F.col("value").alias("line")))


def profiles_from_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One profile per id from user-data export files, with the line rules of
    ``read_profiles`` (lines split at line feeds; a final carriage return dropped)."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("value").alias("line")))
    return read_profiles(lines)
