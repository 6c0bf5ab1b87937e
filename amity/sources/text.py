"""Writing and reading the tab-separated text layouts.

Writers go to a new folder of text part files and, by default, refuse a folder
that already exists. Readers take every part file of a folder, with explicit
schemas and quoting turned off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from amity.functions.ids import id_value, strip_ws

FRIEND_AGES_SCHEMA = StructType([
    StructField("user_id", LongType(), True),
    StructField("friend_id", LongType(), True),
    StructField("friend_age", IntegerType(), True),
])

YOUNGEST_SCHEMA = StructType([
    StructField("user_id", LongType(), True),
    StructField("name", StringType(), True),
    StructField("address", StringType(), True),
    StructField("friend_id", LongType(), True),
    StructField("friend_age", IntegerType(), True),
])


def tab_line(*cols: Column) -> Column:
    """Tab-joined text of the columns; a null value becomes an empty field."""
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                single_file: bool = False, files: int | None = None) -> None:
    """Write a one-string-column DataFrame as text part files in a new folder.

    ``mode='errorifexists'`` refuses an existing folder; ``'overwrite'`` replaces it.
    ``single_file`` writes one part (for short reports such as a top ten);
    ``files`` asks for that many part files.
    """
    out = lines.select(F.col(lines.columns[0]).alias("value"))
    if single_file:
        out = out.coalesce(1)
    elif files:
        out = out.repartition(files)
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, single_file: bool = False,
                mode: str = "errorifexists", files: int | None = None) -> None:
    """Write every column of ``df`` as tab-separated text lines (nulls as empty fields)."""
    write_lines(df.select(tab_line(*[F.col(c) for c in df.columns]).alias("line")), path,
                mode=mode, single_file=single_file, files=files)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every part file in a folder, as ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_tab_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a tab-separated table folder with an explicit schema; empty fields are null."""
    return (spark.read.schema(schema)
            .option("sep", "\t")
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("header", "false")
            .option("mode", "FAILFAST")
            .csv(path))


def friend_ages_lines(friend_ages: DataFrame) -> DataFrame:
    """'user<TAB>friend<TAB>age' per row (nothing after the second tab for a null age)."""
    return friend_ages.select(
        tab_line(F.col("user_id"), F.col("friend_id"), F.col("friend_age")).alias("line"))


def adjacency_text_lines(sets: DataFrame) -> DataFrame:
    """'owner<TAB>f1,f2' per friend set, ids ascending, no trailing comma."""
    return sets.select(
        "user_id",
        F.concat(F.col("user_id").cast("string"), F.lit("\t"),
                 F.array_join(F.transform(F.array_sort("friends"), lambda x: x.cast("string")),
                              ",")).alias("line"))


def parse_mutual_friends_lines(lines: DataFrame) -> DataFrame:
    """Parse 'a,b<TAB>m1,m2,' lines into ``(user_a, user_b, mutual_friends)``.

    The pair is ordered numerically and blank tokens (the trailing comma) are ignored.
    """
    fields = F.split(F.col("line"), "\t", -1)
    pair = F.split(F.get(fields, 0), ",", -1)
    x = id_value(strip_ws(F.get(pair, 0)))
    y = id_value(strip_ws(F.get(pair, 1)))
    tokens = F.filter(F.transform(F.split(F.coalesce(F.get(fields, 1), F.lit("")), ",", -1),
                                  strip_ws), lambda t: F.length(t) > 0)
    return lines.select(
        F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b"),
        F.array_sort(F.transform(tokens, id_value)).alias("mutual_friends"))


def read_mutual_friends_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved mutual-friends text result (every part file of the folder)."""
    return parse_mutual_friends_lines(read_lines(spark, path))
