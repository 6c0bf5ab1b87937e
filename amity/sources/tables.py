"""Loading the raw Parquet tables of a data folder.

Each raw table keeps the text exactly as the jobs receive it: ``adjacency_lines``
and ``profile_lines`` hold one row per line of the export files,
``friendship_changes`` the change log and ``pair_lookups`` the lookup requests.
Only the needed columns are selected, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ADJACENCY_LINES = "adjacency_lines"
PROFILE_LINES = "profile_lines"
FRIENDSHIP_CHANGES = "friendship_changes"
PAIR_LOOKUPS = "pair_lookups"


#: Session setting: how many tasks should parse adjacency text; unset keeps the scan's own.
PARSE_TASKS = "spark.amity.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows over ``spark.amity.parseTasks`` tasks where the session sets it.

    A small table stored as one row group is read by one task, and parsing its text then
    uses one core. Large tables scan in many tasks and should not be moved first.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """Drop re-read copies of numbered lines; lines without a number all stay."""
    unnumbered = F.when(F.col("line_no").isNull(), F.monotonically_increasing_id())
    return lines.withColumn("_own", unnumbered).dropDuplicates(["file", "line_no", "_own"]).drop("_own")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one raw table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, ADJACENCY_LINES, "file", "line_no", "line")


def profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, PROFILE_LINES, "file", "line_no", "line")


def friendship_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, FRIENDSHIP_CHANGES)


def pair_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, PAIR_LOOKUPS)
