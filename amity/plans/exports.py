"""Jobs that export tables as text folders and return the written lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.plans import changes, classic
from amity.session import shared_folder
from amity.sources import text


def write_friend_ages_text(spark: SparkSession, data_dir: str, output: str | None = None,
                           mode: str = "errorifexists", files: int | None = None) -> DataFrame:
    """Write friend ages as 'user<TAB>friend<TAB>age' part files to a new folder.

    ``output`` defaults to a fresh folder under the session's shared checkpoint folder.
    An existing folder is refused unless ``mode='overwrite'``. Returns the lines as
    read back from the folder.
    """
    output = output or shared_folder(spark, "friend-ages")
    text.write_lines(text.friend_ages_lines(classic.friend_ages(spark, data_dir)), output,
                     mode=mode, files=files)
    return text.read_lines(spark, output)


def write_adjacency_text(spark: SparkSession, data_dir: str, output: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Write the current friend sets (change log merged) as adjacency text lines.

    Returns ``(user_id, line)`` for the written lines, read back from the folder.
    """
    output = output or shared_folder(spark, "adjacency-text")
    lines = text.adjacency_text_lines(changes.apply_friendship_changes(spark, data_dir))
    text.write_lines(lines.select("line"), output, mode=mode)
    written = text.read_lines(spark, output)
    return written.select(F.split("line", "\t").getItem(0).cast("bigint").alias("user_id"), "line")
