"""Global ordering: top-k reports and positions in text-key order.

``top_k`` plans as ``TakeOrderedAndProject``: each partition keeps its own k best
rows and only those meet in one task, so no full sort and no single-reducer
shuffle of the whole table happens.

``text_key_positions`` numbers every row in a global order without moving the
table into one partition: rows are range-partitioned and sorted, each partition
counts its rows, and the (one row per partition) offsets are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (ties cut by the order itself), with a 1-based rank."""
    best = df.orderBy(*order).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def text_key(*cols: str) -> Column:
    """The comma-joined decimal text of the key columns, as the text exports write it."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def sort_by_text_key(df: DataFrame, *cols: str) -> DataFrame:
    """Order rows by their text key in byte order ('1,10' before '1,2')."""
    return df.orderBy(text_key(*cols))


def text_key_positions(df: DataFrame, key_cols: list[str], position_col: str = "position",
                       partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row when text keys are sorted in byte order.

    Keys must be distinct. The sorted, numbered table is checkpointed to the session's
    checkpoint folder so the ids assigned inside each partition are fixed before the
    partition offsets are added.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", F.encode(text_key(*key_cols), "UTF-8"))
    numbered = (keyed.repartitionByRange(n_parts, "_key")
                .sortWithinPartitions("_key")
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mid").alias("_first"))
    # One row per partition: a bounded table, so ordering it in one task is cheap.
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", "_first", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(position_col,
                        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_key", "_pid", "_mid", "_first", "_offset"))


def positions_within(df: DataFrame, group_col: str, order_col: str,
                     position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group, ordered by ``order_col``.

    Like ``text_key_positions`` but per group, and without a window over a whole
    group: rows are range-partitioned on (group, order), each partition counts its
    rows per group, and offsets from earlier partitions are added (a table of at most
    partitions x groups rows).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n_parts, group_col, order_col)
                .sortWithinPartitions(group_col, order_col)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("_pid", group_col).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(
            Window.partitionBy(group_col).orderBy("_pid")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (numbered.join(offsets.select("_pid", group_col, "_first", "_offset"),
                          ["_pid", group_col])
            .withColumn(position_col,
                        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_pid", "_mid", "_first", "_offset"))
