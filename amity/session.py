"""Session settings and shared-storage folders.

``build_session`` gives the settings the jobs are designed for: adaptive query
execution with skew-join splitting (hub users make a few join keys very hot),
partition coalescing, UTC timestamps and no web UI.

Jobs that write intermediate tables or keep streaming checkpoints put them under the
session's ``spark.checkpoint.dir``, which on a cluster names shared storage that every
executor and the driver can reach. ``shared_folder`` returns a fresh, unique path there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "amity",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Raises if the session names none: on a cluster a machine-local folder would be
    invisible to other executors, so the caller must configure shared storage.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder (not created)."""
    return f"{checkpoint_root(spark)}/amity-{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder now and continue from there.

    Later stages read the result instead of computing it again, and a lost executor
    recovers it from shared storage. A join with a saved table also starts from a plain
    scan on that side, which lets the planner split the rows of a very frequent key.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, purpose: str = "round") -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and read it from there.

    For loops of many rounds. A checkpoint keeps what the planner has worked out about its columns,
    and that can double from round to round until planning takes all the time; a file starts afresh.
    """
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
