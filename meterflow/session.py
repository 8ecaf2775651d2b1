"""Session helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Readings carry UTC wall-clock text and days are UTC days; timestamps are
    parsed with an explicit offset, but shown and collected in the session
    zone, so jobs pin it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, state tables and lineage cuts live below it, never
    in a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example on the cluster's object store)"
            )
        # A single-machine session: its own disk is shared by every task.
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/meterflow/{purpose}/{uuid.uuid4().hex}"


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of each query as it ends.

    Otherwise they stay until the driver collects its garbage, and a job of many
    queries holds the shuffles of all of them on disk at once.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


#: Records for one task to sort. A task needs about half a kilobyte for each.
TASK_RECORDS = 250_000


def spread(df: DataFrame, records: int, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys``, for steps that sort its ``records`` rows.

    Spark sizes tasks by the compressed bytes they read. Sensor records shrink to a
    few bytes there and take many times as much once decoded, so the number of tasks
    follows from the number of records instead. Few records are left to Spark.
    """
    tasks = records // TASK_RECORDS + 1
    return df.repartition(tasks, *keys) if tasks > 8 else df.repartition(*keys)


def run_together(*writes: Callable[[], object]) -> None:
    """Run independent writes at the same time, so that small ones don't leave
    the cluster idle in turn. Fails if one of them does, after all have ended."""
    if writes:
        with ThreadPoolExecutor(len(writes)) as pool:
            ended = [pool.submit(w) for w in writes]
        for e in ended:
            e.result()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from there.

    Reliable checkpoints survive the loss of executors; local checkpoints do
    not, so they are never used.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/meterflow/rdd")
    return df.checkpoint(eager=True)
