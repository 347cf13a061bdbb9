"""Checkpoint intermediate results to shared storage, so losing an executor only requires retrying its running tasks."""

from __future__ import annotations

import threading
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contractflow.runtime import checkpoint

# These lookups are joined to the full corpus, which justifies a higher broadcast threshold than Spark's default.
BROADCAST_SETTING = "spark.contractflow.llm.broadcastBytes"
BROADCAST_BYTES = 64 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()


def with_small_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB unless a limit is already configured, and return ``df`` unchanged.

    Spark's default batch size is costly because several copies of each batch are held off-heap and in the Python worker.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, "4m")
    return df


def save(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its shuffle files immediately, since they will not be read again."""
    conf = df.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # A DataFrame captures this setting at creation time, so create a new one.
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return checkpoint(df)


def save_and_sum(df: DataFrame, *exprs: str) -> tuple[Any, ...]:
    """Return the checkpointed ``df`` followed by the sum of each expression in ``exprs``, computed in the same pass."""
    observation = Observation()
    sum_cols = [
        F.expr(f"coalesce(sum({expr}), 0) AS sum{i}") for i, expr in enumerate(exprs)
    ]
    checkpointed_df = save(df.observe(observation, *sum_cols))
    return checkpointed_df, *observation.get.values()


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured ``size_bytes`` is within the broadcast threshold."""
    threshold = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return F.broadcast(df) if size_bytes <= threshold else df


def materialize_lookup(df: DataFrame, row_bytes_expr: int | str) -> DataFrame:
    """Checkpoint ``df`` for a join: broadcast it if small, otherwise rely on a shuffle join with Spark's skew handling."""
    return broadcast_if_small(*save_and_sum(df, str(row_bytes_expr)))


def choose_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return a group count that limits groups to about ``group_size`` and is at least the shuffle partition count."""
    return max(
        -(-total_size // group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


class ScratchStorage:
    """Context manager that checkpoints large temporary results and deletes their files on exit."""

    def __init__(self) -> None:
        self._saved: list[DataFrame] = []

    def save_and_sum(self, df: DataFrame, *exprs: str) -> tuple[Any, ...]:
        result = save_and_sum(df, *exprs)
        self._saved.append(result[0])
        return result

    def save(self, df: DataFrame) -> DataFrame:
        self._saved.append(save(df))
        return self._saved[-1]

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._saved:
            spark = df.sparkSession
            checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
                df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )
