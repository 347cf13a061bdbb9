"""Spark session settings and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default run time. Results never depend on the wall clock, which keeps runs reproducible.
RUN_TIME = datetime(2026, 1, 15, 12)

UTC_JVM_OPTION = "-Duser.timezone=UTC"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.defaultJavaOptions": UTC_JVM_OPTION,
    "spark.executor.defaultJavaOptions": UTC_JVM_OPTION,
    # Split skewed join keys across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The library also works with your own session."""
    builder = SparkSession.builder.appName("contractflow").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    The value is visible to other threads sharing the session, so use this only for settings that don't affect results.
    """
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``. Only local mode may do without it."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="contractflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, giving Spark accurate size statistics.

    Use this instead of ``checkpoint`` in loops. A checkpoint inherits Spark's size estimate, which the joins in each
    iteration multiply until computing the estimate takes longer than the query itself.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "pass")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``rows`` and evaluate the aggregates in ``metric_exprs`` during the same pass."""
    return _save_with_metrics(checkpoint, rows, metric_exprs)


def store_with_metrics(
    rows: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, list[Any]]:
    return _save_with_metrics(store, rows, metric_exprs)


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame], rows: DataFrame, metric_exprs: Sequence[str]
) -> tuple[DataFrame, list[Any]]:
    observation = Observation()
    metric_cols = [
        F.expr(expr).alias(f"m{index}") for index, expr in enumerate(metric_exprs)
    ]
    saved_df = save(rows.observe(observation, *metric_cols))
    return saved_df, list(observation.get.values())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish before raising the first error, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local records, such as log lines. Uses Arrow to avoid starting Python workers."""
    struct_type = to_struct_type(schema)
    record_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )
