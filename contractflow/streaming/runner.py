"""Read landing directories as streams and run a handler on each micro-batch.

The streams have no watermark, so late rows are never dropped. Spark may reprocess a micro-batch after a restart, so
every handler is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contractflow.operators.lookup import checkpoint_lookup, estimated_bytes
from contractflow.runtime import checkpoint, create_local_df
from contractflow.sinks.files import FileSystemClient
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.tables import SCHEMAS, read_table

# Minimum number of micro-batches per replay, and the approximate maximum input size of a micro-batch in bytes.
REPLAY_INCREMENTS = 2
INCREMENT_BYTES = 64 << 30
_FILE_BYTES = 64 << 20

# Live monitors partition by day. Replays cover years per micro-batch, so they use coarser partitions.
REPLAY_DAYS_PER_PARTITION = 28


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    bytes_per_increment: int = INCREMENT_BYTES,
) -> DataFrame:
    """Stream the immutable Parquet files in ``folder`` using the declared schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_increment)
        .parquet(folder)
    )


def replay_table(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    consumer: str,
    increments: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay a stored table as a stream, delivering each row to the ``consumer`` job once across all its runs.

    A table's files may be rewritten or split between runs, causing a file stream to miss or duplicate rows. New rows
    are therefore appended to the consumer's inbox in files of bounded size, and the inbox is streamed instead. Rows
    keep their storage order, which avoids a shuffle.
    """
    spark = warehouse.spark
    inbox = warehouse.path(f"landing/inbox/{consumer}")
    source_df = read_table(spark, data_dir, name)
    key = source_df.columns[0]
    pending_df = source_df
    pending_fraction = 1.0
    if FileSystemClient(spark, inbox).exists(inbox):
        pending_df, pending_fraction = _find_pending_rows(
            source_df, spark.read.schema(SCHEMAS[name]).parquet(inbox), key
        )
    if pending_fraction:
        num_full_files = math.ceil(
            estimated_bytes(source_df) * pending_fraction / increments / _FILE_BYTES
        )
        num_files = increments * max(
            num_full_files, spark.sparkContext.defaultParallelism
        )
        pending_df.write.option(
            "maxRecordsPerFile", math.ceil(pending_df.count() / num_files)
        ).mode("append").parquet(inbox)

    inbox_df = spark.read.schema(SCHEMAS[name]).parquet(inbox)
    num_batches = max(increments, estimated_bytes(inbox_df) / INCREMENT_BYTES)
    files_per_batch = math.ceil(len(inbox_df.inputFiles()) / num_batches) or 1
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )


def _find_pending_rows(
    source_df: DataFrame, inbox_df: DataFrame, key: str
) -> tuple[DataFrame, float]:
    """Return the multiset difference of ``source_df`` and ``inbox_df``, and its approximate fraction of the source.

    Rows with the same key are exact duplicates, so comparing keys is sufficient.
    """
    deltas_by_key = (
        source_df.selectExpr(key, "1 AS _missing")
        .union(inbox_df.selectExpr(key, "-1"))
        .groupBy(key)
    )
    missing_df, num_keys = checkpoint_lookup(
        deltas_by_key.agg(F.expr("sum(_missing) AS _missing")).filter("_missing > 0")
    )
    if not num_keys:
        return source_df, 0.0
    pending_df = (
        source_df.join(missing_df, key)
        .dropDuplicates([key])
        .selectExpr("*", "explode(sequence(1, _missing)) AS _turn")
    )
    return (
        checkpoint(pending_df.drop("_missing", "_turn")),
        num_keys / source_df.count(),
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and a label that is stable across retries.

    The query resumes from the checkpoint for ``name``. ``every`` is the trigger interval, such as "1 minute"; if
    omitted, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The streaming session may have AQE disabled. The union rebinds the batch to the warehouse's session.
        handler(
            create_local_df(warehouse.spark, [], batch_df.schema).unionByName(batch_df),
            f"{name} {batch_id}",
        )

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"streams/{name}")
    ).start()
