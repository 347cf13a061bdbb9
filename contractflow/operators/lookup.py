"""Helpers for preparing the lookup side of a join whose large side may be skewed.

A derived lookup, such as an aggregate, causes two problems. Spark cannot tell that it is small, so it shuffles the
large side. It is also already partitioned by the join key, which prevents adaptive query execution (AQE) from
splitting skewed partitions. Checkpointing fixes both: it gives Spark the size and discards the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from contractflow.functions.text import quoted
from contractflow.runtime import checkpoint_with_metrics


def _get_broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a file scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def as_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for a lookup join, unless its estimated size is already within the broadcast threshold."""
    return (
        df
        if estimated_bytes(df) <= _get_broadcast_threshold(df)
        else checkpoint_lookup(df)[0]
    )


def checkpoint_lookup(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count.

    A broadcast hint is added only if the measured size is within the session's threshold. Larger lookups use a
    shuffle join, where AQE splits the skewed partitions.
    """
    checkpointed_df, (row_count, size_bytes) = checkpoint_with_metrics(
        df, "count(*)", f"coalesce(sum({row_bytes_expr(df)}), 0)"
    )
    return broadcast_if_small(checkpointed_df, size_bytes), row_count


def row_bytes_expr(df: DataFrame) -> str:
    """Build a SQL expression that estimates the in-memory size of a row of ``df`` in bytes."""
    variable_size_exprs = [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType)
        or not isinstance(field.dataType, AtomicType)
    ]
    return " + ".join([f"{8 * (len(df.columns) + 1)}L", *variable_size_exprs])


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    return F.broadcast(df) if measured_bytes <= _get_broadcast_threshold(df) else df
