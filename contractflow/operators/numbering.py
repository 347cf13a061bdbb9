"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.text import quoted
from contractflow.runtime import checkpoint


def number_rows(
    df: DataFrame, output_col: str, start: int, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Number all rows from ``start``, sorted by ``order_by``, and return them with the row count.

    If ``order_by`` uniquely identifies each row, the numbering is independent of input partitioning and cluster size.
    """
    return _number_by_partition_offset(
        df.orderBy(*map(quoted, order_by)), output_col, start, "true"
    )


def number_where(
    df: DataFrame, output_col: str, start: int, condition: str
) -> tuple[DataFrame, int]:
    """Number the rows matching ``condition`` in arbitrary order, without a shuffle. Other rows get null."""
    return _number_by_partition_offset(
        df.sortWithinPartitions(F.expr(condition)), output_col, start, condition
    )


def _number_by_partition_offset(
    df: DataFrame, output_col: str, start: int, condition: str
) -> tuple[DataFrame, int]:
    """Index rows within each partition, then offset them by the matching row count of the preceding partitions.

    The indexes are checkpointed with the rows, so executor loss cannot change the numbering. Only one summary row
    per partition is collected to the driver.
    """
    indexed_df = checkpoint(
        df.selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _at"
        )
    )
    stats_df = (
        indexed_df.filter(condition)
        .groupBy("_part")
        .agg(F.expr("min(_at)"), F.expr("count(*)"))
    )
    partition_stats = sorted(stats_df.collect())
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_index, row_count in partition_stats:
        offsets[partition_id] = start + total_rows - first_index
        total_rows += row_count
    offset_expr = f"get(array({', '.join(f'{offset}L' for offset in offsets)}), _part)"
    row_number_expr = (
        f"CASE WHEN {condition} THEN _at + {offset_expr} END AS {quoted(output_col)}"
    )
    return indexed_df.selectExpr("* EXCEPT (_part, _at)", row_number_expr), total_rows
