"""Skew-tolerant window operations for groups that may be too large for one task.

A window function processes each group in a single task, so it is applied directly only to small groups. Groups with
more than ``skew_threshold`` rows are range-partitioned into slices of similar size. Each slice is scanned separately,
and one or two summary rows per slice propagate state across slice boundaries. Both paths produce identical results.

In all functions, ``keys`` and ``order_by`` must be non-null, and rows are deduplicated on their combination.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.text import quote_identifiers
from contractflow.runtime import checkpoint, create_local_df

SKEW_THRESHOLD_ROWS = 50_000


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str | None = None
) -> str:
    frame_clause = f" ROWS BETWEEN {frame}" if frame else ""
    return f"OVER (PARTITION BY {quote_identifiers(partition_by)} ORDER BY {quote_identifiers(order_by)}{frame_clause})"


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    skew_threshold: int,
    apply_window: Callable[[DataFrame, list[str]], DataFrame],
    merge_slices: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Run ``apply_window`` on small groups and on slices of skewed groups, then combine slices with ``merge_slices``.

    Only the largest few groups per shuffle partition can exceed the average task size, so only those count as skewed.
    This bounds the skewed keys and the slice summaries by the number of partitions, so both can be broadcast.
    """
    spark, keys, row_keys = df.sparkSession, list(keys), [*keys, *order_by]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    large_groups_df = df.groupBy(*keys).count().filter(f"count > {skew_threshold}")
    skewed_keys = (
        large_groups_df.orderBy(F.desc("count")).select(*keys).take(4 * num_partitions)
    )
    skewed_keys_df = F.broadcast(
        create_local_df(spark, skewed_keys, df.select(*keys).schema)
    )
    unskewed_df = apply_window(
        df.join(skewed_keys_df, keys, "left_anti")
        .repartition(*keys)
        .dropDuplicates(row_keys),
        keys,
    )
    if not skewed_keys:
        return unskewed_df
    skewed_df = (
        df.join(skewed_keys_df, keys, "left_semi")
        .dropDuplicates(row_keys)
        .repartitionByRange(num_partitions, *row_keys)
    )
    # Range boundaries can change between actions, so checkpoint the slices before reusing them.
    sliced_df = checkpoint(
        apply_window(
            skewed_df.selectExpr("*", "spark_partition_id() AS _slice"),
            [*keys, "_slice"],
        )
    )
    return unskewed_df.unionByName(
        merge_slices(sliced_df, [*keys, "_slice"]).select(*unskewed_df.columns)
    )


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the last non-null value in the group."""

    def apply_window(input_df: DataFrame, partition_by: list[str]) -> DataFrame:
        running_window = _over_clause(
            partition_by, order_by, "UNBOUNDED PRECEDING AND CURRENT ROW"
        )
        return input_df.withColumn(
            column, F.expr(f"last({column}, true) {running_window}")
        )

    def merge_slices(sliced_df: DataFrame, slice_keys: list[str]) -> DataFrame:
        preceding_window = _over_clause(
            keys, ["_slice"], "UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        last_values_df = sliced_df.groupBy(*slice_keys).agg(
            F.expr(f"max_by({column}, struct({quote_identifiers(order_by)})) AS _end")
        )
        carryover_df = last_values_df.selectExpr(
            *slice_keys, f"last(_end, true) {preceding_window} AS _carried"
        )
        return sliced_df.join(F.broadcast(carryover_df), slice_keys).withColumn(
            column, F.coalesce(column, "_carried")
        )

    return _scan(df, keys, order_by, skew_threshold, apply_window, merge_slices)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    lookback: int,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``previous``, an array of up to ``lookback`` preceding values of ``column`` in the group, oldest first.

    ``column`` must be non-null.
    """
    lookback_frame = f"{lookback} PRECEDING AND 1 PRECEDING"

    def apply_window(input_df: DataFrame, partition_by: list[str]) -> DataFrame:
        return input_df.selectExpr(
            "*",
            f"collect_list({column}) {_over_clause(partition_by, order_by, lookback_frame)} AS previous",
        )

    def merge_slices(sliced_df: DataFrame, slice_keys: list[str]) -> DataFrame:
        tail_expr = f"max_by(array_append(previous, {column}), struct({quote_identifiers(order_by)})) AS _tail"
        preceding_expr = f"flatten(collect_list(_tail) {_over_clause(keys, ['_slice'], lookback_frame)})"
        carryover_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(F.expr(tail_expr))
            .selectExpr(*slice_keys, f"{trim_to_lookback(preceding_expr)} AS _carried")
        )
        joined_df = sliced_df.join(F.broadcast(carryover_df), slice_keys)
        return joined_df.withColumn(
            "previous", F.expr(trim_to_lookback("concat(_carried, previous)"))
        )

    def trim_to_lookback(array_expr: str) -> str:
        return f"reverse(slice(reverse({array_expr}), 1, {lookback}))"

    return _scan(df, keys, order_by, skew_threshold, apply_window, merge_slices)


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing consecutive rows with equal ``tracked_cols`` into one version.

    The first ``order_by`` column is the effective time. The result has the keys, a 1-based ``version``, the tracked
    columns, the version's row count as ``deliveries``, ``valid_from`` and ``valid_to`` (null for the current version).
    """

    def apply_window(input_df: DataFrame, partition_by: list[str]) -> DataFrame:
        window = _over_clause(partition_by, order_by)
        return (
            input_df.selectExpr(
                *partition_by,
                *order_by,
                f"struct({quote_identifiers(tracked_cols)}) AS _values",
            )
            .selectExpr(
                "*",
                f"row_number() {window} AS _at",
                f"count(*) {_over_clause(partition_by, order_by, 'UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')} AS _rows",
                f"lag(_values) {window} <=> _values AS _same",
            )
            .filter("NOT _same")
            .selectExpr(
                *partition_by,
                f"row_number() {window} AS version",
                "_values",
                f"coalesce(lead(_at) {window}, _rows + 1) - _at AS deliveries",
                f"{order_by[0]} AS valid_from",
                f"lead({order_by[0]}) {window} AS valid_to",
            )
        )

    def merge_slices(sliced_df: DataFrame, slice_keys: list[str]) -> DataFrame:
        # Only a slice's first and last versions can span a slice boundary. Interior versions just need renumbering.
        is_boundary = "version = 1 OR valid_to IS NULL"
        window = _over_clause(keys, ["_slice", "version"])
        boundary_df = (
            sliced_df.filter(is_boundary)
            .selectExpr(
                "*",
                f"if(version > 1, version - 1, if(lag(_values) {window} <=> _values, 0, 1)) AS _opened",
                f"coalesce(valid_to, lead(valid_from) {window}) AS _until",
            )
            .selectExpr("*", f"CAST(sum(_opened) {window} AS int) AS _overall")
        )
        merged_df = boundary_df.groupBy(*keys, F.expr("_overall AS version")).agg(
            F.expr("first(_values) AS _values"),
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(_until, _slice) AS valid_to"),
        )
        offsets_df = F.broadcast(
            boundary_df.filter("version = 1").selectExpr(
                *slice_keys, "_overall - 1 AS _shift"
            )
        )
        interior_df = (
            sliced_df.filter(f"NOT ({is_boundary})")
            .join(offsets_df, slice_keys)
            .withColumn("version", F.expr("version + _shift"))
        )
        return merged_df.unionByName(interior_df.select(*merged_df.columns))

    versions_df = _scan(df, keys, order_by, skew_threshold, apply_window, merge_slices)
    return versions_df.selectExpr(
        *keys, "version", "_values.*", "deliveries", "valid_from", "valid_to"
    )
