"""Sharding that preserves the source distribution via proportional stratified interleaving. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.text import quoted
from contractflow.llm.scratch import materialize_lookup, save
from contractflow.operators.numbering import number_rows


def assign_shards(
    docs_df: DataFrame, num_shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns to ``docs_df``, both zero-based and contiguous.

    Rows in each stratum are randomly ordered using ``seed`` and ranked. Row r of n gets the fraction (r + phase) / n,
    where the seeded per-stratum phase prevents small strata from clustering at the midpoint. After sorting by
    fraction, every contiguous range matches the overall distribution. The sorted rows are split into shards whose row
    counts differ by at most one. Both rankings use range partitioning, so a large stratum is spread across many tasks.

    The result depends on ids, strata and seed, not on input order or text. Null is a valid stratum and a valid id.
    Rows with the same stratum and id get adjacent ranks in arbitrary order. Existing ``shard`` and ``slot`` columns
    are overwritten and all others are preserved. Empty input returns no rows, and some shards are empty if there are
    fewer rows than shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    payload_df = docs_df.drop("shard", "slot")
    keyed_df = docs_df.select(
        F.struct(*map(quoted, payload_df.columns)).alias("row"),
        F.xxhash64(F.lit(seed), quoted(stratify_by)).alias("stratum"),
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("draw"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ranked_df, num_rows = number_rows(
        save(keyed_df), "number", 0, ["stratum", "draw", "tie"]
    )
    stratum_stats_df = ranked_df.groupBy("stratum").agg(
        F.expr("min(number) AS first"), F.expr("count(*) AS size")
    )
    phase_expr = f"(pmod(stratum, {2**30}) + 0.5D) / {2**30}"
    fractions_df = ranked_df.join(
        materialize_lookup(stratum_stats_df, 32), "stratum"
    ).selectExpr("row", "number", f"(number - first + {phase_expr}) / size AS fraction")
    interleaved_df, _ = number_rows(fractions_df, "place", 0, ["fraction", "number"])
    sharded_df = interleaved_df.selectExpr(
        "row", "place", f"place * {num_shards} div {max(num_rows, 1)} AS shard"
    )
    slot_expr = (
        f"place - (shard * {num_rows} + {num_shards - 1}) div {num_shards} AS slot"
    )
    return sharded_df.selectExpr("row.*", "CAST(shard AS int) AS shard", slot_expr)


def write_shards(
    docs_df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    stratify_by: str = "source",
) -> None:
    """Write Parquet partitioned by shard to ``path``, which must not exist yet. Each file is sorted by slot."""
    sharded_df = assign_shards(
        docs_df, num_shards, seed, stratify_by
    ).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
