"""Deduplication by business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.text import quote_identifiers, quoted
from contractflow.operators.lookup import as_lookup, checkpoint_lookup


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key. ``order_by`` must break all ties between distinct rows of a key.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*map(quoted, keys))
    if len(order_by) == 1:
        # Aggregate each column separately so Spark can hash-aggregate fixed-width values and prune unused columns.
        latest_df = grouped.agg(
            *(
                F.expr(f"max_by({name}, {quote_identifiers(order_by)}) AS {name}")
                for name in map(quoted, value_columns)
            )
        )
    else:
        latest_expr = F.expr(
            f"max_by(struct({quote_identifiers(value_columns)}), struct({quote_identifiers(order_by)})) AS _winner"
        )
        latest_df = grouped.agg(latest_expr).selectExpr(*map(quoted, keys), "_winner.*")
    return latest_df.selectExpr(*map(quoted, df.columns))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming its rows are identical. Only keys and duplicate rows are shuffled."""
    duplicate_keys_df, duplicate_key_count = checkpoint_lookup(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_key_count:
        return df
    return df.join(duplicate_keys_df, key, "left_anti").union(
        df.join(duplicate_keys_df, key, "left_semi").dropDuplicates([key])
    )


def split_superseded(
    facts_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a final table into current records (highest ``id`` per key) and superseded records.

    Duplicate keys are rare in a final table, so the lookup contains only those keys.
    """
    key_stats_df = facts_df.groupBy(*map(quoted, keys)).agg(
        F.expr("count(*) AS _copies"), F.expr("max(id) AS _highest")
    )
    duplicate_keys_df = as_lookup(key_stats_df.filter("_copies > 1").drop("_copies"))
    joined_df = facts_df.join(duplicate_keys_df, list(keys), "left")
    columns = list(map(quoted, facts_df.columns))
    is_superseded = F.expr("coalesce(id < _highest, false)")
    return joined_df.filter(~is_superseded).selectExpr(*columns), joined_df.filter(
        is_superseded
    ).selectExpr(*columns)


def get_current_records(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current record (highest ``id``) for each key of a final table.

    Duplicate keys are rare in a final table, so they are detected by hash and only rows sharing a hash are compared.
    """
    hashed_df = facts_df.selectExpr(
        "*", f"xxhash64({quote_identifiers(keys)}) AS _hash"
    )
    duplicate_hashes_df, duplicate_hash_count = checkpoint_lookup(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if not duplicate_hash_count:
        return facts_df
    unique_df, candidates_df = (
        hashed_df.join(duplicate_hashes_df, "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(get_latest_records(candidates_df, keys, ["id"]))
