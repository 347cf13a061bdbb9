"""Upsert operations for DataFrames, target tables and the source dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from contractflow.functions.text import quote_identifiers, literal, quoted
from contractflow.operators.conform import union_by_name
from contractflow.operators.dedupe import get_latest_records
from contractflow.operators.lookup import broadcast_if_small, row_bytes_expr
from contractflow.operators.numbering import number_rows, number_where
from contractflow.runtime import run_concurrently
from contractflow.sinks.table import SALT_COLUMN, Table

# Business keys with at least this many stored rows are treated as hot keys and merged separately.
HOT_KEY_ROWS = 1000


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``: replace matching rows, insert new ones and keep the rest.

    Columns missing from ``updates_df`` keep their existing values.
    """
    unchanged_df = target_df.join(updates_df, list(keys), "left_anti")
    target_only_cols = [
        name for name in target_df.columns if name not in updates_df.columns
    ]
    if target_only_cols:
        updates_df = updates_df.join(
            target_df.select(*map(quoted, [*keys, *target_only_cols])),
            list(keys),
            "left",
        )
    return updates_df.unionByName(unchanged_df)


def filter_new_rows(
    table: Table, df: DataFrame, key: str, min_key: int | None, max_key: int | None
) -> DataFrame:
    """Return the rows whose integer ``key`` is not in the table. Keys must lie between ``min_key`` and ``max_key``.

    The bounds are pushed down to the scan. If keys are assigned in arrival order, file statistics skip older files.
    """
    if min_key is None:
        return df
    return df.join(
        table.read()
        .filter(f"{key} BETWEEN {min_key} AND {max_key}")
        .select(key)
        .distinct(),
        key,
        "left_anti",
    )


def highest_id(table: Table) -> int:
    """Return the highest id in use, or 0.

    Writers commit it as a table property with their rows, so only externally written data needs a scan.
    """
    if "highest_id" in table.properties:
        return table.properties["highest_id"]
    return table.read().selectExpr("coalesce(max(id), 0)").first()[0]


@dataclass(frozen=True)
class MergeResult:
    """Business key counts for a merge: ``merged`` counts all staged keys and ``inserted`` counts the new ones."""

    merged: int
    inserted: int


def merge_into(
    table: Table,
    staged_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    update_if: str = "true",
    on_update: Mapping[str, str] | None = None,
    **properties: Any,
) -> MergeResult:
    """Atomically merge staged rows into a table with an ``id`` column.

    Each key's latest staged row by ``order_by`` overwrites the key's stored rows, nulls included, or is inserted
    with the next available id. Existing ids and unstaged columns never change, and no rows are deleted. Only the
    partitions containing staged rows are read and rewritten, so the partition must depend only on ``keys``. Their
    rows are shuffled once, because changes are applied in the task that writes them.

    ``update_if`` and the column expressions in ``on_update`` can refer to ``stored.<column>`` and
    ``staged.<column>``. ``properties`` are committed together with the rows.
    """
    keys = list(keys)
    affected_partitions, max_id = run_concurrently(
        table.spark, lambda: table.partitions_of(staged_df), lambda: highest_id(table)
    )
    stored_df = table.read(affected_partitions)
    changes_df, inserted_count, metrics = _compute_changes(
        stored_df,
        get_latest_records(staged_df, keys, order_by),
        table,
        keys,
        max_id + 1,
    )

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        if name == "id" or name in keys or name not in changes_df.columns:
            return f"stored.{column}"
        update_expr = (on_update or {}).get(name, f"staged.{column}")
        return f"if(staged._staged AND ({update_if}), {update_expr}, stored.{column}) AS {column}"

    change_dfs = [
        changes_df.filter("_stored IS NULL").selectExpr(
            "* EXCEPT (_staged, _stored)", f"0 AS {SALT_COLUMN}"
        ),
        changes_df.filter(f"_stored < {HOT_KEY_ROWS}").selectExpr(
            "* EXCEPT (_stored)", f"0 AS {SALT_COLUMN}"
        ),
    ]
    if metrics["hot_bytes"]:
        # Hot keys are few, so broadcast their changes to avoid a shuffle. Salting spreads the write across tasks.
        hot_keys_df = broadcast_if_small(
            changes_df.filter(f"_stored >= {HOT_KEY_ROWS}"), metrics["hot_bytes"]
        )
        join_condition = F.expr(
            " AND ".join(f"stored.{quoted(key)} = staged.{quoted(key)}" for key in keys)
        )
        salt_expr = f"pmod(hash(stored.id), 8 * {table.spark.conf.get('spark.sql.shuffle.partitions')}) AS {SALT_COLUMN}"
        joined_df = stored_df.alias("stored").join(
            hot_keys_df.alias("staged"), join_condition
        )
        change_dfs.append(
            joined_df.selectExpr(*map(build_merge_expr, table.schema.names), salt_expr)
        )
        stored_df = stored_df.join(hot_keys_df, keys, "left_anti")
    combined_df, shuffle_cols = table.arrange(
        union_by_name(stored_df.selectExpr("*", f"0 AS {SALT_COLUMN}"), *change_dfs),
        keys,
    )
    change_expr = f"if(_staged, struct({quote_identifiers(changes_df.drop('_stored').columns)}), NULL)"
    window_spec = f"PARTITION BY {quote_identifiers([*shuffle_cols, *keys])} ORDER BY _staged NULLS LAST ROWS UNBOUNDED PRECEDING"
    paired_df = combined_df.selectExpr(
        "struct(*) AS stored",
        f"first({change_expr}) OVER ({window_spec}) AS staged",
        *shuffle_cols,
    )
    merged_df = paired_df.filter("stored._staged IS NULL").selectExpr(
        *map(build_merge_expr, table.schema.names), *shuffle_cols
    )
    table.overwrite(
        merged_df, affected_partitions, highest_id=max_id + inserted_count, **properties
    )
    return MergeResult(metrics["merged"], inserted_count)


def _compute_changes(
    stored_df: DataFrame,
    latest_df: DataFrame,
    table: Table,
    keys: list[str],
    first_id: int,
) -> tuple[DataFrame, int, dict[str, int]]:
    """Return the change set, the number of new keys and the observed metrics.

    The change set has one row per ``_staged`` or hot key, with its ``_stored`` row count, or a new ``id`` if the
    key is new. Both sides are reduced to one row per key before the join.
    """
    key_counts_df = stored_df.groupBy(*map(quoted, keys)).agg(
        F.expr("count(*) AS _stored")
    )
    staged_cols = [
        name
        for name in table.schema.names
        if name in latest_df.columns and name not in table.further_columns
    ]
    changes_df = (
        latest_df.selectExpr(*map(quoted, staged_cols), "true AS _staged")
        .join(key_counts_df, keys, "full")
        .filter(f"_staged OR _stored >= {HOT_KEY_ROWS}")
    )
    observation = Observation()
    changes_df = changes_df.observe(
        observation,
        F.expr("count(_staged) AS merged"),
        F.expr(
            f"coalesce(sum(if(_stored >= {HOT_KEY_ROWS}, {row_bytes_expr(changes_df)}, 0)), 0) AS hot_bytes"
        ),
    )
    return *number_where(changes_df, "id", first_id, "_stored IS NULL"), observation.get


def get_source_ids(sources_df: DataFrame) -> DataFrame:
    """Return the id of each source system. Duplicate names resolve to their lowest id."""
    return sources_df.groupBy("source_system").agg(
        F.expr("min(source_id) AS source_id")
    )


def with_source_system(facts_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Replace ``source_id`` with the source system name, which is null for an unknown id."""
    return facts_df.join(
        sources_df.select("source_id", "source_system"), "source_id", "left"
    ).drop("source_id")


def register_sources(
    dimension: Table,
    systems_df: DataFrame,
    run_time: datetime,
    facts_df: DataFrame | None = None,
) -> int:
    """Insert new ``systems_df.source_system`` values into the dimension and return the number inserted.

    New ids also exceed any referenced by ``facts_df``, so orphaned facts are not attributed to a new source.
    """
    new_sources_df = (
        systems_df.select("source_system")
        .distinct()
        .join(dimension.read(), "source_system", "left_anti")
    )
    numbered_df, inserted_count = number_rows(
        new_sources_df, "place", 1, ["source_system"]
    )
    if inserted_count:
        used_ids_df = union_by_name(
            *(
                df.select("source_id")
                for df in (dimension.read(), facts_df)
                if df is not None
            )
        )
        max_id = used_ids_df.selectExpr("coalesce(max(source_id), 0)").first()[0]
        metadata_exprs = [
            "CAST(NULL AS string) AS description",
            f"{literal(run_time)} AS created_date",
        ]
        dimension.append(
            numbered_df.selectExpr(
                f"{max_id} + place AS source_id", "source_system", *metadata_exprs
            )
        )
    return inserted_count
