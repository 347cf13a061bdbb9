"""Maintenance jobs for surrogate keys, the source dimension and the final tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import WEATHER
from contractflow.operators.conform import union_by_name
from contractflow.operators.dedupe import split_superseded
from contractflow.operators.lookup import as_lookup
from contractflow.operators.merge import register_sources, get_source_ids
from contractflow.operators.numbering import number_rows
from contractflow.operators.validate import get_valid_typed_rows
from contractflow.runtime import RUN_TIME
from contractflow.sinks.table import Table
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.tables import read_table, table_path

ID_COLUMNS = {"source_systems": "source_id", "weather_facts": "id", "fx_facts": "id"}


def source_resolve(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Return each feed with the id of its source system, adding new systems to the dimension first.

    Names must match exactly. New ids start after the highest existing id. Existing rows are never updated, so facts
    that reference them stay valid.
    """
    dimension = (
        Warehouse(spark, root)
        .sources()
        .create(adopt=table_path(data_dir, "source_systems"))
    )
    feeds = read_table(spark, data_dir, "feed_contracts").select(
        "contract_id", "source_system"
    )
    existing_ids_df = get_source_ids(dimension.read()).withColumnRenamed(
        "source_id", "stored_source_id"
    )
    register_sources(dimension, feeds, run_time)
    resolved_ids_df = get_source_ids(dimension.read()).join(
        existing_ids_df, "source_system", "left"
    )
    return feeds.join(as_lookup(resolved_ids_df), "source_system").selectExpr(
        "contract_id",
        "source_system",
        "stored_source_id",
        "stored_source_id IS NULL AS is_new",
        "source_id",
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to incoming (city, date) pairs that are not yet in the final table.

    Ids start after the highest existing id and are ordered by date and city, so the result is deterministic on any
    cluster.
    """
    facts = read_table(spark, data_dir, "weather_facts")
    incoming_df = get_valid_typed_rows(
        read_table(spark, data_dir, "weather_raw"), WEATHER.key_fields
    )
    # A single aggregation over the union avoids two distincts and an anti join.
    new_keys_df = (
        union_by_name(incoming_df, facts.selectExpr(*WEATHER.keys, "true AS stored"))
        .groupBy(*WEATHER.keys)
        .agg(F.expr("count(stored) AS stored"))
        .filter("stored = 0")
        .drop("stored")
    )
    first_id = facts.selectExpr("coalesce(max(id) + 1, 1)").first()[0]
    return number_rows(new_keys_df, "id", first_id, ["date", "city"])[0]


def id_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, id high-water mark and next available id of each table with an id column.

    An empty table reports 1, the id its first row will get, as both the high-water mark and the next id.
    """
    return union_by_name(
        *(
            read_table(spark, data_dir, table_name).selectExpr(
                f"'{table_name}' AS table_name",
                "count(*) AS row_count",
                f"coalesce(max({id_column}), 1) AS high_water",
                f"coalesce(max({id_column}) + 1, 1) AS next_id",
            )
            for table_name, id_column in ID_COLUMNS.items()
        )
    )


def compact(table: Table, archive_table: Table, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a final table, keeping the highest id per business key. Returns the rows moved to ``archive_table``.

    Superseded rows are archived before the table is overwritten, so a failure between the two writes loses no data.
    """
    label = f"version {table.version}"
    current_df, superseded_df = split_superseded(table.read(), keys)
    archive_table.append(superseded_df, label)
    table.overwrite(current_df)
    return archive_table.read(label=label)


def fact_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Partition the final weather table by month and move superseded duplicates to an archive table.

    Later merges only need to read the partitions they change. Returns one row of statistics per month, computed from
    the written data.
    """
    warehouse = Warehouse(spark, root)
    final_table = warehouse.final(WEATHER).create(
        adopt=table_path(data_dir, "weather_facts")
    )
    removed_df = compact(
        final_table,
        warehouse.table(f"removed/{WEATHER.table}", final_table.schema),
        WEATHER.keys,
    )
    month_start = F.expr("trunc(date, 'month') AS month_start")
    return (
        union_by_name(
            final_table.read().select("date", "id", "city", "load_dts"),
            removed_df.selectExpr("date", "id AS removed_id"),
        )
        .groupBy(month_start)
        .agg(
            F.expr("count(id) AS rows_kept"),
            F.expr("count(removed_id) AS rows_removed"),
            F.expr("count(DISTINCT city) AS cities"),
            F.expr("min(id) AS min_id"),
            F.expr("max(id) AS max_id"),
            F.expr("max(load_dts) AS last_load_dts"),
        )
    )
