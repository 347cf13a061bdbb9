"""Incremental CSV exports and yearly exports of the final tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import FINAL_SCHEMA, WEATHER
from contractflow.functions.text import literal
from contractflow.jobs.load import export_csv
from contractflow.operators.conform import conform, union_by_name
from contractflow.runtime import RUN_TIME, run_concurrently
from contractflow.sinks.audit import RunLog
from contractflow.sinks.table import Partitioning
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.tables import read_table

DELIVERIES_CONTRACT = replace(WEATHER, csv_file="exports/weather_deliveries.csv")
FIRST_LOAD_TIME = datetime(2025, 12, 1)
EXPORTED_TABLES = ("weather_facts", "fx_facts")


def weather_csv_append(
    spark: SparkSession,
    data_dir: str,
    first_load_time: datetime = FIRST_LOAD_TIME,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Write an initial and an incremental load to one CSV export, then read it back and return it.

    Rows received before ``first_load_time`` form the initial load and the rest are appended. Each load has its own
    ``dts`` and a zero-based row index ordered by ``row_id``. Together, ``dts`` and the index identify a row.
    """
    warehouse = Warehouse(spark, root)
    raw_df = read_table(spark, data_dir, "weather_raw")
    conformed_df = conform(
        raw_df, WEATHER.core, trail=["row_id", "received_at"]
    ).distinct()
    in_first_load = F.expr(f"received_at < {literal(first_load_time)}")
    with warehouse.run_log(DELIVERIES_CONTRACT, first_load_time) as log:
        export_csv(
            warehouse,
            DELIVERIES_CONTRACT,
            conformed_df.filter(in_first_load),
            log,
            index_by=["row_id"],
        )
    with warehouse.run_log(DELIVERIES_CONTRACT, run_time) as log:
        return export_csv(
            warehouse,
            DELIVERIES_CONTRACT,
            conformed_df.filter(~in_first_load),
            log,
            append=True,
            index_by=["row_id"],
        )


def export_by_year(
    warehouse: Warehouse, name: str, facts: DataFrame, log: RunLog
) -> DataFrame:
    """Export a final table partitioned by year, and return per-year statistics computed from the written files."""
    export = warehouse.new_export(
        f"exports/{name}", facts.schema, Partitioning("year(date)")
    )
    log.processed(warehouse.root, FINAL_SCHEMA, name, export.append(facts))
    return (
        export.read()
        .groupBy(F.expr("year(date) AS year"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("count(DISTINCT source_id) AS sources"),
        )
        .selectExpr(
            f"concat({literal(name)}, '_', year, '.csv') AS file",
            f"{literal(name)} AS target_table",
            "* EXCEPT (year)",
            f"{literal(log.run_time)} AS dump_dts",
        )
    )


def load_manifest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Archive both final tables as one CSV export per year, and return the export manifest.

    Row counts and date ranges come from the written files rather than the source tables, so the manifest can be used
    to verify completeness. They are also appended to the run and export logs.
    """
    warehouse = Warehouse(spark, root)
    with warehouse.run_log("yearly export", run_time) as log:
        export_tasks = [
            partial(
                export_by_year, warehouse, name, read_table(spark, data_dir, name), log
            )
            for name in EXPORTED_TABLES
        ]
        manifest_df = warehouse.record(
            "exports/manifest",
            union_by_name(*run_concurrently(spark, *export_tasks)),
            log.label,
        )
        runs_df = manifest_df.selectExpr(
            "dump_dts AS run_dts", "row_count AS rows_fetched", "file AS file_written"
        )
        run_concurrently(
            spark,
            lambda: warehouse.logs.append("runs", runs_df),
            lambda: warehouse.logs.append(
                "exports", manifest_df.withColumnRenamed("row_count", "rows")
            ),
        )
    return manifest_df
