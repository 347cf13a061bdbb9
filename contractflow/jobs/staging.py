"""Staging loads for flat feeds, with their constraint checks and audit logging."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import WEATHER, Contract
from contractflow.functions.lineage import SOURCE_LABEL
from contractflow.functions.text import first_matching_case, literal
from contractflow.operators.conform import conform
from contractflow.operators.lookup import as_lookup, checkpoint_lookup
from contractflow.operators.validate import (
    count_batch_violations,
    build_validation_rules,
    split_valid_invalid,
)
from contractflow.runtime import RUN_TIME, run_concurrently
from contractflow.sinks.audit import UNKNOWN
from contractflow.sinks.table import Partitioning
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.tables import read_table

RELOADED_EXPR = "coalesce(truncate_before_load, true) AS reloaded"


class SharedStaging:
    """A staging table shared by feeds with the same schema, where each feed can be truncated independently.

    The table is partitioned by ``reloaded``, so reloading a truncate-and-load feed doesn't rewrite the rows of
    append-only feeds.
    """

    def __init__(
        self, warehouse: Warehouse, contract: Contract, lineage_ddl: str
    ) -> None:
        lineage_ddl = (
            f"contract_id bigint NOT NULL, reloaded boolean NOT NULL, {lineage_ddl}"
        )
        self.table = warehouse.staging(
            contract, lineage_ddl, Partitioning("CAST(reloaded AS int)")
        )

    def load(
        self,
        df: DataFrame,
        truncate_df: DataFrame,
        label: str,
        delivery_keys: Sequence[str] = (),
    ) -> int:
        """Delete the rows of the contracts in ``truncate_df`` and append ``df`` in a single commit.

        The load is idempotent per ``label``. If ``delivery_keys`` lists the columns that identify a delivery, it can
        be rerun with more rows, and append-only contracts skip deliveries that are already loaded. Returns the number
        of rows written.
        """
        if self.table.has(label) and not delivery_keys:
            return 0
        if not self.table.folders():
            return self.table.append(df, label)
        if delivery_keys:
            loaded_df = (
                self.table.read([0])
                .select("contract_id", "reloaded", *delivery_keys)
                .distinct()
            )
            df = df.join(as_lookup(loaded_df), loaded_df.columns, "left_anti")
        truncate_df = truncate_df.select("contract_id")
        affected_partitions = self.table.partitions_of(
            self.table.read().join(truncate_df, "contract_id", "left_semi")
        )
        retained_df = self.table.read(affected_partitions).join(
            truncate_df, "contract_id", "left_anti"
        )
        return self.table.overwrite(
            retained_df.unionByName(df.select(*retained_df.columns)),
            affected_partitions,
            label,
        )


def staging_reload(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Stage incoming batches according to each contract's ``truncate_before_load`` and return the staging table.

    A truncate-and-load contract keeps only its latest batch, by first arrival time, so its earlier batches are never
    written. Other contracts keep all their batches. Invalid rows are quarantined.
    """
    warehouse = Warehouse(spark, root)
    run_label = run_time.isoformat()
    raw_df = read_table(spark, data_dir, "weather_raw")
    latest_batches_df = (
        raw_df.groupBy("contract_id", "batch_id")
        .agg(F.expr("min(received_at) AS arrived"))
        .groupBy("contract_id")
        .agg(F.expr("max(struct(arrived, batch_id)).batch_id AS last_batch"))
    )
    contracts_df = read_table(spark, data_dir, "feed_contracts").selectExpr(
        "contract_id", f"{SOURCE_LABEL} AS source", RELOADED_EXPR
    )
    feeds_df, _ = checkpoint_lookup(contracts_df.join(latest_batches_df, "contract_id"))
    valid_df, invalid_df = split_valid_invalid(raw_df, WEATHER.core)
    to_stage_df = (
        valid_df.drop("source")
        .join(feeds_df, "contract_id")
        .filter("NOT reloaded OR batch_id = last_batch")
    )
    typed_df = conform(
        to_stage_df,
        WEATHER.core,
        trail=["source", "contract_id", "reloaded", "batch_id", "row_id"],
    )
    staging = SharedStaging(
        warehouse,
        replace(WEATHER, table="weather_batches"),
        "batch_id bigint, row_id bigint",
    )
    run_concurrently(
        spark,
        lambda: staging.load(
            typed_df.dropDuplicates(["row_id"]), feeds_df.filter("reloaded"), run_label
        ),
        lambda: warehouse.quarantine(
            "weather_batches",
            invalid_df.distinct().join(feeds_df, "contract_id", "semi"),
            run_label,
        ),
    )
    return staging.table.read().select(
        "row_id", "contract_id", "batch_id", *WEATHER.schema.names, "source"
    )


def constraint_check(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Stage only batches with no constraint violations, and return each batch's violation counts and status.

    A database would roll back the whole insert on a single null key, oversized string or duplicate key. Counting
    violations up front reports all of them to the sender at once.
    """
    warehouse = Warehouse(spark, root)
    run_label = run_time.isoformat()
    raw_df = read_table(spark, data_dir, "weather_raw")
    to_check_df = raw_df.select(
        "row_id", "batch_id", "source", *WEATHER.keys
    ).distinct()
    results_df = warehouse.record(
        "checks/weather_batches",
        count_batch_violations(to_check_df, WEATHER, "batch_id"),
        run_label,
    )
    accepted_df = raw_df.join(results_df.filter("accepted"), "batch_id", "left_semi")
    lineage_exprs = [
        f"coalesce(source, {literal(WEATHER.label)}) AS source",
        "contract_id",
        "batch_id",
        "row_id",
    ]
    staging = warehouse.staging(
        replace(WEATHER, table="weather_checked"),
        "contract_id bigint, batch_id bigint, row_id bigint",
    )
    staging.append(
        conform(accepted_df, WEATHER.core, trail=lineage_exprs).dropDuplicates(
            ["row_id"]
        ),
        run_label,
    )
    return results_df


def audit_step_log(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Log the number of received, rejected and stageable rows for each batch and contract.

    Any rejection is logged as a warning, and a batch with no valid rows as an error. Returns the new entries as read
    back from the step log.
    """
    raw_df = read_table(spark, data_dir, "weather_raw")
    reject_reason_expr = first_matching_case(
        build_validation_rules(raw_df, WEATHER.core)
    )
    steps_expr = (
        "stack(3, 'received', 'INFO', received, "
        "'rejected', if(rejected > 0, 'WARN', 'INFO'), rejected, "
        "'staged', if(received = rejected, 'ERROR', 'INFO'), received - rejected) AS (step, level, row_count)"
    )
    log_entries_df = (
        raw_df.groupBy("batch_id", "contract_id")
        .agg(
            F.expr("count(*) AS received"),
            F.expr(f"count({reject_reason_expr}) AS rejected"),
        )
        .join(read_table(spark, data_dir, "feed_contracts"), "contract_id", "left")
        .fillna(UNKNOWN, ["contract_name", "source_system"])
        .selectExpr("*", f"{literal(run_time)} AS execution_date", steps_expr)
    )
    written_df = Warehouse(spark, root).logs.append("steps", log_entries_df)
    return written_df.select(
        "batch_id",
        "contract_id",
        "step",
        "execution_date",
        "level",
        "contract_name",
        "source_system",
        "row_count",
    )
