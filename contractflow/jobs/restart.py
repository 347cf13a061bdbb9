"""Load deliveries incrementally in numbered runs that can resume after a failure at any point."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contractflow.contract import WEATHER, Contract
from contractflow.functions.text import literal
from contractflow.operators.conform import conform
from contractflow.operators.dedupe import get_current_records
from contractflow.operators.merge import merge_into
from contractflow.operators.validate import split_valid_invalid
from contractflow.runtime import RUN_TIME, run_concurrently
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.tables import read_table, table_path

WEATHER_BY_RUN = replace(WEATHER, table="weather_by_run")
RUN_BOUNDARIES = (datetime(2025, 12, 1), datetime(2026, 1, 1))

_LINEAGE_SCHEMA = (
    "load_dts timestamp_ntz NOT NULL, source_id bigint, times_merged int, last_run int"
)
_RUN_COUNTERS = ["times_merged", "last_run"]


class IncrementalRuns:
    """Splits deliveries into runs by ``received_at``: run 1 ends at the first boundary, the last starts at the last.

    A run is marked finished in the same commit as its merge, so each run is applied exactly once.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        contract: Contract,
        deliveries: DataFrame,
        boundaries: Sequence[datetime],
    ) -> None:
        self.warehouse = warehouse
        self.contract = contract
        self.deliveries = deliveries
        self.boundaries = sorted(boundaries)
        self.staging = warehouse.staging(
            contract, "received_at timestamp_ntz, row_id bigint"
        )
        self.final = warehouse.final(contract, _LINEAGE_SCHEMA)

    def adopt(self, facts_path: str) -> None:
        """Initialize the final table from existing facts, leaving their run counters unset."""
        self.final.create(adopt=facts_path, adding=_RUN_COUNTERS)

    @property
    def last_finished(self) -> int:
        return self.final.properties.get("last_finished_run", 0)

    def resume(self, run_time: datetime) -> None:
        """Stage and merge all remaining runs, starting from the first unfinished one."""
        while self.last_finished <= len(self.boundaries):
            self.stage_next()
            self.merge_next(run_time)

    def stage_next(self) -> None:
        """Overwrite staging with the first unfinished run, unless it is already staged."""
        finished_count = self.last_finished
        label = self._next_label()
        batch_df = self.deliveries
        if finished_count > 0:
            batch_df = batch_df.filter(
                f"received_at >= {literal(self.boundaries[finished_count - 1])}"
            )
        if finished_count < len(self.boundaries):
            batch_df = batch_df.filter(
                f"received_at < {literal(self.boundaries[finished_count])}"
            )
        valid_df, invalid_df = split_valid_invalid(batch_df, self.contract.core)
        source_expr = f"coalesce(source, {literal(self.contract.label)}) AS source"
        typed_df = conform(
            valid_df, self.contract.core, trail=[source_expr, "received_at", "row_id"]
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.staging.has(label)
            or self.staging.overwrite(typed_df, label=label),
            lambda: self.warehouse.quarantine(
                f"{self.contract.table}_rows", invalid_df, label
            ),
        )

    def merge_next(self, run_time: datetime) -> None:
        """Upsert the staged run into the final table and mark it finished."""
        run_number = self.last_finished + 1
        if not self.staging.has(self._next_label()):
            raise RuntimeError(f"run {run_number} has not been staged")
        lineage_exprs = [
            f"{literal(run_time)} AS load_dts",
            "CAST(NULL AS bigint) AS source_id",
        ]
        merge_into(
            self.final,
            self.staging.read().selectExpr(
                "* EXCEPT (source)",
                *lineage_exprs,
                "1 AS times_merged",
                f"{run_number} AS last_run",
            ),
            self.contract.keys,
            ["received_at", "row_id"],
            on_update={"times_merged": "coalesce(stored.times_merged, 0) + 1"},
            last_finished_run=run_number,
        )

    def _next_label(self) -> str:
        return f"run {self.last_finished + 1}"


def weather_load_restart(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: merge the deliveries in three runs, interrupting the second after staging.

    Returns the current rows of the final table. ``times_merged`` and ``last_run`` show that each run was applied
    exactly once; both are 0 for rows that no run touched.
    """
    warehouse = Warehouse(spark, root)
    deliveries = read_table(spark, data_dir, "weather_raw")
    interrupted_load = IncrementalRuns(
        warehouse, WEATHER_BY_RUN, deliveries, RUN_BOUNDARIES
    )
    interrupted_load.adopt(table_path(data_dir, "weather_facts"))
    if interrupted_load.last_finished == 0:
        interrupted_load.stage_next()
        interrupted_load.merge_next(run_time)
        interrupted_load.stage_next()

    restarted_load = IncrementalRuns(
        warehouse, WEATHER_BY_RUN, deliveries, RUN_BOUNDARIES
    )
    restarted_load.resume(run_time)
    current_df = get_current_records(restarted_load.final.read(), WEATHER.keys)
    return current_df.drop(
        "load_dts", "source_id", *restarted_load.final.further_columns
    ).fillna(0, _RUN_COUNTERS)
