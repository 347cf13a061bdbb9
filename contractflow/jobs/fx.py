"""Exchange-rate jobs that load landed responses or offline placeholders into a CSV export or the final table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contractflow.contract import FX, Contract
from contractflow.functions.lineage import SOURCE_LABEL, unique_row_id
from contractflow.functions.text import literal
from contractflow.jobs.load import (
    Loader,
    as_deliveries,
    current_rows,
    load_table,
    write_csv,
)
from contractflow.operators.conform import conform
from contractflow.runtime import RUN_TIME, checkpoint_with_metrics, run_concurrently
from contractflow.sinks.audit import make_run_label
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources import fx
from contractflow.sources.answers import get_invalid_responses, drop_parsed_bodies
from contractflow.sources.tables import read_responses, read_table, table_path

_FEED_SETTINGS = (
    "contract_id",
    "contract_name",
    "source_system",
    "base_currency",
    "currencies",
)


def fx_rows(parsed: DataFrame) -> DataFrame:
    """Flatten parsed responses into observations, filtered by the contract's ``currencies`` column in ``parsed``."""
    return as_deliveries(fx.filter_allowed_currencies(fx.flatten(parsed)), "obs_index")


def run_fx(
    warehouse: Warehouse,
    contract: Contract,
    feeds_df: DataFrame,
    responses_df: DataFrame | None,
    run_time: datetime,
    offline: bool = False,
    load: Loader = load_table,
) -> DataFrame:
    """Write the rates for ``feeds_df`` to the contract's destination, and return the export or the final table.

    With ``offline``, placeholder rates are generated for each feed's currencies and dates, and ``responses_df`` is
    ignored.
    """

    def write_rates(
        rates_df: DataFrame,
        leading_columns: list[str],
        source_responses_df: DataFrame | None = None,
    ) -> DataFrame:
        if contract.exports_csv:
            return write_csv(
                warehouse,
                contract,
                _to_export_schema(rates_df, contract, run_time, leading_columns),
                log,
            )
        return load(
            warehouse,
            contract,
            rates_df.selectExpr("*", f"{SOURCE_LABEL} AS source"),
            log,
            answers=source_responses_df,
        )

    with warehouse.run_log(contract, run_time) as log:
        if offline:
            return write_rates(
                fx.generate_placeholder_rates(feeds_df), leading_columns=["contract_id"]
            )
        enriched_df = responses_df.join(feeds_df.select(*_FEED_SETTINGS), "contract_id")
        parsed_df, (response_count,) = checkpoint_with_metrics(
            drop_parsed_bodies(fx.parse(enriched_df)), "count(*)"
        )
        log.step("RESPONSES READ", response_count)
        invalid_df = get_invalid_responses(parsed_df).select(
            *responses_df.columns, "reason"
        )
        result_df, quarantined_count = run_concurrently(
            warehouse.spark,
            lambda: write_rates(
                fx_rows(parsed_df),
                leading_columns=[],
                source_responses_df=parsed_df.filter(
                    f"{fx.ALLOWED_OBSERVATION_COUNT} > 0"
                ),
            ),
            lambda: warehouse.quarantine(
                f"{contract.name}_responses", invalid_df, log.label
            ),
        )
        log.set_aside("RESPONSES QUARANTINED", quarantined_count)
        return result_df


def _to_export_schema(
    rates_df: DataFrame,
    contract: Contract,
    run_time: datetime,
    leading_columns: list[str],
) -> DataFrame:
    # Keep the API's raw period string, which isn't a date for non-daily frequencies (e.g. "2025-Q1").
    fields = [
        (
            replace(field, data_type="string")
            if field.name == "date" and ("date", "string") in rates_df.dtypes
            else field
        )
        for field in contract.core
    ]
    lineage_columns = [
        "source_system AS source",
        f"{unique_row_id(contract.name, run_time)} AS source_id",
        f"{literal(run_time)} AS load_dts",
    ]
    return conform(rates_df, fields, leading_columns, lineage_columns)


def fx_to_csv(
    spark: SparkSession,
    data_dir: str,
    contract: Contract = FX,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
    offline: bool = False,
) -> DataFrame:
    """Export all landed observations for each feed's configured currencies, then read back and return the export.

    The export records the data as received, so duplicates and invalid dates are kept. Each row gets its feed's base
    currency and source system, the run time and a unique ID.
    """
    feeds_df = read_table(spark, data_dir, "feed_contracts")
    responses_df = None if offline else read_responses(spark, data_dir, "fx")
    return run_fx(
        Warehouse(spark, root),
        replace(contract, medium="CSV"),
        feeds_df,
        responses_df,
        run_time,
        offline,
    )


def fx_offline_to_csv(
    spark: SparkSession,
    data_dir: str,
    contract: Contract = FX,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Export placeholder rates to test downstream consumers without calling the API.

    Each FX feed yields one row per configured currency and day in its date range, including weekends.
    """
    return fx_to_csv(spark, data_dir, contract, run_time, root, offline=True)


def fx_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    contract: Contract = FX,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Upsert rates from the landed responses into the final FX table, and return its current rows.

    The most recently fetched observation is kept for each date and configured currency, even if its rate is null.
    Observations with an invalid date or no base currency are quarantined.
    """
    warehouse = Warehouse(spark, root)
    warehouse.final(contract).create(adopt=table_path(data_dir, "fx_facts"))
    warehouse.sources().create(adopt=table_path(data_dir, "source_systems"))
    feeds_df = read_table(spark, data_dir, "feed_contracts")
    responses_df = read_responses(spark, data_dir, "fx")
    run_fx(warehouse, replace(contract, medium="DB"), feeds_df, responses_df, run_time)
    return current_rows(warehouse, contract)


def fx_response_quarantine(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Quarantine FX responses that contain no observations, and return them with the rejection reason.

    The quarantine table preserves the raw response bodies for inspection.
    """
    invalid_df = get_invalid_responses(
        fx.parse(read_responses(spark, data_dir, "fx", keep_copies=True))
    ).distinct()
    quarantined_df = Warehouse(spark, root).record(
        "quarantine/fx_responses", invalid_df, make_run_label(FX.name, run_time)
    )
    return quarantined_df.select(
        "response_id", "contract_id", "fetched_at", "http_status", "reason"
    )
