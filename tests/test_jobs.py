"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import inspect
import json
from dataclasses import replace
from datetime import date

import pytest

from contractflow import WEATHER, ContractError, statements
from contractflow.catalog import get_entry_points
from contractflow.jobs import (
    exports,
    fx,
    maintenance,
    nightly,
    onboarding,
    restart,
    staging,
)
from contractflow.plans.requests import weather_request_plan
from contractflow.plans.tables import schema_drift
from contractflow.reports.deliveries import weather_align_final
from contractflow.runtime import RUN_TIME
from contractflow.sinks.table import Table
from contractflow.sources.tables import read_table
from tests.compare import assert_matches_statement, assert_same_rows, run_sql
from tests.feeds import LATER, make_registry_row
from tests.tables import collect_sorted_rows, write_tables


def logged(warehouse):
    return dict(collect_sorted_rows(warehouse.logs.read("steps"), "step", "row_count"))


def inject_commit_failure(monkeypatch, table_name):
    """Make every commit to a table fail after its files are written."""
    original_publish = Table._publish

    def failing_publish(self, *args):
        if self.path.endswith(table_name):
            raise ConnectionError("stopped by the test")
        original_publish(self, *args)

    monkeypatch.setattr(Table, "_publish", failing_publish)


@pytest.mark.parametrize(
    ("job", "kind", "keys"),
    [(fx.fx_to_warehouse, "fx", ["date", "currency"])],
)
def test_warehouse_loads_preserve_existing_ids_and_are_idempotent(
    spark, warehouse, awkward_dir, job, kind, keys
):
    first_result = collect_sorted_rows(
        job(spark, awkward_dir, root=warehouse.root), "id", *keys
    )
    existing_rows = collect_sorted_rows(
        read_table(spark, awkward_dir, f"{kind}_facts"), "id", *keys
    )
    final_rows = collect_sorted_rows(warehouse.read(f"dbo/{kind}_facts"), "id", *keys)
    step_counts = logged(warehouse)
    assert final_rows[: len(existing_rows)] == existing_rows
    assert [
        row[0] - existing_rows[-1][0] for row in final_rows[len(existing_rows) :]
    ] == list(range(1, step_counts["ROWS INSERTED"] + 1))

    assert (
        collect_sorted_rows(job(spark, awkward_dir, root=warehouse.root), "id", *keys)
        == first_result
    )
    assert (
        step_counts["STAGING LOADED"]
        == warehouse.read(f"stg/{kind}_facts").filter("source LIKE '% | %'").count()
        > 0
    )
    assert (
        step_counts["ROWS REJECTED"]
        == warehouse.read(f"quarantine/{kind}_facts_rows").count()
        > 0
    )
    assert (
        step_counts["RESPONSES QUARANTINED"]
        == warehouse.read(f"quarantine/{kind}_responses").count()
        > 0
    )
    assert warehouse.logs.read("processing").count() == 2
    assert ("CALENDAR MERGED 2014-2028" in step_counts) == (kind == "weather")


@pytest.mark.parametrize(
    ("job", "file"),
    [(fx.fx_to_csv, "fx.csv"), (fx.fx_offline_to_csv, "fx.csv")],
)
def test_exports_overwrite_previous_output_and_are_logged(
    spark, warehouse, awkward_dir, job, file
):
    row_count = job(spark, awkward_dir, root=warehouse.root).count()
    assert (
        job(spark, awkward_dir, run_time=LATER, root=warehouse.root).count()
        == row_count
    )
    assert collect_sorted_rows(warehouse.logs.read("runs")) == [
        (RUN_TIME, row_count, file),
        (LATER, row_count, file),
    ]
    assert collect_sorted_rows(warehouse.logs.read("exports")) == [
        (file, row_count, RUN_TIME),
        (file, row_count, LATER),
    ]
    assert ("VARIABLE ABSENT rain_sum" in logged(warehouse)) == (file == "weather.csv")


def test_failed_merge_leaves_final_table_unchanged_and_completes_on_restart(
    spark, warehouse, awkward_dir, monkeypatch
):
    deliveries_df = read_table(spark, awkward_dir, "weather_raw")
    runs = restart.IncrementalRuns(
        warehouse, restart.WEATHER_BY_RUN, deliveries_df, restart.RUN_BOUNDARIES
    )
    runs.adopt(f"{awkward_dir}/weather_facts.parquet")
    with pytest.raises(RuntimeError, match="not been staged"):
        runs.merge_next(RUN_TIME)
    runs.stage_next()
    runs.merge_next(RUN_TIME)
    first_merge_snapshot = warehouse.read("dbo/weather_by_run").toArrow()

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_commit_failure(patch, "dbo/weather_by_run")
        runs.resume(RUN_TIME)
    assert_same_rows(
        warehouse.read("dbo/weather_by_run").toArrow(), first_merge_snapshot
    )

    for _ in range(2):
        result_df = restart.weather_load_restart(
            spark, awkward_dir, root=warehouse.root
        )
        assert_matches_statement(
            "weather_load_restart", result_df.toArrow(), awkward_dir
        )


def test_restarted_nightly_run_loads_each_contract_once(
    spark, warehouse, awkward_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_commit_failure(patch, "exports/fx_feeds/index")
        nightly.nightly_contract_run(spark, awkward_dir, root=warehouse.root)
    for _ in range(2):
        report_df = nightly.nightly_contract_run(
            spark, awkward_dir, root=warehouse.root
        )
    assert_matches_statement("nightly_contract_run", report_df.toArrow(), awkward_dir)

    written_rows = []
    for kind in ("weather", "fx"):
        export_df = nightly.FEED_KINDS[kind].exports(warehouse).read()
        for df in (
            export_df,
            warehouse.read(f"stg/{kind}_feeds"),
            warehouse.read(f"quarantine/{kind}_feeds_rows"),
        ):
            written_rows += collect_sorted_rows(df, "contract_id")
    fetched_counts = collect_sorted_rows(report_df, "contract_id", "rows_fetched")
    assert sorted(written_rows) == [
        (contract_id,) for contract_id, count in fetched_counts for _ in range(count)
    ]
    assert warehouse.logs.read("steps").count() == 3 * report_df.count()


def test_reloading_one_contract_preserves_other_staged_contracts(
    spark, warehouse, tmp_path
):
    contracts = [
        {
            "contract_id": contract_id,
            "contract_name": "c",
            "source_system": "s",
            "truncate_before_load": truncate,
        }
        for contract_id, truncate in ((1, True), (2, None), (3, False))
    ]

    def load_batch(batch_id, contract_ids, run_time):
        common_fields = {
            "batch_id": batch_id,
            "received_at": run_time,
            "city": "A",
            "date": "2025-01-01",
        }
        rows = [
            {
                "row_id": 10 * batch_id + contract_id,
                "contract_id": contract_id,
                **common_fields,
            }
            for contract_id in contract_ids
        ]
        data_dir = write_tables(
            tmp_path / str(batch_id), feed_contracts=contracts, weather_raw=rows
        )
        return collect_sorted_rows(
            staging.staging_reload(spark, data_dir, run_time, warehouse.root),
            "contract_id",
            "batch_id",
        )

    load_batch(1, [1, 2, 3], RUN_TIME)
    assert (
        load_batch(2, [1, 3], LATER)
        == load_batch(2, [1, 3], LATER)
        == [(1, 2), (2, 1), (3, 1), (3, 2)]
    )


def test_only_accepted_batches_are_staged(spark, warehouse, small_dir):
    validation_df = staging.constraint_check(spark, small_dir, root=warehouse.root)
    staged_counts_df = warehouse.read("stg/weather_checked").groupBy("batch_id").count()
    assert collect_sorted_rows(staged_counts_df) == collect_sorted_rows(
        validation_df.filter("accepted"), "batch_id", "row_count"
    )
    assert 0 < staged_counts_df.count() < validation_df.count()


def test_source_resolution_is_idempotent(spark, warehouse, awkward_dir):
    first_run_df = maintenance.source_resolve(spark, awkward_dir, root=warehouse.root)
    dimension_rows = collect_sorted_rows(warehouse.sources().read())
    assert (
        dimension_rows[:3]
        == collect_sorted_rows(read_table(spark, awkward_dir, "source_systems"))
        and dimension_rows[3][3] == RUN_TIME
    )
    second_run_df = maintenance.source_resolve(
        spark, awkward_dir, LATER, warehouse.root
    )
    assert collect_sorted_rows(
        second_run_df, "contract_id", "stored_source_id"
    ) == collect_sorted_rows(first_run_df, "contract_id", "source_id")
    assert collect_sorted_rows(warehouse.sources().read()) == dimension_rows


def test_compaction_is_lossless_and_idempotent(spark, warehouse, awkward_dir):
    maintenance.fact_compaction(spark, awkward_dir, warehouse.root)
    retained_df = warehouse.read("dbo/weather_facts")
    removed_df = warehouse.read("removed/weather_facts")
    assert_same_rows(
        retained_df.union(removed_df).toArrow(),
        read_table(spark, awkward_dir, "weather_facts").toArrow(),
    )
    february_df = warehouse.final(WEATHER).read(range(4 * 202402, 4 * 202403))
    assert (
        february_df.count()
        == retained_df.filter("last_day(date) = '2024-02-29'").count()
        > 0
    )
    assert (
        maintenance.fact_compaction(spark, awkward_dir, warehouse.root)
        .filter("rows_removed > 0")
        .isEmpty()
    )


def test_yearly_exports_preserve_all_values_and_are_logged(
    spark, warehouse, awkward_dir
):
    manifest = collect_sorted_rows(
        exports.load_manifest(spark, awkward_dir, root=warehouse.root),
        "file",
        "row_count",
    )
    exported_df = warehouse.read_export("exports/weather_facts").fillna({"city": ""})
    assert_same_rows(
        exported_df.toArrow(), read_table(spark, awkward_dir, "weather_facts").toArrow()
    )
    assert (
        collect_sorted_rows(warehouse.logs.read("exports"), "file", "rows") == manifest
    )
    assert (
        collect_sorted_rows(warehouse.logs.read("runs"), "file_written", "rows_fetched")
        == manifest
    )
    processed_counts = collect_sorted_rows(
        warehouse.logs.read("processing"), "target_table", "row_count"
    )
    assert processed_counts == [("fx_facts", 900), ("weather_facts", 1700)]


def test_rejected_locations_and_failed_casts_are_recorded(
    spark, warehouse, awkward_dir
):
    weather_request_plan(spark, awkward_dir, root=warehouse.root)
    expected_rejections = run_sql(
        awkward_dir, statements.load_statement("weather_request_refusals")
    )
    assert_same_rows(
        warehouse.read("quarantine/locations").toArrow(), expected_rejections
    )

    failed_casts_df = (
        weather_align_final(spark, awkward_dir, root=warehouse.root)
        .filter("code_cast_failed")
        .select("batch_id")
    )
    log_df = warehouse.logs.read("steps").filter("step = 'CAST FAILED weather_code'")
    assert (
        collect_sorted_rows(log_df, "batch_id")
        == collect_sorted_rows(failed_casts_df.distinct())
        != []
    )


def test_strict_schema_check_raises_on_any_drift(spark, awkward_dir, empty_dir):
    with pytest.raises(ContractError, match="differ from their contracts"):
        schema_drift(spark, awkward_dir, strict=True)
    assert schema_drift(spark, empty_dir, strict=True).isEmpty()


def test_onboarding_uses_contract_schema_and_business_keys(spark, warehouse, tmp_path):
    schemas = {
        1: [
            ("station", "business_key", "int"),
            ("city", "attribute", "string"),
            ("depth", "measure", "FLOAT(53)"),
        ],
        2: [
            ("date", "business_key", "date"),
            ("ID", "attribute", "int"),
            ("depth", "measure", "string"),
        ],
        3: [("depth", "measure", "float")],
    }

    def run_load(run_time, **daily):
        data_dir = write_tables(
            tmp_path / str(run_time.day),
            feed_contracts=[make_registry_row(contract_id) for contract_id in schemas],
            contract_columns=[
                dict(
                    contract_id=contract_id,
                    ordinal=i,
                    column_name=name,
                    column_role=role,
                    data_type=data_type,
                    is_nullable=True,
                )
                for contract_id, columns in schemas.items()
                for i, (name, role, data_type) in enumerate(columns)
            ],
            weather_responses=[
                dict(
                    response_id=contract_id,
                    contract_id=contract_id,
                    city="A",
                    fetched_at=run_time,
                    http_status=200,
                    body=body,
                )
                for contract_id, body in dict.fromkeys(
                    schemas, json.dumps({"daily": daily})
                ).items()
            ],
        )
        report_df = onboarding.generic_contract_load(
            spark, data_dir, run_time, warehouse.root
        )
        return collect_sorted_rows(report_df.drop("table_name"))

    days = ["2025-01-01", "2025-01-02", "2025-02-01"]
    assert run_load(
        RUN_TIME, time=days, station=[7, "7.0", "x"], depth=[1, 2, "deep"]
    ) == [
        (1, "loaded", "station", 3, 0, 1, 2, 1),
        (2, "loaded", "date", 3, 0, 0, 3, 3),
        (3, "no_business_key", "", 1, 0, 0, 0, 0),
    ]
    (initial_row,) = collect_sorted_rows(onboarding.read_feed(warehouse, 1))
    assert initial_row[1:] == (7, "A", 2.0, RUN_TIME, 1)
    assert collect_sorted_rows(
        onboarding.read_feed(warehouse, 2), "date", "ID", "depth"
    )[-1] == (date(2025, 2, 1), None, "deep")

    schemas[2][2] = ("depth", "measure", "float")
    report_rows = run_load(LATER, time=days[:2], station=[7, 8], depth=[None, 5])
    assert [row[1] for row in report_rows] == ["loaded", "drifted", "no_business_key"]
    merged_rows = collect_sorted_rows(onboarding.read_feed(warehouse, 1))
    assert merged_rows == [
        (initial_row[0], 7, "A", None, LATER, 1),
        (5, 8, "A", 5.0, LATER, 1),
    ]
    assert (
        collect_sorted_rows(onboarding.read_feed(warehouse, 2), "load_dts")
        == [(RUN_TIME,)] * 3
    )


def test_all_jobs_can_share_one_warehouse(spark, warehouse, empty_dir):
    for job in get_entry_points().values():
        if "root" in inspect.signature(job).parameters:
            job(spark, empty_dir, root=warehouse.root)
    assert warehouse.logs.read("steps").filter("level = 'ERROR'").isEmpty()
