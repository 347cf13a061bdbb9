"""Tests that existing tables are validated against the contract before any data is loaded into them."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from contractflow import ContractError
from contractflow.jobs import fx, maintenance, nightly, restart
from contractflow.streaming import deliveries
from tests.feeds import (
    make_daily_body,
    make_fact_row,
    landed,
    make_rates_body,
    make_registry_row,
)
from tests.tables import collect_sorted_rows, write_tables

SCHEMA_DRIFT_CASES = {
    "missing": lambda table, name: table.drop_columns(name),
    "renamed": lambda table, name: table.rename_columns({name: f"{name}_old"}),
    "retyped": lambda table, name: table.drop_columns(name).append_column(
        name, table[name].cast(pa.string())
    ),
}


@pytest.fixture
def data_dir(tmp_path):
    existing_rows = [
        make_fact_row(day, day, rain_sum=1.0, exchange_rate=1.0) for day in (1, 2, 9)
    ]
    return write_tables(
        tmp_path / "data",
        feed_contracts=[make_registry_row(1, base_currency="EUR", currencies=["USD"])],
        weather_facts=existing_rows,
        fx_facts=existing_rows,
        calendar_days=[{"date_id": date(2025, 1, 1)}],
        weather_responses=[
            landed(1, 1, make_daily_body(d2=5, d3=5)),
            landed(2, 1, make_daily_body(d3=5)),
        ],
        fx_responses=[
            landed(
                1,
                1,
                make_rates_body(*(("USD", f"2025-01-0{day}", 5) for day in (2, 3, 3))),
            )
        ],
    )


def rewrite_table(data_dir, table_name, transform):
    path = Path(data_dir, f"{table_name}.parquet")
    pq.write_table(transform(pq.read_table(path)), path)


def with_note(table):
    return table.append_column("note", pa.array(["kept"] * table.num_rows))


@pytest.mark.parametrize("drift", SCHEMA_DRIFT_CASES)
@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (fx.fx_to_warehouse, "fx_facts", "exchange_rate"),
        (nightly.nightly_fetch_and_load, "weather_facts", "load_dts"),
        (restart.weather_load_restart, "weather_facts", "rain_sum"),
        (deliveries.stream_weather_upsert, "weather_facts", "source_id"),
        (maintenance.fact_compaction, "weather_facts", "sunrise"),
        (maintenance.source_resolve, "source_systems", "source_id"),
    ],
)
def test_schema_drift_fails_job_before_any_write(
    spark, warehouse, data_dir, job, table, column, drift
):
    rewrite_table(
        data_dir, table, lambda existing: SCHEMA_DRIFT_CASES[drift](existing, column)
    )
    with pytest.raises(ContractError, match=column):
        job(spark, data_dir, root=warehouse.root)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [(fx.fx_to_warehouse, "fx_facts", "exchange_rate")],
)
def test_merge_preserves_extra_column_and_detects_later_drift(
    spark, warehouse, data_dir, job, table, column
):
    rewrite_table(data_dir, table, with_note)
    assert "note" not in job(spark, data_dir, root=warehouse.root).columns
    merged = collect_sorted_rows(warehouse.read(f"dbo/{table}"), "id", column, "note")
    assert merged == [
        (1, 1.0, "kept"),
        (2, 5.0, "kept"),
        (9, 1.0, "kept"),
        (10, 5.0, None),
    ]
    row_counts = dict(
        collect_sorted_rows(warehouse.logs.read("steps"), "step", "row_count")
    )
    assert [
        row_counts[step] for step in ("STAGING LOADED", "MERGE DONE", "ROWS INSERTED")
    ] == [3, 2, 1]

    rewrite_table(
        data_dir,
        table,
        lambda existing: SCHEMA_DRIFT_CASES["renamed"](existing, column),
    )
    with pytest.raises(ContractError, match=column):
        job(spark, data_dir, root=warehouse.root)
