from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from contractflow import WEATHER, ContractError, Field, Warehouse
from contractflow.runtime import RUN_TIME, create_local_df
from contractflow.sinks.table import ConcurrentWriteError, Partitioning
from tests.tables import collect_sorted_rows


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_append_overwrite_and_labels(spark, warehouse):
    table = warehouse.table("t", "id bigint")
    assert not table.exists and table.read().isEmpty()
    assert table.append(spark.range(2)) == 2
    table.append(spark.range(2, 4), "a")
    table.append(spark.range(4, 5), "a")
    assert ids(warehouse.read("t")) == [0, 1, 4]
    assert ids(table.read(label="a")) == [4] and table.has("a") and not table.has("b")

    snapshot_df = table.read()
    table.overwrite(table.read().selectExpr("id + 10 AS id"))
    assert ids(warehouse.read("t")) == [10, 11, 14]
    assert ids(snapshot_df) == [0, 1, 4]
    assert len(table.superseded_folders()) == 3 and not set(
        table.superseded_folders()
    ) & set(table.folders())


@pytest.mark.parametrize("partitioning", [None, Partitioning("int(id % 2)")])
def test_only_small_increments_are_compacted(
    spark, warehouse, monkeypatch, partitioning
):
    monkeypatch.setattr("contractflow.sinks.table.MAX_SMALL_WRITES", 3)
    monkeypatch.setattr("contractflow.sinks.table.SMALL_WRITE_ROWS", 20)
    table = warehouse.table("t", "id bigint", partitioning)
    table.append_increment(spark.range(20), "large")
    large_write_dirs = table.folders()
    for row_id in (20, 21, 22, 22, 23, 24, 25, 25):
        table = warehouse.table("t", "id bigint", partitioning)
        table.append_increment(spark.range(row_id, row_id + 1), f"increment {row_id}")
        assert len(table.folders()) <= len(large_write_dirs) + 4
    assert ids(warehouse.read("t")) == list(range(26))
    assert ids(table.read(label="increment 25")) == [25] and not table.has(
        "increment 20"
    )
    assert table.folders(label="large") == large_write_dirs
    assert not partitioning or ids(table.read([1])) == list(range(1, 26, 2))


@pytest.mark.parametrize(
    ("value", "message"),
    [
        ("if(id = 7, raise_error('broken input'), id)", "broken input"),
        ("nullif(id, 7)", "not-null"),
        ("'x'", "takes"),
    ],
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, value, message):
    table = warehouse.table("t", "id bigint NOT NULL")
    table.append(spark.range(2))
    with pytest.raises(Exception, match=message):
        table.overwrite(spark.range(8).selectExpr(f"{value} AS id"))
    assert ids(warehouse.read("t")) == [0, 1]


def test_adopted_data_is_read_in_place_and_replaced_per_partition(
    spark, warehouse, tmp_path
):
    base_dir = tmp_path / "base"
    spark.range(0, 30, 5).write.parquet(str(base_dir))
    original_mtimes = {path: path.stat().st_mtime_ns for path in base_dir.iterdir()}
    table = warehouse.table("t", "id bigint", Partitioning("int(id / 10)")).create(
        adopt=str(base_dir)
    )
    assert table.partitions_of(spark.range(9, 11)) == [0, 1]
    table.overwrite(spark.range(11, 13), partitions=[1])
    table.append(spark.range(21, 22))
    assert ids(warehouse.read("t")) == [0, 5, 11, 12, 20, 21, 25]
    assert ids(table.read([2])) == [20, 21, 25]
    assert not any(str(base_dir) in file for file in table.read([1]).inputFiles())
    assert {
        path: path.stat().st_mtime_ns for path in base_dir.iterdir()
    } == original_mtimes


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.table("t", "id bigint")
    second_writer = warehouse.table("t", "id bigint")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert ids(warehouse.read("t")) == [0]


def test_warehouse_rejects_path_traversal_and_column_name_collisions(warehouse):
    with pytest.raises(ContractError, match="inside the warehouse"):
        warehouse.final(replace(WEATHER, table="../../elsewhere"))
    with pytest.raises(ContractError, match="two columns named id"):
        warehouse.final(replace(WEATHER, fields=(*WEATHER.fields, Field("ID", "int"))))
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(" ,\"\\\n\r\t#a'é\U0001f327", max_size=6), min_size=30, max_size=100
    )
)
@example(
    ["", " ", '"', '""', "a\r", "\r\n", "text", "null", "\\N", "\ufeffa", "a\x00b"]
)
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    export = Warehouse(spark).export("e.csv", "text string, place int, again string")
    export.overwrite(
        create_local_df(
            spark,
            [(text, index, text) for index, text in enumerate(texts)],
            export.schema,
        )
    )
    assert collect_sorted_rows(export.read(), "place", "text", "again") == [
        (index, text or None, text or None) for index, text in enumerate(texts)
    ]

    csv_reader_rows = []
    for file in Path(export.folders()[0].removeprefix("file:")).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            csv_reader_rows += [
                (int(row["place"]), row["text"], row["again"])
                for row in csv.DictReader(csv_file)
            ]
    assert sorted(csv_reader_rows) == [
        (index, text, text) for index, text in enumerate(texts)
    ]


def test_appended_exports_round_trip_typed_values(spark, warehouse):
    export = warehouse.export("e.csv", "day date, time timestamp_ntz, value double")
    records = [
        (None, None, float("-inf")),
        (date(1582, 10, 10), datetime(2025, 3, 30, 2, 30, 0, 123456), 0.1 + 0.2),
    ]
    for _ in range(2):
        export.append(create_local_df(spark, records, export.schema))
    assert collect_sorted_rows(export.read()) == [
        records[0],
        records[0],
        records[1],
        records[1],
    ]


def test_failed_run_is_logged_and_logs_are_append_only(warehouse):
    with warehouse.run_log(WEATHER, RUN_TIME) as log:
        log.step("STAGING LOADED", 3)
    with pytest.raises(ValueError), warehouse.run_log("other", RUN_TIME):
        raise ValueError("no luck")
    assert collect_sorted_rows(
        warehouse.logs.read("steps"), "contract_name", "line", "level", "step"
    ) == [
        ("other", 0, "INFO", "JOB START"),
        ("other", 1, "ERROR", "ValueError: no luck"),
        ("weather", 0, "INFO", "JOB START"),
        ("weather", 1, "INFO", "STAGING LOADED"),
        ("weather", 2, "INFO", "JOB END"),
    ]
    assert ("STAGING LOADED", 3, "weather") in collect_sorted_rows(
        warehouse.logs.short_steps(), "step", "row_count", "contract"
    )


def test_export_file_listing_avoids_one_task_per_feed(spark, warehouse):
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    feed_count = 40 + 10 * context.defaultParallelism
    feeds_df = spark.range(feed_count).selectExpr(
        "id AS contract_id", "concat('out/', id, '.csv') AS data_csv_file"
    )
    records_df = feeds_df.select("contract_id")
    exports = warehouse.feed_exports("exports/many", records_df.schema)
    exports.replace(feeds_df, records_df)
    context.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        exported_df = exports.read()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert ids(exported_df) == list(range(feed_count))
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("listing")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        1
        < max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < feed_count / 2
    )
