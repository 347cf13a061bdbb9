"""Streams give the same result whatever the increments, and wherever they are stopped."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from contractflow.runtime import create_local_df
from contractflow.sinks.table import Table
from contractflow.streaming import deliveries, logs, responses, runner
from contractflow.streaming.runner import read_stream
from tests.compare import assert_matches_statement
from tests.tables import collect_sorted_rows, write_file

NOON = datetime(2025, 1, 1, 12)
STREAMED_TABLES = {
    deliveries.stream_weather_upsert: "weather_raw",
    deliveries.stream_conform_quarantine: "weather_raw",
    responses.stream_fx_ingest: "fx_responses",
    responses.stream_fetch_outages: "weather_responses",
    logs.stream_log_windows: "run_logs",
    logs.stream_run_timeouts: "run_logs",
}


@pytest.mark.parametrize(
    ("stream", "table_name"),
    [
        (deliveries.stream_weather_upsert, "dbo/weather_live"),
        (deliveries.stream_conform_quarantine, "quarantine/weather_stream"),
        (responses.stream_fx_ingest, "fx_observations"),
        (responses.stream_fetch_outages, "failed_calls"),
        (responses.stream_fetch_outages, "outages"),
        (logs.stream_log_windows, "log_windows"),
        (logs.stream_run_timeouts, "open_runs"),
    ],
)
def test_an_increment_that_was_written_but_not_confirmed_counts_once(
    spark, warehouse, awkward_dir, monkeypatch, stream, table_name
):
    publish = Table._publish
    confirmed = Path(warehouse.root) / "streams"

    def stop_after_writing(self, *arguments):
        publish(self, *arguments)
        if self.path.endswith(table_name) and any(confirmed.glob("*/commits/0")):
            raise ConnectionError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Table, "_publish", stop_after_writing)
        stream(spark, awkward_dir, warehouse.root, increments=3)
    result = stream(spark, awkward_dir, warehouse.root, increments=3)
    assert_matches_statement(stream.__name__, result.toArrow(), awkward_dir)
    assert len(list(confirmed.glob("*/commits/[0-9]"))) == 3


def test_an_alert_waits_for_its_deadline_and_a_late_end_withdraws_it(
    spark, warehouse, tmp_path
):
    def land(name, *lines):
        rows = [
            {
                "log_id": number,
                "contract_name": feed,
                "step": step,
                "execution_date": NOON + timedelta(seconds=after),
            }
            for number, feed, step, after in lines
        ]
        write_file(tmp_path / "landing" / name, "run_logs", rows)
        logs.track_open_runs(
            warehouse, read_stream(spark, str(tmp_path / "landing"), "run_logs")
        ).awaitTermination()

    land("first.parquet", (1, "a", "JOB START", 0), (2, "b", "JOB START", 0))
    assert logs.find_overdue_runs(warehouse, NOON + timedelta(hours=1)).isEmpty()
    assert logs.find_overdue_runs(warehouse, NOON + timedelta(hours=2)).count() == 2
    land(
        "second.parquet",
        (3, "a", "JOB END", 3600),
        (4, "b", "JOB END", 3601),
        (5, "b", "JOB END", -1),
    )
    assert collect_sorted_rows(logs.find_overdue_runs(warehouse), "contract_name") == [
        ("b",)
    ]


def test_a_running_stream_takes_new_files_and_a_late_old_row_overwrites_nothing(
    spark, warehouse, tmp_path
):
    def land(row_id, hours, rain):
        row = dict(
            row_id=row_id,
            received_at=NOON + timedelta(hours=hours),
            city="A",
            date="2025-01-01",
            rain_sum=rain,
        )
        write_file(tmp_path / "upload", "weather_raw", [row])
        (tmp_path / "upload").rename(landing / f"{row_id}.parquet")
        query.processAllAvailable()
        return collect_sorted_rows(
            warehouse.read("dbo/weather_live"), "id", "row_id", "rain_sum"
        )

    landing = tmp_path / "landing"
    landing.mkdir()
    stream = read_stream(spark, str(landing), "weather_raw")
    query = deliveries.upsert_deliveries(
        warehouse, deliveries.LIVE_WEATHER, stream, every="200 milliseconds"
    )
    try:
        assert (
            land(1, hours=0, rain="1") == land(2, hours=-1, rain="2") == [(1, 1, 1.0)]
        )
        assert land(3, hours=0, rain=None) == [(1, 3, None)]
    finally:
        query.stop()


def test_every_stream_takes_each_row_of_a_growing_table_once(
    spark, awkward_dir, tmp_path
):
    """The single file is rewritten with more rows, then becomes a folder of two, and at last stays as it is."""

    def grow_and_resume(stream, name):
        data = shutil.copytree(awkward_dir, tmp_path / stream.__name__)
        root = str(tmp_path / "warehouse")
        path = data / f"{name}.parquet"
        rows = pq.read_table(path)
        third = rows.num_rows // 3
        for size in (third, 2 * third):
            pq.write_table(rows[:size][::-1], path)
            assert_matches_statement(
                stream.__name__, stream(spark, str(data), root).toArrow(), data
            )
        path.rename(data / "older")
        path.mkdir()
        (data / "older").rename(path / "0.parquet")
        pq.write_table(rows[2 * third :], path / "1.parquet")
        for _ in range(2):
            assert_matches_statement(
                stream.__name__, stream(spark, str(data), root).toArrow(), data
            )

    with ThreadPoolExecutor(len(STREAMED_TABLES)) as pool:
        list(pool.map(grow_and_resume, STREAMED_TABLES, STREAMED_TABLES.values()))


def test_joining_earlier_increments_changes_no_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("contractflow.sinks.table.MAX_SMALL_WRITES", 2)
    appended = {
        deliveries.stream_conform_quarantine: "quarantine/weather_stream",
        responses.stream_fx_ingest: "stg/fx_observations",
        responses.stream_fetch_outages: "monitor/failed_calls",
        logs.stream_log_windows: "monitor/log_windows",
        logs.stream_run_timeouts: "monitor/run_ends",
    }

    def writes_left(stream, name):
        result = stream(spark, awkward_dir, str(tmp_path), increments=4)
        assert_matches_statement(stream.__name__, result.toArrow(), awkward_dir)
        return len(
            {
                folder.partition("/table_part")[0]
                for folder in Table.open(spark, f"{tmp_path}/{name}").folders()
            }
        )

    with ThreadPoolExecutor(len(appended)) as pool:
        assert max(pool.map(writes_left, appended, appended.values())) == 2


def test_increments_are_bounded_by_bytes(spark, warehouse, awkward_dir, monkeypatch):
    monkeypatch.setattr(runner, "_FILE_BYTES", 2000)
    monkeypatch.setattr(runner, "INCREMENT_BYTES", 10_000)
    result = logs.stream_log_windows(spark, awkward_dir, warehouse.root)
    assert_matches_statement("stream_log_windows", result.toArrow(), awkward_dir)
    landed = sum(
        file.stat().st_size
        for file in Path(warehouse.root).glob("landing/inbox/*/*.parquet")
    )
    assert len(list(Path(warehouse.root).glob("streams/*/commits/[0-9]*"))) >= max(
        3, landed / 15_000
    )
    assert not list(Path(warehouse.root).glob("streams/*/state"))


@pytest.fixture
def days_touched(monkeypatch):
    """The day numbers of the partitions that any table has read or written since the set was last cleared."""
    days = set()
    scan = Table._scan
    write = Table._write
    epoch = (NOON - datetime(1970, 1, 1)).days

    def noting_scan(self, folders):
        days.update(int(folder.rpartition("=")[2]) - epoch for folder in folders)
        return scan(self, folders)

    def noting_write(self, rows, label):
        written, count = write(self, rows, label)
        days.update(folder.partition - epoch for folder in written)
        return written, count

    monkeypatch.setattr(Table, "_scan", noting_scan)
    monkeypatch.setattr(Table, "_write", noting_write)
    return days


def test_the_run_monitor_touches_only_nearby_days_and_a_very_late_end_counts(
    spark, warehouse, tmp_path, days_touched
):
    def land(step, *hours):
        line = {"contract_name": "a", "step": step}
        rows = [
            {
                **line,
                "log_id": int(hour),
                "execution_date": NOON + timedelta(hours=hour),
            }
            for hour in hours
        ]
        write_file(tmp_path / "landing" / f"{hours[0]}.parquet", "run_logs", rows)
        days_touched.clear()
        logs.track_open_runs(
            warehouse, read_stream(spark, str(tmp_path / "landing"), "run_logs")
        ).awaitTermination()
        return set(days_touched)

    assert land("JOB START", 11.75, 240, 2400) == {0, 10, 100}
    assert land("JOB END", 2400.5) == {100}
    assert land("JOB END", 12.25) == {0, 1}
    assert collect_sorted_rows(logs.find_overdue_runs(warehouse), "log_id") == [(240,)]


def test_the_outage_monitor_touches_only_its_days_and_a_very_late_failure_counts(
    spark, warehouse, tmp_path, days_touched
):
    contracts = create_local_df(
        spark, [(1, "s")], "contract_id bigint, source_system string"
    )

    def land(*minutes):
        rows = [
            {
                "response_id": at,
                "contract_id": 1,
                "fetched_at": NOON + timedelta(minutes=at),
            }
            for at in minutes
        ]
        write_file(
            tmp_path / "landing" / f"{minutes[0]}.parquet", "weather_responses", rows
        )
        days_touched.clear()
        stream = read_stream(spark, str(tmp_path / "landing"), "weather_responses")
        responses.track_outages(warehouse, stream, contracts).awaitTermination()
        return set(days_touched), [
            count
            for _, _, _, count, *_ in collect_sorted_rows(responses.outages(warehouse))
        ]

    assert land(705, 725, 14_400) == ({0, 1, 10}, [1, 1, 1])
    assert land(14_410, 14_400) == ({10}, [1, 1, 2])
    assert land(715) == ({0}, [3, 2])


def test_a_replay_cuts_a_table_into_files_without_shuffling_its_rows(
    warehouse, tmp_path
):
    ids = [number * 37 % 1000 for number in range(1000)]
    write_file(
        tmp_path / "weather_raw.parquet",
        "weather_raw",
        [{"row_id": row_id} for row_id in ids],
    )
    runner.replay_table(warehouse, str(tmp_path), "weather_raw", "reader")
    files = sorted(Path(warehouse.path("landing/inbox/reader")).glob("*.parquet"))
    assert len(files) >= runner.REPLAY_INCREMENTS
    assert [
        row_id for file in files for row_id in pq.read_table(file)["row_id"].to_pylist()
    ] == ids
