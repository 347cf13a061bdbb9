"""Sequence operators split skewed groups into slices; results must match a sequential loop over each group."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from contractflow.operators.sequences import (
    fill_forward,
    build_version_history,
    with_previous,
)
from contractflow.runtime import create_local_df
from tests.tables import collect_sorted_rows

KEYS, ORDER = ["key"], ["time", "id"]

pytestmark = pytest.mark.parametrize(
    ("size", "heavy_rows"),
    [(600, 20), (14, 0), (600, 1000)],
    ids=["long slices", "tiny slices", "no heavy group"],
)


def series(spark, size, values):
    """Return ordered rows per key and a shuffled DataFrame of them with duplicates. Values repeat in short and long runs."""
    rng, groups = Random(size), {}
    for row_id in range(size):
        key = rng.choice(["changing", "steady", "steady", f"light {rng.randrange(30)}"])
        rows = groups.setdefault(key, [])
        repeat_previous = rows and rng.random() < (0.98 if key == "steady" else 0.4)
        rows.append(
            (
                key,
                row_id // 50,
                row_id,
                rows[-1][3] if repeat_previous else rng.choice(values),
            )
        )
    records = [row for rows in groups.values() for row in rows]
    records += rng.sample(records, size // 4)
    rng.shuffle(records)
    return groups.values(), create_local_df(
        spark, records, "key string, time int, id int, v int"
    )


def test_fill_forward(spark, size, heavy_rows):
    groups, df = series(spark, size, [None, None, 1, 2])
    expected = []
    for group in groups:
        last_non_null = None
        for *_, row_id, value in group:
            last_non_null = last_non_null if value is None else value
            expected.append((row_id, last_non_null))
    assert collect_sorted_rows(
        fill_forward(df, KEYS, ORDER, "v", heavy_rows), "id", "v"
    ) == sorted(expected)


def test_with_previous(spark, size, heavy_rows):
    groups, df = series(spark, size, [1])
    expected = [
        (row[2], [r[2] for r in group[:index][-4:]])
        for group in groups
        for index, row in enumerate(group)
    ]
    assert collect_sorted_rows(
        with_previous(df, KEYS, ORDER, "id", 4, heavy_rows), "id", "previous"
    ) == sorted(expected)


def test_build_version_history(spark, size, heavy_rows):
    groups, df = series(spark, size, [None, 1, 2])
    expected = []
    for group in groups:
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times, strict=True), 1):
            key, start_time, _, value = run[0]
            expected.append((key, version, value, len(run), start_time, end_time))
    assert collect_sorted_rows(
        build_version_history(df, KEYS, ORDER, ["v"], heavy_rows)
    ) == sorted(expected)
