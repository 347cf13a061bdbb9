from __future__ import annotations
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from contractflow.operators.dedupe import get_current_records
from contractflow.operators.numbering import number_rows, number_where
from contractflow.runtime import create_local_df
from contractflow.sinks import table
from tests.tables import collect_sorted_rows, session_settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_follow_sort_order_across_partitions(spark):
    df = spark.range(0, 3000, numPartitions=7).selectExpr("id * 7 % 3000 AS key")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df, count = number_rows(df, "number", 2**40, ["key"])
    assert count == 3000 and numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == [
        (key, 2**40 + key) for key in range(3000)
    ]


def test_only_rows_matching_predicate_are_numbered(spark):
    numbered_df, count = number_where(
        spark.range(0, 90, numPartitions=9), "number", 5, "id % 3 = 1 AND id < 50"
    )
    assert collect_sorted_rows(numbered_df.dropna(), "number") == [
        (number,) for number in range(5, 5 + count)
    ]
    assert collect_sorted_rows(numbered_df.dropna(), "id") == [
        (key,) for key in range(1, 50, 3)
    ]


def test_get_current_records_shuffles_only_duplicate_keys(spark, capsys):
    records = [(1, "a", 1), (4, "a", None), (2, "b", 2), (3, None, 3), (5, None, 5)]
    current_df = get_current_records(
        create_local_df(spark, records, "id bigint, shop string, amount int"), ["shop"]
    )
    current_df.explain()
    unshuffled_plan, _, shuffled_plan = capsys.readouterr().out.partition(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan
    assert collect_sorted_rows(current_df) == [
        (2, "b", 2),
        (4, "a", None),
        (5, None, 5),
    ]
