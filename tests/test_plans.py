"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re
from datetime import date

import pytest

from contractflow import WEATHER
from contractflow.catalog import get_entry_points
from contractflow.operators.lookup import as_lookup
from contractflow.reports import calendar, deliveries, fx, responses, runs, weather
from contractflow.sources.fetch import replay
from contractflow.sources.tables import read_responses
from contractflow.sources.weather import REQUEST_COLUMNS
from tests.tables import session_settings, write_tables

READ_ONLY_JOBS = {
    name: job
    for name, job in get_entry_points().items()
    if job.__module__.split(".")[1] in ("plans", "reports")
}
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_reports_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    spark, small_dir, plan, name
):
    plan_text = plan(READ_ONLY_JOBS[name](spark, small_dir))
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_text
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan_text)


@pytest.mark.parametrize(
    "report", [deliveries.union_batches, calendar.calendar_enrich_orders]
)
def test_row_wise_transformations_do_not_shuffle(spark, small_dir, plan, report):
    assert "Exchange" not in plan(report(spark, small_dir))


def test_unused_columns_are_pruned(spark, small_dir, plan):
    plan_text = plan(weather.weather_anomalies(spark, small_dir), "formatted")
    assert (
        "ReadSchema: struct<id:bigint,city:string,date:date,temperature_2m_mean:double>"
        in plan_text
    )


def test_partition_read_pushes_date_filter_down_to_adopted_data(
    warehouse, small_dir, plan
):
    final_table = warehouse.final(WEATHER).create(
        adopt=f"{small_dir}/weather_facts.parquet"
    )
    plan_text = plan(final_table.read([4 * 202511, 4 * 202512 + 3]), "formatted")
    assert "GreaterThanOrEqual(date,2025-11-01), LessThan(date,2026-01-01)" in plan_text


def test_valid_response_body_is_parsed_once(spark, small_dir, plan):
    plan_text = plan(responses.weather_with_calendar(spark, small_dir))
    assert plan_text.count("StructField(daily,MapType(StringType,ArrayType") == 1


def test_only_duplicate_responses_are_shuffled(spark, awkward_dir, plan):
    responses_df = read_responses(spark, awkward_dir, "weather")
    unshuffled_plan, shuffled_plan = plan(responses_df).split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unshuffled_plan and "LeftSemi" in shuffled_plan
    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == 400
    )


def test_cross_rates_repartition_long_currency_lists(spark, tmp_path, plan):
    codes = [f"C{i:03}" for i in range(400)]
    quote = {"date": date(2025, 1, 2), "base_currency": "EUR", "exchange_rate": 2.0}
    rates = [
        {"id": i, "currency": code, **quote} for i, code in enumerate(codes[50:350])
    ]
    data_dir = write_tables(
        tmp_path,
        feed_contracts=[{"contract_id": 1, "currencies": codes}],
        fx_facts=rates,
    )
    cross_rates_df = fx.fx_cross_rates(spark, data_dir)
    assert re.search(
        r"explode\(firsts[\s\S]*hashpartitioning\(list\S+ low\S+ high\S+ 8\), REPARTITION",
        plan(cross_rates_df),
    )
    assert cross_rates_df.count() == cross_rates_df.distinct().count() == 300 * 299 // 2


@pytest.mark.parametrize(
    "report", [responses.weather_with_calendar, deliveries.union_batches]
)
def test_cast_codegen_stays_below_jit_method_size_limit(spark, small_dir, plan, report):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan(report(spark, small_dir), "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan):
    replayed_df = replay(read_responses(spark, small_dir, "weather"), REQUEST_COLUMNS)
    for ranked_df in (replayed_df, runs.error_signatures(spark, small_dir)):
        assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan(ranked_df))


def make_skewed_rows_and_counts(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    return skewed_df, skewed_df.groupBy("key").count()


def test_lookup_is_broadcast_when_actual_size_is_small(spark, plan):
    skewed_df, counts_df = make_skewed_rows_and_counts(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" not in plan(skewed_df.join(counts_df, "key"))
        assert "Exchange hashpartitioning" not in plan(
            skewed_df.join(as_lookup(counts_df), "key")
        )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan):
    skewed_df, counts_df = make_skewed_rows_and_counts(spark)
    low_threshold_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, low_threshold_settings):
        joined_df = skewed_df.join(as_lookup(counts_df), "key")
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize("name", ["schema_drift", "table_provision_plan"])
def test_column_lists_are_not_broadcast_even_for_small_files(
    spark, small_dir, plan, name
):
    assert "Broadcast" not in plan(READ_ONLY_JOBS[name](spark, small_dir))
