"""Approximate data profiling. Each task emits a fixed-size sketch, so input rows are never shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.contract import WEATHER
from contractflow.functions.casts import finite_or_null
from contractflow.functions.dates import month_label
from contractflow.operators.conform import conform
from contractflow.sources.tables import read_table

PROFILED_MEASURES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "wind_speed_10m_max",
)
PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of an estimate is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the main measures for each source.

    Helps detect sources that report in different units. Each estimate is an actual value from the data.
    """
    quantiles_expr = f"array({', '.join(str(pct / 100) for pct in PERCENTILES)})"
    profile_exprs = [
        f"struct(count({finite_or_null(name)}) AS value_count, "
        f"percentile_approx({finite_or_null(name)}, {quantiles_expr}, {_PERCENTILE_ACCURACY}) AS estimates) AS {name}"
        for name in PROFILED_MEASURES
    ]
    return (
        read_table(spark, data_dir, "weather_facts")
        .groupBy("source_id")
        .agg(*map(F.expr, profile_exprs))
        .unpivot("source_id", list(PROFILED_MEASURES), "measure", "profile")
        .selectExpr("*", "posexplode(profile.estimates) AS (place, estimate)")
        .selectExpr(
            "source_id",
            "measure",
            f"array{PERCENTILES}[place] AS pct",
            "profile.value_count",
            "estimate",
        )
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities and keys in the raw data, per month received and overall.

    The key count indicates the size of a merge, and its difference from the row count shows how much is refetched.
    """
    raw_df = read_table(spark, data_dir, "weather_raw")
    monthly_df = (
        conform(
            raw_df,
            WEATHER.key_fields,
            trail=["trunc(CAST(received_at AS date), 'month') AS month"],
        )
        .filter("city IS NOT NULL AND date IS NOT NULL")
        .groupBy("month")
        .agg(
            F.expr("count(*) AS rows"),
            # Hash cities first because the sketch ignores empty strings.
            F.expr(f"hll_sketch_agg(xxhash64(city), {_DISTINCT_PRECISION}) AS cities"),
            F.expr(
                f"hll_sketch_agg(xxhash64(city, date), {_DISTINCT_PRECISION}) AS keys"
            ),
        )
    )
    return (
        monthly_df.selectExpr(
            "*", f"explode(array({month_label('month')}, 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(cities)) AS approx_cities"),
            F.expr("hll_sketch_estimate(hll_union_agg(keys)) AS approx_keys"),
        )
    )


def approx_hot_cities(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Find the cities that account for at least ``min_percent`` percent of raw rows and so cause data skew.

    A frequent-items sketch yields at most ``200 / min_percent`` candidates, including every hot city. A second pass
    counts those and groups the rest into one bucket, so both passes produce a few hundred rows at any scale.
    """
    cities_df = (
        read_table(spark, data_dir, "weather_raw")
        .select("city")
        .filter("city IS NOT NULL")
    )
    candidates_df = cities_df.freqItems(["city"], min_percent / 200).selectExpr(
        "explode(city_freqItems) AS candidate"
    )
    counts_df = (
        cities_df.join(F.broadcast(candidates_df), F.expr("city = candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    return (
        counts_df.selectExpr(
            "collect_list(struct(candidate, count)) AS counts",
            "sum(count) AS total_rows",
        )
        .selectExpr("inline(counts) AS (city, approx_rows)", "total_rows")
        .filter(f"city IS NOT NULL AND approx_rows * 100 >= total_rows * {min_percent}")
    )
