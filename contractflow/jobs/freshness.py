"""Run the weather and FX loads into one warehouse, then report data freshness per series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.jobs.fx import fx_to_warehouse
from contractflow.jobs.weather import weather_to_warehouse
from contractflow.operators.lookup import as_lookup
from contractflow.reports.runs import get_expected_series, get_loaded_dates, lag_days
from contractflow.runtime import RUN_TIME
from contractflow.sinks.warehouse import Warehouse
from contractflow.sources.registry import Registry


def post_load_freshness(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    root: str | None = None,
) -> DataFrame:
    """Load weather and FX data, and report the coverage change and lag for each contract's cities or currencies.

    The ``*_before`` columns describe the final tables in ``data_dir`` and ``*_after`` the newly loaded tables. Days
    are counted from the contract's start date to its due date, but the last dates may fall outside that range.
    """
    warehouse = Warehouse(spark, root)
    for load in (weather_to_warehouse, fx_to_warehouse):
        load(spark, data_dir, run_time=run_time, root=warehouse.root)

    series_df = get_expected_series(Registry.read(spark, data_dir), run_time)
    for suffix, tables in (("before", data_dir), ("after", warehouse.over(data_dir))):
        # A series has a bounded number of distinct dates, so they fit in one row that many contracts can join to.
        loaded_dates_df = (
            get_loaded_dates(spark, tables)
            .groupBy("feed_kind", "series")
            .agg(F.expr("collect_set(date) AS dates"))
        )
        series_df = series_df.join(
            as_lookup(loaded_dates_df), ["feed_kind", "series"], "left"
        ).selectExpr(
            "* EXCEPT (dates)",
            f"coalesce(array_size(filter(dates, day -> day BETWEEN date_start AND due_date)), 0) AS days_{suffix}",
            f"array_max(dates) AS last_date_{suffix}",
        )
    coverage_columns = (
        "days_before",
        "days_after",
        "last_date_before",
        "last_date_after",
    )
    return series_df.selectExpr(
        "contract_id",
        "series",
        "due_date",
        *coverage_columns,
        lag_days("last_date_after"),
    )
