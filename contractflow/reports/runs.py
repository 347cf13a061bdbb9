"""Feed health reports based on the run log and the final tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.dates import seconds_between
from contractflow.functions.text import first_matching_case, literal
from contractflow.operators.conform import union_by_name
from contractflow.operators.lookup import as_lookup
from contractflow.operators.sequences import fill_forward, with_previous
from contractflow.plans.requests import last_complete_day
from contractflow.runtime import RUN_TIME
from contractflow.sources.registry import LISTED_CURRENCIES, Registry
from contractflow.sources.tables import read_table

LOG_LINE_ORDER = ("execution_date", "log_id")
# Per-line metrics that are aggregated by run or time window.
LOG_LINE_METRICS = (
    "upper(level) = 'WARN' AS is_warning",
    "upper(level) = 'ERROR' AS is_error",
    "CASE WHEN step = 'STAGING LOADED' THEN row_count END AS staged",
)
LOG_LINE_AGGREGATES = (
    "count(*) AS line_count",
    "count_if(is_warning) AS warnings",
    "count_if(is_error) AS errors",
    "sum(staged) AS rows_staged",
)

USUAL_LOADS, FEWEST_LOADS = 7, 3


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed run with its duration, warning and error counts, and outcome.

    The log has no run IDs, so a run is assumed to span from one ``JOB START`` line of its contract to the next.
    """
    logs_df = (
        read_table(spark, data_dir, "run_logs")
        .filter("contract_name IS NOT NULL")
        .selectExpr(
            "contract_name",
            *LOG_LINE_ORDER,
            *LOG_LINE_METRICS,
            "step = 'JOB END' AS is_end",
            "CASE WHEN step = 'JOB START' THEN log_id END AS start_log_id",
        )
    )
    outcome_expr = first_matching_case(
        {"finished": "bool_or(is_end)", "failed": "bool_or(is_error)"}, "unfinished"
    )
    return (
        fill_forward(logs_df, ["contract_name"], LOG_LINE_ORDER, "start_log_id")
        .filter("start_log_id IS NOT NULL")
        .groupBy("start_log_id", "contract_name")
        .agg(
            F.expr("min(execution_date) AS started_at"),
            F.expr("max(execution_date) AS last_seen_at"),
            F.expr(
                f"{seconds_between('min(execution_date)', 'max(execution_date)')} AS duration_seconds"
            ),
            *map(F.expr, LOG_LINE_AGGREGATES),
            F.expr(f"{outcome_expr} AS outcome"),
        )
    )


def error_signatures(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the most frequent warning and error signatures for each source system.

    A signature is the first line of a message with all numbers masked, so occurrences of the same error are grouped
    together even when their details differ.
    """
    signature_expr = (
        "regexp_replace(substring_index(step, chr(10), 1), '[0-9]+', '#') AS signature"
    )
    rank_expr = "row_number() OVER (PARTITION BY source_system ORDER BY line_count DESC, signature) AS place"
    return (
        read_table(spark, data_dir, "run_logs")
        .filter("upper(level) IN ('WARN', 'ERROR')")
        .groupBy("source_system", F.expr(signature_expr))
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(DISTINCT contract_name) AS contracts"),
            F.expr("min(execution_date) AS first_seen"),
            F.expr("max(execution_date) AS last_seen"),
        )
        .selectExpr("source_system", rank_expr, "* EXCEPT (source_system)")
        # Spark applies this limit within each task before the shuffle, so few rows are shuffled even for noisy sources.
        .filter(f"place <= {top_n}")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged and landed row counts per contract name and load date.

    Dates present on only one side are included, since a lost load leaves no rows to compare.
    """
    logged_df = (
        read_table(spark, data_dir, "run_logs")
        .filter("step = 'BATCH RECEIVED' AND contract_name IS NOT NULL")
        .selectExpr(
            "contract_name",
            "CAST(execution_date AS date) AS load_date",
            "coalesce(row_count, 0) AS logged",
        )
    )
    landed_df = (
        read_table(spark, data_dir, "weather_raw")
        .groupBy("contract_id", F.expr("CAST(received_at AS date) AS load_date"))
        .agg(F.expr("count(DISTINCT row_id) AS landed"))
        .join(read_table(spark, data_dir, "feed_contracts"), "contract_id")
        .select("contract_name", "load_date", "landed")
    )
    status_expr = first_matching_case(
        {
            "not_logged": "logged IS NULL",
            "not_landed": "landed IS NULL",
            "match": "logged = landed",
        },
        "mismatch",
    )
    return (
        union_by_name(logged_df, landed_df)
        .groupBy("contract_name", "load_date")
        .agg(F.expr("sum(logged) AS logged"), F.expr("sum(landed) AS landed"))
        .selectExpr(
            "contract_name",
            "load_date",
            "coalesce(logged, 0) AS logged_rows",
            "coalesce(landed, 0) AS landed_rows",
            "coalesce(landed, 0) - coalesce(logged, 0) AS difference",
            f"{status_expr} AS status",
        )
    )


def get_expected_series(registry: Registry, run_time: datetime) -> DataFrame:
    """Return the expected cities or currencies and their due date for each contract with a start and end date."""
    cutoff_expr = f"if(feed_kind = 'weather', {literal(last_complete_day(run_time))}, {literal(run_time.date())})"
    contracts_df = registry.contracts.filter(
        "date_start IS NOT NULL AND date_end IS NOT NULL"
    ).selectExpr(
        "contract_id",
        "feed_kind",
        "date_start",
        "currencies",
        f"least(date_end, {cutoff_expr}) AS due_date",
    )
    cities_df = (
        registry.locations.filter("city IS NOT NULL")
        .selectExpr("contract_id", "city AS series")
        .distinct()
    )
    currencies_df = contracts_df.filter("feed_kind = 'fx'").selectExpr(
        "*", f"explode({LISTED_CURRENCIES}) AS series"
    )
    return union_by_name(
        contracts_df.filter("feed_kind = 'weather'").join(cities_df, "contract_id"),
        currencies_df,
    ).drop("currencies")


def get_loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``feed_kind``, ``series`` and ``date`` of every row in the weather and FX fact tables."""
    return union_by_name(
        read_table(spark, data_dir, "weather_facts").selectExpr(
            "'weather' AS feed_kind", "city AS series", "date"
        ),
        read_table(spark, data_dir, "fx_facts").selectExpr(
            "'fx' AS feed_kind", "currency AS series", "date"
        ),
    )


def lag_days(last_date: str) -> str:
    return f"if({last_date} > due_date, 0, datediff(due_date, {last_date})) AS lag_days"


def feed_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report how many days the final table lags behind the due date for each contract's cities or currencies.

    ``next_start`` is the start date for the next incremental load, or null if there is nothing to fetch.
    """
    last_dates_df = (
        get_loaded_dates(spark, data_dir)
        .groupBy("feed_kind", "series")
        .agg(F.expr("max(date) AS last_date"))
    )
    next_start_expr = "greatest(date_start, date_add(last_date, 1))"
    return (
        get_expected_series(Registry.read(spark, data_dir), run_time)
        .join(as_lookup(last_dates_df), ["feed_kind", "series"], "left")
        .selectExpr(
            "contract_id",
            "series",
            "due_date",
            "last_date",
            lag_days("last_date"),
            f"CASE WHEN {next_start_expr} <= due_date THEN {next_start_expr} END AS next_start",
        )
    )


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's row count with the median of the feed's previous seven loads.

    Under half the median is ``low`` and over twice the median is ``high``. A feed's first three loads are marked
    ``no_history``.
    """
    columns = ["log_id", "contract_name", "execution_date", "row_count"]
    loads_df = (
        read_table(spark, data_dir, "run_logs")
        .filter(
            "step = 'STAGING LOADED' AND contract_name IS NOT NULL AND row_count IS NOT NULL"
        )
        .select(*columns)
    )
    median_expr = (
        "(double(counts[int((known - 1) / 2)]) + double(counts[int(known / 2)])) / 2"
    )
    status_expr = first_matching_case(
        {
            "no_history": "usual_rows IS NULL",
            "low": "row_count < usual_rows / 2",
            "high": "row_count > usual_rows * 2",
        },
        "normal",
    )
    return (
        with_previous(
            loads_df, ["contract_name"], LOG_LINE_ORDER, "row_count", USUAL_LOADS
        )
        .selectExpr(
            *columns, "sort_array(previous) AS counts", "array_size(previous) AS known"
        )
        .selectExpr(
            *columns,
            f"CASE WHEN known >= {FEWEST_LOADS} THEN {median_expr} END AS usual_rows",
        )
        .selectExpr("*", f"{status_expr} AS verdict")
    )
