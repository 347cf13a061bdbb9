"""Reports on the stored exchange rates. A series is identified by its currency and base currency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.casts import finite_or_null
from contractflow.functions.text import literal, literals
from contractflow.operators.daily import date_window, carry_forward
from contractflow.operators.graph import resolve_chains
from contractflow.operators.lookup import as_lookup
from contractflow.reports.facts import read_daily_rates
from contractflow.sources.registry import LISTED_CURRENCIES
from contractflow.sources.tables import read_table

SERIES_KEY = ["currency", "base_currency"]

HOME_CURRENCY = "EUR"
REPORTING_CURRENCIES = ("USD", "GBP")
MAX_RATE_AGE_DAYS = 7
VOLATILITY_WINDOW_SIZE = 20
LOG_RETURN_JUMP_THRESHOLD = 0.1
PAIRING_BLOCK_SIZE = 128


def fx_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series over every day between its first and last quote, including weekends.

    Each row includes the age of its rate and a flag for weekdays without a quote.
    """
    return carry_forward(read_daily_rates(spark, data_dir), SERIES_KEY).selectExpr(
        *SERIES_KEY,
        "day AS date",
        "exchange_rate",
        "date AS rate_date",
        "datediff(day, date) AS age_days",
        "day > date AND weekday(day) < 5 AS missed_workday",
    )


def fx_period_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by month, quarter and year for the financial close.

    Only days with a quote are included, so weekends don't bias the average.
    """
    return (
        read_daily_rates(spark, data_dir)
        .selectExpr("*", "explode(array('month', 'quarter', 'year')) AS period_kind")
        .groupBy(
            *SERIES_KEY,
            "period_kind",
            F.expr("trunc(date, period_kind) AS period_start"),
        )
        .agg(
            F.expr("int(count(*)) AS quoted_days"),
            F.expr("min_by(exchange_rate, date) AS opening_rate"),
            F.expr("max_by(exchange_rate, date) AS closing_rate"),
            F.expr("max(date) AS closing_date"),
            F.expr("avg(exchange_rate) AS average_rate"),
            F.expr("min(exchange_rate) AS low_rate"),
            F.expr("max(exchange_rate) AS high_rate"),
        )
    )


def fx_convert_events(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Convert each event's amount to the reporting currencies using the latest rate as of the event date.

    Rates older than a week are not used. Forward-filling the rates first turns the as-of join into a lookup with a
    few rows per day, which avoids shuffling the events.
    """
    rates_df = read_daily_rates(spark, data_dir).filter(
        f"base_currency = {literal(HOME_CURRENCY)} AND currency IN ({literals(currencies)})"
    )
    rate_lookup_df = as_lookup(
        carry_forward(rates_df, ["currency"], MAX_RATE_AGE_DAYS).selectExpr(
            "day AS event_date", "currency", "date AS rate_date", "exchange_rate"
        )
    )
    return (
        read_table(spark, data_dir, "events")
        .selectExpr(
            "*",
            "CAST(ts AS date) AS event_date",
            f"explode(array({literals(currencies)})) AS currency",
        )
        .join(rate_lookup_df, ["event_date", "currency"], "left")
        .selectExpr(
            "event_id",
            "event_date",
            "currency",
            "rate_date",
            "exchange_rate",
            f"{finite_or_null('value')} * exchange_rate AS converted_value",
        )
    )


def _build_currency_pairs(
    contracts_df: DataFrame, currencies_df: DataFrame
) -> DataFrame:
    """Return the distinct pairs of currencies in ``currencies_df`` that are listed in the same contract.

    Each currency list is split into blocks, and block pairs are repartitioned before exploding to avoid skew.
    """
    blocks_df = (
        contracts_df.groupBy(F.expr(f"sort_array({LISTED_CURRENCIES}) AS listed"))
        .agg(F.expr("min(contract_id) AS list"))
        .selectExpr(
            "list",
            "array_size(listed) - 1 AS last",
            "posexplode(listed) AS (place, currency)",
        )
        .join(currencies_df, "currency", "left_semi")
        .groupBy(
            "list",
            F.expr(f"last DIV {PAIRING_BLOCK_SIZE} AS last"),
            F.expr(f"place DIV {PAIRING_BLOCK_SIZE} AS block"),
        )
        .agg(F.expr("collect_list(currency) AS members"))
    )
    num_partitions = int(
        contracts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["list", "low", "high"]
    left_df = blocks_df.selectExpr(
        "list",
        "block AS low",
        "explode(sequence(block, last)) AS high",
        "members AS firsts",
    )
    right_df = blocks_df.selectExpr(
        "list",
        "explode(sequence(0L, block)) AS low",
        "block AS high",
        "members AS seconds",
    )
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df.repartition(num_partitions, *join_keys), join_keys)
        .selectExpr("explode(firsts) AS from_currency", "seconds")
        .selectExpr("from_currency", "explode(seconds) AS to_currency")
        .filter("from_currency < to_currency")
        .distinct()
    )


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross rates for each contract's currency pairs on dates when both share a base currency.

    Distinct pairs are built from the contracts and joined to their two rates, avoiding a cross join of daily rates.
    """
    currencies_df = (
        read_table(spark, data_dir, "fx_facts")
        .filter("exchange_rate > 0")
        .select("currency")
        .distinct()
    )
    pairs_df = _build_currency_pairs(
        read_table(spark, data_dir, "feed_contracts"), currencies_df
    )
    rates_df = read_daily_rates(spark, data_dir)

    def get_leg_rates(side: str) -> DataFrame:
        return rates_df.withColumnsRenamed(
            {"currency": f"{side}_currency", "exchange_rate": f"{side}_rate"}
        )

    return (
        pairs_df.join(get_leg_rates("from"), "from_currency")
        .join(get_leg_rates("to"), ["to_currency", "date", "base_currency"])
        .selectExpr(
            "from_currency",
            "to_currency",
            "date",
            "base_currency",
            "to_rate / from_rate AS cross_rate",
        )
    )


def fx_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rate changes above roughly 10%, which are more often decimal point errors than market moves.

    Each row includes its log return and, for comparison, the volatility of the previous 20 returns.
    """
    window = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date "
        f"ROWS BETWEEN {VOLATILITY_WINDOW_SIZE} PRECEDING AND 1 PRECEDING)"
    )
    log_return_expr = (
        f"ln(exchange_rate) - ln(lag(exchange_rate) {date_window(SERIES_KEY)})"
    )
    return (
        read_daily_rates(spark, data_dir)
        .selectExpr(
            "currency", "date", "base_currency", f"{log_return_expr} AS log_return"
        )
        .selectExpr(
            "*",
            f"if(count(log_return) {window} = {VOLATILITY_WINDOW_SIZE}, stddev(log_return) {window}, NULL) AS volatility",
            f"coalesce(abs(log_return) > {LOG_RETURN_JUMP_THRESHOLD}D, false) AS is_jump",
        )
    )


def fx_base_chain_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase rates quoted against other currencies to the home currency.

    Rates are multiplied along each date's chain of base currencies. A chain with a missing link is reported as
    broken, and one with a cycle as circular.
    """
    edges_df = read_daily_rates(spark, data_dir).selectExpr(
        "date", "currency AS node", "base_currency AS next", "exchange_rate AS factor"
    )
    chains_df = resolve_chains(
        edges_df, ["date"], goal=f"next = {literal(HOME_CURRENCY)}"
    )
    return chains_df.selectExpr(
        "date", "node AS currency", "status", "hops", "factor AS rate_per_eur"
    )
