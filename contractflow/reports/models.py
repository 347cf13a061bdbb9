"""Baseline weather models for data quality checks and missing value imputation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.text import literal
from contractflow.operators.daily import date_window
from contractflow.reports.facts import daily_weather
from contractflow.runtime import checkpoint, checkpoint_with_metrics

DAYS_PER_YEAR = 365.25
# Days of the month divisible by this are held out to test the weather-code model.
HOLDOUT_DAY_INTERVAL = 5
FORECAST_START_DATE = date(2025, 12, 1)
NUM_CLIMATE_CLUSTERS = 5
MIN_COMPLETE_DAYS = 14

_SEED = 1
_NUM_BINS = 64
# Spark samples rows to find split thresholds once the row count exceeds maxBins squared. This is the largest value
# whose square fits in a 32-bit integer. The features are already binned, so the high limit adds no cost.
_BIN_LIMIT = 46_340

# Missing features fall back to related columns, then to a sentinel below any real value that the tree can split on.
_CODE_FEATURES = (
    "coalesce(precipitation_sum, rain_sum + snowfall_sum, rain_sum, -1000)",
    "coalesce(snowfall_sum, precipitation_sum - rain_sum, -1000)",
    "coalesce(temperature_2m_max - temperature_2m_min, 2 * (temperature_2m_max - temperature_2m_mean), "
    "2 * (temperature_2m_mean - temperature_2m_min), -1000)",
    "coalesce(temperature_2m_mean, (temperature_2m_max + temperature_2m_min) / 2, -1000)",
    "coalesce(wind_speed_10m_max, -1000)",
)
_FORECAST_WINDOW_DAYS = (2, 4, 7, 14, 30)
# Larger changes are usually load errors, so they are clipped to avoid distorting the fit.
_MAX_TEMPERATURE_CHANGE = 10
_CLIMATE_FEATURES = {
    "temperature": "temperature_2m_mean",
    "precipitation": "precipitation_sum",
    "wind": "wind_speed_10m_max",
}


def _to_vector(exprs: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(exprs)})"))


def _clip(expr: str, limit: float) -> str:
    return f"greatest(least(coalesce({expr}, 0D), {limit}D), -{limit}D)"


def temperature_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an annual sinusoid to the temperature of each city with observations in all twelve months.

    Two-feature least squares has a closed-form solution in the covariances, so all cities are fitted in one pass.
    RMSE is computed from the residuals because its closed form suffers catastrophic cancellation on near-perfect fits.
    """
    angle = f"2 * pi() * unix_date(date) / {DAYS_PER_YEAR}D"
    city_window = "OVER (PARTITION BY city)"
    determinant = "(ss * cc - sc * sc)"
    return (
        daily_weather(spark, data_dir)
        .filter("temperature_2m_mean IS NOT NULL")
        .selectExpr(
            "city",
            "date",
            "temperature_2m_mean AS t",
            f"sin({angle}) AS s",
            f"cos({angle}) AS c",
        )
        .selectExpr(
            "*", f"bit_count(bit_or(shiftleft(1, month(date))) {city_window}) AS months"
        )
        .filter("months = 12")
        .selectExpr(
            "*",
            *(f"avg({x}) {city_window} AS mean_{x}" for x in "tsc"),
            *(
                f"covar_pop({x}, {y}) {city_window} AS {x}{y}"
                for x, y in ("ss", "cc", "sc", "st", "ct")
            ),
        )
        .selectExpr(
            "*",
            f"(st * cc - ct * sc) / {determinant} AS sin_weight",
            f"(ct * ss - st * sc) / {determinant} AS cos_weight",
        )
        .selectExpr(
            "*", "mean_t - sin_weight * mean_s - cos_weight * mean_c AS intercept"
        )
        .groupBy("city")
        .agg(
            F.expr("count(*) AS days"),
            *(
                F.expr(f"first({name}) AS {name}")
                for name in ("intercept", "sin_weight", "cos_weight")
            ),
            F.expr(
                "sqrt(avg(pow(t - intercept - sin_weight * s - cos_weight * c, 2))) AS rmse"
            ),
        )
    )


def _fit_quantile_bucketizer(train_df: DataFrame, columns: Sequence[str]) -> Bucketizer:
    """Fit a Bucketizer on low-cardinality columns using exact quantiles, so the splits are deterministic."""
    values_df = train_df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column, value)"
    )
    value_counts = np.array(
        sorted(values_df.groupBy("column", "value").count().collect())
    )
    splits = []
    for column_index in range(len(columns)):
        _, values, counts = value_counts[value_counts[:, 0] == column_index].T
        is_bin_start = (
            np.diff((np.cumsum(counts) - counts) * _NUM_BINS // counts.sum()) > 0
        )
        splits.append(
            [-np.inf, values[0] - 0.5, *(values[1:][is_bin_start] - 0.5), np.inf]
        )
    return Bucketizer(
        splitsArray=splits,
        inputCols=columns,
        outputCols=[f"{name}_bin" for name in columns],
    )


def weather_code_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null weather codes with a decision tree trained on daily measurements.

    Every fifth day of the month is held out and also scored, so accuracy can be evaluated from the output.
    """
    split_expr = f"CASE WHEN weather_code IS NULL THEN 'missing' WHEN day(date) % {HOLDOUT_DAY_INTERVAL} = 0 THEN 'test' END"
    # Quantise features to a few thousand levels, preserving their order with about 1% relative precision.
    level_exprs = {
        f"level{i}": f"rint(100 * asinh(10 * {_clip(expr, 1e6)}))"
        for i, expr in enumerate(_CODE_FEATURES)
    }
    features_df = daily_weather(spark, data_dir).selectExpr(
        "city",
        "date",
        f"{split_expr} AS row_kind",
        "weather_code AS actual_code",
        *(f"{expr} AS {name}" for name, expr in level_exprs.items()),
    )
    labelled_df = features_df.filter("row_kind IS NULL").select(
        "actual_code", *level_exprs
    )
    train_df, (train_count,) = checkpoint_with_metrics(labelled_df, "count(*)")
    scoring_df = features_df.filter("row_kind IS NOT NULL")
    if not train_count:
        return scoring_df.drop(*level_exprs).withColumn(
            "predicted_code", F.lit(None).cast("int")
        )

    bucketizer = _fit_quantile_bucketizer(train_df, list(level_exprs))
    features = array_to_vector(F.array(*bucketizer.getOutputCols()))
    indexer = StringIndexer(inputCol="actual_code", outputCol="label").fit(train_df)
    classifier = DecisionTreeClassifier(
        maxDepth=7, maxBins=_BIN_LIMIT, minInstancesPerNode=3, seed=_SEED
    )
    model = classifier.fit(
        bucketizer.transform(indexer.transform(train_df)).withColumn(
            "features", features
        )
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="code", labels=list(indexer.labelsArray[0])
    )
    predictions_df = decoder.transform(
        model.transform(
            bucketizer.transform(scoring_df).withColumn("features", features)
        )
    )
    return predictions_df.selectExpr(
        "city", "date", "row_kind", "actual_code", "CAST(code AS int) AS predicted_code"
    )


def temperature_next_day_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each city's temperature one day ahead, from ``start`` onwards, to cover for late-arriving data.

    A linear mean-reversion model, trained on dates before ``start``, predicts the daily change from the differences
    between recent averages and the previous day's temperature.
    """

    def build_trailing_window(days: int) -> str:
        return f"OVER (PARTITION BY city ORDER BY date RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"

    city_window = date_window(["city"])
    mean_exprs = [
        f"lag((temperature_2m_max + temperature_2m_min) / 2) {city_window}",
        *(
            f"avg(temperature_2m_mean) {build_trailing_window(days)}"
            for days in _FORECAST_WINDOW_DAYS
        ),
    ]
    feature_columns = [f"pull{i}" for i in range(len(mean_exprs))]
    features_df = checkpoint(
        daily_weather(spark, data_dir)
        .selectExpr(
            "city",
            "date",
            "temperature_2m_mean AS actual",
            f"max(temperature_2m_mean) {build_trailing_window(1)} AS previous",
            *(
                f"{expr} AS {name}"
                for expr, name in zip(mean_exprs, feature_columns, strict=True)
            ),
        )
        .filter("actual IS NOT NULL AND previous IS NOT NULL")
        .withColumns(
            {
                name: F.expr(_clip(f"{name} - previous", _MAX_TEMPERATURE_CHANGE))
                for name in feature_columns
            }
        )
    )
    train_df = features_df.filter(f"date < {literal(start)}")
    weights = _fit_least_squares(
        train_df, feature_columns, _clip("actual - previous", _MAX_TEMPERATURE_CHANGE)
    )
    change_expr = " + ".join(
        f"{weight!r}D * {name}"
        for weight, name in zip(weights, feature_columns, strict=True)
    )
    return features_df.filter(f"date >= {literal(start)}").selectExpr(
        "city", "date", "actual", "previous", f"previous + ({change_expr}) AS forecast"
    )


def _fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> list[float]:
    """Solve the normal equations aggregated in Spark. A small ridge penalty gives zero weights if there is no data."""
    sums = df.selectExpr(
        *(f"coalesce(sum({x} * {y}), 0)" for x in features for y in [*features, target])
    ).first()
    equations = np.array(sums).reshape(len(features), len(features) + 1)
    # Round to remove floating-point noise caused by nondeterministic summation order across tasks.
    return (
        np.linalg.solve(equations[:, :-1] + np.eye(len(features)), equations[:, -1])
        .round(6)
        .tolist()
    )


def city_climate_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = NUM_CLIMATE_CLUSTERS
) -> DataFrame:
    """Cluster cities into comparable climates using k-means on mean temperature, precipitation and wind."""
    # Round so that standardisation does not amplify floating-point noise into differences between cities.
    mean_exprs = [
        F.expr(f"round(avg({column}), 11) AS {name}")
        for name, column in _CLIMATE_FEATURES.items()
    ]
    profiles_df = checkpoint(
        daily_weather(spark, data_dir)
        .dropna(subset=list(_CLIMATE_FEATURES.values()))
        .groupBy("city")
        .agg(F.expr("count(*) AS days"), *mean_exprs)
        .filter(f"days >= {MIN_COMPLETE_DAYS}")
        .drop("days")
    )
    stats = profiles_df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _CLIMATE_FEATURES)
    ).first()
    z_scores = [
        f"(({name} - {mean!r}D) / {stddev!r}D)"
        for name, (mean, stddev) in zip(_CLIMATE_FEATURES, stats, strict=True)
        if stddev and np.isfinite(stddev)
    ]
    if not z_scores:
        return profiles_df.selectExpr("*", "0 AS cluster")

    features_df = profiles_df.select(_to_vector(z_scores).alias("features"))
    model = KMeans(k=num_clusters, maxIter=100, tol=0.01, seed=_SEED).fit(features_df)
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    # Initialisation uses a sample and clusters can end up empty. Replace missing centroids with the farthest points.
    while len(centroids) < num_clusters:
        farthest_expr = f"max(struct(array_min({_squared_distances(z_scores, centroids)}), array({', '.join(z_scores)})))"
        distance, farthest_point = profiles_df.selectExpr(farthest_expr).first()[0]
        if not distance:
            break
        centroids.append(farthest_point)
    return profiles_df.selectExpr(
        "*", f"{_squared_distances(z_scores, centroids)} AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
    )


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    """Return a SQL array expression of the squared Euclidean distances to each centroid."""
    exprs = (
        " + ".join(
            f"pow({x} - {coord!r}D, 2)" for x, coord in zip(features, c, strict=True)
        )
        for c in centroids
    )
    return f"array({', '.join(exprs)})"
