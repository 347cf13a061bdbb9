"""Spatial reports: duplicate location clustering and nearest-neighbour imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions.geo import HAS_VALID_COORDINATES, point
from contractflow.operators.lookup import as_lookup
from contractflow.operators.spatial import (
    cluster_within_radius,
    find_nearest_within_radius,
)
from contractflow.reports.facts import daily_weather
from contractflow.runtime import checkpoint
from contractflow.sources.tables import read_table

SAME_SITE_RADIUS_KM = 1
MAX_NEIGHBOUR_DISTANCE_KM = 50

_POINT = f"{point('latitude', 'longitude')} AS point"


def location_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into sites by transitively linking those within 1 km of each other.

    Contracts list the same place under different names and slightly different coordinates, and one request could
    serve them all. A location without valid coordinates forms its own site.
    """
    locations_df = read_table(spark, data_dir, "feed_locations")
    points_df = locations_df.filter(HAS_VALID_COORDINATES).selectExpr(
        "location_id", "contract_id", _POINT
    )
    clustered_df = cluster_within_radius(points_df, SAME_SITE_RADIUS_KM)
    sites_df = clustered_df.groupBy("cluster").agg(
        F.expr("min(location_id) AS site_id"),
        F.expr("count(*) AS site_size"),
        F.expr("count(DISTINCT contract_id) AS site_contracts"),
    )
    singletons_df = locations_df.filter(
        f"({HAS_VALID_COORDINATES}) IS NOT TRUE"
    ).selectExpr(
        "location_id",
        "location_id AS site_id",
        "1L AS site_size",
        "1L AS site_contracts",
    )
    return (
        clustered_df.join(as_lookup(sites_df), "cluster")
        .select(*singletons_df.columns)
        .unionByName(singletons_df)
    )


def weather_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null mean temperatures from the nearest city with a value on the same date.

    Only cities within 50 km are considered, so some values stay null. Each city uses the coordinates of its first
    valid location record.
    """
    points_df = (
        read_table(spark, data_dir, "feed_locations")
        .filter(HAS_VALID_COORDINATES)
        .groupBy("city")
        .agg(
            *(
                F.expr(f"min_by({name}, location_id) AS {name}")
                for name in ("latitude", "longitude")
            )
        )
        .selectExpr("city", _POINT)
    )
    temperatures_df = daily_weather(spark, data_dir).selectExpr(
        "city", "date", "temperature_2m_mean AS temperature"
    )
    daily_df = checkpoint(temperatures_df.join(points_df, "city", "left"))
    missing_df = daily_df.filter("temperature IS NULL").drop("temperature")
    donors_df = daily_df.filter(
        "temperature IS NOT NULL AND point IS NOT NULL"
    ).selectExpr("date", "point", "struct(city, temperature) AS offer")
    nearest_df = find_nearest_within_radius(
        missing_df.filter("point IS NOT NULL"),
        donors_df,
        ["date"],
        MAX_NEIGHBOUR_DISTANCE_KM,
    )
    return missing_df.join(nearest_df, ["date", "point"], "left").selectExpr(
        "city",
        "date",
        "offer.city AS donor_city",
        "distance_km",
        "offer.temperature AS temperature",
    )
