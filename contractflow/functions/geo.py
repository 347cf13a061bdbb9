"""Geospatial distance expressions."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def point(latitude: str, longitude: str) -> str:
    """Build a struct of latitude, longitude and Earth-centered Cartesian coordinates in km.

    Cartesian coordinates need no special handling at the antimeridian or the poles.
    """
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({latitude}))"
    return (
        f"named_struct('latitude', {latitude}, 'longitude', {longitude}, "
        f"'x', {xy_radius} * cos(radians({longitude})), 'y', {xy_radius} * sin(radians({longitude})), "
        f"'z', {EARTH_RADIUS_KM} * sin(radians({latitude})))"
    )


def great_circle_km(a: str, b: str) -> str:
    """Return the haversine distance in km between two ``point`` structs."""
    haversine = (
        f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude)) "
        f"* cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)"
    )
    return f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))"
