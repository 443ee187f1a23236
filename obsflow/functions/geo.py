"""Coordinates and distances on a spherical Earth.

A *site* is a struct of ``latitude`` and ``longitude`` in degrees. Spatial joins use a 3D Cartesian
grid of cubic cells, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def make_site(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    return F.struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def has_valid_coordinates(site: Column | str) -> Column:
    site = as_column(site)
    return site.latitude.between(-90, 90) & site.longitude.between(-180, 180)


def distance_km(a: Column | str, b: Column | str) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate for nearby sites."""
    a, b = as_column(a), as_column(b)
    lat_term = F.pow(F.sin(F.radians(b.latitude - a.latitude) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(b.longitude - a.longitude) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(a.latitude)) * F.cos(F.radians(b.latitude)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(site: Column | str) -> list[Column]:
    """Convert a site to Earth-centred Cartesian coordinates in km.

    The Euclidean distance between two sites never exceeds their great-circle distance.
    """
    site = as_column(site)
    latitude = F.radians(site.latitude)
    longitude = F.radians(site.longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(latitude)
    return [
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    ]


def grid_cell_columns(
    point: Sequence[Column], cell_size_km: Column | float
) -> dict[str, Column]:
    """Return the grid cell index columns for a point produced by :func:`to_cartesian`."""
    return {
        f"cube_{axis}": F.floor(value / cell_size_km)
        for axis, value in zip(AXES, point)
    }
