"""Coordinates: parsing, great-circle distance and grid cells for spatial joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def coerce_coordinate(text: Column | str) -> Column:
    """Coordinate text as a double; ``NaN``, infinity, ``-23,5`` or other text give NULL."""
    t = F.trim(_c(text))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def haversine_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km; NULL if a coordinate is."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))


def usable_fix(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates present and not the (0, 0) placeholder."""
    lat, lon = _c(lat), _c(lon)
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0))


def cell(value: Column | str, cell_deg: float) -> Column:
    """Grid cell index of a coordinate for cells of ``cell_deg`` degrees."""
    return F.floor(_c(value) / F.lit(cell_deg)).cast("bigint")


def lon_cell(lon: Column | str, cell_deg: float) -> Column:
    """Longitude cell counted from 180°W, wrapping at the antimeridian.

    When ``cell_deg`` divides 360 the cells close around the globe, so cells
    on both sides of ±180° are neighbours.
    """
    idx = cell(_c(lon) + F.lit(180.0), cell_deg)
    around = round(360.0 / cell_deg)
    if abs(around * cell_deg - 360.0) < 1e-9:
        return F.pmod(idx, F.lit(around))
    return idx


def cover_cells(lat: Column | str, lon: Column | str, radius_m: float, cell_deg: float) -> tuple[Column, Column]:
    """Arrays of the latitude and longitude cells a disc of ``radius_m`` can touch.

    Replicating one side of a join over these cells and joining the other side
    on its own cell (``cell`` for latitude, ``lon_cell`` for longitude) finds
    every pair within the radius exactly once. The longitude reach uses the
    exact spherical-cap bound at the disc's highest latitude, so no pair is
    missed away from the equator, and it wraps at the antimeridian.
    """
    lat, lon = _c(lat), _c(lon)
    ang = radius_m / EARTH_RADIUS_M
    dlat = math.degrees(ang)
    # A latitude beyond a pole, such as a placeholder of 999, is an angle like any other.
    folded = F.when(F.abs(lat) <= 90, F.abs(lat)).otherwise(F.degrees(F.abs(F.asin(F.sin(F.radians(lat))))))
    top = F.least(folded + F.lit(dlat), F.lit(89.999))
    ratio = F.least(F.lit(1.0), F.lit(math.sin(ang)) / F.cos(F.radians(top)))
    dlon = F.degrees(F.asin(ratio))
    lat_cells = F.sequence(cell(lat - F.lit(dlat), cell_deg), cell(lat + F.lit(dlat), cell_deg))
    span = F.sequence(cell(lon - dlon + F.lit(180.0), cell_deg), cell(lon + dlon + F.lit(180.0), cell_deg))
    around = round(360.0 / cell_deg)
    if abs(around * cell_deg - 360.0) < 1e-9:
        span = F.array_distinct(F.transform(span, lambda c: F.pmod(c, F.lit(around))))
    return lat_cells, span
