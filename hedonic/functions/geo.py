"""Map projections and spherical geometry as column arithmetic.

Formulas follow Snyder, "Map Projections: A Working Manual" (1987), on a
sphere of radius 6,370,997 m unless an ellipsoid is named. Every function
returns Spark Columns, so projecting a table is one pass inside whole-stage
code generation. Points a projection cannot show come back as NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6370997.0
# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563


def rad(c: Column) -> Column:
    return F.radians(c)


def _lit(v: float) -> Column:
    return F.lit(float(v))


def _finite(c: Column) -> Column:
    """NULL instead of NaN or infinity."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


# Cylindrical -------------------------------------------------------------

def mercator_xy(lon: Column, lat: Column, lon0: float, lat0: float, r: float = EARTH_RADIUS_M) -> tuple[Column, Column]:
    """Mercator (true scale at the equator) relative to the corner (lon0, lat0)."""
    p0 = math.radians(lat0)
    x = _lit(r) * (rad(lon) - _lit(math.radians(lon0)))
    y0 = math.log(math.tan(math.pi / 4 + p0 / 2))
    y = F.when(F.abs(lat) < 90, _lit(r) * (F.log(F.tan(_lit(math.pi / 4) + rad(lat) / 2)) - _lit(y0)))
    return x, _finite(y)


def cylindrical(proj: str, lon: Column, lat: Column, lon0: float, lat0: float,
                r: float = EARTH_RADIUS_M) -> tuple[Column, Column]:
    """x, y for cyl, merc, mill, gall and cea relative to the corner (lon0, lat0)."""
    l, p = rad(lon), rad(lat)
    l0, p0 = math.radians(lon0), math.radians(lat0)
    dx = _lit(r) * (l - _lit(l0))
    if proj == "cyl":
        return lon, lat
    if proj == "merc":
        return mercator_xy(lon, lat, lon0, lat0, r)
    if proj == "mill":
        y0 = math.log(math.tan(math.pi / 4 + 0.4 * p0))
        y = F.when(F.abs(lat) < 90, _lit(1.25 * r) * (F.log(F.tan(_lit(math.pi / 4) + _lit(0.4) * p)) - _lit(y0)))
        return dx, _finite(y)
    if proj == "gall":
        k = r * (1 + math.sqrt(2) / 2)
        return dx / _lit(math.sqrt(2)), _lit(k) * (F.tan(p / 2) - _lit(math.tan(p0 / 2)))
    if proj == "cea":
        return dx, _lit(r) * (F.sin(p) - _lit(math.sin(p0)))
    raise ValueError(f"not a cylindrical projection: {proj}")


def mercator_inverse(x: Column, y: Column, lon0: float, lat0: float, r: float = EARTH_RADIUS_M) -> tuple[Column, Column]:
    """Longitude and latitude (degrees) of Mercator x, y measured from (lon0, lat0)."""
    y0 = math.log(math.tan(math.pi / 4 + math.radians(lat0) / 2))
    lon = _lit(lon0) + F.degrees(x / _lit(r))
    lat = F.degrees(2 * F.atan(F.exp(y / _lit(r) + _lit(y0))) - _lit(math.pi / 2))
    return lon, lat


# Great circles -----------------------------------------------------------

def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, r: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = rad(lat1), rad(lat2)
    dp, dl = p2 - p1, rad(lon2) - rad(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return _lit(2 * r) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def initial_bearing(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Bearing in degrees clockwise from north, in (-180, 180]."""
    p1, p2 = rad(lat1), rad(lat2)
    dl = rad(lon2) - rad(lon1)
    yv = F.sin(dl) * F.cos(p2)
    xv = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    b = F.degrees(F.atan2(yv, xv))
    return F.when(b == -180.0, F.lit(180.0)).otherwise(b)


def destination(lon: Column, lat: Column, bearing_deg: Column, dist_m: Column,
                r: float = EARTH_RADIUS_M) -> tuple[Column, Column]:
    """Point reached from (lon, lat) after dist_m along bearing_deg."""
    p1, l1 = rad(lat), rad(lon)
    th, dl = rad(bearing_deg), dist_m / _lit(r)
    p2 = F.asin(F.sin(p1) * F.cos(dl) + F.cos(p1) * F.sin(dl) * F.cos(th))
    l2 = l1 + F.atan2(F.sin(th) * F.sin(dl) * F.cos(p1), F.cos(dl) - F.sin(p1) * F.sin(p2))
    return wrap_lon(F.degrees(l2)), F.degrees(p2)


def wrap_lon(lon: Column) -> Column:
    """Longitude into (-180, 180]."""
    w = F.pmod(lon + 180.0, F.lit(360.0)) - 180.0
    return F.when(w == -180.0, F.lit(180.0)).otherwise(w)


def interpolate_great_circle(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                             frac: Column) -> tuple[Column, Column]:
    """The point at fraction ``frac`` of the shorter great circle between two points."""
    p1, l1, p2, l2 = rad(lat1), rad(lon1), rad(lat2), rad(lon2)
    dp, dl = p2 - p1, l2 - l1
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    d = 2 * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    sd = F.sin(d)
    wa = F.when(sd == 0, 1 - frac).otherwise(F.sin((1 - frac) * d) / sd)
    wb = F.when(sd == 0, frac).otherwise(F.sin(frac * d) / sd)
    x = wa * F.cos(p1) * F.cos(l1) + wb * F.cos(p2) * F.cos(l2)
    y = wa * F.cos(p1) * F.sin(l1) + wb * F.cos(p2) * F.sin(l2)
    z = wa * F.sin(p1) + wb * F.sin(p2)
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    lon = F.degrees(F.atan2(y, x))
    return wrap_lon(lon), lat
