"""Conic, azimuthal, world and rotated map projections as column arithmetic.

Sphere formulas from Snyder (1987) with R = 6,370,997 m, centred on the
regional map (central meridian -100, origin latitude 23, standard parallels
33 and 45); UTM uses the WGS84 ellipsoid. Coordinates are metres from the
projection's natural origin (rotated pole gives rotated degrees). Points a
projection cannot show (the far side of an azimuthal view, the poles of a
Mercator-type map) come back as NULL. Equations solved by iteration
(Mollweide, Eckert IV, McBryde-Thomas) take a fixed number of Newton steps
inside ``aggregate(sequence(…))``, so they stay JVM-side expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hedonic.functions.geo import EARTH_RADIUS_M, WGS84_A, WGS84_F

R = EARTH_RADIUS_M
LON_0, LAT_0, LAT_1, LAT_2 = -100.0, 23.0, 33.0, 45.0
NEWTON_STEPS = 30
# Geostationary satellite height above the surface (m).
SATELLITE_HEIGHT_M = 35785831.0

Proj = Callable[[Column, Column], tuple[Column, Column]]


def _l(v: float) -> Column:
    return F.lit(float(v))


def _null_unless(cond: Column, c: Column) -> Column:
    return F.when(cond, c)


def _dlam(lon: Column, lon0: float = LON_0) -> Column:
    """λ - λ0 in radians, wrapped into [-π, π)."""
    d = F.pmod(lon - lon0 + 180.0, F.lit(360.0)) - 180.0
    return F.radians(d)


def _newton(rhs: Column, f, df, start: Column) -> Column:
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start,
                       lambda t, _: F.when(F.abs(df(t)) > 1e-12, t - (f(t) - rhs) / df(t)).otherwise(t))


# Conic -----------------------------------------------------------------

def conic_family() -> dict[str, Proj]:
    p0, p1, p2 = (math.radians(x) for x in (LAT_0, LAT_1, LAT_2))

    def lcc(lon, lat):
        n = math.log(math.cos(p1) / math.cos(p2)) / math.log(math.tan(math.pi / 4 + p2 / 2) / math.tan(math.pi / 4 + p1 / 2))
        big_f = math.cos(p1) * math.tan(math.pi / 4 + p1 / 2) ** n / n
        rho0 = R * big_f / math.tan(math.pi / 4 + p0 / 2) ** n
        p = F.radians(lat)
        rho = _l(R * big_f) / F.pow(F.tan(_l(math.pi / 4) + p / 2), _l(n))
        th = _l(n) * _dlam(lon)
        ok = F.abs(lat) < 90
        return _null_unless(ok, rho * F.sin(th)), _null_unless(ok, _l(rho0) - rho * F.cos(th))

    def aea(lon, lat):
        n = (math.sin(p1) + math.sin(p2)) / 2
        c = math.cos(p1) ** 2 + 2 * n * math.sin(p1)
        rho0 = R * math.sqrt(c - 2 * n * math.sin(p0)) / n
        rho = _l(R / n) * F.sqrt(_l(c) - _l(2 * n) * F.sin(F.radians(lat)))
        th = _l(n) * _dlam(lon)
        return rho * F.sin(th), _l(rho0) - rho * F.cos(th)

    def eqdc(lon, lat):
        n = (math.cos(p1) - math.cos(p2)) / (p2 - p1)
        g = math.cos(p1) / n + p1
        rho0 = R * (g - p0)
        rho = _l(R) * (_l(g) - F.radians(lat))
        th = _l(n) * _dlam(lon)
        return rho * F.sin(th), _l(rho0) - rho * F.cos(th)

    def poly(lon, lat):
        p = F.radians(lat)
        e = _dlam(lon) * F.sin(p)
        cot = F.cos(p) / F.sin(p)
        x = F.when(lat == 0, _l(R) * _dlam(lon)).otherwise(_l(R) * cot * F.sin(e))
        y = F.when(lat == 0, _l(-R * p0)).otherwise(_l(R) * (p - _l(p0) + cot * (1 - F.cos(e))))
        return x, y

    return {"lcc": lcc, "aea": aea, "eqdc": eqdc, "poly": poly}


# Azimuthal -------------------------------------------------------------

def _azimuthal(kind: str, lat0: float, lon0: float = LON_0, height: float = SATELLITE_HEIGHT_M) -> Proj:
    p0 = math.radians(lat0)

    def proj(lon, lat):
        p, dl = F.radians(lat), _dlam(lon, lon0)
        cosc = _l(math.sin(p0)) * F.sin(p) + _l(math.cos(p0)) * F.cos(p) * F.cos(dl)
        if kind == "stere":
            k, ok = 2 / (1 + cosc), cosc > -1 + 1e-12
        elif kind == "laea":
            k, ok = F.sqrt(2 / (1 + cosc)), cosc > -1 + 1e-12
        elif kind == "aeqd":
            c = F.acos(F.least(F.greatest(cosc, F.lit(-1.0)), F.lit(1.0)))
            k, ok = F.when(F.sin(c) == 0, F.lit(1.0)).otherwise(c / F.sin(c)), cosc > -1 + 1e-12
        elif kind == "ortho":
            k, ok = F.lit(1.0), cosc >= 0
        elif kind == "gnom":
            k, ok = 1 / cosc, cosc > 1e-12
        else:
            big_p = 1 + height / R
            k, ok = _l(big_p - 1) / (_l(big_p) - cosc), cosc >= 1 / big_p
        x = _l(R) * k * F.cos(p) * F.sin(dl)
        y = _l(R) * k * (_l(math.cos(p0)) * F.sin(p) - _l(math.sin(p0)) * F.cos(p) * F.cos(dl))
        return _null_unless(ok, x), _null_unless(ok, y)

    return proj


def _geostationary(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Scan angles of a satellite over the equator, times its height.

    The place on the unit sphere and the satellite's line of sight give a
    sideways and an upward angle; places behind the horizon are null.
    """
    phi, lam = F.radians(lat), _dlam(lon)
    toward, side, up = F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
    ahead = _l(1 + SATELLITE_HEIGHT_M / R) - toward
    seen = toward * _l(1 + SATELLITE_HEIGHT_M / R) >= 1
    return (_null_unless(seen, _l(SATELLITE_HEIGHT_M) * F.atan(side / ahead)),
            _null_unless(seen, _l(SATELLITE_HEIGHT_M) * F.atan(up / F.hypot(side, ahead))))


def azimuthal_family() -> dict[str, Proj]:
    fam = {k: _azimuthal(k, LAT_0 + 17.0) for k in ("stere", "laea", "aeqd", "ortho", "gnom")}
    for k in ("stere", "laea", "aeqd"):
        fam[f"np{k}"] = _azimuthal(k, 90.0, 0.0)
        fam[f"sp{k}"] = _azimuthal(k, -90.0, 0.0)
    fam["nsper"] = _azimuthal("nsper", 40.0, LON_0, 3_000_000.0)
    fam["geos"] = _geostationary
    return fam


# World -----------------------------------------------------------------

# Robinson's table: for latitudes 0, 5, ..., 90 degrees, the parallel length
# (X) and the distance from the equator (Y, times 0.5072).
ROBINSON_X = [1.0000, 0.9986, 0.9954, 0.9900, 0.9822, 0.9730, 0.9600, 0.9427, 0.9216, 0.8962,
              0.8679, 0.8350, 0.7986, 0.7597, 0.7186, 0.6732, 0.6213, 0.5722, 0.5322]
ROBINSON_Y = [0.0000, 0.0620, 0.1240, 0.1860, 0.2480, 0.3100, 0.3720, 0.4340, 0.4958, 0.5571,
              0.6176, 0.6769, 0.7346, 0.7903, 0.8435, 0.8936, 0.9394, 0.9761, 1.0000]


def world_family() -> dict[str, Proj]:
    def sinu(lon, lat):
        p = F.radians(lat)
        return _l(R) * _dlam(lon) * F.cos(p), _l(R) * p

    def moll(lon, lat):
        p = F.radians(lat)
        th = _newton(_l(math.pi) * F.sin(p), lambda t: 2 * t + F.sin(2 * t), lambda t: 2 + 2 * F.cos(2 * t), p / 2)
        return (_l(R * 2 * math.sqrt(2) / math.pi) * _dlam(lon) * F.cos(th), _l(R * math.sqrt(2)) * F.sin(th))

    def hammer(lon, lat):
        p, dl = F.radians(lat), _dlam(lon)
        d = F.sqrt(1 + F.cos(p) * F.cos(dl / 2))
        return _l(2 * math.sqrt(2) * R) * F.cos(p) * F.sin(dl / 2) / d, _l(math.sqrt(2) * R) * F.sin(p) / d

    def robin(lon, lat):
        a = F.abs(lat) / 5.0
        i = F.least(F.floor(a), F.lit(17)).cast("int")
        f = a - i
        xs, ys = F.lit(ROBINSON_X), F.lit(ROBINSON_Y)
        px = F.element_at(xs, i + 1) + f * (F.element_at(xs, i + 2) - F.element_at(xs, i + 1))
        py = F.element_at(ys, i + 1) + f * (F.element_at(ys, i + 2) - F.element_at(ys, i + 1))
        return _l(0.8487 * R) * px * _dlam(lon), _l(1.3523 * R) * py * F.signum(lat)

    def kav7(lon, lat):
        p = F.radians(lat)
        return _l(3 * R / (2 * math.pi)) * _dlam(lon) * F.sqrt(_l(math.pi ** 2 / 3) - p * p), _l(R) * p

    def eck4(lon, lat):
        p = F.radians(lat)
        th = _newton(_l(2 + math.pi / 2) * F.sin(p), lambda t: t + F.sin(t) * F.cos(t) + 2 * F.sin(t),
                     lambda t: 2 * F.cos(t) * (1 + F.cos(t)), p / 2)
        return (_l(2 / math.sqrt(math.pi * (4 + math.pi)) * R) * _dlam(lon) * (1 + F.cos(th)),
                _l(2 * math.sqrt(math.pi / (4 + math.pi)) * R) * F.sin(th))

    def vandg(lon, lat):
        p, dl = F.radians(lat), _dlam(lon)
        th = F.asin(F.least(F.abs(2 * p / math.pi), F.lit(1.0)))
        a = F.abs(math.pi / dl - dl / math.pi) / 2
        g = F.cos(th) / (F.sin(th) + F.cos(th) - 1)
        pp = g * (2 / F.sin(th) - 1)
        q = a * a + g
        xa = _l(math.pi * R) * (a * (g - pp * pp) + F.sqrt(a * a * F.pow(g - pp * pp, 2)
                                                              - (pp * pp + a * a) * (g * g - pp * pp))) / (pp * pp + a * a)
        ya = _l(math.pi * R) * (pp * q - a * F.sqrt((a * a + 1) * (pp * pp + a * a) - q * q)) / (pp * pp + a * a)
        x = F.when(dl == 0, F.lit(0.0)).when(p == 0, _l(R) * dl).otherwise(F.signum(dl) * xa)
        y_axis = _l(math.pi * R) * F.tan(th / 2)
        y = F.when(p == 0, F.lit(0.0)).when(dl == 0, F.signum(p) * y_axis).otherwise(F.signum(p) * F.abs(ya))
        return x, y

    def mbtfpq(lon, lat):
        p = F.radians(lat)
        c = 1 + math.sqrt(2) / 2
        th = _newton(_l(c) * F.sin(p), lambda t: F.sin(t / 2) + F.sin(t), lambda t: F.cos(t / 2) / 2 + F.cos(t), p)
        x = _l(R / math.sqrt(3 * math.sqrt(2) + 6)) * _dlam(lon) * (1 + 2 * F.cos(th) / F.cos(th / 2))
        y = _l(2 * math.sqrt(3) * R / math.sqrt(2 + math.sqrt(2))) * F.sin(th / 2)
        return x, y

    return {"sinu": sinu, "moll": moll, "hammer": hammer, "robin": robin, "kav7": kav7, "eck4": eck4,
            "vandg": vandg, "mbtfpq": mbtfpq}


# Transverse, oblique and rotated ---------------------------------------

def _rotate(lon: Column, lat: Column, pole_lat: float, pole_lon: float) -> tuple[Column, Column]:
    """Longitude and latitude (radians) in a frame whose north pole is (pole_lat, pole_lon)."""
    p, dl = F.radians(lat), _dlam(lon, pole_lon)
    pp = math.radians(pole_lat)
    sin_lat = _l(math.sin(pp)) * F.sin(p) + _l(math.cos(pp)) * F.cos(p) * F.cos(dl)
    new_lat = F.asin(F.least(F.greatest(sin_lat, F.lit(-1.0)), F.lit(1.0)))
    new_lon = F.atan2(F.cos(p) * F.sin(dl), _l(math.sin(pp)) * F.cos(p) * F.cos(dl) - _l(math.cos(pp)) * F.sin(p))
    return new_lon, new_lat


def utm_wgs84(lon: Column, lat: Column) -> tuple[Column, Column]:
    """UTM easting and northing on WGS84, zone from the longitude (Snyder 8-9, 8-10)."""
    a, f, k0 = WGS84_A, WGS84_F, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    zone = F.least(F.floor((lon + 180) / 6) + 1, F.lit(60))  # longitude 180 ends the last zone
    lon0 = zone * 6 - 183
    p = F.radians(lat)
    n = _l(a) / F.sqrt(1 - _l(e2) * F.pow(F.sin(p), 2))
    t = F.pow(F.tan(p), 2)
    c = _l(ep2) * F.pow(F.cos(p), 2)
    aa = F.cos(p) * F.radians(lon - lon0)
    m = _l(a) * (_l(1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * p
                 - _l(3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * F.sin(2 * p)
                 + _l(15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * F.sin(4 * p)
                 - _l(35 * e2 ** 3 / 3072) * F.sin(6 * p))
    x = _l(k0) * n * (aa + (1 - t + c) * F.pow(aa, 3) / 6
                      + (5 - 18 * t + t * t + 72 * c - _l(58 * ep2)) * F.pow(aa, 5) / 120) + 500000.0
    y = _l(k0) * (m + n * F.tan(p) * (aa * aa / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(aa, 4) / 24
                                       + (61 - 58 * t + t * t + 600 * c - _l(330 * ep2)) * F.pow(aa, 6) / 720))
    y = F.when(lat < 0, y + 10000000.0).otherwise(y)
    return x, y


def rotated_family() -> dict[str, Proj]:
    p0 = math.radians(LAT_0)

    def tmerc(lon, lat):
        p, dl = F.radians(lat), _dlam(lon)
        b = F.cos(p) * F.sin(dl)
        ok = F.abs(b) < 1 - 1e-12
        x = _l(R / 2) * F.log((1 + b) / (1 - b))
        y = _l(R) * (F.atan2(F.tan(p), F.cos(dl)) - _l(p0))
        return _null_unless(ok, x), _null_unless(ok, y)

    def cass(lon, lat):
        p, dl = F.radians(lat), _dlam(lon)
        return _l(R) * F.asin(F.cos(p) * F.sin(dl)), _l(R) * (F.atan2(F.tan(p), F.cos(dl)) - _l(p0))

    def omerc(lon, lat):
        rl, rp = _rotate(lon, lat, 45.0, LON_0 + 90.0)
        ok = F.abs(rp) < math.pi / 2 - 1e-9
        return _null_unless(ok, _l(R) * rl), _null_unless(ok, _l(R) * F.log(F.tan(_l(math.pi / 4) + rp / 2)))

    def rotpole(lon, lat):
        rl, rp = _rotate(lon, lat, 37.5, LON_0 + 180.0)
        return F.degrees(rl), F.degrees(rp)

    return {"tmerc": tmerc, "utm": utm_wgs84, "cass": cass, "omerc": omerc, "rotpole": rotpole}
