"""Point, track and grid jobs: projections, great circles, binning, regridding.

Grids are tables of cells (grid_id, i, j, lon, lat, value, u, v) on a global
5-degree lattice (72 columns of longitude from 0, 37 rows of latitude from
-90). A value is missing when NULL or above 1e20 (the fill value). Sampling
a grid at points is an equi-join on cell indices, never a product of tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions import geo
from hedonic.sources.files import parse_grid_files
from hedonic.sources.tables import read_table

R = geo.EARTH_RADIUS_M
NX_CELLS, NY_CELLS, CELL_DEG = 72, 37, 5.0
FILL_ABOVE = 1e20
# The wide map window (lower-left and upper-right corners) and its target grid.
WIDE_LL, WIDE_UR = (-130.0, 22.0), (-66.0, 50.0)
TARGET_NX, TARGET_NY = 64, 28
# The regional map window's lower-left corner used for business projections.
MAP_LL = (-115.4, 35.9)


def _missing(v):
    return v.isNull() | (v > FILL_ABOVE)


def located_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_table(spark, data_dir, "businesses")
    return b.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


# Projections -----------------------------------------------------------

def geo_project_cylindrical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business locations under cyl, merc, mill, gall and cea."""
    b = located_businesses(spark, data_dir).select("business_id", "longitude", "latitude")
    parts = []
    for proj in ("cyl", "merc", "mill", "gall", "cea"):
        x, y = geo.cylindrical(proj, F.col("longitude"), F.col("latitude"), *MAP_LL)
        parts.append(F.struct(F.lit(proj).alias("proj"), x.cast("double").alias("x"), y.cast("double").alias("y")))
    out = b.select("business_id", F.explode(F.array(*parts)).alias("p"))
    return out.select("business_id", "p.proj", "p.x", "p.y")


def _project_family(spark: SparkSession, data_dir: str, projections: dict) -> DataFrame:
    b = located_businesses(spark, data_dir).select("business_id", "longitude", "latitude")
    parts = []
    for name, fn in projections.items():
        x, y = fn(F.col("longitude"), F.col("latitude"))
        parts.append(F.struct(F.lit(name).alias("proj"), x.cast("double").alias("x"), y.cast("double").alias("y")))
    out = b.select("business_id", F.explode(F.array(*parts)).alias("p"))
    return out.select("business_id", "p.proj", "p.x", "p.y")


def geo_project_conic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business locations under lcc, aea, eqdc and poly (standard parallels 33 and 45)."""
    from hedonic.functions import projections as P
    return _project_family(spark, data_dir, P.conic_family())


def geo_project_azimuthal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business locations under the azimuthal and perspective projections, polar variants included."""
    from hedonic.functions import projections as P
    return _project_family(spark, data_dir, P.azimuthal_family())


def geo_project_world(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business locations under the world projections (sinu, moll, hammer, robin, kav7, eck4, vandg, mbtfpq)."""
    from hedonic.functions import projections as P
    return _project_family(spark, data_dir, P.world_family())


def geo_project_rotated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business locations under tmerc, UTM (WGS84), cass, omerc and rotpole."""
    from hedonic.functions import projections as P
    return _project_family(spark, data_dir, P.rotated_family())


def target_cells(grid_ids: DataFrame) -> DataFrame:
    """The evenly spaced Mercator cells over the wide window for every grid_id."""
    (lon0, lat0), (lon1, lat1) = WIDE_LL, WIDE_UR
    big_x = R * math.radians(lon1 - lon0)
    big_y = R * (math.log(math.tan(math.pi / 4 + math.radians(lat1) / 2))
                 - math.log(math.tan(math.pi / 4 + math.radians(lat0) / 2)))
    cells = grid_ids.select("grid_id", F.explode(F.sequence(F.lit(0), F.lit(TARGET_NX - 1))).alias("i"))
    cells = cells.select("grid_id", "i", F.explode(F.sequence(F.lit(0), F.lit(TARGET_NY - 1))).alias("j"))
    x = F.col("i") * F.lit(big_x / (TARGET_NX - 1))
    y = F.col("j") * F.lit(big_y / (TARGET_NY - 1))
    cells = cells.select("grid_id", F.col("i").cast("int"), F.col("j").cast("int"), x.alias("x"), y.alias("y"))
    lon, lat = geo.mercator_inverse(F.col("x"), F.col("y"), lon0, lat0)
    return cells.select("grid_id", "i", "j", "x", "y", lon.alias("lon"), lat.alias("lat"))


def geo_unproject_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of the 64 x 28 Mercator target cells, for every snapshot."""
    ids = read_table(spark, data_dir, "grid_cells").select("grid_id").distinct()
    return target_cells(ids)


def geo_wrap_longitudes(spark: SparkSession, data_dir: str, lon_0: float = 0.0) -> DataFrame:
    """Grid longitudes moved into lon_0 ± 180 (both ends kept) and columns renumbered."""
    g = read_table(spark, data_dir, "grid_cells")
    lon = F.col("lon")
    wrapped = F.when(lon > lon_0 + 180, lon - 360).when(lon < lon_0 - 180, lon + 360).otherwise(lon)
    g = g.select("grid_id", "i", "j", "lon", wrapped.alias("lon_wrapped"), "value")
    order = g.select("grid_id", "lon_wrapped").distinct()
    order = order.withColumn("i_wrapped", (F.dense_rank().over(
        Window.partitionBy("grid_id").orderBy("lon_wrapped")) - 1).cast("int"))
    return g.join(order, ["grid_id", "lon_wrapped"]).select("grid_id", "i", "j", "lon", "lon_wrapped", "i_wrapped",
                                                            "value")


# Tracks ------------------------------------------------------------------

def track_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm fixes with a position, repeated deliveries once, numbered by time."""
    t = read_table(spark, data_dir, "tracks").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    t = t.dropDuplicates(["track_id", "ts"])
    w = Window.partitionBy("track_id").orderBy("ts")
    return t.withColumn("seq", (F.row_number().over(w) - 1).cast("int"))


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive fix pairs of every track: (track_id, seq, from…, to…)."""
    f = track_fixes(spark, data_dir)
    w = Window.partitionBy("track_id").orderBy("ts")
    nxt = f.select("*", F.lead("lon").over(w).alias("lon2"), F.lead("lat").over(w).alias("lat2"),
                   F.lead("ts").over(w).alias("ts2"), F.lead("max_wind_kt").over(w).alias("wind2"))
    return nxt.where(F.col("ts2").isNotNull())


def geo_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle length and both bearings of every step of every storm track."""
    s = track_steps(spark, data_dir)
    d = geo.haversine_m(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2"))
    same = (F.col("lon") == F.col("lon2")) & (F.col("lat") == F.col("lat2"))
    fwd = geo.initial_bearing(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2"))
    back = geo.initial_bearing(F.col("lon2"), F.col("lat2"), F.col("lon"), F.col("lat"))
    return s.select("track_id", "seq", F.col("ts").alias("ts_from"), F.col("ts2").alias("ts_to"),
                    F.when(same, 0.0).otherwise(d).alias("distance_m"),
                    F.when(same, 0.0).otherwise(fwd).alias("azimuth_fwd"),
                    F.when(same, 0.0).otherwise(back).alias("azimuth_back"))


def geo_route_points(spark: SparkSession, data_dir: str, step_m: float = 100_000.0) -> DataFrame:
    """Way-points about every 100 km on the great circle from each storm's first to last fix."""
    f = track_fixes(spark, data_dir)
    ends = f.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"), F.min_by(F.struct("lon", "lat"), "ts").alias("a"),
        F.max_by(F.struct("lon", "lat"), "ts").alias("b")).where(F.col("n") >= 2)
    d = geo.haversine_m(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"))
    n = F.greatest(F.lit(2), F.floor((d + step_m / 2) / step_m).cast("int"))
    pts = ends.select("track_id", "a", "b", n.alias("n")).select(
        "track_id", "a", "b", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    frac = F.col("k") / (F.col("n") - 1)
    lon, lat = geo.interpolate_great_circle(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"), frac)
    return pts.select("track_id", F.col("k").cast("int"), lon.alias("lon"), lat.alias("lat"))


# Points and bins ---------------------------------------------------------

POINT_WKT = r"(?i)^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$"


def city_points(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "shapes").where((F.col("layer") == "city") & F.col("wkt").rlike(POINT_WKT))
    return s.select("shape_id", F.regexp_extract("wkt", POINT_WKT, 1).cast("double").alias("x"),
                    F.regexp_extract("wkt", POINT_WKT, 2).cast("double").alias("y"))


def geo_range_rings(spark: SparkSession, data_dir: str, radius_deg: float = 0.5, npts: int = 100) -> DataFrame:
    """A geodesic circle of 0.5 degrees around each city point, as 101 vertices."""
    p = city_points(spark, data_dir)
    ks = p.select("shape_id", "x", "y", F.explode(F.sequence(F.lit(0), F.lit(npts))).alias("k"))
    az = F.col("k") * F.lit(360.0 / npts)
    lon, lat = geo.destination(F.col("x"), F.col("y"), az, F.lit(R * math.radians(radius_deg)))
    return ks.select("shape_id", F.col("k").cast("int"), lon.alias("lon"), lat.alias("lat"))


def geo_grid_bin(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Count and mean stars of businesses per cell of a 40 x 40 grid over their extent."""
    b = located_businesses(spark, data_dir).select("longitude", "latitude", "stars")
    ext = b.agg(F.min("longitude").alias("x0"), F.max("longitude").alias("x1"),
                F.min("latitude").alias("y0"), F.max("latitude").alias("y1")).first()

    def idx(col, lo, hi):
        if lo is None or hi == lo:
            return F.lit(0)
        raw = F.floor(F.lit(float(bins)) * (F.col(col) - F.lit(lo)) / F.lit(hi - lo))
        return F.least(raw, F.lit(bins - 1))

    binned = b.select(idx("longitude", ext["x0"], ext["x1"]).cast("int").alias("bx"),
                      idx("latitude", ext["y0"], ext["y1"]).cast("int").alias("by"), "stars")
    return binned.groupBy("bx", "by").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))


def geo_hexbin(spark: SparkSession, data_dir: str, gridsize: int = 30) -> DataFrame:
    """Businesses per hexagonal cell: count and mean stars, gridsize hexagons across.

    Two offset rectangular lattices are laid over the extent; each point goes
    to the nearer of its two candidate centres (the hexagon it falls in).
    """
    b = located_businesses(spark, data_dir).select("longitude", "latitude", "stars")
    ext = b.agg(F.min("longitude").alias("x0"), F.max("longitude").alias("x1"),
                F.min("latitude").alias("y0"), F.max("latitude").alias("y1")).first()
    nx = gridsize
    ny = max(1, int(round(nx / math.sqrt(3))))
    x0, x1, y0, y1 = ext["x0"], ext["x1"], ext["y0"], ext["y1"]
    sx = (x1 - x0) / nx if x1 > x0 else 1.0
    sy = (y1 - y0) / ny if y1 > y0 else 1.0
    px = (F.col("longitude") - F.lit(x0)) / F.lit(sx)
    py = (F.col("latitude") - F.lit(y0)) / F.lit(sy)
    i1, j1 = F.round(px), F.round(py)
    i2, j2 = F.floor(px) + 0.5, F.floor(py) + 0.5
    d1 = F.pow(px - i1, 2) + 3.0 * F.pow(py - j1, 2)
    d2 = F.pow(px - i2, 2) + 3.0 * F.pow(py - j2, 2)
    first = d1 < d2
    cell = b.select(
        F.when(first, F.lit(0)).otherwise(F.lit(1)).alias("lattice"),
        F.when(first, i1).otherwise(F.floor(px)).cast("int").alias("col"),
        F.when(first, j1).otherwise(F.floor(py)).cast("int").alias("row"), "stars")
    out = cell.groupBy("lattice", "col", "row").agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars"))
    cx = F.lit(x0) + (F.col("col") + F.when(F.col("lattice") == 1, 0.5).otherwise(0.0)) * F.lit(sx)
    cy = F.lit(y0) + (F.col("row") + F.when(F.col("lattice") == 1, 0.5).otherwise(0.0)) * F.lit(sy)
    return out.select("lattice", "col", "row", cx.alias("center_x"), cy.alias("center_y"), "n", "mean_stars")


# Solar position ----------------------------------------------------------

def solar_columns(ts):
    """Julian day, Greenwich hour angle and declination (degrees) of the sun at UTC ``ts``.

    The almanac's low-precision formulas: the sun's ecliptic longitude gives its
    right ascension and declination, and the hour angle at Greenwich is sidereal
    time less right ascension, from -180 to 180.
    """
    julian_day = F.unix_micros(F.to_timestamp(ts)) / 86400e6 + 2440587.5
    days = julian_day - 2451545.0  # since noon of 1 January 2000
    anomaly = F.radians(357.528 + 0.9856003 * days)
    longitude = F.radians(280.460 + 0.9856474 * days + 1.915 * F.sin(anomaly) + 0.020 * F.sin(2 * anomaly))
    tilt = F.radians(23.439 - 0.0000004 * days)
    ascension = F.degrees(F.atan2(F.cos(tilt) * F.sin(longitude), F.cos(longitude)))
    sidereal = 280.46061837 + 360.98564736629 * days
    hour_angle = F.pmod(sidereal - ascension + 180, F.lit(360.0)) - 180
    return julian_day, hour_angle, F.degrees(F.asin(F.sin(tilt) * F.sin(longitude)))


def geo_solar_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Julian day, Greenwich hour angle and solar declination at every storm fix."""
    t = read_table(spark, data_dir, "tracks").dropDuplicates(["track_id", "ts"])
    jday, gha, dec = solar_columns(F.col("ts"))
    return t.select("track_id", "ts", jday.alias("julian_day"), gha.alias("hour_angle"), dec.alias("declination"))


def geo_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night flag of every located storm fix from the terminator latitude at its longitude."""
    t = read_table(spark, data_dir, "tracks").dropDuplicates(["track_id", "ts"]).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    _, gha, dec = solar_columns(F.col("ts"))
    t = t.select("track_id", "ts", "lon", "lat", gha.alias("tau"), dec.alias("dec"))
    term = F.degrees(F.atan(-F.cos(F.radians(F.col("lon") + F.col("tau"))) / F.tan(F.radians(F.col("dec")))))
    t = t.withColumn("terminator_lat", term)
    night = F.when(F.col("dec") > 0, F.col("lat") <= F.col("terminator_lat")).otherwise(
        F.col("lat") >= F.col("terminator_lat"))
    return t.select("track_id", "ts", "lon", "lat", "terminator_lat", night.alias("is_night"))


# Grids -------------------------------------------------------------------

def grid_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of all fields delivered as text files."""
    return parse_grid_files(read_table(spark, data_dir, "grid_files"))


def grid_add_cyclic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell plus the seam column: i = 0 repeated as i = 72 at lon + 360."""
    g = read_table(spark, data_dir, "grid_cells").select("grid_id", "i", "j", "lon", "lat", "value")
    seam = g.where(F.col("i") == 0).select("grid_id", F.lit(NX_CELLS).cast("bigint").alias("i"), "j",
                                           (F.col("lon") + 360).alias("lon"), "lat", "value")
    return g.unionByName(seam)


def _cell_of(lon, lat):
    fi = F.pmod(lon, F.lit(360.0)) / CELL_DEG
    fj = (lat + 90.0) / CELL_DEG
    return fi, fj


def _nearest(points: DataFrame, lon: str, lat: str) -> DataFrame:
    fi, fj = _cell_of(F.col(lon), F.col(lat))
    i = F.least(F.greatest(F.bround(fi, 0), F.lit(0)), F.lit(NX_CELLS - 1)).cast("int")
    j = F.least(F.greatest(F.bround(fj, 0), F.lit(0)), F.lit(NY_CELLS - 1)).cast("int")
    return points.select("*", i.alias("i"), j.alias("j"))


def grid_sample_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot's value at every business, by the nearest cell (halves to even)."""
    pts = _nearest(located_businesses(spark, data_dir).select("business_id", "longitude", "latitude"),
                   "longitude", "latitude")
    g = read_table(spark, data_dir, "grid_cells").select("grid_id", F.col("i").cast("int"), F.col("j").cast("int"),
                                                          "value")
    out = pts.join(g, ["i", "j"])
    return out.select("business_id", "grid_id", "i", "j",
                      F.when(_missing(F.col("value")), F.lit(None)).otherwise(F.col("value")).alias("value"))


# Points that share a grid square are dealt out in groups of about this many.
SQUARE_POINTS = 10000
CORNERS = ((0, 0), (1, 0), (0, 1), (1, 1))


def _squares(grid: DataFrame, grid_keys: list[str]) -> DataFrame:
    """(grid keys, _i0, _j0, _v00, _v10, _v01, _v11): the corner values of each grid square, and how many are present."""
    at = F.explode(F.array(*[F.struct((F.col("i").cast("int") - di).alias("i0"), (F.col("j").cast("int") - dj).alias("j0"),
                                      F.lit(f"{di}{dj}").alias("corner")) for di, dj in CORNERS])).alias("at")
    ends = grid.select(*grid_keys, "value", at).select(*grid_keys, "value", F.col("at.i0").alias("_i0"),
                                                       F.col("at.j0").alias("_j0"), F.col("at.corner").alias("_corner"))
    return ends.groupBy(*grid_keys, "_i0", "_j0").agg(
        *[F.sum(F.when(F.col("_corner") == f"{di}{dj}", F.col("value"))).alias(f"_v{di}{dj}") for di, dj in CORNERS],
        F.count_if(~_missing(F.col("value"))).alias("_ok"))


def _bilinear(points: DataFrame, keys: list[str], lon: str, lat: str, grid: DataFrame,
              grid_keys: list[str], per_grid_points: bool) -> DataFrame:
    """Four-corner interpolation; NULL when any corner is missing.

    The corners are gathered per grid square first, so a point meets each grid
    once and its result needs no further shuffle. With ``per_grid_points`` each
    point already names its grid and samples only that one; otherwise it is
    sampled in all snapshots, and squares with many points are repeated so that
    their points spread over several tasks.
    """
    fi, fj = _cell_of(F.col(lon), F.col(lat))
    i0 = F.least(F.greatest(F.floor(fi), F.lit(0)), F.lit(NX_CELLS - 2)).cast("int")
    j0 = F.least(F.greatest(F.floor(fj), F.lit(0)), F.lit(NY_CELLS - 2)).cast("int")
    p = points.select(*keys, *(grid_keys if per_grid_points else []), fi.alias("_fi"), fj.alias("_fj"),
                      i0.alias("_i0"), j0.alias("_j0"))
    squares = _squares(grid, grid_keys)
    if per_grid_points:
        joined = p.join(squares, [*grid_keys, "_i0", "_j0"], "left")
    else:
        # One row per square of the grid at most, so this table is small however many points there are.
        used = F.broadcast(p.groupBy("_i0", "_j0").agg(F.ceil(F.count(F.lit(1)) / SQUARE_POINTS).cast("int").alias("_parts")))
        dealt = p.join(used, ["_i0", "_j0"]).withColumn("_part", F.pmod(F.xxhash64(*keys), F.col("_parts")).cast("int"))
        repeated = squares.join(used, ["_i0", "_j0"]).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        joined = dealt.drop("_parts").join(repeated.drop("_parts"), ["_i0", "_j0", "_part"])
    a = F.least(F.greatest(F.col("_fi") - F.col("_i0"), F.lit(0.0)), F.lit(1.0))
    b = F.least(F.greatest(F.col("_fj") - F.col("_j0"), F.lit(0.0)), F.lit(1.0))
    value = ((1 - a) * (1 - b) * F.col("_v00") + a * (1 - b) * F.col("_v10")
             + (1 - a) * b * F.col("_v01") + a * b * F.col("_v11"))
    return joined.select(*keys, *grid_keys, F.when(F.col("_ok") == 4, value).alias("value"))


def grid_sample_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot's value at every business, interpolated between four cells."""
    pts = located_businesses(spark, data_dir).select("business_id", "longitude", "latitude")
    grid = read_table(spark, data_dir, "grid_cells")
    return _bilinear(pts, ["business_id"], "longitude", "latitude", grid, ["grid_id"], False).select(
        "business_id", "grid_id", "value")


def grid_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot resampled bilinearly onto the 64 x 28 Mercator target grid."""
    grid = read_table(spark, data_dir, "grid_cells")
    cells = target_cells(grid.select("grid_id").distinct())
    vals = _bilinear(cells.select("grid_id", "i", "j", "lon", "lat").withColumnRenamed("i", "ti").withColumnRenamed(
        "j", "tj"), ["ti", "tj"], "lon", "lat", grid, ["grid_id"], True)
    return cells.join(vals.withColumnRenamed("ti", "i").withColumnRenamed("tj", "j"), ["grid_id", "i", "j"]).select(
        "grid_id", "i", "j", "x", "y", "value")


def grid_rotate_vectors(spark: SparkSession, data_dir: str, lon_0: float = 0.0) -> DataFrame:
    """Wind components along the axes of a north polar stereographic map."""
    g = read_table(spark, data_dir, "grid_cells").where((F.col("lat") > 0) & (F.col("lat") < 90))
    th = F.radians(F.col("lon") - lon_0)
    return g.select("grid_id", "i", "j", (F.col("u") * F.cos(th) - F.col("v") * F.sin(th)).alias("u_map"),
                    (F.col("u") * F.sin(th) + F.col("v") * F.cos(th)).alias("v_map"))


def grid_mask_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business stars blanked where the nearest cell of the land-sea mask is water."""
    grid = read_table(spark, data_dir, "grid_cells")
    first = grid.agg(F.min("grid_id")).first()[0]
    mask = grid.where(F.col("grid_id") == first).select(F.col("i").cast("int"), F.col("j").cast("int"),
                                                       F.col("value").isNull().alias("land"))
    pts = _nearest(located_businesses(spark, data_dir).select("business_id", "stars", "longitude", "latitude"),
                   "longitude", "latitude")
    out = pts.join(mask, ["i", "j"], "left")
    return out.select("business_id", "stars", F.when(F.col("land"), F.col("stars")).alias("masked_stars"))


def grid_local_extrema(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """Cells equal to the max or min of their wrapped 10 x 10 neighbourhood.

    The rectangle's max and min are separable, so two passes of ``window``
    offsets (along i, then along j) replace one pass of window² offsets.
    """
    g = read_table(spark, data_dir, "grid_cells").select("grid_id", "i", "j", "value")
    ok = g.where(~_missing(F.col("value")))
    offs = F.sequence(F.lit(-(window // 2)), F.lit(window - window // 2 - 1))
    # Pass 1: each present value contributes to the cells whose i-window holds it.
    p1 = ok.select("grid_id", "i", "j", "value", F.explode(offs).alias("d")).select(
        "grid_id", F.pmod(F.col("i") - F.col("d"), F.lit(NX_CELLS)).alias("i"), "j", "value")
    row = p1.groupBy("grid_id", "i", "j").agg(F.max("value").alias("mx"), F.min("value").alias("mn"))
    p2 = row.select("grid_id", "i", "j", "mx", "mn", F.explode(offs).alias("d")).select(
        "grid_id", "i", F.pmod(F.col("j") - F.col("d"), F.lit(NY_CELLS)).alias("j"), "mx", "mn")
    box = p2.groupBy("grid_id", "i", "j").agg(F.max("mx").alias("mx"), F.min("mn").alias("mn"))
    cells = ok.join(box, ["grid_id", "i", "j"])
    kinds = F.filter(F.array(F.when(F.col("value") == F.col("mx"), F.lit("max")),
                             F.when(F.col("value") == F.col("mn"), F.lit("min"))), lambda k: k.isNotNull())
    return cells.select("grid_id", "i", "j", F.explode(kinds).alias("kind"), "value")


# Contours ----------------------------------------------------------------

CONTOUR_LEVELS = [0.0, 5.0, 10.0, 15.0, 20.0, 25.0, 30.0]


def grid_contours(spark: SparkSession, data_dir: str, levels: list[float] | None = None) -> DataFrame:
    """Iso-line segments by marching squares, with each cell's filled band.

    Each lattice square (i, j)-(i+1, j+1) gathers its four corners by an
    equi-join on shifted indices; squares with a missing corner are skipped.
    For every level, the edges with one end at or above it and one below give crossing points
    by linear interpolation, paired in edge order into segments. band is the
    number of levels at or below the square's mean value. Rows:
    (grid_id, i, j, band, level, x1, y1, x2, y2), with level NULL on squares
    no level crosses.
    """
    levels = CONTOUR_LEVELS if levels is None else sorted(levels)
    g = read_table(spark, data_dir, "grid_cells").where(~_missing(F.col("value"))).select(
        "grid_id", "i", "j", "lon", "lat", "value")
    offs = [(0, 0, "a"), (1, 0, "b"), (1, 1, "c"), (0, 1, "d")]
    # The first column again at the seam closes the circle.
    g = g.unionByName(g.where("i = 0").withColumns({"i": F.lit(NX_CELLS).cast("bigint"), "lon": F.col("lon") + 360}))
    corner = g.select("grid_id", F.col("i").alias("ci"), F.col("j").alias("cj"),
                      F.struct("lon", "lat", "value").alias("p"))
    shifted = [corner.select("grid_id", (F.col("ci") - di).alias("i"), (F.col("cj") - dj).alias("j"),
                             F.struct(F.lit(name).alias("k"), "p").alias("q"))
               for di, dj, name in offs]
    allq = shifted[0]
    for s in shifted[1:]:
        allq = allq.unionByName(s)
    sq = allq.groupBy("grid_id", "i", "j").agg(F.collect_list("q").alias("qs")).where(F.size("qs") == 4)

    def pick(name):
        return F.filter("qs", lambda q: q["k"] == name)[0]["p"]

    sq = sq.select("grid_id", "i", "j", pick("a").alias("a"), pick("b").alias("b"), pick("c").alias("c"),
                   pick("d").alias("d"))
    mean = (F.col("a.value") + F.col("b.value") + F.col("c.value") + F.col("d.value")) / 4
    band = F.size(F.filter(F.lit(levels), lambda lv: lv <= mean))
    sq = sq.withColumn("band", band.cast("int"))
    lv = sq.select("*", F.explode(F.lit(levels)).alias("level"))

    def edge(p, q):
        straddle = (p["value"] >= F.col("level")) != (q["value"] >= F.col("level"))
        t = (F.col("level") - p["value"]) / (q["value"] - p["value"])
        pt = F.struct((p["lon"] + t * (q["lon"] - p["lon"])).alias("x"), (p["lat"] + t * (q["lat"] - p["lat"])).alias("y"))
        return F.when(straddle, pt)

    a, b, c, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    pts = F.filter(F.array(edge(a, b), edge(b, c), edge(c, d), edge(d, a)), lambda x: x.isNotNull())
    lv = lv.withColumn("pts", pts).where(F.size("pts") >= 2)
    segs = lv.select("grid_id", "i", "j", "band", "level",
                     F.explode(F.transform(F.sequence(F.lit(0), F.floor(F.size("pts") / 2).cast("int") - 1),
                                           lambda k: F.struct(F.element_at("pts", k * 2 + 1).alias("p"),
                                                              F.element_at("pts", k * 2 + 2).alias("q")))).alias("s"))
    segs = segs.select("grid_id", "i", "j", "band", "level", F.col("s.p.x").alias("x1"), F.col("s.p.y").alias("y1"),
                       F.col("s.q.x").alias("x2"), F.col("s.q.y").alias("y2"))
    quiet = sq.join(segs.select("grid_id", "i", "j").distinct(), ["grid_id", "i", "j"], "left_anti").select(
        "grid_id", "i", "j", "band", F.lit(None).cast("double").alias("level"),
        *[F.lit(None).cast("double").alias(c) for c in ("x1", "y1", "x2", "y2")])
    return segs.unionByName(quiet)
