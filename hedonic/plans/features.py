"""Map feature jobs: parsing, measures, tracks and spatial joins.

Shapes arrive as WKT in longitude-latitude degrees and are treated as planar.
Spatial joins are cell joins: each feature's bounding box is exploded into
grid cells, candidates meet by an equi-join on the cell, each pair is kept
in one cell only, boxes are compared, and only then is the exact test run.
No join compares every feature with every other.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions import geometry as G
from hedonic.functions.wkt import parse_wkt, to_wkt
from hedonic.operators.planar import cycles
from hedonic.operators.validity import faults
from hedonic.plans.geo import located_businesses, track_fixes
from hedonic.session import cut_lineage, stage_path
from hedonic.sources import sinks
from hedonic.sources.shapefiles import read_layers
from hedonic.sources.tables import read_table

CELL_DEG = 0.5
POLYGONAL = ("POLYGON", "MULTIPOLYGON")


# Parsing -------------------------------------------------------------------

def parsed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shapes row with its geometry record (``g.error`` set when unreadable)."""
    s = read_table(spark, data_dir, "shapes")
    return s.select("shape_id", "layer", "name", "population", "wkt", parse_wkt(F.col("wkt")).alias("g"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows only, lineage cut after the Python parse."""
    p = parsed_shapes(spark, data_dir).where(F.col("g.error").isNull())
    return cut_lineage(p.select("shape_id", "layer", "name", "population", "g"))


def _counts(g: Column) -> list[Column]:
    parts = g["parts"]
    n_rings = F.aggregate(parts, F.lit(0), lambda a, p: a + F.when(p["kind"] == "POLYGON", F.size(p["rings"]))
                          .otherwise(F.lit(0)))
    n_vert = F.aggregate(parts, F.lit(0), lambda a, p: a + F.aggregate(p["rings"], F.lit(0),
                                                                         lambda b, r: b + F.size(r)))
    n_parts = F.when(g["is_empty"], F.lit(0)).otherwise(g["n_members"])
    return [n_parts.cast("int").alias("n_parts"), n_rings.cast("int").alias("n_rings"),
            n_vert.cast("int").alias("n_vertices")]


def feature_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed features with part, ring and vertex counts; rejects and a WKT export are written."""
    p = parsed_shapes(spark, data_dir)
    base = stage_path(spark, "feature_ingest_export", "out")
    sinks.write_parquet(p.where(F.col("g.error").isNotNull()).select("shape_id", "layer", "wkt",
                                                                     F.col("g.error").alias("reason")),
                        f"{base}/rejected")
    ok = features(spark, data_dir)
    sinks.write_parquet(ok.select("shape_id", "layer", to_wkt(F.col("g")).alias("wkt")), f"{base}/export")
    return ok.select("shape_id", "layer", F.col("g.kind").alias("kind"), F.col("g.is_empty").alias("is_empty"),
                     *_counts(F.col("g")))


def feature_ingest_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ring, line or point list of the delivered shapefile layers, with its attributes; unusable layers are written aside."""
    files = read_table(spark, data_dir, "shapefiles").select("path", F.unbase64("content").alias("content"))
    found, aside = read_layers(files)
    sinks.write_parquet(aside, f"{stage_path(spark, 'feature_ingest_shapefiles', 'out')}/rejected")
    return found


def vertices(feat: DataFrame) -> DataFrame:
    """(shape_id, part, ring, seq, x, y, kind) for every coordinate, in text order."""
    p = feat.select("shape_id", F.posexplode("g.parts").alias("part", "pt"))
    r = p.select("shape_id", "part", F.col("pt.kind").alias("kind"), F.posexplode("pt.rings").alias("ring", "rg"))
    v = r.select("shape_id", "part", "ring", "kind", F.posexplode("rg").alias("seq", "c"))
    return v.select("shape_id", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("seq").cast("int"),
                    F.col("c.x").alias("x"), F.col("c.y").alias("y"), "kind")


def feature_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vertex of every non-empty feature, numbered by member, ring and position.

    Where a member of a collection has several parts itself, their rings are numbered on.
    """
    feat = features(spark, data_dir)
    v = vertices(feat)
    of = feat.select("shape_id", F.posexplode("g.parts").alias("part", "p")).select(
        "shape_id", "part", F.col("p.member").alias("member"), F.size("p.rings").alias("n"))
    before = Window.partitionBy("shape_id", "member").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    of = of.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return v.join(of, ["shape_id", "part"]).select("shape_id", F.col("member").alias("part"), (F.col("ring") + F.col("before")).cast("int").alias("ring"),
                                                   "seq", "x", "y")


def rings(feat: DataFrame) -> DataFrame:
    """(shape_id, part, kind, ring, coords) for every ring or path."""
    p = feat.select("shape_id", F.posexplode("g.parts").alias("part", "pt"))
    return p.select("shape_id", "part", F.col("pt.kind").alias("kind"),
                    F.posexplode("pt.rings").alias("ring", "coords"))


def segments(feat: DataFrame) -> DataFrame:
    """(shape_id, part, ring, seg, x1, y1, x2, y2, kind) for consecutive coordinates."""
    r = rings(feat).where(F.size("coords") >= 2)
    s = r.select("shape_id", "part", "ring", "kind", "coords",
                 F.explode(F.sequence(F.lit(1), F.size("coords") - 1)).alias("seg"))
    a, b = F.element_at("coords", F.col("seg")), F.element_at("coords", F.col("seg") + 1)
    return s.select("shape_id", "part", "ring", (F.col("seg") - 1).alias("seg"), "kind",
                    a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))


def measures(feat: DataFrame) -> DataFrame:
    """(shape_id, area, length, shell_ccw) in coordinate units."""
    r = rings(feat)
    is_poly = F.col("kind") == "POLYGON"
    a = G.signed_area(F.col("coords"))
    per = r.select("shape_id", "part", "ring", is_poly.alias("poly"),
                   F.when(is_poly & (F.col("ring") == 0), F.abs(a)).when(is_poly, -F.abs(a)).otherwise(0.0).alias("ar"),
                   F.when(F.col("kind") == "POINT", 0.0).otherwise(G.path_length(F.col("coords"))).alias("len"),
                   F.when(is_poly & (F.col("ring") == 0), a).alias("shell_a"))
    agg = per.groupBy("shape_id").agg(
        F.sum("ar").alias("area"), F.sum("len").alias("length"),
        F.min_by("shell_a", F.when(F.col("shell_a").isNotNull(), F.col("part"))).alias("first_shell"))
    out = feat.select("shape_id").join(agg, "shape_id", "left")
    return out.select("shape_id", F.coalesce("area", F.lit(0.0)).alias("area"),
                      F.coalesce("length", F.lit(0.0)).alias("length"),
                      F.when(F.col("first_shell").isNotNull(), F.col("first_shell") > 0).alias("shell_ccw"))


def feature_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area less holes, total length and first-shell orientation of every feature."""
    return measures(features(spark, data_dir))


def feature_extent_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and centroid (from the members of highest dimension) of every non-empty feature."""
    feat = features(spark, data_dir).where(~F.col("g.is_empty"))
    v = vertices(feat)
    box = v.groupBy("shape_id").agg(F.min("x").alias("xmin"), F.min("y").alias("ymin"),
                                    F.max("x").alias("xmax"), F.max("y").alias("ymax"))
    r = rings(feat)
    dim = F.when(F.col("kind") == "POLYGON", 2).when(F.col("kind") == "LINESTRING", 1).otherwise(0)
    a = G.signed_area(F.col("coords"))
    mx, my = G.moments(F.col("coords"))
    lx, ly = G.midpoint_moments(F.col("coords"))
    sign = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    orient = F.when(a >= 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    per = r.select("shape_id", dim.alias("dim"),
                   (sign * F.abs(a)).alias("w"), (sign * orient * mx).alias("wx"), (sign * orient * my).alias("wy"),
                   G.path_length(F.col("coords")).alias("len"), lx.alias("lx"), ly.alias("ly"),
                   F.size("coords").alias("np"),
                   F.aggregate("coords", F.lit(0.0), lambda s, c: s + c["x"]).alias("sx"),
                   F.aggregate("coords", F.lit(0.0), lambda s, c: s + c["y"]).alias("sy"))
    top = per.groupBy("shape_id").agg(F.max("dim").alias("top"))
    best = per.join(top, "shape_id").where(F.col("dim") == F.col("top")).groupBy("shape_id", "top").agg(
        *[F.sum(c).alias(c) for c in ("w", "wx", "wy", "len", "lx", "ly", "np", "sx", "sy")])
    by_len = F.when(F.col("len") > 0, F.col("lx") / F.col("len"))
    cx = (F.when((F.col("top") == 2) & (F.col("w") != 0), F.col("wx") / F.col("w"))
          .when(F.col("top") >= 1, F.coalesce(by_len, F.col("sx") / F.col("np")))
          .otherwise(F.col("sx") / F.col("np")))
    by_len_y = F.when(F.col("len") > 0, F.col("ly") / F.col("len"))
    cy = (F.when((F.col("top") == 2) & (F.col("w") != 0), F.col("wy") / F.col("w"))
          .when(F.col("top") >= 1, F.coalesce(by_len_y, F.col("sy") / F.col("np")))
          .otherwise(F.col("sy") / F.col("np")))
    return box.join(best.select("shape_id", cx.alias("cx"), cy.alias("cy")), "shape_id").select(
        "shape_id", "xmin", "ymin", "xmax", "ymax", "cx", "cy")


def feature_choropleth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shade of each state region: 1 - sqrt(population / largest population), clipped to [0, 1]."""
    s = read_table(spark, data_dir, "shapes").where(F.col("layer") == "state")
    vmax = s.agg(F.max("population")).first()[0]
    if vmax is None or vmax == 0:
        shade = F.lit(None).cast("double")
    else:
        raw = 1 - F.sqrt(F.col("population") / F.lit(float(vmax)))
        shade = F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
    return s.select("shape_id", "name", "population", shade.alias("shade"))


def geo_filter_viewport(spark: SparkSession, data_dir: str, min_area: float = 0.0) -> DataFrame:
    """Non-empty features whose box meets the wide window and whose area is at least min_area."""
    feat = features(spark, data_dir).where(~F.col("g.is_empty"))
    box = vertices(feat).groupBy("shape_id").agg(F.min("x").alias("xmin"), F.min("y").alias("ymin"),
                                                 F.max("x").alias("xmax"), F.max("y").alias("ymax"))
    m = measures(feat).select("shape_id", "area")
    keep = box.join(m, "shape_id").where(
        (F.col("xmax") >= -130) & (F.col("xmin") <= -66) & (F.col("ymax") >= 22) & (F.col("ymin") <= 50)
        & (F.col("area") >= min_area))
    return keep.join(feat.select("shape_id", "layer"), "shape_id").select(
        "shape_id", "layer", "xmin", "ymin", "xmax", "ymax")


# Tracks --------------------------------------------------------------------

def paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered path per storm (2+ located fixes, copies once)."""
    f = track_fixes(spark, data_dir)
    agg = f.groupBy("track_id").agg(
        F.sort_array(F.collect_list(F.struct("ts", "lon", "lat"))).alias("_p"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    agg = agg.where(F.size("_p") >= 2)
    return agg.select("track_id", F.size("_p").cast("int").alias("n_points"), "first_ts", "last_ts",
                      F.transform("_p", lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y"))).alias("points"))


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each storm's fixes as one path in time order."""
    return paths(spark, data_dir)


def feature_tracks_reaching(spark: SparkSession, data_dir: str, cat4_kt: int = 113, hurricane_kt: int = 64) -> DataFrame:
    """Segments of named storms that ever reached 113 kt, classed by the first fix's wind."""
    from hedonic.plans.geo import track_steps
    s = track_steps(spark, data_dir)
    full = track_fixes(spark, data_dir).groupBy("track_id").agg(F.max("max_wind_kt").alias("peak_all"),
                                                               F.first("name").alias("nm"))
    qual = full.where((F.col("peak_all") >= cat4_kt) & (F.col("nm") != "UNNAMED")).select("track_id")
    seg = s.join(qual, "track_id", "left_semi")
    cls = F.when(F.col("max_wind_kt") >= cat4_kt, "cat45").when(F.col("max_wind_kt") >= hurricane_kt, "cat13")
    out = seg.select("track_id", "name", "seq", F.col("lon").alias("lon_from"), F.col("lat").alias("lat_from"),
                     F.col("lon2").alias("lon_to"), F.col("lat2").alias("lat_to"), cls.alias("class"))
    return out.where(F.col("class").isNotNull())


def feature_densify(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Storm paths with points added every threshold/5 along steps longer than threshold."""
    p = paths(spark, data_dir)
    spacing = threshold / 5
    steps = p.select("track_id", "points", F.explode(F.sequence(F.lit(1), F.col("n_points") - 1)).alias("k"))
    a, b = F.element_at("points", F.col("k")), F.element_at("points", F.col("k") + 1)
    steps = steps.select("track_id", "k", a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"),
                         b["y"].alias("y2"), F.size("points").alias("n"))
    steps = steps.withColumn("L", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    longest = steps.groupBy("track_id").agg(F.max("L").alias("maxL"))
    steps = steps.join(longest, "track_id")
    cnt = F.when((F.col("maxL") > threshold) & (F.col("L") > threshold),
                 F.ceil(F.col("L") / spacing).cast("int")).otherwise(F.lit(1))
    pts = steps.select("track_id", "k", "x1", "y1", "x2", "y2", "L", "n",
                       F.explode(F.sequence(F.lit(0), cnt - 1)).alias("m"))
    frac = F.when(F.col("L") > 0, F.col("m") * spacing / F.col("L")).otherwise(F.lit(0.0))
    pts = pts.where((F.col("m") == 0) | (F.col("m") * spacing < F.col("L")))
    body = pts.select("track_id", "k", "m", (F.col("x1") + frac * (F.col("x2") - F.col("x1"))).alias("x"),
                      (F.col("y1") + frac * (F.col("y2") - F.col("y1"))).alias("y"))
    last = p.select("track_id", F.col("n_points").alias("k"), F.lit(0).alias("m"),
                    F.element_at("points", -1)["x"].alias("x"), F.element_at("points", -1)["y"].alias("y"))
    allp = body.unionByName(last)
    w = Window.partitionBy("track_id").orderBy("k", "m")
    return allp.select("track_id", (F.row_number().over(w) - 1).cast("int").alias("seq"), "x", "y")


def _douglas_peucker(xs, ys, tol: float) -> list[int]:
    n = len(xs)
    keep = {0, n - 1}
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        ax, ay, bx, by = xs[a], ys[a], xs[b], ys[b]
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        best, best_d = -1, -1.0
        for i in range(a + 1, b):
            if l2 == 0:
                d = math.hypot(xs[i] - ax, ys[i] - ay)
            else:
                t = max(0.0, min(1.0, ((xs[i] - ax) * dx + (ys[i] - ay) * dy) / l2))
                d = math.hypot(xs[i] - (ax + t * dx), ys[i] - (ay + t * dy))
            if d > best_d:
                best, best_d = i, d
        if best_d > tol:
            keep.add(best)
            stack.append((a, best))
            stack.append((best, b))
    return sorted(keep)


def feature_simplify(spark: SparkSession, data_dir: str, tol: float = 0.5) -> DataFrame:
    """Douglas-Peucker thinning of every storm path at a 0.5-degree tolerance."""
    p = paths(spark, data_dir)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def keep(points: pd.Series) -> pd.Series:
        return pd.Series([_douglas_peucker([q["x"] for q in pts], [q["y"] for q in pts], tol) for pts in points])

    out = p.select("track_id", "n_points", keep(F.col("points")).alias("kept"))
    return out.select("track_id", "n_points", F.size("kept").cast("int").alias("n_kept"), "kept")


# Spatial joins ---------------------------------------------------------------

def valid_polygons(spark: SparkSession, data_dir: str, layer: str, parsed: DataFrame | None = None) -> DataFrame:
    """Parsed, non-empty polygonal features of a layer that pass the quality audit."""
    parsed = features(spark, data_dir) if parsed is None else parsed
    return sound_polygons(parsed.where(F.col("layer") == layer))


def sound_polygons(parsed: DataFrame) -> DataFrame:
    """Non-empty polygonal features that pass the quality audit."""
    feat = parsed.where(~F.col("g.is_empty") & F.col("g.kind").isin(*POLYGONAL))
    return feat.join(quality(feat).where("is_valid").select("shape_id"), "shape_id", "left_semi")


def _cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """Array of (cx, cy) cells covered by a box."""
    xs = F.sequence(F.floor(xmin / size).cast("int"), F.floor(xmax / size).cast("int"))
    ys = F.sequence(F.floor(ymin / size).cast("int"), F.floor(ymax / size).cast("int"))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def _boxes(feat: DataFrame) -> DataFrame:
    return vertices(feat).groupBy("shape_id").agg(F.min("x").alias("xmin"), F.min("y").alias("ymin"),
                                                  F.max("x").alias("xmax"), F.max("y").alias("ymax"))


def points_in(points: DataFrame, regions: DataFrame, strict: bool = True, size: float = CELL_DEG) -> DataFrame:
    """(point_id, shape_id) where the point lies in a region (strictly, or boundary included).

    Regions' boxes become cells; each point has one cell, so each pair meets
    once. The exact test walks the candidate region's rings: inside a shell
    by crossing parity, not inside a hole, and (if strict) on no boundary.
    """
    box = _boxes(regions)
    cells = box.select("shape_id", "xmin", "ymin", "xmax", "ymax",
                       F.explode(_cells(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), size)).alias("c"))
    cells = cells.select("shape_id", "xmin", "ymin", "xmax", "ymax", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    pts = points.select("point_id", "px", "py", F.floor(F.col("px") / size).cast("int").alias("cx"),
                        F.floor(F.col("py") / size).cast("int").alias("cy"))
    cand = pts.join(cells, ["cx", "cy"]).where(
        (F.col("px") >= F.col("xmin")) & (F.col("px") <= F.col("xmax"))
        & (F.col("py") >= F.col("ymin")) & (F.col("py") <= F.col("ymax"))).select("point_id", "px", "py", "shape_id")
    geo = regions.select("shape_id", F.col("g.parts").alias("parts"))
    pairs = cand.join(geo, "shape_id")
    px, py = F.col("px"), F.col("py")

    def in_part(p):
        shell = F.element_at(p["rings"], 1)
        holes = F.slice(p["rings"], 2, F.greatest(F.size(p["rings"]) - 1, F.lit(0)))
        in_hole = F.exists(holes, lambda h: G.crosses_ray(h, px, py) | G.on_boundary(h, px, py))
        inside = G.crosses_ray(shell, px, py) & ~in_hole
        if strict:
            return inside & ~G.on_boundary(shell, px, py)
        return (G.crosses_ray(shell, px, py) | G.on_boundary(shell, px, py)) & ~F.exists(holes, lambda h: G.crosses_ray(h, px, py)
                                                                   & ~G.on_boundary(h, px, py))
    hit = pairs.where(F.exists("parts", in_part))
    return hit.select("point_id", "shape_id")


def _business_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_businesses(spark, data_dir).select(F.col("business_id").alias("point_id"),
                                                      F.col("longitude").alias("px"), F.col("latitude").alias("py"))


def join_point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses strictly inside each valid neighbourhood polygon."""
    regions = valid_polygons(spark, data_dir, "neighborhood")
    return points_in(_business_points(spark, data_dir), regions).select(
        F.col("point_id").alias("business_id"), "shape_id")


def business_land_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each business is strictly on land and in (or on) no lake."""
    pts = _business_points(spark, data_dir)
    parsed = features(spark, data_dir)
    land = points_in(pts, valid_polygons(spark, data_dir, "land", parsed), strict=True).select("point_id").distinct()
    lake = points_in(pts, valid_polygons(spark, data_dir, "lake", parsed), strict=False).select("point_id").distinct()
    out = (pts.select("point_id").join(land.withColumn("in_land", F.lit(True)), "point_id", "left")
           .join(lake.withColumn("in_lake", F.lit(True)), "point_id", "left"))
    il, ik = F.coalesce("in_land", F.lit(False)), F.coalesce("in_lake", F.lit(False))
    return out.select(F.col("point_id").alias("business_id"), il.alias("in_land"), ik.alias("in_lake"),
                      (il & ~ik).alias("on_land"))


def roads(spark: SparkSession, data_dir: str, parsed: DataFrame | None = None) -> DataFrame:
    parsed = features(spark, data_dir) if parsed is None else parsed
    return parsed.where((F.col("layer") == "road") & ~F.col("g.is_empty")
                                           & F.col("g.kind").isin("LINESTRING", "MULTILINESTRING"))


def _segment_cells(seg: DataFrame, grow: float, size: float) -> DataFrame:
    c = _cells(F.least("x1", "x2") - grow, F.least("y1", "y2") - grow, F.greatest("x1", "x2") + grow,
               F.greatest("y1", "y2") + grow, size)
    return seg.select("*", F.explode(c).alias("c")).select("*", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy")).drop("c")


def near_segments(points: DataFrame, seg: DataFrame, d: float, size: float = CELL_DEG) -> DataFrame:
    """(point_id, shape_id, distance, qx, qy, seg…) for segments within d of each point."""
    sc = _segment_cells(seg, d, size)
    pts = points.select("point_id", "px", "py", F.floor(F.col("px") / size).cast("int").alias("cx"),
                        F.floor(F.col("py") / size).cast("int").alias("cy"))
    cand = pts.join(sc, ["cx", "cy"])
    a = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    b = F.struct(F.col("x2").alias("x"), F.col("y2").alias("y"))
    dist, qx, qy = G.point_segment_distance(F.col("px"), F.col("py"), a, b)
    return cand.select("point_id", "shape_id", "part", "seg", "x1", "y1", "x2", "y2", "px", "py",
                       dist.alias("distance"), qx.alias("qx"), qy.alias("qy")).where(F.col("distance") <= d)


def join_within_distance(spark: SparkSession, data_dir: str, d: float = 0.01) -> DataFrame:
    """Businesses within 0.01 degrees of a road, with the distance and a nearest road point."""
    near = near_segments(_business_points(spark, data_dir), segments(roads(spark, data_dir)), d)
    best = near.groupBy("point_id", "shape_id").agg(
        F.min_by(F.struct("distance", "qx", "qy"), F.struct("distance", "part", "seg")).alias("b"))
    return best.select(F.col("point_id").alias("business_id"), F.col("shape_id").alias("road_id"),
                       F.col("b.distance").alias("distance"), F.col("b.qx").alias("px"), F.col("b.qy").alias("py"))


def join_linear_reference(spark: SparkSession, data_dir: str, d: float = 0.01) -> DataFrame:
    """Position of each nearby business along each road: distance from its start and fraction."""
    rs = roads(spark, data_dir)
    seg = segments(rs).withColumn("L", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    w = Window.partitionBy("shape_id").orderBy("part", "seg").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("before", F.coalesce(F.sum("L").over(w), F.lit(0.0)))
    total = seg.groupBy("shape_id").agg(F.sum("L").alias("total"))
    near = near_segments(_business_points(spark, data_dir), seg.drop("L"), d)
    near = near.join(seg.select("shape_id", "part", "seg", "before"), ["shape_id", "part", "seg"])
    along = F.col("before") + F.hypot(F.col("qx") - F.col("x1"), F.col("qy") - F.col("y1"))
    best = near.groupBy("point_id", "shape_id").agg(F.min_by(along, F.struct("distance", along)).alias("measure"))
    out = best.join(total, "shape_id")
    return out.select(F.col("point_id").alias("business_id"), F.col("shape_id").alias("road_id"), "measure",
                      F.when(F.col("total") > 0, F.col("measure") / F.col("total")).alias("fraction"))


def join_track_similarity(spark: SparkSession, data_dir: str, max_d: float = 2.0, size: float = 2.0) -> DataFrame:
    """Pairs of storms whose paths lie within 2 degrees of each other by discrete Hausdorff distance.

    Two paths can only be within max_d if every vertex of each lies within
    max_d of the other, so all four sides of their boxes differ by max_d at most.
    The sides, in steps of ``size``, are the key that candidate pairs are joined by;
    the exact distance takes vertex-to-segment minima.
    """
    p = paths(spark, data_dir)
    box = p.select("track_id",
                   F.aggregate("points", F.lit(float("inf")), lambda a, q: F.least(a, q["x"])).alias("xmin"),
                   F.aggregate("points", F.lit(float("-inf")), lambda a, q: F.greatest(a, q["x"])).alias("xmax"),
                   F.aggregate("points", F.lit(float("inf")), lambda a, q: F.least(a, q["y"])).alias("ymin"),
                   F.aggregate("points", F.lit(float("-inf")), lambda a, q: F.greatest(a, q["y"])).alias("ymax"))
    sides = ["xmin", "xmax", "ymin", "ymax"]
    a = box.select(F.col("track_id").alias("track_a"), *[F.col(c).alias(f"a_{c}") for c in sides],
                   *[F.floor(F.col(c) / size).alias(f"k_{c}") for c in sides])
    b = box.withColumnRenamed("track_id", "track_b")
    for c in sides:
        b = b.withColumn(f"k_{c}", F.explode(F.sequence(F.floor((F.col(c) - max_d) / size), F.floor((F.col(c) + max_d) / size))))
    near = F.col("track_a") < F.col("track_b")
    for c in sides:
        near = near & (F.abs(F.col(f"a_{c}") - F.col(c)) <= max_d)
    pairs = a.join(b, [f"k_{c}" for c in sides]).where(near).select("track_a", "track_b")
    pts = p.select("track_id", "points")
    pairs = (pairs.join(pts.select(F.col("track_id").alias("track_a"), F.col("points").alias("pa")), "track_a")
             .join(pts.select(F.col("track_id").alias("track_b"), F.col("points").alias("pb")), "track_b"))

    def directed(src: str, dst: str, so_far: Column) -> Column:
        def to_path(v):
            idx = F.sequence(F.lit(1), F.size(dst) - 1)
            return F.aggregate(idx, F.lit(float("inf")), lambda m, i: F.least(
                m, G.point_segment_distance(v["x"], v["y"], F.element_at(F.col(dst), i),
                                            F.element_at(F.col(dst), i + 1))[0]))
        # Once a vertex lies too far away, the pair is out and the other vertices are passed over.
        return F.aggregate(F.col(src), so_far, lambda acc, v: F.when(acc > max_d, acc).otherwise(F.greatest(acc, to_path(v))))

    h = directed("pb", "pa", directed("pa", "pb", F.lit(0.0)))
    return pairs.select("track_a", "track_b", h.alias("hausdorff")).where(F.col("hausdorff") <= max_d)


# Quality audit -----------------------------------------------------------------

def _segments_cross(a1x, a1y, a2x, a2y, b1x, b1y, b2x, b2y) -> Column:
    """True when two segments share a point (proper crossing, touching or overlap)."""
    def orient(px, py, qx, qy, rx, ry):
        return F.signum((qx - px) * (ry - py) - (qy - py) * (rx - px))

    def on(px, py, qx, qy, rx, ry):
        return ((rx >= F.least(px, qx)) & (rx <= F.greatest(px, qx)) & (ry >= F.least(py, qy))
                & (ry <= F.greatest(py, qy)))
    o1, o2 = orient(a1x, a1y, a2x, a2y, b1x, b1y), orient(a1x, a1y, a2x, a2y, b2x, b2y)
    o3, o4 = orient(b1x, b1y, b2x, b2y, a1x, a1y), orient(b1x, b1y, b2x, b2y, a2x, a2y)
    proper = (o1 != o2) & (o3 != o4)
    touch = (((o1 == 0) & on(a1x, a1y, a2x, a2y, b1x, b1y)) | ((o2 == 0) & on(a1x, a1y, a2x, a2y, b2x, b2y))
             | ((o3 == 0) & on(b1x, b1y, b2x, b2y, a1x, a1y)) | ((o4 == 0) & on(b1x, b1y, b2x, b2y, a2x, a2y)))
    return proper | touch


def quality(feat: DataFrame) -> DataFrame:
    """(shape_id, is_closed, is_simple, is_valid, reason) of parsed features."""
    r = rings(feat.select("shape_id", "g")).join(feat.select("shape_id", (F.col("g.kind") == "MULTIPOLYGON").alias("whole")), "shape_id")
    closed = r.where(F.col("kind") != "POINT").groupBy("shape_id").agg(F.bool_and(
        F.element_at("coords", 1) == F.element_at("coords", -1)).alias("closed"))
    out = feat.select("shape_id", F.col("g.kind").alias("kind")).join(faults(r), "shape_id", "left").join(closed, "shape_id", "left")
    return out.select("shape_id", F.when(F.col("kind").isin("POINT", "MULTIPOINT"), F.lit(None).cast("boolean"))
                      .otherwise(F.coalesce("closed", F.lit(True))).alias("is_closed"),
                      F.coalesce("is_simple", F.lit(True)).alias("is_simple"), F.col("reason").isNull().alias("is_valid"), "reason")


def feature_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable, empty, closed, simple and valid flags of every shapes row, with a reason."""
    p = parsed_shapes(spark, data_dir)
    ok = features(spark, data_dir)
    q = quality(ok)
    out = p.select("shape_id", F.col("g.error").isNull().alias("parsed"), F.col("g.is_empty").alias("is_empty"),
                   F.col("g.error").alias("err")).join(q, "shape_id", "left")
    return out.select("shape_id", "parsed", "is_empty", "is_closed", "is_simple",
                      F.when(F.col("parsed"), F.col("is_valid")).alias("is_valid"),
                      F.when(~F.col("parsed"), F.concat(F.lit("unreadable: "), F.col("err"))).otherwise(
                          F.col("reason")).alias("reason"))


# More spatial joins ------------------------------------------------------------

def city_anchor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    feat = features(spark, data_dir).where((F.col("layer") == "city") & (F.col("g.kind") == "POINT")
                                           & ~F.col("g.is_empty"))
    v = vertices(feat)
    return v.select(F.col("shape_id").alias("anchor_id"), F.col("x").alias("ax"), F.col("y").alias("ay"))


def join_snap(spark: SparkSession, data_dir: str, tol: float = 0.05, size: float = CELL_DEG) -> DataFrame:
    """Road vertices moved onto the nearest city point within 0.05 degrees (ties: smallest id)."""
    rv = vertices(roads(spark, data_dir)).select(F.col("shape_id").alias("road_id"), "part", "seq", "x", "y")
    anchors = city_anchor_points(spark, data_dir)
    ac = anchors.select("*", F.explode(_cells(F.col("ax") - tol, F.col("ay") - tol, F.col("ax") + tol,
                                              F.col("ay") + tol, size)).alias("c"))
    ac = ac.select("anchor_id", "ax", "ay", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    pts = rv.select("*", F.floor(F.col("x") / size).cast("int").alias("cx"), F.floor(F.col("y") / size).cast("int").alias("cy"))
    near = pts.join(ac, ["cx", "cy"]).withColumn("d", F.hypot(F.col("x") - F.col("ax"), F.col("y") - F.col("ay")))
    near = near.where(F.col("d") <= tol)
    best = near.groupBy("road_id", "part", "seq").agg(
        F.min_by(F.struct("anchor_id", "ax", "ay"), F.struct("d", "anchor_id")).alias("b"))
    out = rv.join(best, ["road_id", "part", "seq"], "left")
    return out.select("road_id", "part", "seq", F.coalesce(F.col("b.ax"), F.col("x")).alias("x"),
                      F.coalesce(F.col("b.ay"), F.col("y")).alias("y"), F.col("b.anchor_id").alias("snapped_to"))


def _segment_pairs(sa: DataFrame, sb: DataFrame, size: float) -> DataFrame:
    """Candidate segment pairs from two segment tables, each pair kept in one cell."""
    ca = _segment_cells(sa, 0.0, size).alias("a")
    cb = _segment_cells(sb, 0.0, size).alias("b")
    pairs = ca.join(cb, (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")))
    first_x = F.floor(F.greatest(F.least("a.x1", "a.x2"), F.least("b.x1", "b.x2")) / size).cast("int")
    first_y = F.floor(F.greatest(F.least("a.y1", "a.y2"), F.least("b.y1", "b.y2")) / size).cast("int")
    return pairs.where((F.col("a.cx") == first_x) & (F.col("a.cy") == first_y))


def join_intersects(spark: SparkSession, data_dir: str, size: float = CELL_DEG) -> DataFrame:
    """(road, region) pairs sharing at least one point, boundaries included.

    A road meets a region when one of its vertices lies in or on the region,
    or one of its segments meets a boundary segment of the region.
    """
    parsed = features(spark, data_dir)
    rs = roads(spark, data_dir, parsed)
    regions = valid_polygons(spark, data_dir, "neighborhood", parsed)
    rv = vertices(rs).select(F.concat_ws(":", F.col("shape_id").cast("string"), "part", "seq").alias("point_id"),
                             F.col("shape_id").alias("road_id"), F.col("x").alias("px"), F.col("y").alias("py"))
    inside = points_in(rv.select("point_id", "px", "py"), regions, strict=False)
    by_vertex = inside.join(rv.select("point_id", "road_id"), "point_id").select(
        "road_id", F.col("shape_id").alias("region_id"))
    pairs = _segment_pairs(segments(rs), segments(regions), size)
    hit = pairs.where(_segments_cross(F.col("a.x1"), F.col("a.y1"), F.col("a.x2"), F.col("a.y2"),
                                      F.col("b.x1"), F.col("b.y1"), F.col("b.x2"), F.col("b.y2")))
    by_edge = hit.select(F.col("a.shape_id").alias("road_id"), F.col("b.shape_id").alias("region_id"))
    return by_vertex.unionByName(by_edge).distinct()


def join_shared_borders(spark: SparkSession, data_dir: str, size: float = CELL_DEG, eps: float = 1e-12) -> DataFrame:
    """Shared boundary length of each pair of states, split by traversal direction."""
    states = valid_polygons(spark, data_dir, "state")
    seg = segments(states).where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))
    pairs = _segment_pairs(seg, seg, size).where(F.col("a.shape_id") < F.col("b.shape_id"))
    ax, ay = F.col("a.x2") - F.col("a.x1"), F.col("a.y2") - F.col("a.y1")
    la = F.hypot(ax, ay)
    c1 = ax * (F.col("b.y1") - F.col("a.y1")) - ay * (F.col("b.x1") - F.col("a.x1"))
    c2 = ax * (F.col("b.y2") - F.col("a.y1")) - ay * (F.col("b.x2") - F.col("a.x1"))
    collinear = (F.abs(c1) <= eps * la) & (F.abs(c2) <= eps * la)
    t1 = (ax * (F.col("b.x1") - F.col("a.x1")) + ay * (F.col("b.y1") - F.col("a.y1"))) / la
    t2 = (ax * (F.col("b.x2") - F.col("a.x1")) + ay * (F.col("b.y2") - F.col("a.y1"))) / la
    overlap = F.least(la, F.greatest(t1, t2)) - F.greatest(F.lit(0.0), F.least(t1, t2))
    same = (ax * (F.col("b.x2") - F.col("b.x1")) + ay * (F.col("b.y2") - F.col("b.y1"))) > 0
    shared = pairs.where(collinear).select(F.col("a.shape_id").alias("state_a"), F.col("b.shape_id").alias("state_b"),
                                           F.greatest(overlap, F.lit(0.0)).alias("len"), same.alias("same"))
    agg = shared.groupBy("state_a", "state_b").agg(
        F.sum(F.when(F.col("same"), F.col("len")).otherwise(0.0)).alias("forward_length"),
        F.sum(F.when(~F.col("same"), F.col("len")).otherwise(0.0)).alias("backward_length"))
    return agg.where(F.col("forward_length") + F.col("backward_length") > 0)


def feature_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """A point strictly inside each valid polygonal region of positive area.

    In the region's largest member, a horizontal line is drawn midway between
    the two vertex heights around the box centre (so it passes through no
    vertex); its crossings with the member's rings are sorted, and the middle
    of the widest inside interval is the label point.
    """
    feat = features(spark, data_dir).where(F.col("g.kind").isin(*POLYGONAL) & ~F.col("g.is_empty"))
    ok = quality(feat).where(F.col("is_valid")).select("shape_id")
    feat = feat.join(ok, "shape_id", "left_semi")
    r = rings(feat)
    part_area = r.where(F.col("ring") == 0).select("shape_id", "part", F.abs(G.signed_area(F.col("coords"))).alias("a"))
    best = part_area.groupBy("shape_id").agg(F.max_by("part", F.struct("a", -F.col("part"))).alias("part"),
                                             F.max("a").alias("a")).where(F.col("a") > 0)
    v = vertices(feat).join(best.select("shape_id", "part"), ["shape_id", "part"])
    mid = v.groupBy("shape_id").agg(((F.min("y") + F.max("y")) / 2).alias("c"))
    v = v.join(mid, "shape_id")
    ys = v.groupBy("shape_id").agg(F.max(F.when(F.col("y") <= F.col("c"), F.col("y"))).alias("lo"),
                                   F.min(F.when(F.col("y") > F.col("c"), F.col("y"))).alias("hi"))
    ys = ys.select("shape_id", ((F.col("lo") + F.col("hi")) / 2).alias("ys"))
    seg = segments(feat).join(best.select("shape_id", "part"), ["shape_id", "part"]).join(ys, "shape_id")
    cross = seg.where((F.col("y1") > F.col("ys")) != (F.col("y2") > F.col("ys"))).select(
        "shape_id", (F.col("x1") + (F.col("ys") - F.col("y1")) * (F.col("x2") - F.col("x1"))
                     / (F.col("y2") - F.col("y1"))).alias("x"), "ys")
    xs = cross.groupBy("shape_id", "ys").agg(F.sort_array(F.collect_list("x")).alias("xs"))
    spans = xs.select("shape_id", "ys", F.transform(F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
                                                    lambda k: F.struct(F.element_at("xs", k * 2 + 1).alias("x0"),
                                                                       F.element_at("xs", k * 2 + 2).alias("x1")))
                      .alias("sp"))
    widest = spans.select("shape_id", "ys", F.aggregate(
        "sp", F.struct(F.lit(0.0).alias("x0"), F.lit(0.0).alias("x1")),
        lambda acc, s: F.when(s["x1"] - s["x0"] > acc["x1"] - acc["x0"], s).otherwise(acc)).alias("w"))
    return widest.select("shape_id", ((F.col("w.x0") + F.col("w.x1")) / 2).alias("x"), F.col("ys").alias("y"))


# Convex hulls ------------------------------------------------------------------

HULL = T.StructType([T.StructField("city", T.StringType()), T.StructField("x", T.DoubleType()),
                     T.StructField("y", T.DoubleType())])


def _hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Monotone-chain hull, counter-clockwise, collinear and repeated points dropped."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def _min_width(h: list[tuple[float, float]]) -> float:
    if len(h) < 3:
        return 0.0
    best = math.inf
    n = len(h)
    for i in range(n):
        a, b = h[i], h[(i + 1) % n]
        dx, dy = b[0] - a[0], b[1] - a[1]
        ln = math.hypot(dx, dy)
        if ln == 0:
            continue
        far = max(abs(dx * (p[1] - a[1]) - dy * (p[0] - a[0])) / ln for p in h)
        best = min(best, far)
    return 0.0 if best is math.inf else best


def feature_convex_hull(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Convex hull of each city's business locations: corners, area and minimum width.

    Hulls are built in two levels: a partial hull per (city, shard), where
    the shard is a hash of the business id, and the final hull from the
    partial hulls' corners, so no task ever holds all points of a big city.
    """
    b = located_businesses(spark, data_dir).select("business_id", "city", F.col("longitude").alias("x"),
                                                   F.col("latitude").alias("y"))
    n = b.groupBy("city").agg(F.count(F.lit(1)).alias("n_points"))
    salted = b.withColumn("shard", F.pmod(F.xxhash64("business_id"), F.lit(shards)))

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        h = _hull(list(zip(pdf["x"], pdf["y"])))
        return pd.DataFrame({"city": [pdf["city"].iloc[0]] * len(h), "x": [p[0] for p in h], "y": [p[1] for p in h]})

    corners = salted.groupBy("city", "shard").applyInPandas(partial, HULL)

    out_schema = "city string, n_hull_vertices int, hull_area double, min_width double"

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        h = _hull(list(zip(pdf["x"], pdf["y"])))
        area = 0.0
        if len(h) >= 3:
            area = abs(sum(h[i][0] * h[(i + 1) % len(h)][1] - h[(i + 1) % len(h)][0] * h[i][1]
                           for i in range(len(h)))) / 2
        return pd.DataFrame({"city": [pdf["city"].iloc[0]], "n_hull_vertices": [len(h)], "hull_area": [area],
                             "min_width": [_min_width(h)]})

    hulls = corners.groupBy("city").applyInPandas(final, out_schema)
    return n.join(hulls, "city").select("city", "n_points", "n_hull_vertices", "hull_area", "min_width")


# Line merging ------------------------------------------------------------------

def chains(pieces: DataFrame) -> DataFrame:
    """``id`` and ``chain`` of pieces (``id``, ``start``, ``stop``) joined where exactly two piece ends meet.

    Each piece is walked both ways. A walk goes on through such a node and turns back at
    any other, so that it comes round: pieces on one walk are one chain.
    """
    ends = pieces.select((F.col("id") * 2).alias("way"), F.inline(F.array(
        F.struct(F.col("start").alias("node"), F.lit(0).alias("end")), F.struct(F.col("stop").alias("node"), F.lit(1).alias("end")))))
    # Where a walk arrives at this end, and where it leaves from it.
    ends = ends.select("node", (F.col("way") + 1 - F.col("end")).alias("arrives"), (F.col("way") + F.col("end")).alias("leaves"))
    nodes = ends.groupBy("node").agg(F.count("*").alias("n"), F.min("leaves").alias("one"), F.max("leaves").alias("other"))
    across = F.when(F.col("leaves") == F.col("one"), F.col("other")).otherwise(F.col("one"))
    walks = ends.join(nodes, "node").select(F.col("arrives").alias("id"), F.when(F.col("n") == 2, across).otherwise(F.col("leaves")).alias("next"))
    return cycles(walks).groupBy(F.expr("id div 2").alias("id")).agg(F.min("cycle").alias("chain"))


def feature_merge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road pieces chained end to end through nodes where exactly two piece ends meet."""
    pieces = roads(spark, data_dir).select(F.col("shape_id").alias("road_id"), F.explode("g.parts").alias("pt"))
    coords = F.element_at(F.col("pt.rings"), 1)
    pieces = cut_lineage(pieces.select(F.monotonically_increasing_id().alias("id"), "road_id", G.path_length(coords).alias("length"),
                                       F.element_at(coords, 1).alias("start"), F.element_at(coords, -1).alias("stop")))
    merged = pieces.join(chains(pieces), "id").groupBy("chain").agg(
        F.sort_array(F.collect_list("road_id")).alias("members"), F.count(F.lit(1)).cast("int").alias("n_pieces"),
        F.sum("length").alias("length"))
    return merged.select("members", "n_pieces", "length")
