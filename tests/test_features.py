"""Geometry records and the spatial cell join against brute force, on shapes built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hedonic.functions.wkt import parse_one, parse_wkt, to_wkt
from hedonic.plans.features import measures, points_in


def test_parse_rules():
    assert parse_one("point ( 1 2 )")["kind"] == "POINT"
    assert parse_one("POLYGON EMPTY")["is_empty"] is True
    assert parse_one("POLYGON ((0 0, 1 0, 1 1, 0 0))")["error"] is None
    # Deliberately broken texts, made up for the test: unclosed, truncated.
    assert parse_one("POLYGON ((0 0, 1 0, 1 1, 0 1))")["error"] is not None
    assert parse_one("LINESTRING (0 0, 1")["error"] is not None
    gc = parse_one("GEOMETRYCOLLECTION (POINT (1 1), LINESTRING (0 0, 2 2))")
    assert [p["kind"] for p in gc["parts"]] == ["POINT", "LINESTRING"]


def test_export_round_trip(spark):
    texts = ["POINT (1.5 -2)", "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 1 1)), ((5 5, 6 5, 6 6, 5 5)))",
             "GEOMETRYCOLLECTION (POINT (1 1), LINESTRING (0 0, 2 2))", "MULTIPOINT ((1 2), (3 4))", "LINESTRING EMPTY"]
    df = spark.createDataFrame([(t,) for t in texts], "wkt string").select("wkt", parse_wkt("wkt").alias("g"))
    back = df.select("g", parse_wkt(to_wkt(F.col("g"))).alias("g2")).collect()
    for r in back:
        assert r["g"] == r["g2"]


def _features(spark, rows):
    df = spark.createDataFrame(rows, "shape_id bigint, wkt string")
    return df.select("shape_id", parse_wkt("wkt").alias("g"))


def test_measures_with_hole_and_orientation(spark):
    feat = _features(spark, [(1, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 2 1, 1 1))"),
                             (2, "POLYGON ((0 0, 0 1, 1 1, 1 0, 0 0))"), (3, "LINESTRING (0 0, 3 4)")])
    got = {r["shape_id"]: r for r in measures(feat).collect()}
    assert got[1]["area"] == pytest.approx(15.0) and got[1]["shell_ccw"] is True
    assert got[2]["shell_ccw"] is False and got[3]["length"] == pytest.approx(5.0)
    assert got[3]["shell_ccw"] is None


def _inside(px, py, ring):
    c = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            c = not c
    return c


def test_points_in_polygon_matches_brute_force(spark):
    shell = [(1, 1), (5, 1), (5, 5), (3, 3.5), (1, 5), (1, 1)]
    hole = [(2, 2), (2, 2.5), (2.5, 2.5), (2.5, 2), (2, 2)]
    wkt = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in shell) + "), (" + ", ".join(f"{x} {y}" for x, y in hole) + "))"
    regions = _features(spark, [(7, wkt)])
    pts = [(f"p{i}_{j}", 0.37 * i, 0.41 * j) for i in range(18) for j in range(16)]
    pts.append(("edge", 3.0, 1.0))
    pts.append(("example", 2.0, 2.9))
    df = spark.createDataFrame(pts, "point_id string, px double, py double")
    got = {r["point_id"] for r in points_in(df, regions, size=0.7).collect()}
    want = {p for p, x, y in pts if _inside(x, y, shell) and not _inside(x, y, hole)}
    want.discard("edge")
    assert got == want


def test_members_of_collections(spark, tmp_path):
    """A multipoint inside a collection is one member with two points."""
    from hedonic.plans.features import feature_explode, feature_ingest_export

    rows = [(1, "city", "GEOMETRYCOLLECTION (MULTIPOINT ((1 1), (2 2)), POINT (3 3))"), (2, "city", "MULTIPOINT (1 1, 2 2)")]
    table = spark.createDataFrame([(*r[:2], None, r[2], None) for r in rows], "shape_id bigint, layer string, name string, wkt string, population bigint")
    table.write.parquet(str(tmp_path / "shapes.parquet"))
    counts = {r["shape_id"]: (r["n_parts"], r["n_vertices"]) for r in feature_ingest_export(spark, str(tmp_path)).collect()}
    assert counts == {1: (2, 3), 2: (2, 2)}
    found = sorted(tuple(r) for r in feature_explode(spark, str(tmp_path)).collect())
    assert found == [(1, 0, 0, 0, 1.0, 1.0), (1, 0, 1, 0, 2.0, 2.0), (1, 1, 0, 0, 3.0, 3.0), (2, 0, 0, 0, 1.0, 1.0), (2, 1, 0, 0, 2.0, 2.0)]
