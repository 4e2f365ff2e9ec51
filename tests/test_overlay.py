"""Validity, relations, intersections, unions, zones and enclosed faces on shapes with known answers."""

from __future__ import annotations

import math

import pytest

from hedonic.functions.wkt import parse_wkt
from hedonic.plans.features import quality


def shapes(spark, texts):
    df = spark.createDataFrame(list(texts.items()), "shape_id bigint, wkt string")
    return df.select("shape_id", parse_wkt("wkt").alias("g"))


def ring(*points):
    return "(" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + ")"


def box(x, y, width, height=None, clockwise=False):
    height = width if height is None else height
    corners = [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]
    return ring(*(corners[::-1] if clockwise else corners))


def polygon(*rings):
    return f"POLYGON ({', '.join(rings)})"


SOUND = {  # text: (simple, valid)
    polygon(box(0, 0, 4), box(1, 1, 1)): (True, True),
    polygon(box(0, 0, 4, clockwise=True), box(1, 1, 1, clockwise=True)): (True, True),
    polygon(box(0, 0, 4), box(5, 5, 1)): (True, False),  # a hole outside its shell
    f"MULTIPOLYGON (({box(0, 0, 4)}), ({box(1, 1, 1)}))": (True, False),  # one member inside another
    f"MULTIPOLYGON (({box(0, 0, 4)}, {box(1, 1, 2)}), ({box(1.5, 1.5, 1)}))": (True, True),  # one in the other's hole
    f"MULTIPOLYGON (({box(0, 0, 1)}), ({box(1, 1, 1)}))": (True, True),  # members that touch at a corner
    f"MULTIPOLYGON (({box(0, 0, 1)}), ({box(1, 0, 1)}))": (True, False),  # members that share an edge
    f"MULTIPOLYGON (({box(0, 0, 2)}, {box(3, 3, 1)}), ({box(2.5, 2.5, 3)}))": (True, False),  # a hole in the other member only
    polygon(ring((0, 0), (4, 0), (4, 4), (0, 4)), ring((0, 2), (1, 1), (1, 3))): (True, True),  # a hole that touches its shell
    polygon(box(0, 0, 4), ring((0, 2), (2, 1), (4, 2), (2, 3))): (True, False),  # a hole that cuts the interior in two
    polygon(box(0, 0, 6), box(1, 1, 2), box(3, 3, 2)): (True, True),  # holes that touch at a corner
    polygon(box(0, 0, 6), box(1, 1, 3), box(2, 2, 3)): (True, False),  # holes that overlap
    polygon(ring((0, 0), (2, 2), (2, 0), (0, 2))): (False, False),  # a bow tie
    polygon(ring((0, 0), (2, 0), (2, 2), (2, 0), (0, 2))): (False, False),  # a spike
    polygon(ring((1, 1), (1, 1), (1, 1))): (True, False),  # no area
    polygon(ring((0, 0), (2, 0), (2, 0), (1, 2))): (True, True),  # a point written twice
    "LINESTRING (0 0, 1 0, 1 1, 0 0)": (True, True),  # a closed line
    "LINESTRING (0 0, 2 0, 1 0)": (False, True),  # a line that folds back
    "LINESTRING (0 0, 2 0)": (True, True),
    "LINESTRING (0 0, 2 0, 2 2, 1 -1)": (False, True),  # a line that crosses itself
    "LINESTRING (0 0, 2 0, 2 2, 1 0)": (False, True),  # a line that ends on itself
    "MULTILINESTRING ((0 0, 2 2), (0 2, 2 0))": (True, True),  # each line alone is simple
    "POINT (1 1)": (True, True),
}


def test_audit_of_known_shapes(spark):
    texts = list(SOUND)
    got = {r.shape_id: r for r in quality(shapes(spark, dict(enumerate(texts)))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert (got[i].is_simple, got[i].is_valid) == SOUND[text], text
        assert (got[i].reason is None) == got[i].is_valid


# Pairs with their nine-intersection matrix and common area.
RELATED = [
    (polygon(box(0, 0, 2)), polygon(box(1, 1, 2)), "212101212", 1.0),
    (polygon(box(0, 0, 2)), polygon(box(2, 0, 2)), "FF2F11212", None),  # a common edge
    (polygon(box(0, 0, 2)), polygon(box(2, 2, 2)), "FF2F01212", None),  # a common corner
    (polygon(box(1, 1, 1)), polygon(box(0, 0, 3)), "2FF1FF212", 1.0),  # within
    (polygon(box(0, 0, 3)), polygon(box(1, 1, 1)), "212FF1FF2", 1.0),  # contains
    (polygon(box(0, 1, 1)), polygon(box(0, 0, 3)), "2FF11F212", 1.0),  # within, along the edge
    (polygon(box(0, 0, 2)), polygon(box(0, 0, 2, clockwise=True)), "2FFF1FFF2", 4.0),  # the same area
    (polygon(box(1, 1, 1)), polygon(box(0, 0, 3), box(0.5, 0.5, 2)), "FF2FF1212", None),  # in the other's hole
    (polygon(box(1, 1, 1)), polygon(box(0, 0, 3), box(1, 1, 1)), "FF2F1F212", None),  # filling the other's hole
    (polygon(box(0, 0, 4)), polygon(box(1, -1, 1, 6), box(1.25, 1, 0.5, 1)), "212101212", 3.5),  # across, with a hole
    (polygon(ring((0, 0), (4, 0), (4, 3), (3, 3), (3, 1), (1, 1), (1, 3), (0, 3))), polygon(box(-1, 2, 6)), "212101212", 2.0),  # two parts
    (polygon(ring((0, 0), (1, 0), (0, 1))), polygon(ring((1, 1), (1, 0.5), (0.5, 1))), "FF2FF1212", None),  # only the boxes meet
]
