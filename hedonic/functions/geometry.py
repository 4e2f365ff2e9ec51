"""Planar measures of rings and paths as higher-order array expressions.

A ring or path is ``array<struct<x, y>>``; the helpers walk consecutive
coordinate pairs with ``aggregate(sequence(…))``, which runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairs_sum(path: Column, term) -> Column:
    """Σ term(p_i, p_i+1) over consecutive coordinates (0 for fewer than 2)."""
    n = F.size(path)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))
    total = F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + term(F.element_at(path, i), F.element_at(path, i + 1)))
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def signed_area(ring: Column) -> Column:
    """Shoelace area: positive for counter-clockwise rings."""
    return _pairs_sum(ring, lambda a, b: a["x"] * b["y"] - b["x"] * a["y"]) / 2


def moments(ring: Column) -> tuple[Column, Column]:
    """Σ (x_i + x_i+1) c_i / 6 and the same in y, with c_i the shoelace cross term."""
    mx = _pairs_sum(ring, lambda a, b: (a["x"] + b["x"]) * (a["x"] * b["y"] - b["x"] * a["y"])) / 6
    my = _pairs_sum(ring, lambda a, b: (a["y"] + b["y"]) * (a["x"] * b["y"] - b["x"] * a["y"])) / 6
    return mx, my


def path_length(path: Column) -> Column:
    return _pairs_sum(path, lambda a, b: F.hypot(b["x"] - a["x"], b["y"] - a["y"]))


def midpoint_moments(path: Column) -> tuple[Column, Column]:
    """Σ length_i · midpoint_i in x and y."""
    def seg(a, b, c):
        return F.hypot(b["x"] - a["x"], b["y"] - a["y"]) * (a[c] + b[c]) / 2
    return _pairs_sum(path, lambda a, b: seg(a, b, "x")), _pairs_sum(path, lambda a, b: seg(a, b, "y"))


def crosses_ray(ring: Column, px: Column, py: Column) -> Column:
    """True when a rightward ray from (px, py) crosses the ring an odd number of times."""
    def term(a, b):
        straddle = (a["y"] > py) != (b["y"] > py)
        xint = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return F.when(straddle & (px < xint), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.pmod(_pairs_sum(ring, term), F.lit(2.0)) == 1.0


def on_boundary(ring: Column, px: Column, py: Column, eps: float = 0.0) -> Column:
    """True when (px, py) lies on a segment of the ring."""
    def term(a, b):
        cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        inside = ((px >= F.least(a["x"], b["x"])) & (px <= F.greatest(a["x"], b["x"]))
                  & (py >= F.least(a["y"], b["y"])) & (py <= F.greatest(a["y"], b["y"])))
        return F.when((F.abs(cross) <= eps) & inside, F.lit(1.0)).otherwise(F.lit(0.0))
    return _pairs_sum(ring, term) > 0


def point_segment_distance(px: Column, py: Column, a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Distance from a point to segment ab, with the nearest point (qx, qy)."""
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.greatest(((px - a["x"]) * dx + (py - a["y"]) * dy) / len2, F.lit(0.0)),
                                 F.lit(1.0))).otherwise(F.lit(0.0))
    qx, qy = a["x"] + t * dx, a["y"] + t * dy
    return F.hypot(px - qx, py - qy), qx, qy
