"""Well-known text to geometry records and back.

A geometry record is ``struct<kind, is_empty, n_members, parts>`` where ``parts``
is an array of ``struct<kind, member, rings: array<array<struct<x, y>>>>``: one
element per point, line or polygon, with the number of the member that it belongs to
(a member of a collection may hold several). Ring 0 of a polygon is its shell; a
point or line is one ring. Parsing one text is a small per-row helper run over Arrow
batches; everything done with the records afterwards is Spark expressions.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
PART = T.StructType([T.StructField("kind", T.StringType()), T.StructField("member", T.IntegerType()),
                     T.StructField("rings", T.ArrayType(T.ArrayType(XY)))])
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("is_empty", T.BooleanType()),
    T.StructField("n_members", T.IntegerType()),
    T.StructField("parts", T.ArrayType(PART)), T.StructField("error", T.StringType()),
])

_TOKEN = re.compile(r"\s*([A-Za-z]+|\(|\)|,|[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)")
_KINDS = {"POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON", "GEOMETRYCOLLECTION"}


class _Bad(ValueError):
    pass


def _tokens(text: str) -> list[str]:
    out, pos = [], 0
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            if text[pos:].strip() == "":
                break
            raise _Bad(f"unexpected text at {pos}")
        out.append(m.group(1))
        pos = m.end()
    return out


class _Parser:
    def __init__(self, toks: list[str]):
        self.t, self.i = toks, 0

    def peek(self):
        return self.t[self.i] if self.i < len(self.t) else None

    def take(self, want=None):
        tok = self.peek()
        if tok is None or (want is not None and tok != want):
            raise _Bad(f"expected {want or 'more'}, got {tok}")
        self.i += 1
        return tok

    def number(self):
        tok = self.take()
        if not _NUMBER.fullmatch(tok):
            raise _Bad(f"not a number: {tok}")
        return float(tok)

    def coord(self):
        return (self.number(), self.number())

    def coords(self):
        self.take("(")
        pts = [self.coord()]
        while self.peek() == ",":
            self.take(",")
            pts.append(self.coord())
        self.take(")")
        return pts

    def empty(self):
        if self.peek() is not None and self.peek().upper() == "EMPTY":
            self.take()
            return True
        return False

    def geometry(self):
        """The type and, for each member, its points, lines and polygons."""
        kind = self.take().upper()
        if kind not in _KINDS:
            raise _Bad(f"unknown type {kind}")
        if self.empty():
            return kind, []
        if kind == "POINT":
            self.take("(")
            c = self.coord()
            self.take(")")
            return kind, [[("POINT", [[c]])]]
        if kind == "LINESTRING":
            return kind, [[("LINESTRING", [self._line(self.coords())])]]
        if kind == "POLYGON":
            return kind, [[("POLYGON", self._polygon())]]
        one = {"MULTIPOINT": lambda: [("POINT", [[self._mpoint()]])],
               "MULTILINESTRING": lambda: [("LINESTRING", [self._line(self.coords())])],
               "MULTIPOLYGON": lambda: [("POLYGON", self._polygon())],
               "GEOMETRYCOLLECTION": lambda: [part for member in self.geometry()[1] for part in member]}[kind]
        return kind, self._many(one)

    def _mpoint(self):
        if self.peek() == "(":
            self.take("(")
            c = self.coord()
            self.take(")")
            return c
        return self.coord()

    def _many(self, one):
        self.take("(")
        parts = [one()]
        while self.peek() == ",":
            self.take(",")
            parts.append(one())
        self.take(")")
        return parts

    @staticmethod
    def _line(pts):
        if len(pts) < 2:
            raise _Bad("line with fewer than 2 points")
        return pts

    def _polygon(self):
        self.take("(")
        rings = [self._ring(self.coords())]
        while self.peek() == ",":
            self.take(",")
            rings.append(self._ring(self.coords()))
        self.take(")")
        return rings

    @staticmethod
    def _ring(pts):
        if len(pts) < 4:
            raise _Bad("ring with fewer than 4 points")
        if pts[0] != pts[-1]:
            raise _Bad("unclosed ring")
        return pts


def parse_one(text: str | None) -> dict:
    """Geometry record of one WKT text (``error`` set when it does not parse)."""
    if text is None:
        return {"kind": None, "is_empty": None, "n_members": None, "parts": None, "error": "missing text"}
    try:
        p = _Parser(_tokens(text))
        kind, members = p.geometry()
        if p.peek() is not None:
            raise _Bad("text after the geometry")
    except _Bad as exc:
        return {"kind": None, "is_empty": None, "n_members": None, "parts": None, "error": str(exc)}
    parts = [{"kind": k, "member": i, "rings": [[{"x": x, "y": y} for x, y in ring] for ring in rings]}
             for i, member in enumerate(members) for k, rings in member]
    return {"kind": kind, "is_empty": len(parts) == 0, "n_members": len(members), "parts": parts, "error": None}


@F.pandas_udf(GEOMETRY)
def parse_wkt(texts: pd.Series) -> pd.DataFrame:
    """Arrow-batched WKT parsing."""
    return pd.DataFrame([parse_one(t) for t in texts])


def _fmt(v: Column) -> Column:
    return F.regexp_replace(v.cast("string"), r"\.0$", "")


def _ring_text(ring: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(ring, lambda p: F.concat(_fmt(p["x"]), F.lit(" "), _fmt(p["y"]))),
                                             ", "), F.lit(")"))


def _part_body(part: Column) -> Column:
    rings = F.transform(part["rings"], _ring_text)
    return F.when(part["kind"] == "POLYGON", F.concat(F.lit("("), F.array_join(rings, ", "), F.lit(")"))).otherwise(
        F.element_at(rings, 1))


def to_wkt(geom: Column) -> Column:
    """WKT text of a geometry record (coordinates written in full precision)."""
    kind, parts = geom["kind"], geom["parts"]
    bodies = F.transform(parts, _part_body)
    tagged = F.transform(parts, lambda p: F.concat(p["kind"], F.lit(" "), _part_body(p)))
    single = F.concat(kind, F.lit(" "), F.element_at(bodies, 1))
    multi = F.concat(kind, F.lit(" ("), F.array_join(bodies, ", "), F.lit(")"))
    coll = F.concat(kind, F.lit(" ("), F.array_join(tagged, ", "), F.lit(")"))
    return (F.when(geom["is_empty"], F.concat(kind, F.lit(" EMPTY")))
            .when(kind == "GEOMETRYCOLLECTION", coll)
            .when(kind.startswith("MULTI"), multi)
            .otherwise(single))
