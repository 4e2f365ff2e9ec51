"""Shapefile layers written here byte by byte, sound and broken."""

from __future__ import annotations

import struct

from hedonic.sources.shapefiles import read_layers

FIELDS = [("NAME", b"C", 12), ("CODE", b"N", 6), ("MADE", b"D", 8), ("OPEN", b"L", 1)]


def shape(kind, rings):
    points = [p for ring in rings for p in ring]
    flat = struct.pack(f"<{2 * len(points)}d", *[c for p in points for c in p])
    if kind == 1:
        return struct.pack("<i", kind) + flat
    box = struct.pack("<4d", *[pick(p[k] for p in points) for pick in (min, max) for k in (0, 1)])
    if kind == 8:
        return struct.pack("<i", kind) + box + struct.pack("<i", len(points)) + flat
    starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
    return struct.pack("<i", kind) + box + struct.pack(f"<{2 + len(rings)}i", len(rings), len(points), *starts) + flat


def layer(path, kind, shapes, rows):
    """The three files of a layer, made up for the test."""
    records, index, at = b"", b"", 50
    for number, rings in enumerate(shapes, 1):
        body = shape(kind, rings)
        records += struct.pack(">2i", number, len(body) // 2) + body
        index += struct.pack(">2i", at, len(body) // 2)
        at += 4 + len(body) // 2

    def head(body):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2) + struct.pack("<2i8d", 1000, kind, *[0.0] * 8) + body

    fields = b"".join(name.encode().ljust(11, b"\0") + type_ + bytes(4) + bytes([length]) + bytes(15) for name, type_, length in FIELDS)
    header = struct.pack("<4BIHH20x", 3, 120, 1, 1, len(rows), 33 + len(fields), 1 + sum(f[2] for f in FIELDS)) + fields + b"\r"
    table = header + b"".join(b" " + b"".join(v.encode().ljust(f[2])[:f[2]] for v, f in zip(row, FIELDS)) for row in rows) + b"\x1a"
    return [(f"{path}.shp", bytearray(head(records))), (f"{path}.shx", bytearray(head(index))), (f"{path}.dbf", bytearray(table))]


SQUARE, HOLE = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (0.0, 0.0)], [(1.0, 2.0), (2.0, 3.0), (1.0, 3.0), (1.0, 2.0)]
ROWS = [("Été", "12.5", "20010215", "T"), ("", "", "", "?")]


def test_layers_are_read_whole_or_set_aside(spark):
    cut = layer("a/cut", 3, [[SQUARE]], ROWS[:1])
    cut[0] = (cut[0][0], cut[0][1][:-20])
    files = [*layer("a/areas", 5, [[SQUARE, HOLE], [HOLE]], ROWS), *layer("b/areas", 1, [[[(5.0, 90.005)]]], ROWS[:1]), *layer("a/points", 8, [[HOLE]], ROWS[:1]),
             *layer("a/none", 3, [], []), *cut, *layer("a/bare", 3, [[SQUARE]], ROWS[:1])[:2], *layer("a/metres", 1, [[[(500000.0, 4e6)]]], ROWS[:1]),
             *layer("a/heights", 11, [[SQUARE]], ROWS[:1])]
    found, aside = read_layers(spark.createDataFrame(files[::-1], "path string, content binary"))
    got = {(r.layer, r.shape_num, r.ring_num): (r.kind, r.attributes, [(p.x, p.y) for p in r.points]) for r in found.collect()}
    known, blank = {"NAME": "Été", "CODE": "12.5", "MADE": "2001-02-15", "OPEN": "true"}, dict.fromkeys(["NAME", "CODE", "MADE", "OPEN"])
    assert got == {("a/areas", 1, 1): ("POLYGON", known, SQUARE), ("a/areas", 1, 2): ("POLYGON", known, HOLE), ("a/areas", 2, 1): ("POLYGON", blank, HOLE),
                   ("b/areas", 1, 1): ("POINT", known, [(5.0, 90.0)]), ("a/points", 1, 1): ("MULTIPOINT", known, HOLE)}
    assert {r.layer: r.reason for r in aside.collect()} == {
        "a/cut": "the shapes are cut short", "a/bare": "a file of the layer is missing", "a/metres": "coordinates are not in degrees",
        "a/heights": "not a two-dimensional shape type"}
