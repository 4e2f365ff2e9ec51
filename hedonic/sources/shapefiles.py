"""Shapefile layers as one feature table.

A layer is three files that share a path up to the extension: shapes (``.shp``), an index
of where each shape begins (``.shx``) and attributes (``.dbf``). The index and the fixed
length of attribute rows let Spark cut both into single records; only these small
records are decoded in Python, in Arrow batches.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.wkt import XY

# Shape types that hold plain two-dimensional coordinates.
KINDS = {1: "POINT", 3: "LINESTRING", 5: "POLYGON", 8: "MULTIPOINT"}

RECORD = T.StructType([
    T.StructField("shape_type", T.IntegerType()), T.StructField("rings", T.ArrayType(T.ArrayType(XY))),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))])


def _number(content: Column, at: int, size: int, little: bool = False) -> Column:
    """The whole number in ``size`` bytes of a binary column."""
    order = range(size - 1, -1, -1) if little else range(size)
    return F.conv(F.concat(*[F.hex(F.substring(content, at + k + 1, 1)) for k in order]), 16, 10).cast("int")


def _rings(record: bytes) -> tuple[int, list[np.ndarray]]:
    """The type of a shape record and its rings, lines or points; a point and a multipoint are one list of points."""
    kind = struct.unpack_from("<i", record)[0]
    if kind == 1:
        return kind, [np.frombuffer(record, "<f8", 2, 4).reshape(1, 2)]
    if kind == 8:
        return kind, [np.frombuffer(record, "<f8", 2 * struct.unpack_from("<i", record, 36)[0], 40).reshape(-1, 2)]
    if kind not in (3, 5):
        return kind, []
    n_parts, n_points = struct.unpack_from("<2i", record, 36)
    starts = np.frombuffer(record, "<i4", n_parts, 44)
    return kind, np.split(np.frombuffer(record, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2), starts[1:])


def _attributes(header: bytes, row: bytes) -> dict[str, str | None]:
    """An attribute row by field name: dates as YYYY-MM-DD, truth values as true or false, blanks as null."""
    out, at = {}, 1
    for field in range(32, len(header) - 1, 32):
        name, kind, length = header[field:field + 11].split(b"\0")[0].decode(), chr(header[field + 11]), header[field + 16]
        text = row[at:at + length].decode("utf-8", "replace").strip(" \0")
        at += length
        if kind == "D" and len(text) == 8:
            text = f"{text[:4]}-{text[4:6]}-{text[6:]}"
        elif kind == "L":
            text = {"T": "true", "Y": "true", "F": "false", "N": "false"}.get(text.upper(), "")
        out[name] = text or None
    return out


@F.pandas_udf(RECORD)
def _decoded(records: pd.Series, headers: pd.Series, rows: pd.Series) -> pd.DataFrame:
    out = []
    for record, header, row in zip(records, headers, rows):
        try:
            kind, rings = _rings(record)
            points = [[{"x": float(x), "y": min(max(float(y), -90.0), 90.0) if abs(y) <= 90.01 else float(y)} for x, y in ring] for ring in rings]
            out.append((kind, points, _attributes(header, row)))
        except (struct.error, ValueError, IndexError):
            out.append((None, None, None))
    return pd.DataFrame(out, columns=["shape_type", "rings", "attributes"], dtype=object)


def read_layers(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rings with their attributes, and the layers set aside with a reason.

    ``files`` has a ``path`` and the binary ``content`` of each file. A layer is taken whole
    or not at all. It needs all three files, shapes of one two-dimensional type, and
    coordinates in degrees; latitudes just beyond a pole are moved onto it.
    """
    extension = F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1))
    named = files.select(F.regexp_replace("path", r"\.[A-Za-z]+$", "").alias("layer"), extension.alias("extension"), "content")
    layers = named.groupBy("layer").agg(*[F.max(F.when(F.col("extension") == e, F.col("content"))).alias(e) for e in ("shp", "shx", "dbf")])
    shp, shx, dbf = F.col("shp"), F.col("shx"), F.col("dbf")
    first = _number(shp, 32, 4, little=True)
    reason = (F.when(shp.isNull() | shx.isNull() | dbf.isNull(), "a file of the layer is missing")
              .when((F.length(shp) < 100) | (F.length(shp) < 2 * _number(shp, 24, 4)), "the shapes are cut short")
              .when(~first.isin(*KINDS), "not a two-dimensional shape type"))
    layers = layers.withColumn("reason", reason)

    head, size = _number(dbf, 8, 2, little=True), _number(dbf, 10, 2, little=True)
    sized = layers.where("reason is null").withColumn("head", head).withColumn("size", size)
    shapes = F.floor((F.length(shx) - 100) / 8).cast("int")

    def record(i: Column) -> Column:
        def entry(at: int) -> Column:
            return F.conv(F.hex(F.substr(shx, 101 + 8 * i + at, F.lit(4))), 16, 10).cast("int")
        return F.struct((i + 1).alias("shape_num"), F.substr(shp, 2 * entry(0) + 9, 2 * entry(4)).alias("record"),
                        F.substr(dbf, F.col("head") + i * F.col("size") + 1, F.col("size")).alias("row"))

    records = sized.where(shapes > 0).select("layer", F.substr(dbf, F.lit(1), F.col("head")).alias("header"),
                                             F.inline(F.transform(F.sequence(F.lit(0), shapes - 1), record)))
    decoded = records.select("layer", "shape_num", _decoded("record", "header", "row").alias("d")).select("layer", "shape_num", "d.*")
    far = F.exists(F.flatten("rings"), lambda p: (F.abs(p["x"]) > 721) | (F.abs(p["y"]) > 90.01))
    faults = decoded.groupBy("layer").agg(
        F.when(F.bool_or(F.col("shape_type").isNull()), "a record cannot be read")
        .when(F.min("shape_type") != F.max("shape_type"), "several shape types in one layer")
        .when(F.bool_or(far), "coordinates are not in degrees").alias("reason")).where("reason is not null")
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair]), F.col("shape_type"))
    rings = decoded.join(faults, "layer", "left_anti").select(
        "layer", kind.alias("kind"), "shape_num", "attributes", F.posexplode("rings").alias("ring", "points"))
    return (rings.select("layer", "kind", "shape_num", (F.col("ring") + 1).alias("ring_num"), "attributes", "points"),
            layers.where("reason is not null").select("layer", "reason").unionByName(faults))
