"""Explicit schemas of the input tables and a reader that applies them.

Reading with a fixed schema skips inference (one pass less over the data) and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ATTRIBUTES = _struct(
    ("price_range", _S), ("wifi", _S), ("alcohol", _S), ("good_for_kids", _S), ("outdoor_seating", _S)
)
HOURS = _struct(
    ("monday", _S), ("tuesday", _S), ("wednesday", _S), ("thursday", _S),
    ("friday", _S), ("saturday", _S), ("sunday", _S),
)

BUSINESSES = _struct(
    ("business_id", _S), ("name", _S), ("neighborhood", _S), ("address", _S), ("city", _S),
    ("state", _S), ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
    ("review_count", _L), ("is_open", _L), ("categories", _S), ("attributes", ATTRIBUTES),
    ("hours", HOURS),
)

REVIEWS = _struct(
    ("review_id", _S), ("user_id", _S), ("business_id", _S), ("stars", _L), ("useful", _L),
    ("funny", _L), ("cool", _L), ("text", _S), ("date", _S),
)

COMPLIMENTS = [
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list",
    "compliment_note", "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
]

REVIEWERS = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("member_since", _S), ("friends", _S),
    ("useful", _L), ("funny", _L), ("cool", _L), ("fans", _L), ("elite", _S), ("average_stars", _D),
    *[(c, _L) for c in COMPLIMENTS],
)

LEXICON = _struct(
    ("word", _S), ("happiness_rank", _L), ("happiness_average", _D),
    ("happiness_standard_deviation", _D), ("twitter_rank", _L), ("google_rank", _L),
)

STOPWORDS = _struct(("word", _S))

MEMBERS = _struct(("term", _L), ("wiki_page", _S), ("handle", _S), ("party", _S), ("state", _S))

POSTS = _struct(("author", _S), ("line", _L), ("text", _S))

WIKI_PAGES = _struct(("term", _L), ("page", _S), ("raw", _S))

SHAPES = _struct(("shape_id", _L), ("layer", _S), ("name", _S), ("wkt", _S), ("population", _L))

TRACKS = _struct(
    ("track_id", _S), ("name", _S), ("ts", T.TimestampNTZType()), ("lat", _D), ("lon", _D),
    ("max_wind_kt", _L), ("min_pressure_mb", _L), ("status", _S),
)

GRID_CELLS = _struct(
    ("grid_id", _L), ("valid_time", T.TimestampNTZType()), ("i", _L), ("j", _L), ("lon", _D),
    ("lat", _D), ("value", _D), ("u", _D), ("v", _D),
)

GRID_FILES = _struct(("path", _S), ("text", _S))

SHAPEFILES = _struct(("path", _S), ("content", _S))

SCHEMAS: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "lexicon": LEXICON,
    "stopwords": STOPWORDS,
    "members": MEMBERS,
    "posts": POSTS,
    "wiki_pages": WIKI_PAGES,
    "shapes": SHAPES,
    "tracks": TRACKS,
    "grid_cells": GRID_CELLS,
    "grid_files": GRID_FILES,
    "shapefiles": SHAPEFILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
