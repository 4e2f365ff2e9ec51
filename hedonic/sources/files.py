"""Readers for the raw delivery formats: JSON Lines dumps, rosters, lexicon
files, one-file-per-author post folders and one-file-per-page wiki folders.

Each reads a whole directory in one scan (no union chain over part files).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One record per line; with ``schema`` nothing is inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parts(spark: SparkSession, directory: str, schema: T.StructType | None = None) -> DataFrame:
    """All part files of a directory as one table."""
    return read_jsonl(spark, directory, schema)


def read_roster(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV roster with a header row; quoted values may hold quotes (doubled) and line breaks."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


# Folder key of posts written as one file per author.
AUTHOR_FOLDER = "author_file"

LEXICON_TSV = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("happiness_rank", T.LongType()),
    T.StructField("happiness_average", T.DoubleType()),
    T.StructField("happiness_standard_deviation", T.DoubleType()),
    T.StructField("twitter_rank", T.LongType()),
    T.StructField("google_rank", T.LongType()),
])


def read_lexicon_tsv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A tab-separated happiness lexicon; ``--`` marks a missing rank."""
    return (spark.read.option("sep", "\t").option("header", header).option("nullValue", "--")
            .schema(LEXICON_TSV).csv(path))


def read_author_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Posts delivered as one file per author, one post per line.

    The author is the file name, or the folder name where the files were written by
    ``sinks.write_author_lines``; ``line`` is the line's position in its file. LF, CR LF
    and a lone CR each end a line; the one that ends a file starts no further post.
    """
    raw = spark.read.text(directory, wholetext=True)
    if AUTHOR_FOLDER in raw.columns:
        author = F.url_decode(F.translate(F.substring(AUTHOR_FOLDER, 2, 1 << 20), "~", "%"))
    else:
        author = F.url_decode(F.col("_metadata.file_name"))
    # Splitting keeps empty lines, the last one included.
    lines = F.split(F.regexp_replace("value", r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n")
    return raw.where(F.col("value") != "").select(author.alias("author"), F.posexplode(lines).alias("line", "text")).select(
        "author", F.col("line").cast("bigint"), "text")


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """One row per file of ``<term>/<page>.txt``: term, page and the raw text."""
    raw = spark.read.option("recursiveFileLookup", True).text(directory, wholetext=True)
    path = F.url_decode(F.col("_metadata.file_path"))
    parts = F.split(path, "/")
    return raw.select(
        F.element_at(parts, -2).cast("bigint").alias("term"),
        F.regexp_replace(F.element_at(parts, -1), r"\.txt$", "").alias("page"),
        F.col("value").alias("raw"),
    )


def read_grid_text(spark: SparkSession, values_dir: str, lons_path: str, lats_path: str,
                   missing: tuple[str, ...] = ("--", "nan", "NaN")) -> DataFrame:
    """Gridded fields delivered as text matrices into one row per cell.

    ``values_dir`` holds one folder per snapshot, named ``grid_id=<n>`` (the
    layout Spark writes when partitioning by grid_id), whose file has one
    line per latitude row and blank-separated values per longitude column; ``lons_path`` and ``lats_path`` hold the two axes as one line of
    numbers each. Each file is read whole, split into rows and columns with
    ``posexplode``, and joined to the (small) axes by index. A value written
    as one of ``missing`` is NULL.
    """
    raw = spark.read.text(values_dir, wholetext=True)
    files = raw.select(F.col("grid_id").cast("bigint").alias("grid_id"), "value")
    rows = files.select("grid_id", F.posexplode(F.split(F.trim("value"), r"\r?\n")).alias("j", "line"))
    cells = rows.select("grid_id", "j", F.posexplode(F.split(F.trim("line"), r"\s+")).alias("i", "tok"))
    value = F.when(F.col("tok").isin(*missing), F.lit(None).cast("double")).otherwise(F.col("tok").cast("double"))
    cells = cells.select("grid_id", F.col("i").cast("bigint"), F.col("j").cast("bigint"), value.alias("value"))

    def axis(path: str, name: str, idx: str) -> DataFrame:
        line = spark.read.text(path).where(F.trim("value") != "")
        return F.broadcast(line.select(F.posexplode(F.split(F.trim("value"), r"\s+")).alias(idx, name)).select(
            F.col(idx).cast("bigint"), F.col(name).cast("double")))

    return (cells.join(axis(lons_path, "lon", "i"), "i").join(axis(lats_path, "lat", "j"), "j")
            .select("grid_id", "i", "j", "lon", "lat", "value"))


def parse_grid_files(files: DataFrame) -> DataFrame:
    """Gridded fields delivered as rows of ``path`` and ``text`` into one row per cell.

    The files of a field share a path up to ``_data.txt`` (a matrix with a line per
    latitude and a column per longitude), ``_lons.txt`` and ``_lats.txt`` (the axes);
    that path is its ``grid_id``. Blank lines and those that start with ``#`` do not
    count. The axes say which cells there are: where the matrix lacks a line or holds
    no number, the value is NULL. A field that lacks one of its files has no cells.
    """
    part = F.regexp_extract("path", r"_(data|lons|lats)\.txt$", 1)
    lines = F.filter(F.split("text", r"\r\n|\r|\n"), lambda line: ~line.rlike(r"^\s*(#|$)"))
    named = files.where(part != "").select(F.regexp_replace("path", r"_[a-z]+\.txt$", "").alias("grid_id"), part.alias("part"),
                                           lines.alias("lines"))
    fields = named.groupBy("grid_id").agg(*[F.first(F.when(F.col("part") == name, F.col("lines")), ignorenulls=True).alias(name)
                                            for name in ("data", "lons", "lats")]).where(F.col("data").isNotNull())

    def numbers(text: Column) -> Column:
        items = F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0))
        return F.transform(items, lambda item: F.nullif(item.try_cast("double"), F.lit(float("nan"))))

    def axis(name: str) -> Column:
        return numbers(F.array_join(name, " "))

    rows = fields.select("grid_id", "data", axis("lons").alias("lons"), F.posexplode(axis("lats")).alias("j", "lat"))
    rows = rows.select("grid_id", "j", "lat", "lons", numbers(F.get("data", "j")).alias("line"))
    cells = rows.select("grid_id", "j", "lat", "line", F.posexplode("lons").alias("i", "lon"))
    return cells.select("grid_id", F.col("i").cast("bigint"), F.col("j").cast("bigint"), "lon", "lat",
                        F.get("line", "i").alias("value"))
