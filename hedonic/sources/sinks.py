"""Writers for stage outputs, and readers for what they wrote.

Writing a stage and reading it back both persists the result for other teams
and cuts the plan's lineage, so a lost executor re-reads the written stage
instead of recomputing everything before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.sources.files import AUTHOR_FOLDER


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON Lines; by default fail if the target exists."""
    df.write.mode(mode).json(path)
    return path


def write_cohorts(df: DataFrame, path: str, by: str = "year", mode: str = "errorifexists") -> str:
    """One dataset partitioned by ``by`` (one folder per value), in one pass."""
    df.write.mode(mode).partitionBy(by).json(path)
    return path


def write_keyed(df: DataFrame, key: str, value: Column, path: str, mode: str = "errorifexists") -> str:
    """One JSON object per line mapping ``key`` to ``value``."""
    df.select(F.to_json(F.create_map(F.col(key), value)).alias("value")).write.mode(mode).text(path)
    return path


def read_keyed(spark: SparkSession, path: str, key: str, value_name: str, value_type: T.DataType) -> DataFrame:
    """Read a keyed file back into (key, value) rows."""
    parsed = spark.read.text(path).select(F.from_json("value", T.MapType(T.StringType(), value_type)).alias("m"))
    return parsed.select(F.explode("m").alias(key, value_name))


def write_corpus(df: DataFrame, group: str, text: str, path: str, mode: str = "errorifexists",
                 separator: str = "\n") -> str:
    """One text output per group value (a folder per group), each text followed by ``separator``."""
    df.select(group, text).write.mode(mode).partitionBy(group).text(path, lineSep=separator)
    return path


def read_corpus(spark: SparkSession, path: str, group: str, text: str, separator: str = "\n") -> DataFrame:
    """(group, text) of a corpus written with one file per group, without the last separator."""
    schema = T.StructType([T.StructField(text, T.StringType()), T.StructField(group, T.StringType())])
    whole = spark.read.schema(schema).text(path, wholetext=True)
    return whole.select(group, F.substring(text, F.lit(1), F.length(text) - len(separator)).alias(text))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def write_author_lines(posts: DataFrame, path: str) -> str:
    """One text file per author with the author's texts in order of ``line``, each ended by LF.

    Each file lies in a folder named after its author: percent-encoded so that any name
    fits any file system, with ``~`` for the percent sign and ``@`` in front, so that
    neither an empty name nor a number is read back as something else.
    """
    folder = F.coalesce(F.concat(F.lit("@"), F.translate(F.url_encode("author"), "%", "~")), F.lit("@"))
    named = posts.select(folder.alias(AUTHOR_FOLDER), "line", "text")
    ordered = named.repartition(AUTHOR_FOLDER).sortWithinPartitions(AUTHOR_FOLDER, "line")
    ordered.select(AUTHOR_FOLDER, "text").write.partitionBy(AUTHOR_FOLDER).text(path)
    return path


def write_roster(members: DataFrame, path: str) -> str:
    """A CSV roster with a header row, values kept as they are."""
    (members.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
