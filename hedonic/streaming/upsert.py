"""Exactly-once upserts of running aggregates from a Structured Streaming query.

Each micro-batch (``foreachBatch``) merges its partial aggregates into the
previous version of a keyed state table and writes the result as version
``batch_id``. A batch that is replayed after a restart reads the same
previous version and overwrites the same target, so replays never double
count, and the stream's checkpoint guarantees no batch is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/v={batch_id:012d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (optionally older than ``before``)."""
    try:
        marks = spark.read.text(f"{root}/_commits").select(F.col("value").cast("long").alias("b"))
    except AnalysisException:
        return None
    if before is not None:
        marks = marks.where(F.col("b") < before)
    last = marks.agg(F.max("b")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(version_path(root, last))


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    spark.createDataFrame([(str(batch_id),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/_commits/b={batch_id:012d}")


def merge_sums(previous: DataFrame | None, delta: DataFrame, keys: list[str],
               combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Union the previous table with the batch's partials and re-aggregate by key."""
    both = delta if previous is None else previous.unionByName(delta)
    return combine(both.groupBy(*keys))


def upsert_batch(batch: DataFrame, batch_id: int, root: str, keys: list[str],
                 partial: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]) -> None:
    spark = batch.sparkSession
    prev = latest_version(spark, root, before=batch_id)
    delta = partial(batch)
    merged = merge_sums(prev, delta, keys, combine)
    merged.write.mode("overwrite").parquet(version_path(root, batch_id))
    commit(spark, root, batch_id)
