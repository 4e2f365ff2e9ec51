"""Streaming versions of business happiness and retweet edge weights.

Both read their table as a file stream with a fixed schema, process each
micro-batch with the same operators as the batch jobs, and upsert running
sums into a versioned state table in the shared work folder (see
``hedonic.streaming.upsert``). The query's checkpoint lives beside it, so a
restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hedonic.functions.text import retweeted_handles
from hedonic.operators.sentiment import score_per_token
from hedonic.plans.posts import member_vertices
from hedonic.plans.reviews import open_businesses
from hedonic.session import stage_path
from hedonic.sources.tables import POSTS, REVIEWS, read_table
from hedonic.streaming.upsert import latest_version, upsert_batch


# Waiting files are taken in batches of about this size, so their number follows the data, not the files.
BATCH_BYTES = 256 * 1024 * 1024


def _stream(spark: SparkSession, data_dir: str, table: str, schema, files_per_batch: int | None):
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    # A table is one file or a folder of part files; the pattern reads either.
    return spark.readStream.schema(schema).option(*limit).parquet(f"{data_dir}/{table}.parquet*")


def _seen_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Review ids counted by earlier batches (one folder per batch, rewritten on replay)."""
    try:
        seen = spark.read.parquet(root)
    except AnalysisException:
        return None
    return seen.where(F.col("b") < batch_id).select("review_id")


def run_review_stream(spark: SparkSession, data_dir: str, root: str, source_dir: str | None = None,
                      files_per_batch: int | None = None) -> None:
    """Run (or resume) the review stream until the input is drained.

    Seen review ids are kept as their own versioned table so a review
    delivered again in a later batch is not counted twice.
    """
    lexicon = read_table(spark, data_dir, "lexicon")
    openb = open_businesses(spark, data_dir).select("business_id")
    stream = _stream(spark, source_dir or data_dir, "reviews", REVIEWS, files_per_batch)

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Copies go last: it deals the texts out by review, so a business with very many is scored by all tasks.
        known = batch.select("review_id", "business_id", "date", "text").join(openb, "business_id", "left_semi")
        fresh = known.dropDuplicates(["review_id"])
        seen = _seen_before(session, f"{root}/seen", batch_id)
        if seen is not None:
            fresh = fresh.join(seen, "review_id", "left_anti")
        scored = score_per_token(fresh, ["review_id", "business_id", "date"], "text", lexicon)

        def partial(df: DataFrame) -> DataFrame:
            ok = df.where(F.col("score").isNotNull())
            return ok.groupBy("business_id").agg(F.sum("score").alias("s"), F.count(F.lit(1)).alias("n"),
                                                 F.max("date").alias("last_date"))

        def combine(g) -> DataFrame:
            return g.agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.max("last_date").alias("last_date"))

        upsert_batch(scored, batch_id, f"{root}/scores", ["business_id"], partial, combine)
        known.select("review_id").distinct().write.mode("overwrite").parquet(f"{root}/seen/b={batch_id:012d}")

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def review_stream_business_happiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open business: running mean review happiness, review count and last date."""
    root = stage_path(spark, "review_stream", "state")
    run_review_stream(spark, data_dir, root)
    state = latest_version(spark, f"{root}/scores")
    if state is None:
        return spark.createDataFrame([], "business_id string, n_reviews bigint, score double, last_date string")
    return state.select("business_id", F.col("n").cast("bigint").alias("n_reviews"),
                        (F.col("s") / F.col("n")).alias("score"), "last_date")


def run_post_stream(spark: SparkSession, data_dir: str, root: str, source_dir: str | None = None,
                    files_per_batch: int | None = None) -> None:
    """Run (or resume) the post stream until the input is drained."""
    v = member_vertices(spark, data_dir).select("id")
    stream = _stream(spark, source_dir or data_dir, "posts", POSTS, files_per_batch)

    def partial(batch: DataFrame) -> DataFrame:
        lines = batch.join(v.withColumnRenamed("id", "author"), "author", "left_semi")
        marks = lines.select(F.col("author").alias("src"), F.explode(retweeted_handles(F.col("text"))).alias("dst"))
        marks = marks.join(v.withColumnRenamed("id", "dst"), "dst", "left_semi").where(F.col("src") != F.col("dst"))
        return marks.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, f"{root}/edges", ["src", "dst"], partial,
                     lambda g: g.agg(F.sum("weight").alias("weight")))

    q = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def post_stream_retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweet edge weights between members, maintained from streamed post lines."""
    root = stage_path(spark, "post_stream", "state")
    run_post_stream(spark, data_dir, root)
    state = latest_version(spark, f"{root}/edges")
    if state is None:
        return spark.createDataFrame([], "src string, dst string, weight bigint")
    return state.select("src", "dst", F.col("weight").cast("bigint"))
