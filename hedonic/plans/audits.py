"""Checks of delivered dumps before other jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.session import stage_path
from hedonic.sources import sinks
from hedonic.sources.files import read_parts
from hedonic.sources.tables import REVIEWS

DELIVERED = "delivered"
CHECKS = ("repeated", "unknown_business", "unknown_reviewer", "blank_text", "bad_date")
DATE_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def failed_reviews(dump: DataFrame, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Delivered reviews that fail a check: their ids and date, and the names of the ``checks`` they fail.

    Texts are judged where they are read and never shuffled.
    """
    bad_date = ~F.col("date").rlike(DATE_FORM) | F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss")).isNull()
    rows = dump.select("review_id", "business_id", "user_id", "date",
                       F.coalesce(F.col("text").rlike(r"(?U)\A\s*\z"), F.lit(True)).alias("blank_text"),
                       F.coalesce(bad_date, F.lit(True)).alias("bad_date"))
    for key, known, name in (("business_id", businesses, "unknown_business"), ("user_id", reviewers, "unknown_reviewer")):
        rows = rows.join(known.select(key, F.lit(False).alias(name)).distinct(), key, "left").withColumn(
            name, F.coalesce(name, F.lit(True)))
    again = F.row_number().over(Window.partitionBy("review_id").orderBy("date")) > 1
    rows = rows.withColumn("repeated", again)
    failed = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in CHECKS]))
    return rows.select("review_id", "business_id", "user_id", "date", failed.alias("checks")).where(F.size("checks") > 0)


def audit_reviews(spark: SparkSession, dump_dir: str, businesses: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Rows per check of a review dump in JSON Lines part files; failing rows go to a side table."""
    dump = read_parts(spark, dump_dir, REVIEWS)
    path = stage_path(spark, "review_audit", "failed")
    sinks.write_parquet(failed_reviews(dump, businesses, reviewers), path)
    found = spark.read.parquet(path).select(F.explode("checks").alias("check_name")).groupBy("check_name").agg(
        F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(name,) for name in CHECKS], "check_name string")
    failing = names.join(found, "check_name", "left").select("check_name", F.coalesce("n", F.lit(0)).alias("n_rows"))
    return dump.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(DELIVERED).alias("check_name"), "n_rows").unionByName(failing)
