"""Reviewer jobs: friend and elite extracts, elite cohorts, visit lists.

Reviewers list their friends and elite years as packed strings; the literal
``None`` marks an empty list. Influential reviewers are elite, list friends
and have more than 10 fans and 50 reviews; they are grouped into one cohort
per elite year (2015, 2016, 2017).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.lists import split_list
from hedonic.operators import prep, stats
from hedonic.operators.common import ranked_top, ranked_top_per_group
from hedonic.plans.reviews import open_businesses, open_reviews
from hedonic.session import cut_lineage, stage_path
from hedonic.sources import sinks
from hedonic.sources.files import read_jsonl
from hedonic.sources.tables import read_table

EXTRACT_COLUMNS = ["user_id", "name", "friends", "elite", "fans", "review_count"]
COHORT_YEARS = (2015, 2016, 2017)
VISIT_YEAR = 2017

EXTRACT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("friends", T.StringType()), T.StructField("elite", T.StringType()),
    T.StructField("fans", T.LongType()), T.StructField("review_count", T.LongType()),
])


def _written(spark: SparkSession, df: DataFrame, job: str, schema: T.StructType) -> DataFrame:
    path = stage_path(spark, job, "out")
    sinks.write_jsonl(df, path)
    return read_jsonl(spark, path, schema)


def users_with_friends_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who list at least one friend, written as their own dataset."""
    users = read_table(spark, data_dir, "reviewers")
    return _written(spark, prep.users_with_friends(users).select(*EXTRACT_COLUMNS), "users_with_friends", EXTRACT_SCHEMA)


def elite_with_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.elite_with_friends(read_table(spark, data_dir, "reviewers")).select(*EXTRACT_COLUMNS)


def elite_with_friends_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who were elite in some year and list friends, written out."""
    return _written(spark, elite_with_friends(spark, data_dir), "elite_with_friends", EXTRACT_SCHEMA)


def influential_cohorts(spark: SparkSession, data_dir: str, years=COHORT_YEARS) -> DataFrame:
    """(year, slimmed reviewer) for each cohort year the reviewer was elite in."""
    users = prep.slim(prep.influential(read_table(spark, data_dir, "reviewers")), drop=prep.SLIM_USER_DROP)
    wanted = F.lit([str(y) for y in years])
    per_year = users.select("*", F.explode(F.array_intersect(prep.elite_years(), wanted)).alias("_y"))
    return per_year.select(F.col("_y").cast("int").alias("year"), "user_id", "name", "review_count", "friends",
                           "fans", "elite")


COHORT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()), T.StructField("friends", T.StringType()),
    T.StructField("fans", T.LongType()), T.StructField("elite", T.StringType()),
    T.StructField("year", T.IntegerType()),
])


def influential_elite_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influential elite reviewers, one cohort per elite year, written partitioned by year."""
    path = stage_path(spark, "influential_elite_cohorts", "cohorts")
    sinks.write_cohorts(influential_cohorts(spark, data_dir), path, by="year")
    back = read_jsonl(spark, path, COHORT_SCHEMA)
    return back.select("year", "user_id", "name", "review_count", "friends", "fans", "elite")


def influential_by_fans(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 influential reviewers with the fewest fans (ties by user_id)."""
    users = prep.influential(read_table(spark, data_dir, "reviewers")).select("user_id", "fans", "review_count")
    top = ranked_top(users, [F.col("fans").asc(), F.col("user_id").asc()], k)
    return top.select("rank", "user_id", "fans", "review_count")


def elite_visit_rows(spark: SparkSession, data_dir: str, year: int = VISIT_YEAR) -> DataFrame:
    elite = prep.elite_in(elite_with_friends(spark, data_dir), year, "any").select("user_id")
    return open_reviews(spark, data_dir).join(elite, "user_id", "left_semi").select("user_id", "business_id")


VISIT_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("business_id", T.StringType())])


def elite_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (user_id, business_id) row per review of an open business by a 2017 elite reviewer."""
    return _written(spark, elite_visit_rows(spark, data_dir), "elite_visits", VISIT_SCHEMA)


LIST_TYPE = T.StructType([T.StructField("business_ids", T.ArrayType(T.StringType())),
                          T.StructField("n_reviews", T.LongType())])


def visit_lists(reviews: DataFrame) -> DataFrame:
    """(user_id, business_ids sorted with repeats, n_reviews) per reviewer."""
    return reviews.groupBy("user_id").agg(F.sort_array(F.collect_list("business_id")).alias("business_ids")).select(
        "user_id", "business_ids", F.size("business_ids").cast("bigint").alias("n_reviews"))


def _keyed_round_trip(spark: SparkSession, lists: DataFrame, job: str) -> DataFrame:
    path = stage_path(spark, job, "lists")
    sinks.write_keyed(lists, "user_id", F.struct("business_ids", "n_reviews"), path)
    back = sinks.read_keyed(spark, path, "user_id", "v", LIST_TYPE)
    return back.select("user_id", F.col("v.business_ids").alias("business_ids"), F.col("v.n_reviews").alias("n_reviews"))


def user_business_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's list of reviewed open businesses, saved keyed by user and read back."""
    return _keyed_round_trip(spark, visit_lists(open_reviews(spark, data_dir)), "user_business_lists")


def elite_user_business_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business lists of elite reviewers who list friends, saved keyed by user."""
    elite = elite_with_friends(spark, data_dir).select("user_id")
    reviews = open_reviews(spark, data_dir).join(elite, "user_id", "left_semi")
    return _keyed_round_trip(spark, visit_lists(reviews), "elite_user_business_lists")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    cohorts = influential_cohorts(spark, data_dir)
    return cohorts.select("year", "user_id", F.size(split_list(F.col("friends"))).cast("bigint").alias("n_friends"),
                          "fans", "review_count")


def elite_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort year, each influential reviewer's friend count, fans and review count."""
    return cohort_activity(spark, data_dir)


def cohort_metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of friends, fans and review counts per cohort year."""
    act = cohort_activity(spark, data_dir)
    long = act.select("year", F.expr(
        "stack(3, 'friends', cast(n_friends as double), 'fans', cast(fans as double), "
        "'reviews', cast(review_count as double)) as (metric, value)"))
    return stats.histogram_equal_width(long, "value", by=["year", "metric"]).select(
        "year", "metric", "bin", "lo", "hi", "n")


def elite_overlap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many elite reviewers of each year are elite in the next one as well."""
    listed = F.filter(F.split("elite", ","), lambda y: F.trim(y).rlike("^[0-9]{4}$"))
    years = read_table(spark, data_dir, "reviewers").select(
        "user_id", F.explode(F.array_distinct(F.transform(listed, lambda y: F.trim(y).cast("int")))).alias("year"))
    sizes = years.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    stayed = years.join(years.select("user_id", (F.col("year") - 1).alias("year")), ["user_id", "year"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_stayed"))
    pairs = sizes.toDF("year", "n_elite").join(sizes.select((F.col("year") - 1).alias("year"), F.col("n").alias("n_next")), "year")
    return pairs.join(stayed, "year", "left").select(
        "year", "n_elite", "n_next", F.coalesce("n_stayed", F.lit(0)).cast("long").alias("n_stayed"),
        (F.coalesce("n_stayed", F.lit(0)) / F.col("n_elite")).alias("retention"))


def reviewer_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active reviewers of each year: how many are new, came back from the year before, or were lost since."""
    reviews = read_table(spark, data_dir, "reviews").where(F.col("date").rlike("^[0-9]{4}")).select(
        "review_id", "user_id", F.substring("date", 1, 4).cast("int").alias("year")).dropDuplicates(["review_id"])
    # A reviewer has one row per active year from here on.
    active = reviews.groupBy("user_id", "year").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("year").over(Window.partitionBy("user_id").orderBy("year"))
    years = active.withColumn("before", before).groupBy("year").agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_reviewers"), F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(F.col("before") == F.col("year") - 1).alias("n_returning"))
    last = years.select((F.col("year") + 1).alias("year"), F.col("n_reviewers").alias("n_last"))
    return years.join(last, "year", "left").select(
        "year", "n_reviews", "n_reviewers", "n_new", "n_returning",
        (F.coalesce("n_last", F.lit(0)) - F.col("n_returning")).alias("n_lost"))


def friend_recommendations(spark: SparkSession, data_dir: str, k: int = 10, min_stars: int = 4) -> DataFrame:
    """Up to ``k`` open businesses per reviewer that most of their friends liked and they have not reviewed.

    What a friend likes travels to each reviewer as one list of business numbers,
    and is unpacked and counted there, so no row per reviewer, friend and business
    is ever shuffled. Numbers rise with the business ids and so keep their order.
    """
    friends = prep.users_with_friends(read_table(spark, data_dir, "reviewers")).select(
        "user_id", F.explode(split_list(F.col("friends"))).alias("friend")).where("friend <> user_id").distinct()
    businesses = open_businesses(spark, data_dir)
    numbers = cut_lineage(businesses.select("business_id").distinct().orderBy("business_id").withColumn(
        "n", F.monotonically_increasing_id()))
    visits = prep.reviews_of(read_table(spark, data_dir, "reviews"), businesses).groupBy(
        "user_id", "business_id").agg(F.max("stars").alias("best")).join(numbers, "business_id")
    lists = cut_lineage(visits.groupBy("user_id").agg(
        F.collect_list("n").alias("seen"), F.collect_list(F.when(F.col("best") >= min_stars, F.col("n"))).alias("liked")))
    liked = lists.where(F.size("liked") > 0).select(F.col("user_id").alias("friend"), "liked")
    offered = friends.join(liked, "friend").select("user_id", F.col("liked").alias("n"), F.lit(False).alias("own"))
    own = lists.select("user_id", F.col("seen").alias("n"), F.lit(True).alias("own"))
    counted = offered.unionByName(own).repartition("user_id").select("user_id", "own", F.explode("n").alias("n")).groupBy(
        "user_id", "n").agg(F.count(F.lit(1)).alias("n_friends"), F.max("own").alias("own"))
    top = ranked_top_per_group(counted.where(~F.col("own")), ["user_id"], [F.desc("n_friends"), F.asc("n")], k)
    return top.join(numbers, "n").select("user_id", "rank", "business_id", "n_friends")
