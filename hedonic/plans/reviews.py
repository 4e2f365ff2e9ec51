"""Review jobs: from the raw dump to the happiness ranking of businesses.

The preparation chain is open businesses → their distinct reviews → recent
reviews of businesses with 100 to 300 reviews. Reviews are scored with the
word-happiness lexicon and averaged per business; the flagship job ranks the
50 happiest open businesses. Jobs that persist a stage write it under the
session's shared work folder and continue from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.lists import split_list
from hedonic.operators import prep, stats, terms
from hedonic.operators.common import ranked_top
from hedonic.operators.sentiment import entity_rating, score_all_modes, score_per_token, split_lexicon
from hedonic.session import cut_lineage, stage_path
from hedonic.sources import sinks
from hedonic.sources.files import read_jsonl
from hedonic.sources.tables import BUSINESSES, REVIEWS, read_table

OPEN_BUSINESSES = T.StructType([f for f in BUSINESSES.fields if f.name != "attributes"])
BAND_LO, BAND_HI, BAND_AFTER = 100, 300, "2017-01-01"
TOP_K = 50

DETAIL_COLUMNS = ["business_id", "name", "city", "state", "stars", "categories"]


# Lazy building blocks (no writes): Catalyst sees one plan end to end.

def open_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.open_businesses(read_table(spark, data_dir, "businesses"))


def open_reviews(spark: SparkSession, data_dir: str, businesses: DataFrame | None = None) -> DataFrame:
    businesses = open_businesses(spark, data_dir) if businesses is None else businesses
    return prep.distinct_reviews(prep.reviews_of(read_table(spark, data_dir, "reviews"), businesses))


def band_reviews(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    if reviews is None:  # copies go last, when date and band have left few texts to shuffle
        reviews = prep.reviews_of(read_table(spark, data_dir, "reviews"), open_businesses(spark, data_dir))
    return prep.distinct_reviews(prep.reviews_in_band(reviews, BAND_LO, BAND_HI, BAND_AFTER))


def review_scores(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    reviews = band_reviews(spark, data_dir) if reviews is None else reviews
    lexicon = read_table(spark, data_dir, "lexicon")
    return score_per_token(reviews, ["review_id", "business_id"], "text", lexicon)


def business_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return entity_rating(review_scores(spark, data_dir))


# Jobs with persisted stages.

def open_businesses_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open businesses without their attributes, written as JSON Lines.

    The dump is read with a fixed schema; the write fails if its target
    exists, and the returned table is the written one.
    """
    path = stage_path(spark, "open_businesses", "businesses")
    sinks.write_jsonl(open_businesses(spark, data_dir), path)
    return read_jsonl(spark, path, OPEN_BUSINESSES)


def open_business_reviews(spark: SparkSession, data_dir: str, businesses: DataFrame | None = None) -> DataFrame:
    """Distinct reviews of open businesses, written as JSON Lines."""
    path = stage_path(spark, "open_business_reviews", "reviews")
    sinks.write_jsonl(open_reviews(spark, data_dir, businesses), path)
    return read_jsonl(spark, path, REVIEWS)


def band_recent_reviews(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    """Recent reviews of open businesses with 100-300 reviews, written as JSON Lines."""
    path = stage_path(spark, "band_recent_reviews", "reviews")
    sinks.write_jsonl(band_reviews(spark, data_dir, reviews), path)
    return read_jsonl(spark, path, REVIEWS)


def review_happiness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-token happiness score of each prepared review."""
    return review_scores(spark, data_dir)


KEYED_SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("n_reviews", T.LongType())])


def save_business_scores(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """Write business id → (score, n_reviews) as keyed JSON and read it back."""
    path = stage_path(spark, "business_scores", "scores")
    sinks.write_keyed(scores, "business_id", F.struct("score", "n_reviews"), path)
    back = sinks.read_keyed(spark, path, "business_id", "v", KEYED_SCORE)
    return back.select("business_id", F.col("v.score").alias("score"), F.col("v.n_reviews").alias("n_reviews"))


def business_happiness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review happiness per business, saved as a keyed file and reloaded."""
    return save_business_scores(spark, business_scores(spark, data_dir))


def top_rated(scores: DataFrame, businesses: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best scores (compared at 9 decimals, ties by id descending) with details."""
    order = [F.round("score", 9).desc(), F.col("business_id").desc()]
    top = ranked_top(scores.select("business_id", "score"), order, k)
    detailed = top.join(businesses.select(*DETAIL_COLUMNS), "business_id", "left")
    return detailed.select("rank", *DETAIL_COLUMNS, "score")


def happiest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 open businesses whose recent reviews are happiest.

    Runs the whole chain with its stages persisted: open businesses, their
    reviews and the band reviews as JSON Lines, the business scores as a keyed
    file, and the final list exported as JSON.
    """
    businesses = open_businesses_extract(spark, data_dir)
    # Business ids are hashed instead of sorting all texts by business, where the largest would fill one task.
    reviews = open_business_reviews(spark, data_dir, businesses.hint("shuffle_hash"))
    band = band_recent_reviews(spark, data_dir, reviews)
    scores = save_business_scores(spark, entity_rating(review_scores(spark, data_dir, band)))
    top = top_rated(scores, businesses)
    path = stage_path(spark, "happiest_businesses", "top")
    sinks.write_jsonl(top.coalesce(1), path)
    return read_jsonl(spark, path, top.schema).orderBy("rank")


# Business comparisons built on the scores.

def complete_scored_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored businesses whose detail record has no missing value at all."""
    business = read_table(spark, data_dir, "businesses")
    complete = prep.complete_rows(business)
    joined = business_scores(spark, data_dir).join(complete, "business_id", "inner")
    return joined.select(*DETAIL_COLUMNS, "score")


def sentiment_vs_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review happiness next to the star rating, both rescaled to 0-5."""
    business = read_table(spark, data_dir, "businesses").select("business_id", "stars")
    joined = business_scores(spark, data_dir).select("business_id", "score").join(business, "business_id", "inner")
    scaled = stats.rescale(joined, "score", "score_scaled")
    scaled = stats.rescale(scaled, "stars", "stars_scaled")
    return scaled.select("business_id", "score", "stars", "score_scaled", "stars_scaled")


def business_categories(spark: SparkSession, data_dir: str, businesses: DataFrame, repeats: bool = False) -> DataFrame:
    """(business_id, category) for the given businesses, trimmed, empty ones dropped; a tag listed twice once, unless ``repeats``."""
    cats = read_table(spark, data_dir, "businesses").select("business_id", "categories")
    keyed = cats.join(businesses.select("business_id"), "business_id", "left_semi")
    tags = split_list(F.col("categories"), ",", None)
    return keyed.select("business_id", F.explode(tags if repeats else F.array_distinct(tags)).alias("category"))


def _top_categories(spark: SparkSession, data_dir: str, scores: DataFrame, k: int = 10) -> DataFrame:
    cats = business_categories(spark, data_dir, scores, repeats=True)
    counts = cats.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    top = ranked_top(counts, [F.col("n").desc(), F.col("category").desc()], k)
    return top.select("rank", "category", "n")


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent categories among the scored businesses."""
    return _top_categories(spark, data_dir, business_scores(spark, data_dir), k)


def _top_category_names(spark: SparkSession, data_dir: str) -> list[str]:
    return [r["category"] for r in top_categories(spark, data_dir).collect()]


def category_happiness_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business happiness rescaled to 0-5 within each top category.

    The business scores are written once and read by both the category
    ranking and the rescale, instead of being recomputed for each.
    """
    scores = cut_lineage(business_scores(spark, data_dir))
    cats = business_categories(spark, data_dir, scores)
    top = _top_categories(spark, data_dir, scores).select("category")
    rows = cats.join(F.broadcast(top), "category", "left_semi").join(scores.select("business_id", "score"), "business_id")
    scaled = stats.rescale(rows, "score", "scaled", by=["category"])
    return scaled.select("category", "business_id", "score", "scaled")


def category_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of business happiness per top category (100 points)."""
    rows = category_happiness_rescaled(spark, data_dir)
    return stats.density_by_group(rows, "score", ["category"], points=100)


def business_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram (Freedman-Diaconis bins) of business happiness."""
    return stats.histogram_equal_width(business_scores(spark, data_dir), "score")


def business_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, bounds, mean, exact median and population deviation of business happiness."""
    return stats.summary(business_scores(spark, data_dir), "score")


def business_rating_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located scored businesses with a red-to-green colour by happiness."""
    business = read_table(spark, data_dir, "businesses").select("business_id", "latitude", "longitude")
    located = business_scores(spark, data_dir).select("business_id", "score").join(business, "business_id")
    located = located.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    colored = stats.color_ramp(located, "score")
    return colored.select("business_id", "latitude", "longitude", "score", "red", "green", "blue")


# Text views of the prepared reviews.

def text_sentiment_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three happiness formulas side by side for each prepared review."""
    lexicon = read_table(spark, data_dir, "lexicon")
    modes = score_all_modes(band_reviews(spark, data_dir), ["review_id"], "text", lexicon)
    return modes.select("review_id", "per_token", "matched_mean", "matched_sd", "types_per_token")


def review_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word tokens of each prepared review, in text order."""
    stop = read_table(spark, data_dir, "stopwords")
    return terms.clean_review_tokens(band_reviews(spark, data_dir), "text", stop, ["review_id"])


def _tagged_businesses(spark: SparkSession, data_dir: str, categories: list[str] | None) -> DataFrame:
    """(business_id, category) of open businesses for the given categories, or for the top ones."""
    categories = _top_category_names(spark, data_dir) if categories is None else categories
    cats = business_categories(spark, data_dir, open_businesses(spark, data_dir))
    wanted = spark.createDataFrame([(c,) for c in categories], "category string")
    return cats.join(F.broadcast(wanted), "category", "left_semi")


def category_review_corpus(spark: SparkSession, data_dir: str, categories: list[str] | None = None) -> DataFrame:
    """All review texts of open businesses, one text per category, written per category.

    Texts are ordered by date then review_id and joined with one space. Each
    category is sorted and written review by review into one file; the returned
    text is that file read back, so a category is held in memory only as the one
    value that it becomes.
    """
    cats = cut_lineage(_tagged_businesses(spark, data_dir, categories))
    reviews = open_reviews(spark, data_dir, cats)
    counts = reviews.select("review_id", "business_id").join(cats, "business_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"))
    path = stage_path(spark, "category_review_corpus", "corpus")
    rows = reviews.where(F.col("text").isNotNull()).join(cats, "business_id")
    sinks.write_corpus(rows.repartition("category").sortWithinPartitions("category", "date", "review_id"),
                       "category", "text", path, separator=" ")
    texts = sinks.read_corpus(spark, path, "category", "text", separator=" ")
    return counts.join(texts, "category", "left").select(
        "category", "n_reviews", F.coalesce("text", F.lit("")).alias("text"))


def category_term_weights(spark: SparkSession, data_dir: str, k: int = 140) -> DataFrame:
    """Per top category, the 140 words with the highest in-text TF-IDF.

    Joining a category's texts with spaces and tokenizing gives the same
    tokens as tokenizing each review, so no category-sized text is ever built.
    A review is tokenized once, however many categories it counts for: words are
    counted per combination of categories first, then per category.
    """
    stop = read_table(spark, data_dir, "stopwords")
    tags = _tagged_businesses(spark, data_dir, None).groupBy("business_id").agg(
        F.sort_array(F.collect_list("category")).alias("categories"))
    tags = cut_lineage(tags)
    rows = open_reviews(spark, data_dir, tags).select("business_id", "text").join(tags, "business_id")
    toks = terms.clean_review_tokens(rows, "text", stop, ["categories"])
    combined = terms.term_counts(toks, ["categories"])
    counts = combined.select(F.explode("categories").alias("category"), "word", "count").groupBy(
        "category", "word").agg(F.sum("count").alias("count"))
    weighted = terms.self_tfidf(counts, ["category"])
    top = terms.cloud_weights(weighted, ["category"], "tfidf", k)
    return top.select("category", "rank", "word", "count", "tfidf", "weight")


def lexicon_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon with one row per word; repeated words go to a rejected table."""
    lexicon = read_table(spark, data_dir, "lexicon")
    once, repeated = split_lexicon(lexicon)
    sinks.write_parquet(repeated, stage_path(spark, "lexicon", "rejected"))
    return once.select("word", "happiness_average", "happiness_standard_deviation")


def business_review_percentile_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile class (0-99, -1 for missing) of each business by listed review count."""
    business = read_table(spark, data_dir, "businesses").select("business_id", "review_count")
    return stats.percentile_class(business, "review_count")


def business_score_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of review happiness per business (a mergeable sketch)."""
    scored = review_scores(spark, data_dir).where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    agg = scored.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("business_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                      F.col("_q")[2].alias("q75"))


def reviewers_per_business_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviewers per open business, counted exactly.

    Pairs of business and reviewer are made distinct before they are counted, so
    a business with very many reviews is spread over all tasks.
    """
    reviews = open_reviews(spark, data_dir).groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return reviews.groupBy("business_id").agg(F.sum("n").alias("n_reviews"), F.count("user_id").alias("reviewers"))


def business_review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per open business and month with a running total, to spot rising businesses."""
    months = open_reviews(spark, data_dir).groupBy("business_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"))
    so_far = Window.partitionBy("business_id").orderBy("month")
    return months.withColumn("running_total", F.sum("n_reviews").over(so_far))


def category_star_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how much happier its reviews' words are than its stars, both on a 0-5 scale."""
    marks = cut_lineage(sentiment_vs_stars(spark, data_dir))
    per = business_categories(spark, data_dir, marks).join(marks, "business_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("score_scaled").alias("mean_happiness"),
        F.avg("stars_scaled").alias("mean_stars"))
    return per.withColumn("gap", F.col("mean_happiness") - F.col("mean_stars"))


FOOD_AND_NIGHTLIFE = ("Restaurants", "Nightlife", "Bars", "Breakfast & Brunch", "Sandwiches", "Pizza", "Italian")


def filter_any_category(spark: SparkSession, data_dir: str, chosen: tuple[str, ...] = FOOD_AND_NIGHTLIFE) -> DataFrame:
    """Open businesses with any of the chosen categories, and which of them they have."""
    own = split_list(F.col("categories"), ",", None)
    matched = F.array_sort(F.array_intersect(own, F.array(*map(F.lit, chosen))))
    return prep.with_any_tag(open_businesses(spark, data_dir), "categories", list(chosen)).select(
        "business_id", "name", "city", "latitude", "longitude", "stars", matched.alias("matched"))
