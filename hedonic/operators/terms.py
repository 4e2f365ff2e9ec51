"""Token cleaning and term weights (counts, TF, TF-IDF, cloud weights)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.text import drop_noise_tokens, social_tokens, tokenize
from hedonic.operators.common import ranked_top_per_group


def remove_words(df: DataFrame, tokens: str, stopwords: DataFrame) -> DataFrame:
    """Drop stop words from an array column, keeping token order.

    The stop list becomes a set of literals, so each token costs one lookup.
    """
    words = [r[0] for r in stopwords.select("word").where(F.col("word").isNotNull()).distinct().collect()]
    return df.withColumn(tokens, F.filter(F.col(tokens), lambda t: ~t.isin(sorted(words)))) if words else df


def clean_review_tokens(df: DataFrame, text: str, stopwords: DataFrame, keys: list[str]) -> DataFrame:
    """Lower-cased tokens without stop words, punctuation, blanks or digits."""
    toks = df.select(*keys, drop_noise_tokens(tokenize(F.col(text))).alias("tokens"))
    return remove_words(toks, "tokens", stopwords)


def clean_post_tokens(df: DataFrame, text: str, stopwords: DataFrame, keys: list[str]) -> DataFrame:
    """Post cleaning: handles, links and RT / amp tokens first, then as reviews."""
    toks = df.select(*keys, drop_noise_tokens(social_tokens(F.col(text))).alias("tokens"))
    return remove_words(toks, "tokens", stopwords)


def term_counts(tokens: DataFrame, by: list[str], col: str = "tokens") -> DataFrame:
    """(by…, word, count) over exploded tokens, with a partial count per task."""
    words = tokens.select(*by, F.explode(col).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def self_tfidf(counts: DataFrame, by: list[str]) -> DataFrame:
    """tf = c / N and idf = log10(N / c) within each group's own text."""
    totals = counts.groupBy(*by).agg(F.sum("count").alias("_N"))
    joined = counts.join(totals, by, "inner")
    tf = F.col("count") / F.col("_N")
    idf = F.log10(F.col("_N") / F.col("count"))
    return joined.select(*by, "word", "count", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


def group_tfidf(counts: DataFrame, by: str) -> DataFrame:
    """TF-IDF with one document per group: idf = log10(G / groups with the word)."""
    totals = counts.groupBy(by).agg(F.sum("count").alias("_N"))
    n_groups = totals.where(F.col("_N") > 0).count()
    df_w = counts.groupBy("word").agg(F.countDistinct(by).alias("_g"))
    joined = counts.join(totals, by, "inner").join(df_w, "word", "inner")
    tf = F.col("count") / F.col("_N")
    idf = F.log10(F.lit(float(n_groups)) / F.col("_g"))
    return joined.select(by, "word", "count", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


def cloud_weights(df: DataFrame, by: list[str], metric: str, k: int = 140,
                  tie: Column | None = None) -> DataFrame:
    """The top k terms per group by ``metric``, weighted by the group's largest."""
    tie = F.col("word").asc() if tie is None else tie
    top = ranked_top_per_group(df, by, [F.col(metric).desc(), tie], k)
    best = top.groupBy(*by).agg(F.max(metric).alias("_best"))
    return top.join(best, by, "inner").withColumn(
        "weight", F.when(F.col("_best") != 0, F.col(metric) / F.col("_best"))).drop("_best")
