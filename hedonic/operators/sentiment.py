"""Lexicon-based happiness scores of texts.

A text's tokens are exploded next to its key, joined to the (broadcast)
lexicon and summed back per key. The aggregate is partial on the map side,
so the shuffle carries about one row per text, not one per token.

Three formulas are offered:

* ``per_token``: sum of h over all tokens / number of tokens; unknown tokens
  and punctuation count 0 in the sum but 1 in the count.
* ``matched_types``: mean h and mean deviation over the distinct tokens found
  in the lexicon; (0, 0) when none is found.
* ``types_per_token``: sum of h over the distinct matched tokens / number of
  tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.text import tokenize


def lexicon_by_word(lexicon: DataFrame) -> DataFrame:
    """One row per word: a word listed twice keeps its smallest happiness_rank."""
    best = F.min(F.struct("happiness_rank", "happiness_average", "happiness_standard_deviation")).alias("b")
    return lexicon.groupBy("word").agg(best).select(
        "word",
        F.col("b.happiness_average").alias("h"),
        F.col("b.happiness_standard_deviation").alias("sd"),
    )


def split_lexicon(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words listed once, every row of words listed more than once)."""
    w = Window.partitionBy("word")
    counted = lexicon.withColumn("_n", F.count(F.lit(1)).over(w))
    once = counted.where(F.col("_n") == 1).drop("_n")
    repeated = counted.where(F.col("_n") > 1).drop("_n")
    return once, repeated


def score_per_token(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """(keys…, n_tokens, score) with score = Σ h / n_tokens, NULL for no tokens."""
    lex = lexicon_by_word(lexicon).select("word", "h")
    toks = df.select(*keys, tokenize(F.col(text)).alias("_t"))
    exploded = toks.select(*keys, F.size("_t").cast("bigint").alias("n_tokens"), F.explode_outer("_t").alias("word"))
    joined = exploded.join(lex, "word", "left")
    agg = joined.groupBy(*keys, "n_tokens").agg(F.sum(F.coalesce(F.col("h"), F.lit(0.0))).alias("_hsum"))
    return agg.select(*keys, "n_tokens", F.try_divide(F.col("_hsum"), F.col("n_tokens")).alias("score"))


def score_matched_types(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """(keys…, matched_mean, matched_sd) over distinct matched tokens; 0, 0 if none."""
    lex = lexicon_by_word(lexicon)
    toks = df.select(*keys, F.explode_outer(F.array_distinct(tokenize(F.col(text)))).alias("word"))
    joined = toks.join(lex, "word", "left")
    agg = joined.groupBy(*keys).agg(F.avg("h").alias("m"), F.avg("sd").alias("s"))
    return agg.select(
        *keys,
        F.coalesce(F.col("m"), F.lit(0.0)).alias("matched_mean"),
        F.coalesce(F.col("s"), F.lit(0.0)).alias("matched_sd"),
    )


def score_all_modes(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """All three formulas side by side, from one explode and one aggregation.

    The distinct matched tokens of a text are gathered as a set of
    (word, h, sd); the set is bounded by the text's own vocabulary.
    """
    lex = lexicon_by_word(lexicon)
    toks = df.select(*keys, tokenize(F.col(text)).alias("_t"))
    exploded = toks.select(*keys, F.size("_t").cast("bigint").alias("n_tokens"), F.explode_outer("_t").alias("word"))
    joined = exploded.join(lex, "word", "left")
    matched = F.when(F.col("h").isNotNull(), F.struct("word", "h", "sd"))
    agg = joined.groupBy(*keys, "n_tokens").agg(
        F.sum(F.coalesce(F.col("h"), F.lit(0.0))).alias("_hsum"),
        F.collect_set(matched).alias("_m"),
    )
    n_types = F.size("_m")
    sum_h = F.aggregate("_m", F.lit(0.0), lambda acc, x: acc + x["h"])
    sum_sd = F.aggregate("_m", F.lit(0.0), lambda acc, x: acc + x["sd"])
    return agg.select(
        *keys,
        "n_tokens",
        F.try_divide(F.col("_hsum"), F.col("n_tokens")).alias("per_token"),
        F.when(n_types > 0, sum_h / n_types).otherwise(F.lit(0.0)).alias("matched_mean"),
        F.when(n_types > 0, sum_sd / n_types).otherwise(F.lit(0.0)).alias("matched_sd"),
        F.try_divide(sum_h, F.col("n_tokens")).alias("types_per_token"),
    )


def entity_rating(scored: DataFrame, key: str = "business_id", score: str = "score") -> DataFrame:
    """Unweighted mean of the non-null scores per key, with their count."""
    return (scored.where(F.col(score).isNotNull()).groupBy(key)
            .agg(F.avg(score).alias("score"), F.count(F.lit(1)).alias("n_reviews")))
