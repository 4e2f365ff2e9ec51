"""Golden cases of the text, sentiment and statistics operators on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hedonic.functions.lists import split_list
from hedonic.functions.text import retweeted_handles, tokenize, wiki_link_candidates, wiki_links
from hedonic.operators import stats, terms
from hedonic.operators.sentiment import score_all_modes, score_per_token, split_lexicon

LEX = [("good", 1, 8.0, 1.0, None, None), ("bad", 2, 2.0, 2.0, None, None)]
LEX_SCHEMA = ("word string, happiness_rank bigint, happiness_average double, "
              "happiness_standard_deviation double, twitter_rank bigint, google_rank bigint")


def test_tokens_keep_case_and_split_punctuation(spark):
    df = spark.createDataFrame([("Good, bad!! x_y 東京 ½",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [["Good", ",", "bad", "!", "!", "x_y", "東京", "½"], [], []]


def test_three_sentiment_modes(spark):
    lex = spark.createDataFrame(LEX, LEX_SCHEMA)
    docs = spark.createDataFrame([(1, "good good bad soup !"), (2, "Good"), (3, "   ")], "id int, text string")
    got = {r["id"]: r for r in score_all_modes(docs, ["id"], "text", lex).collect()}
    assert got[1]["per_token"] == pytest.approx(3.6)
    assert (got[1]["matched_mean"], got[1]["matched_sd"]) == pytest.approx((5.0, 1.5))
    assert got[1]["types_per_token"] == pytest.approx(2.0)
    assert (got[2]["matched_mean"], got[2]["matched_sd"]) == (0.0, 0.0)
    assert got[3]["per_token"] is None and got[3]["types_per_token"] is None


def test_repeated_lexicon_word_uses_best_rank(spark):
    lex = spark.createDataFrame(LEX + [("good", 9, 1.0, 1.0, None, None)], LEX_SCHEMA)
    docs = spark.createDataFrame([(1, "good")], "id int, text string")
    assert score_per_token(docs, ["id"], "text", lex).first()["score"] == pytest.approx(8.0)
    once, repeated = split_lexicon(lex)
    assert sorted(r["word"] for r in once.collect()) == ["bad"]
    assert repeated.count() == 2


def test_retweet_marks_name_last_handle(spark):
    df = spark.createDataFrame([("RT @a @b: x RT @c",), ("smaRT @d",), ("no marks",)], "t string")
    got = [r[0] for r in df.select(retweeted_handles(F.col("t"))).collect()]
    assert got == [["b", "c"], ["d"], []]


def test_wiki_link_candidates(spark):
    df = spark.createDataFrame([("[[A B]] [[C D|E]]",)], "t string")
    links = df.select(F.explode(wiki_links(F.col("t"))).alias("l"))
    got = sorted(x for r in links.select(wiki_link_candidates(F.col("l"))).collect() for x in r[0])
    assert got == ["A_B", "C_D", "E"]


def test_split_list_trims_and_drops_none(spark):
    df = spark.createDataFrame([("a, b,c,, ",), ("None",), (None,)], "s string")
    assert [r[0] for r in df.select(split_list(F.col("s"))).collect()] == [["a", "b", "c"], [], []]


def test_self_tfidf_example(spark):
    toks = spark.createDataFrame([("g", ["a", "a", "a", "b"])], "g string, tokens array<string>")
    got = {r["word"]: r["tfidf"] for r in terms.self_tfidf(terms.term_counts(toks, ["g"]), ["g"]).collect()}
    assert got["a"] == pytest.approx(0.093704, abs=1e-6)
    assert got["b"] == pytest.approx(0.150515, abs=1e-6)


def test_rescale_and_ramp_examples(spark):
    df = spark.createDataFrame([(3.0,), (3.5,), (5.0,)], "v double")
    assert sorted(r["s"] for r in stats.rescale(df, "v", "s").collect()) == pytest.approx([0, 1.25, 5])
    flat = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [r["s"] for r in stats.rescale(flat, "v", "s").collect()] == [None, None]
    ramp = spark.createDataFrame([(float(v),) for v in range(1, 6)], "v double")
    got = sorted((r["v"], r["red"], r["green"]) for r in stats.color_ramp(ramp, "v").collect())
    assert [(r, g) for _, r, g in got] == [(255, 0), (255, 127), (255, 255), (128, 255), (0, 255)]


def test_histogram_counts_add_up(spark):
    vals = [0.1 * i for i in range(97)] + [5.0, 5.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    hist = stats.histogram_equal_width(df, "v").orderBy("bin").collect()
    assert sum(r["n"] for r in hist) == len(vals)
    assert hist[0]["lo"] == pytest.approx(0.0) and hist[-1]["hi"] == pytest.approx(9.6)
    single = stats.histogram_equal_width(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v").collect()
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in single] == [(0, 4.0, 4.0, 2)]


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([("c", float(v)) for v in (1, 2, 2, 3, 7)], "g string, v double")
    rows = stats.density_by_group(df, "v", ["g"]).orderBy("point").collect()
    assert len(rows) == 100
    dx = rows[1]["x"] - rows[0]["x"]
    assert sum(r["density"] for r in rows) * dx == pytest.approx(1.0, abs=0.02)
    assert not any(math.isnan(r["density"]) for r in rows)


def test_percentile_class(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 101)] + [(0, None)], "id int, v bigint")
    got = {r["id"]: r["class"] for r in stats.percentile_class(df, "v").collect()}
    assert got[0] == -1 and got[1] == 0 and got[100] == 99
