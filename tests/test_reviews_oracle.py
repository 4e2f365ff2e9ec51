"""Review jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from hedonic.plans import reviews as R
from hedonic.plans import reviews_sql as S

CASES = [
    (R.open_businesses_extract, S.OPEN_BUSINESSES_SQL, ["business_id"]),
    (R.open_business_reviews, S.OPEN_BUSINESS_REVIEWS_SQL, ["review_id"]),
    (R.band_recent_reviews, S.BAND_RECENT_REVIEWS_SQL, ["review_id"]),
    (R.review_happiness_scores, S.REVIEW_HAPPINESS_SCORES_SQL, ["review_id"]),
    (R.business_happiness_scores, S.BUSINESS_HAPPINESS_SCORES_SQL, ["business_id"]),
    (R.happiest_businesses, S.HAPPIEST_BUSINESSES_SQL, ["rank"]),
    (R.complete_scored_businesses, S.COMPLETE_SCORED_BUSINESSES_SQL, ["business_id"]),
    (R.sentiment_vs_stars, S.SENTIMENT_VS_STARS_SQL, ["business_id"]),
    (R.top_categories, S.TOP_CATEGORIES_SQL, ["rank"]),
    (R.category_happiness_rescaled, S.CATEGORY_HAPPINESS_RESCALED_SQL, ["category", "business_id"]),
    (R.category_score_density, S.CATEGORY_SCORE_DENSITY_SQL, ["category", "point"]),
    (R.business_score_summary, S.BUSINESS_SCORE_SUMMARY_SQL, []),
    (R.business_score_histogram, S.BUSINESS_SCORE_HISTOGRAM_SQL, ["bin"]),
    (R.business_rating_colors, S.BUSINESS_RATING_COLORS_SQL, ["business_id"]),
    (R.text_sentiment_modes, S.TEXT_SENTIMENT_MODES_SQL, ["review_id"]),
    (R.review_clean_tokens, S.REVIEW_CLEAN_TOKENS_SQL, ["review_id"]),
    (R.lexicon_validated_load, S.LEXICON_VALIDATED_LOAD_SQL, ["word"]),
    (R.business_review_percentile_class, S.BUSINESS_REVIEW_PERCENTILE_CLASS_SQL, ["business_id"]),
    (R.category_review_corpus, S.CATEGORY_REVIEW_CORPUS_SQL, ["category"]),
    (R.category_term_weights, S.CATEGORY_TERM_WEIGHTS_SQL, ["category", "word"]),
    (R.reviewers_per_business_approx, S.REVIEWERS_PER_BUSINESS_SQL, ["business_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001).collect(), duck(sf001, sql), key, rel=1e-9, abs_tol=1e-9)
