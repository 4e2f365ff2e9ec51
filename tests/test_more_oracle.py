"""Reviewer, retweet, roster and grid jobs against their DuckDB statements on the sf0.01 tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from hedonic.plans import features as FE
from hedonic.plans import geo as GE
from hedonic.plans import geo_sql as GS
from hedonic.plans import posts as P
from hedonic.plans import posts_sql as PS
from hedonic.plans import reviewers as RV
from hedonic.plans import reviewers_sql as RS
from hedonic.plans import wiki as W
from hedonic.plans import wiki_sql as WS

CASES = [
    (RV.users_with_friends_extract, RS.USERS_WITH_FRIENDS_SQL, ["user_id"]),
    (RV.elite_with_friends_extract, RS.ELITE_WITH_FRIENDS_SQL, ["user_id"]),
    (RV.influential_by_fans, RS.INFLUENTIAL_BY_FANS_SQL, ["rank"]),
    (RV.influential_elite_cohorts, RS.INFLUENTIAL_ELITE_COHORTS_SQL, ["year", "user_id"]),
    (RV.elite_cohort_activity, RS.ELITE_COHORT_ACTIVITY_SQL, ["year", "user_id"]),
    (RV.elite_visits, RS.ELITE_VISITS_SQL, ["user_id", "business_id"]),
    (RV.user_business_lists, RS.USER_BUSINESS_LISTS_SQL, ["user_id"]),
    (RV.elite_user_business_lists, RS.ELITE_USER_BUSINESS_LISTS_SQL, ["user_id"]),
    (RV.reviewer_activity_by_year, RS.REVIEWER_ACTIVITY_SQL, ["year"]),
    (RV.friend_recommendations, RS.FRIEND_RECOMMENDATIONS_SQL, ["user_id", "rank"]),
    (P.retweet_graph, PS.RETWEET_GRAPH_SQL, ["src", "dst"]),
    (P.retweet_undirected_graph, PS.RETWEET_UNDIRECTED_GRAPH_SQL, ["src", "dst"]),
    (P.retweet_degree_leaders, PS.RETWEET_DEGREE_LEADERS_SQL, ["party", "rank"]),
    (P.party_out_strength, PS.PARTY_OUT_STRENGTH_SQL, ["party"]),
    (P.cross_party_retweeters, PS.CROSS_PARTY_RETWEETERS_SQL, ["party", "rank"]),
    (P.party_modularity, PS.PARTY_MODULARITY_SQL, []),
    (P.post_sentiment_by_party, PS.POST_SENTIMENT_BY_PARTY_SQL, ["party", "text"]),
    (W.roster_composition, WS.ROSTER_COMPOSITION_SQL, ["term", "party"]),
    (W.roster_tenure, WS.ROSTER_TENURE_SQL, ["n_terms"]),
    (W.roster_state_counts, WS.ROSTER_STATE_COUNTS_SQL, ["rank"]),
    (GE.grid_add_cyclic, GS.GRID_ADD_CYCLIC_SQL, ["grid_id", "i", "j"]),
    (GE.grid_rotate_vectors, GS.GRID_ROTATE_VECTORS_SQL, ["grid_id", "i", "j"]),
    (GE.geo_wrap_longitudes, GS.GEO_WRAP_LONGITUDES_SQL, ["grid_id", "i", "j"]),
    (GE.grid_sample_nearest, GS.GRID_SAMPLE_NEAREST_SQL, ["business_id", "grid_id"]),
    (GE.geo_grid_bin, GS.GEO_GRID_BIN_SQL, ["bx", "by"]),
    (FE.feature_choropleth, GS.FEATURE_CHOROPLETH_SQL, ["shape_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql, key):
    assert_same_rows(job(spark, sf001).collect(), duck(sf001, sql), key, rel=1e-9, abs_tol=1e-9)
