"""DuckDB statements that state what the reviewer jobs return."""

from hedonic.plans.reviews_sql import PREPARED_REVIEWS_CTES

_EXTRACT = "SELECT user_id, name, friends, elite, fans, review_count FROM reviewers"

USERS_WITH_FRIENDS_SQL = _EXTRACT + " WHERE friends <> 'None'"

ELITE_WITH_FRIENDS_SQL = _EXTRACT + " WHERE friends <> 'None' AND elite <> 'None'"

_INFLUENTIAL = ("inf AS (SELECT * FROM reviewers WHERE friends <> 'None' AND elite <> 'None' "
                "AND fans > 10 AND review_count > 50)")

INFLUENTIAL_BY_FANS_SQL = "WITH " + _INFLUENTIAL + """
SELECT CAST(row_number() OVER (ORDER BY fans, user_id) AS INTEGER) AS rank, user_id, fans, review_count
FROM inf QUALIFY rank <= 20
"""

_COHORTS = _INFLUENTIAL + """,
coh AS (SELECT CAST(y.year AS INTEGER) AS year, inf.* FROM inf, (VALUES (2015), (2016), (2017)) y(year)
        WHERE list_contains(list_transform(string_split(elite, ','), lambda x: trim(x)), CAST(y.year AS VARCHAR)))
"""

INFLUENTIAL_ELITE_COHORTS_SQL = "WITH " + _COHORTS + """
SELECT year, user_id, name, review_count, friends, fans, elite FROM coh
"""

ELITE_COHORT_ACTIVITY_SQL = "WITH " + _COHORTS + """
SELECT year, user_id,
       CAST(len(list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)), lambda x: x <> '')) AS BIGINT)
         AS n_friends, fans, review_count
FROM coh
"""

ELITE_VISITS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """,
el AS (SELECT user_id FROM reviewers WHERE friends <> 'None' AND elite <> 'None'
       AND list_contains(list_transform(string_split(elite, ','), lambda x: trim(x)), '2017'))
SELECT user_id, business_id FROM orv WHERE user_id IN (SELECT user_id FROM el)
"""

USER_BUSINESS_LISTS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """
SELECT user_id, list_sort(list(business_id)) AS business_ids, count(*) AS n_reviews FROM orv GROUP BY user_id
"""

ELITE_USER_BUSINESS_LISTS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """
SELECT user_id, list_sort(list(business_id)) AS business_ids, count(*) AS n_reviews FROM orv
WHERE user_id IN (SELECT user_id FROM reviewers WHERE friends <> 'None' AND elite <> 'None')
GROUP BY user_id
"""

REVIEWER_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT review_id, user_id, CAST(date[1:4] AS INTEGER) AS year FROM reviews
           WHERE regexp_matches(date, '^[0-9]{4}')),
a AS (SELECT DISTINCT user_id, year FROM r), y AS (SELECT year, count(*) AS n_reviews FROM r GROUP BY year)
SELECT year, n_reviews, (SELECT count(*) FROM a WHERE a.year = y.year) AS n_reviewers,
       (SELECT count(*) FROM (SELECT min(year) AS m FROM a GROUP BY user_id) WHERE m = y.year) AS n_new,
       (SELECT count(*) FROM a JOIN a b USING (user_id) WHERE a.year = y.year AND b.year = y.year - 1) AS n_returning,
       (SELECT count(*) FROM a WHERE a.year = y.year - 1
        AND user_id NOT IN (SELECT user_id FROM a b WHERE b.year = y.year)) AS n_lost
FROM y
"""

FRIEND_RECOMMENDATIONS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """,
f AS (SELECT DISTINCT user_id, trim(friend) AS friend
      FROM (SELECT user_id, unnest(string_split(friends, ',')) AS friend FROM reviewers WHERE friends <> 'None')
      WHERE trim(friend) NOT IN ('', user_id)),
c AS (SELECT f.user_id, orv.business_id, count(DISTINCT friend) AS n_friends
      FROM f JOIN orv ON orv.user_id = f.friend AND orv.stars >= 4 GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, business_id) AS INTEGER) AS rank,
       business_id, n_friends
FROM c WHERE (user_id, business_id) NOT IN (SELECT (user_id, business_id) FROM orv) QUALIFY rank <= 10
"""
