"""DuckDB statements that state what the review jobs return.

They run over views named after the input tables (businesses, reviews,
lexicon, stopwords) and serve as independent checks of the Spark jobs.
"""

# Tokens: runs of letters, digits and underscores, or any other single
# non-blank character (RE2 spells Unicode white space as \s, \p{Z}, NEL, VT).
_TOKENS = r"regexp_extract_all({col}, '[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_\s\p{{Z}}\x{{85}}\x{{0B}}]')"

PREPARED_REVIEWS_CTES = r"""
ob AS (SELECT * EXCLUDE (attributes) FROM businesses WHERE is_open = 1),
rv AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY review_id) AS rn FROM reviews) WHERE rn = 1),
orv AS (SELECT * FROM rv WHERE business_id IN (SELECT business_id FROM ob)),
cnt AS (SELECT business_id, count(*) AS n FROM orv GROUP BY business_id),
band AS (SELECT orv.* FROM orv JOIN cnt USING (business_id)
         WHERE n BETWEEN 100 AND 300 AND substr(date, 1, 10) > '2017-01-01'),
lex AS (SELECT word, m.h AS h, m.s AS sd FROM (
          SELECT word, min({'r': happiness_rank, 'h': happiness_average, 's': happiness_standard_deviation}) AS m
          FROM lexicon GROUP BY word)),
tok AS (SELECT review_id, business_id, """ + _TOKENS.format(col="text") + r""" AS t FROM band),
tk AS (SELECT review_id, unnest(t) AS word FROM tok),
hs AS (SELECT review_id, sum(coalesce(lex.h, 0)) AS hsum FROM tk LEFT JOIN lex USING (word) GROUP BY review_id),
sc AS MATERIALIZED (SELECT tok.review_id, tok.business_id, len(tok.t) AS n_tokens,
              CASE WHEN len(tok.t) = 0 THEN NULL ELSE coalesce(hs.hsum, 0) / len(tok.t) END AS score
       FROM tok LEFT JOIN hs USING (review_id)),
bs AS MATERIALIZED (SELECT business_id, avg(score) AS score, count(*) AS n_reviews FROM sc WHERE score IS NOT NULL
                    GROUP BY business_id)
"""

OPEN_BUSINESSES_SQL = "WITH " + PREPARED_REVIEWS_CTES + "SELECT * FROM ob"

OPEN_BUSINESS_REVIEWS_SQL = "WITH " + PREPARED_REVIEWS_CTES + "SELECT * FROM orv"

BAND_RECENT_REVIEWS_SQL = "WITH " + PREPARED_REVIEWS_CTES + "SELECT * FROM band"

REVIEW_HAPPINESS_SCORES_SQL = "WITH " + PREPARED_REVIEWS_CTES + "SELECT review_id, business_id, n_tokens, score FROM sc"

BUSINESS_HAPPINESS_SCORES_SQL = "WITH " + PREPARED_REVIEWS_CTES + "SELECT business_id, score, n_reviews FROM bs"

HAPPIEST_BUSINESSES_SQL = "WITH " + PREPARED_REVIEWS_CTES + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(bs.score, 9) DESC, bs.business_id DESC) AS INTEGER) AS rank,
         b.business_id, b.name, b.city, b.state, b.stars, b.categories, bs.score
  FROM bs JOIN businesses b USING (business_id))
WHERE rank <= 50 ORDER BY rank
"""

COMPLETE_SCORED_BUSINESSES_SQL = "WITH " + PREPARED_REVIEWS_CTES + """
SELECT b.business_id, b.name, b.city, b.state, b.stars, b.categories, bs.score
FROM bs JOIN businesses b USING (business_id)
WHERE b.business_id IS NOT NULL AND b.name IS NOT NULL AND b.neighborhood IS NOT NULL AND b.address IS NOT NULL
  AND b.city IS NOT NULL AND b.state IS NOT NULL AND b.postal_code IS NOT NULL AND b.latitude IS NOT NULL
  AND b.longitude IS NOT NULL AND b.stars IS NOT NULL AND b.review_count IS NOT NULL AND b.is_open IS NOT NULL
  AND b.categories IS NOT NULL AND b.attributes IS NOT NULL AND b.hours IS NOT NULL
"""

SENTIMENT_VS_STARS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """,
j AS (SELECT bs.business_id, bs.score, b.stars FROM bs JOIN businesses b USING (business_id)),
m AS (SELECT min(score) AS s0, max(score) AS s1, min(stars) AS t0, max(stars) AS t1 FROM j)
SELECT business_id, score, stars,
       CASE WHEN s1 > s0 THEN 5 * (score - s0) / (s1 - s0) END AS score_scaled,
       CASE WHEN t1 > t0 THEN 5 * (stars - t0) / (t1 - t0) END AS stars_scaled
FROM j, m
"""

_CATEGORY_CTES = PREPARED_REVIEWS_CTES + r""",
bc AS (SELECT business_id, trim(c) AS category
       FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses
             WHERE business_id IN (SELECT business_id FROM bs)) WHERE trim(c) <> ''),
tc AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, category DESC) AS INTEGER) AS rank, category, n
       FROM (SELECT category, count(*) AS n FROM bc GROUP BY category) QUALIFY rank <= 10),
cr AS (SELECT bc.category, bc.business_id, bs.score FROM bc JOIN bs USING (business_id)
       WHERE bc.category IN (SELECT category FROM tc))
"""

TOP_CATEGORIES_SQL = "WITH " + _CATEGORY_CTES + "SELECT rank, category, n FROM tc"

CATEGORY_HAPPINESS_RESCALED_SQL = "WITH " + _CATEGORY_CTES + """,
m AS (SELECT category, min(score) AS lo, max(score) AS hi FROM cr GROUP BY category)
SELECT category, business_id, score, CASE WHEN hi > lo THEN 5 * (score - lo) / (hi - lo) END AS scaled
FROM cr JOIN m USING (category)
"""

CATEGORY_SCORE_DENSITY_SQL = "WITH " + _CATEGORY_CTES + """,
st AS (SELECT category, count(*) AS n, stddev_samp(score) AS s, min(score) AS lo, max(score) AS hi
       FROM cr GROUP BY category HAVING count(*) >= 2 AND stddev_samp(score) > 0),
bw AS (SELECT *, s * pow(n, -0.2) AS h FROM st),
pts AS (SELECT category, n, h, CAST(p AS INTEGER) AS point,
               (lo - 3 * h) + p * ((hi + 3 * h) - (lo - 3 * h)) / 99 AS x
        FROM bw, range(100) t(p))
SELECT pts.category, point, x,
       sum(exp(-(((x - cr.score) / h) ^ 2) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM pts JOIN cr USING (category) GROUP BY pts.category, point, x, n, h
"""

BUSINESS_SCORE_SUMMARY_SQL = "WITH " + PREPARED_REVIEWS_CTES + """
SELECT count(score) AS n, min(score) AS min, max(score) AS max, avg(score) AS mean,
       median(score) AS median, stddev_pop(score) AS stddev_pop FROM bs
"""

BUSINESS_SCORE_HISTOGRAM_SQL = "WITH " + PREPARED_REVIEWS_CTES + """,
st AS (SELECT count(*) AS n, min(score) AS lo, max(score) AS hi,
              quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.75) AS q75 FROM bs),
w AS (SELECT *, 2 * (q75 - q25) * pow(n, -1.0 / 3) AS w FROM st),
b AS (SELECT *, CASE WHEN n < 2 OR hi = lo THEN 1
                     ELSE greatest(least(CASE WHEN w = 0 THEN floor(sqrt(n)) ELSE ceil((hi - lo) / w) END, 50), 1)
                END::INTEGER AS nb FROM w),
d AS (SELECT *, (hi - lo) / nb AS d FROM b),
k0 AS (SELECT bs.score AS v, d.*, least(greatest(CASE WHEN d > 0 THEN floor((bs.score - lo) / d) ELSE 0 END, 0), nb - 1) AS k
       FROM bs, d),
k1 AS (SELECT *, CASE WHEN v < lo + k * d THEN k - 1 ELSE k END AS k1 FROM k0),
k2 AS (SELECT *, CASE WHEN k1 < nb - 1 AND v >= lo + (k1 + 1) * d THEN k1 + 1 ELSE k1 END AS k2 FROM k1),
hc AS (SELECT CAST(least(greatest(k2, 0), nb - 1) AS INTEGER) AS bin, count(*) AS n FROM k2 GROUP BY 1),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * d AS blo,
                CASE WHEN i = nb - 1 THEN hi ELSE lo + (i + 1) * d END AS bhi FROM d, range(nb) t(i))
SELECT bins.bin, blo AS lo, bhi AS hi, coalesce(hc.n, 0) AS n FROM bins LEFT JOIN hc USING (bin)
"""

BUSINESS_RATING_COLORS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """,
j AS (SELECT bs.business_id, b.latitude, b.longitude, bs.score FROM bs JOIN businesses b USING (business_id)
      WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL),
m AS (SELECT min(score) AS lo, max(score) AS hi, median(score) AS med FROM j)
SELECT business_id, latitude, longitude, score,
  CAST(CASE WHEN score <= med THEN 255
            WHEN hi = med THEN 255
            ELSE 255 - floor(255 * (score - med) / (hi - med) + 1e-9) END AS INTEGER) AS red,
  CAST(CASE WHEN score > med THEN 255
            WHEN med = lo THEN 255
            ELSE floor(255 * (score - lo) / (med - lo) + 1e-9) END AS INTEGER) AS green,
  0 AS blue
FROM j, m
"""

TEXT_SENTIMENT_MODES_SQL = "WITH " + PREPARED_REVIEWS_CTES + """,
dt AS (SELECT DISTINCT review_id, word FROM tk),
mt AS (SELECT review_id, avg(lex.h) AS mm, avg(lex.sd) AS ms, sum(lex.h) AS hsum
       FROM dt JOIN lex USING (word) GROUP BY review_id)
SELECT sc.review_id, sc.score AS per_token, coalesce(mt.mm, 0) AS matched_mean, coalesce(mt.ms, 0) AS matched_sd,
       CASE WHEN sc.n_tokens = 0 THEN NULL ELSE coalesce(mt.hsum, 0) / sc.n_tokens END AS types_per_token
FROM sc LEFT JOIN mt USING (review_id)
"""

_CLEAN = r"""list_filter(list_transform({toks}, lambda x: lower(x)),
   lambda x: NOT regexp_matches(x, '[.,/#!?$%^&*;:{{}}=\-—_`´’~()''\s\p{{Z}}\x{{85}}\x{{0B}}\p{{Nd}}]')
        AND NOT list_contains(sw.stop, x))"""

_STOP_CTE = ",\nsw AS (SELECT list(word) AS stop FROM stopwords)\n"

REVIEW_CLEAN_TOKENS_SQL = "WITH " + PREPARED_REVIEWS_CTES + _STOP_CTE + """
SELECT review_id, """ + _CLEAN.format(toks="t") + """ AS tokens FROM tok, sw
"""

LEXICON_VALIDATED_LOAD_SQL = """
SELECT word, happiness_average, happiness_standard_deviation FROM lexicon
WHERE word IN (SELECT word FROM lexicon GROUP BY word HAVING count(*) = 1)
"""

BUSINESS_REVIEW_PERCENTILE_CLASS_SQL = """
WITH cuts AS (SELECT quantile_cont(review_count, [""" + ", ".join(str(k / 100) for k in range(1, 100)) + """]) AS c
              FROM businesses)
SELECT business_id, review_count,
       CAST(CASE WHEN review_count IS NULL THEN -1 ELSE len(list_filter(c, lambda x: x < review_count)) END AS INTEGER) AS class
FROM businesses, cuts
"""

_CORPUS_CTES = _CATEGORY_CTES + r""",
obc AS (SELECT business_id, trim(c) AS category
        FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM businesses
              WHERE business_id IN (SELECT business_id FROM orv)) WHERE trim(c) <> ''),
crv AS (SELECT obc.category, orv.* FROM orv JOIN obc USING (business_id)
        WHERE obc.category IN (SELECT category FROM tc))
"""

CATEGORY_REVIEW_CORPUS_SQL = "WITH " + _CORPUS_CTES + """
SELECT category, count(*) AS n_reviews, string_agg(text, ' ' ORDER BY date, review_id) AS text
FROM crv GROUP BY category
"""

CATEGORY_TERM_WEIGHTS_SQL = "WITH " + _CORPUS_CTES + _STOP_CTE + """,
ct AS (SELECT category, """ + _CLEAN.format(toks=_TOKENS.format(col="text")) + """ AS toks FROM crv, sw),
w AS (SELECT category, unnest(toks) AS word FROM ct),
c AS (SELECT category, word, count(*) AS count FROM w GROUP BY category, word),
t AS (SELECT *, sum(count) OVER (PARTITION BY category) AS total FROM c),
s AS (SELECT category, word, count, (count / total) * log10(total / count) AS tfidf FROM t),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY tfidf DESC, word) AS INTEGER) AS rank FROM s
      QUALIFY rank <= 140)
SELECT category, rank, word, count, tfidf,
       CASE WHEN max(tfidf) OVER (PARTITION BY category) <> 0 THEN tfidf / max(tfidf) OVER (PARTITION BY category) END AS weight
FROM r
"""

REVIEWERS_PER_BUSINESS_SQL = "WITH " + PREPARED_REVIEWS_CTES + """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS reviewers FROM orv GROUP BY business_id
"""
