"""DuckDB statements that state what the retweet and post jobs return."""

RETWEET_CTES = r"""
v AS (SELECT handle AS id, min(party) AS party FROM members WHERE term = 115 AND handle IS NOT NULL GROUP BY handle),
m AS (SELECT src, dst FROM (
        SELECT author AS src, unnest(regexp_extract_all(text, 'RT(?:[^\p{L}\p{N}_]@([\p{L}\p{N}_]+))+', 1)) AS dst
        FROM posts WHERE author IN (SELECT id FROM v))
      WHERE dst IN (SELECT id FROM v)),
e AS (SELECT src, dst, count(*) AS weight FROM m WHERE src <> dst GROUP BY src, dst),
deg AS (SELECT v.id, v.party,
               coalesce((SELECT count(*) FROM e WHERE e.dst = v.id), 0) AS in_degree,
               coalesce((SELECT count(*) FROM e WHERE e.src = v.id), 0) AS out_degree FROM v)
"""

RETWEET_GRAPH_SQL = "WITH " + RETWEET_CTES + "SELECT src, dst, weight FROM e"

RETWEET_UNDIRECTED_GRAPH_SQL = "WITH " + RETWEET_CTES + """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS weight FROM m GROUP BY 1, 2
"""

RETWEET_DEGREE_LEADERS_SQL = "WITH " + RETWEET_CTES + """
SELECT party, CAST(row_number() OVER (PARTITION BY party ORDER BY in_degree + out_degree DESC, id) AS INTEGER) AS rank,
       id AS handle, in_degree + out_degree AS degree, in_degree, out_degree
FROM deg QUALIFY rank <= 3
"""

PARTY_OUT_STRENGTH_SQL = "WITH " + RETWEET_CTES + """
SELECT v.party, count(DISTINCT v.id) AS n_members, count(e.src) AS out_edges, coalesce(sum(e.weight), 0) AS out_weight
FROM v LEFT JOIN e ON e.src = v.id GROUP BY v.party
"""

CROSS_PARTY_RETWEETERS_SQL = "WITH " + RETWEET_CTES + """,
x AS (SELECT e.src, count(*) AS ce, sum(e.weight) AS cw FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
      WHERE a.party <> b.party GROUP BY e.src)
SELECT v.party, CAST(row_number() OVER (PARTITION BY v.party ORDER BY coalesce(ce, 0) DESC, coalesce(cw, 0) DESC, v.id)
       AS INTEGER) AS rank, v.id AS handle, coalesce(ce, 0) AS cross_edges, coalesce(cw, 0) AS cross_weight
FROM v LEFT JOIN x ON x.src = v.id QUALIFY rank <= 3
"""

PARTY_MODULARITY_SQL = "WITH " + RETWEET_CTES + """,
l AS (SELECT count(*) AS n FROM e),
lc AS (SELECT a.party, count(*) AS c FROM e JOIN v a ON a.id = e.src JOIN v b ON b.id = e.dst
       WHERE a.party = b.party GROUP BY a.party),
kc AS (SELECT party, sum(in_degree + out_degree) AS k FROM deg GROUP BY party)
SELECT (SELECT n FROM l) AS n_edges,
       CASE WHEN (SELECT n FROM l) = 0 THEN NULL ELSE
       sum(coalesce(lc.c, 0) / (SELECT n FROM l) - pow(kc.k / (2.0 * (SELECT n FROM l)), 2)) END AS modularity
FROM kc LEFT JOIN lc USING (party)
"""

POST_SENTIMENT_BY_PARTY_SQL = "WITH " + RETWEET_CTES + r""",
lex AS (SELECT word, m.h AS h, m.s AS sd FROM (
          SELECT word, min({'r': happiness_rank, 'h': happiness_average, 's': happiness_standard_deviation}) AS m
          FROM lexicon GROUP BY word)),
dp AS (SELECT DISTINCT v.party, p.text FROM posts p JOIN v ON v.id = p.author),
tk AS (SELECT DISTINCT party, text, unnest(regexp_extract_all(text,
          '[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\p{Z}\x{85}\x{0B}]')) AS word FROM dp),
sc AS (SELECT party, text, avg(h) AS mm, avg(sd) AS ms FROM tk JOIN lex USING (word) GROUP BY party, text)
SELECT dp.party, dp.text, coalesce(sc.mm, 0) AS matched_mean, coalesce(sc.ms, 0) AS matched_sd
FROM dp LEFT JOIN sc USING (party, text)
"""
