"""DuckDB statements that state what the roster jobs return."""

ROSTER_COMPOSITION_SQL = "SELECT term, party, count(*) AS n FROM members GROUP BY GROUPING SETS ((term, party), (term))"

ROSTER_TENURE_SQL = """
SELECT n_terms, count(*) AS n_members FROM (SELECT wiki_page, count(*) AS n_terms FROM members GROUP BY wiki_page)
GROUP BY n_terms
"""

ROSTER_STATE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, state) AS INTEGER) AS rank, state, count(*) AS n
FROM members GROUP BY state
"""
