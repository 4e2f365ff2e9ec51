"""DuckDB statements that state what the grid and point jobs return."""

GRID_ADD_CYCLIC_SQL = """
SELECT grid_id, i, j, lon, lat, value FROM grid_cells
UNION ALL
SELECT grid_id, 72 AS i, j, lon + 360 AS lon, lat, value FROM grid_cells WHERE i = 0
"""

GRID_ROTATE_VECTORS_SQL = """
SELECT grid_id, i, j, u * cos(radians(lon)) - v * sin(radians(lon)) AS u_map,
       u * sin(radians(lon)) + v * cos(radians(lon)) AS v_map
FROM grid_cells WHERE lat > 0 AND lat < 90
"""

GEO_WRAP_LONGITUDES_SQL = """
WITH w AS (SELECT grid_id, i, j, lon, CASE WHEN lon > 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END
                  AS lon_wrapped, value FROM grid_cells)
SELECT grid_id, i, j, lon, lon_wrapped,
       CAST(dense_rank() OVER (PARTITION BY grid_id ORDER BY lon_wrapped) - 1 AS INTEGER) AS i_wrapped, value
FROM w
"""

GRID_SAMPLE_NEAREST_SQL = """
WITH p AS (SELECT business_id,
                  CAST(least(greatest(round_even(((longitude % 360 + 360) % 360) / 5, 0), 0), 71) AS INTEGER) AS i,
                  CAST(least(greatest(round_even((latitude + 90) / 5, 0), 0), 36) AS INTEGER) AS j
           FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT p.business_id, g.grid_id, p.i, p.j, CASE WHEN g.value > 1e20 THEN NULL ELSE g.value END AS value
FROM p JOIN grid_cells g ON g.i = p.i AND g.j = p.j
"""

GEO_GRID_BIN_SQL = """
WITH p AS (SELECT longitude AS x, latitude AS y, stars FROM businesses WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
e AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
b AS (SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor(40 * (x - x0) / (x1 - x0)), 39) END AS INTEGER) AS bx,
             CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor(40 * (y - y0) / (y1 - y0)), 39) END AS INTEGER) AS "by",
             stars FROM p, e)
SELECT bx, "by", count(*) AS n, avg(stars) AS mean_stars FROM b GROUP BY bx, "by"
"""

FEATURE_CHOROPLETH_SQL = """
WITH s AS (SELECT * FROM shapes WHERE layer = 'state'), m AS (SELECT max(population) AS vmax FROM s)
SELECT shape_id, name, population,
       CASE WHEN vmax IS NULL OR vmax = 0 OR population IS NULL THEN NULL
            ELSE least(greatest(1 - sqrt(population / vmax), 0), 1) END AS shade
FROM s, m
"""
