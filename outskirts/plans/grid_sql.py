"""DuckDB reference SQL for the queries in `plans.grid`."""

from outskirts.plans.common_sql import HAS_VALID_COORDINATES, POINTS, grid

_GRID = f"WITH {POINTS}, {grid(1, 5)}"

POINT_CELLS = f"{_GRID} SELECT point_id, i, j FROM placed"

CELL_COUNTS = f"{_GRID} SELECT i, j, size FROM sizes"

SMALLEST_CELLS = f"""{_GRID}
SELECT (row_number() OVER (ORDER BY size, i, j))::INT AS place, i, j, size FROM sizes QUALIFY place <= 10"""

CELL_NEIGHBORHOODS = f"{_GRID} SELECT i, j, size, n3, n7 FROM cells"

CELL_CLASSES = f"{_GRID} SELECT i, j, size, n3, n7, cell_class FROM cells"

APPROX_OUTLIERS = f"""{_GRID}
SELECT count(*) AS points, count(DISTINCT (i, j)) AS cells, count(*) FILTER (cell_class = 'sure') AS sure,
       count(*) FILTER (cell_class = 'uncertain') AS uncertain
FROM classed"""

POINT_CLASSES = f"""{_GRID}
SELECT point_id, i, j, coalesce(cell_class, 'invalid') AS cell_class
FROM points LEFT JOIN classed USING (point_id)"""

GRID_OCCUPANCY = f"""
WITH p AS (SELECT g, x, y FROM points, range(-3, 9) t(g) WHERE {HAS_VALID_COORDINATES}), {grid("pow(2, g)", 5)}
SELECT g::INT AS level, count(size) AS cells, count(*) FILTER (size = 1) AS single_cells,
       coalesce(sum(size) FILTER (size <= 5), 0)::BIGINT AS sparse_points, coalesce(max(size), 0) AS largest
FROM range(-3, 9) t(g) LEFT JOIN sizes USING (g) GROUP BY g"""

FREQUENT_CELLS = f"""
WITH p AS (SELECT 0 AS g, * FROM points WHERE {HAS_VALID_COORDINATES}), {grid(1, 5)}
SELECT i, j, count(*) AS size, count(*) / n AS share, count(DISTINCT (x, y)) AS locations,
       max(here) AS top_location_points, count(DISTINCT set_id) AS data_sets
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY x, y) AS here FROM placed)
GROUP BY i, j, n HAVING size >= 0.0005::DOUBLE * n"""

# Each step rolls a cell's point count up to its parent. The residual is rolled up only if the cell is not heavy.
HIERARCHICAL_HEAVY_CELLS = f"""
WITH RECURSIVE {POINTS}, {grid(1, 5)},
nested(level, i, j, size, residual, threshold) AS (
    SELECT 0, i, j, size, size, 0.002::DOUBLE * (SELECT count(*) FROM p) FROM sizes
    UNION ALL
    SELECT level + 1, floor(i / 2)::BIGINT, floor(j / 2)::BIGINT, sum(size)::BIGINT,
           sum(if(residual >= threshold, 0, residual))::BIGINT, threshold
    FROM nested WHERE level < 32 GROUP BY ALL)
SELECT level, i, j, size, residual FROM nested WHERE residual >= threshold"""

DENSE_REGIONS = f"""
WITH RECURSIVE {POINTS}, {grid(2, 10)},
dense AS (SELECT i, j, row_number() OVER (ORDER BY i, j) AS id FROM cells WHERE n3 > 10),
touching AS (
    SELECT a.id AS id_a, b.id AS id_b
    FROM (SELECT id, i + di AS i, j + dj AS j FROM dense, range(-1, 2) s(di), range(-1, 2) t(dj)) a
    JOIN dense b USING (i, j)),
reached(id, origin) AS (
    SELECT id_a, id_a FROM touching GROUP BY id_a HAVING id_a = min(id_b)
    UNION
    SELECT id_b, origin FROM reached JOIN touching ON id = id_a WHERE id_b > origin),
regions AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT arg_min(i, id) AS i, arg_min(j, id) AS j, count(DISTINCT id) AS cells, count(*) AS points,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM placed JOIN dense USING (i, j) JOIN regions USING (id) GROUP BY origin"""
