"""DuckDB reference SQL for the results of `plans.outliers`."""

from outskirts.plans.common_sql import (
    HAS_VALID_COORDINATES,
    POINTS,
    POINTS_BY_SET,
    grid,
    neighbors,
)

_TOTALS = """
    count(DISTINCT (i, j)) AS cells, count(*) FILTER (neighbors < threshold) AS outliers,
    count(*) FILTER (cell_class = 'sure') AS sure, count(*) FILTER (cell_class = 'uncertain') AS uncertain
    FROM classed JOIN counted USING (g, point_id)"""
_TOP_TEN_OUTLIERS = """
    (row_number() OVER (PARTITION BY g ORDER BY neighbors, point_id))::INT AS place, point_id, x, y, neighbors
    FROM counted WHERE neighbors < 5 QUALIFY place <= 10"""

EXACT_OUTLIERS = f"WITH {POINTS}, {neighbors(1)} SELECT point_id, x, y, neighbors FROM counted WHERE neighbors < 5"

TOP_OUTLIERS = f"WITH {POINTS}, {neighbors(1)} SELECT {_TOP_TEN_OUTLIERS}"

TOP_OUTLIERS_PER_SET = (
    f"WITH {POINTS_BY_SET}, {neighbors(1)} SELECT g AS set_id, {_TOP_TEN_OUTLIERS}"
)

UNCERTAIN_POINT_VERDICTS = f"""
WITH {POINTS}, {grid(1, 5)}, {neighbors(1)}
SELECT point_id, n3, n7, neighbors < 5 AS is_outlier
FROM classed JOIN counted USING (point_id) WHERE cell_class = 'uncertain'"""

OUTLIERS_PER_SET = f"""
WITH {POINTS_BY_SET}, {grid(1, 5)}, {neighbors(1)}
SELECT g AS set_id, count(*) AS points, {_TOTALS} GROUP BY g"""

EVENT_OUTLIER_TOTALS = f"""
WITH p AS MATERIALIZED (
    SELECT 0 AS g, row_number() OVER () AS point_id, x, y
    FROM (SELECT (epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-01')) / 3.6e9 AS x, value AS y FROM events)
    WHERE {HAS_VALID_COORDINATES}),
{grid(10, 5)}, {neighbors(10)}
SELECT count(*) AS points, {_TOTALS}"""

OUTLIER_SWEEP = f"""
WITH runs AS (
    SELECT run_id, d, m, coalesce(isfinite(d + d) AND d BETWEEN 1e-6 AND 1e9 AND m >= 1, false) AS valid
    FROM point_runs WHERE d IS NOT NULL),
p AS (SELECT run_id AS g, d, m, point_id, x, y FROM points, runs WHERE valid AND {HAS_VALID_COORDINATES}),
{grid("d", "m")}, {neighbors("d")},
totals AS (SELECT g AS run_id, {_TOTALS} GROUP BY g)
SELECT run_id, valid, if(valid, coalesce(COLUMNS('^(cells|outliers|sure|uncertain)$'), 0), NULL) AS '\\1'
FROM runs LEFT JOIN totals USING (run_id)"""

OUTLIER_PEELING = f"""
WITH RECURSIVE {POINTS}, {neighbors(1)},
links AS MATERIALIZED (SELECT id_a, id_b, weight_a FROM pairs),
waves(wave, id, remaining) AS (
    SELECT DISTINCT 1, id, neighbors FROM counted
    UNION ALL
    SELECT wave + 1, id, remaining - coalesce(lost, 0)
    FROM waves LEFT JOIN (
        SELECT id_b AS id, sum(weight_a)::BIGINT AS lost
        FROM waves JOIN links ON id = id_a WHERE remaining < 5 GROUP BY id_b) USING (id)
    WHERE remaining >= 5 QUALIFY count(lost) OVER () > 0)
SELECT point_id, wave AS removed_in, remaining AS neighbors
FROM counted JOIN waves USING (id) WHERE remaining < 5"""

OUTLIER_PARAMETER_FIT = f"""
WITH p AS (SELECT g, point_id, x, y FROM points, unnest([1, 2, 4]) t(g) WHERE {HAS_VALID_COORDINATES}), {neighbors("g")},
labelled AS (
    SELECT g AS d, neighbors, is_anomaly, point_id % 5 = 0 AS held_out
    FROM counted JOIN (
        SELECT point_id, arg_max(is_anomaly, review_id) AS is_anomaly
        FROM point_reviews WHERE is_anomaly IS NOT NULL GROUP BY point_id) USING (point_id)),
flags AS (
    SELECT d, m, held_out, 2 * (neighbors < m AND is_anomaly)::INT AS hit,
           (neighbors < m)::INT + is_anomaly::INT AS due
    FROM unnest([1, 2, 4]) s(d) CROSS JOIN unnest([1, 3, 5, 10, 20]) t(m) LEFT JOIN labelled USING (d)),
scores AS (
    SELECT d, m,
           coalesce(sum(hit) FILTER (NOT held_out) / nullif(sum(due) FILTER (NOT held_out), 0), 0) AS train_f1,
           coalesce(sum(hit) FILTER (held_out) / nullif(sum(due) FILTER (held_out), 0), 0) AS test_f1
    FROM flags GROUP BY d, m)
SELECT *, row_number() OVER (ORDER BY train_f1 DESC, d, m) = 1 AS chosen FROM scores"""

_VALID_VECTORS = """valid AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda e: abs(e::DOUBLE) <= 1e9)) = len(embedding))"""

VECTOR_OUTLIERS = f"""
WITH {_VALID_VECTORS},
counted AS (
    SELECT a.vec_id, count(*) FILTER (list_distance(a.vector, b.vector) < 1.17::DOUBLE) - 1 AS found
    FROM valid a JOIN valid b ON len(a.vector) = len(b.vector) GROUP BY a.vec_id)
SELECT vec_id, CASE WHEN found < 5 THEN 'outlier' WHEN found >= 5 THEN 'inlier' ELSE 'invalid' END AS status,
       if(found < 5, found, NULL) AS neighbors
FROM embeddings LEFT JOIN counted USING (vec_id)"""

VECTOR_ISOLATION_RANKING = f"""
WITH {_VALID_VECTORS},
scored AS (
    SELECT a.vec_id, min(list_distance(a.vector, b.vector), 6)[6] AS distance
    FROM valid a JOIN valid b ON len(a.vector) = len(b.vector) GROUP BY a.vec_id)
SELECT row_number() OVER (ORDER BY distance DESC, vec_id)::INT AS place, vec_id, distance
FROM scored WHERE distance IS NOT NULL QUALIFY place <= 100"""
