"""DuckDB reference SQL for the exact final results of `plans.streams`, each computed over the full table."""

from outskirts.plans.common_sql import (
    DAILY_ITEM_COUNTS,
    INCOMING_POINTS,
    PARSED_ITEM_LINES,
    POINTS,
    POINTS_BY_DAY,
    SQUARED_DISTANCE,
    clustering,
    grid,
    nearest_center_cte,
)

STREAM_ITEM_LOAD = f"""
WITH {PARSED_ITEM_LINES}
SELECT *, row_number() OVER (PARTITION BY port ORDER BY line_id) - 1 AS position
FROM parsed WHERE item IS NOT NULL"""

STREAM_ITEM_COUNTS = """
SELECT port, item, count(*) AS freq, min(seq) AS first_seq, max(seq) AS last_seq
FROM item_stream WHERE item IS NOT NULL GROUP BY port, item"""

STREAM_DAILY_FREQUENT_ITEMS = f"""
WITH {DAILY_ITEM_COUNTS} SELECT port, day, item, n, freq FROM daily WHERE freq >= 0.05::DOUBLE * n"""

STREAM_SLIDING_TOP_ITEMS = """
WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(back) AS window_start, item, count(*) AS freq
    FROM item_stream, unnest([0, 6, 12, 18]) t(back)
    WHERE item IS NOT NULL AND sent_at IS NOT NULL GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY freq DESC, item))::INT AS place,
       item, freq, (sum(freq) OVER (PARTITION BY window_start))::BIGINT AS n
FROM counts QUALIFY place <= 10"""

STREAM_FREQUENCY_ALERTS = """
SELECT port, item, ceil(0.01::DOUBLE * count(*) OVER (PARTITION BY port))::BIGINT AS threshold,
       seq AS alert_seq, sent_at
FROM item_stream WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY port, item ORDER BY seq) = threshold"""

STREAM_GRID_OUTLIERS = f"""
WITH {POINTS}, {grid(1, 5)} SELECT * EXCLUDE (g) FROM cells WHERE cell_class != 'inlier'"""

STREAM_DAILY_OUTLIERS = f"""
WITH {POINTS_BY_DAY}, {grid(4, 5)}
SELECT g AS day, count(*) AS points, count(DISTINCT (i, j)) AS cells,
       count(*) FILTER (cell_class = 'sure') AS sure, count(*) FILTER (cell_class = 'uncertain') AS uncertain
FROM classed GROUP BY g"""

STREAM_ARRIVAL_OUTLIERS = f"""
WITH {POINTS}
SELECT a.point_id, count(*) FILTER (b.point_id < a.point_id) AS earlier_neighbors,
       (min(b.point_id, 5) FILTER (b.point_id != a.point_id))[5] AS cleared_by
FROM p a JOIN p b ON b.x BETWEEN a.x - 1 AND a.x + 1 WHERE sqrt({SQUARED_DISTANCE}) < 1
GROUP BY a.point_id HAVING earlier_neighbors < 5"""

STREAM_POINT_SCORING = f"""
WITH {POINTS}, {INCOMING_POINTS},
mixed AS (SELECT 'known' AS g, point_id, x, y FROM p UNION ALL SELECT 'new', * FROM incoming),
{grid(1, 5, "mixed")}
SELECT point_id AS incoming_id, a.i, a.j,
       1 + coalesce(sum(size) FILTER (abs(a.i - b.i) <= 1 AND abs(a.j - b.j) <= 1), 0)::BIGINT AS n3,
       1 + coalesce(sum(size), 0)::BIGINT AS n7,
       CASE WHEN n7 <= 5 THEN 'sure' WHEN n3 <= 5 THEN 'uncertain' ELSE 'inlier' END AS cell_class
FROM (FROM placed WHERE g = 'new') a
LEFT JOIN (FROM sizes WHERE g = 'known') b ON b.i BETWEEN a.i - 3 AND a.i + 3 AND b.j BETWEEN a.j - 3 AND a.j + 3
GROUP BY point_id, a.i, a.j"""

STREAM_CENTER_ASSIGNMENT = f"""
WITH RECURSIVE {POINTS}, {INCOMING_POINTS}, {clustering()}, {nearest_center_cte("scored", "incoming", "incoming_id")}
SELECT incoming_id, center_id, sqrt(squared) AS distance,
       distance > (SELECT sqrt(max(squared)) FROM assigned) AS uncovered
FROM incoming LEFT JOIN scored USING (incoming_id)"""
