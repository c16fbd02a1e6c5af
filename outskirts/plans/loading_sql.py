"""DuckDB reference SQL for the queries in `plans.loading`."""

from outskirts.plans.common_sql import PARSED_POINT_LINES, POINTS

POINTS_SCAN = f"WITH {PARSED_POINT_LINES} SELECT line_id AS point_id, x, y FROM parsed WHERE status = 'ok'"

POINT_FILE_LOAD = f"WITH {PARSED_POINT_LINES} SELECT * FROM parsed"

POINT_FILE_CHECK = f"""
WITH {PARSED_POINT_LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER (status != 'ok') AS bad_lines, bad_lines = 0 AS loads,
       min(number) FILTER (status != 'ok') AS first_bad,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS number FROM parsed)
GROUP BY file_name"""

POINT_BUCKETS = (
    f"WITH {POINTS} SELECT point_id, ((point_id % 64 + 64) % 64)::INT AS bucket FROM p"
)

POINT_MULTIPLICITY = f"""
WITH {POINTS}
SELECT min(point_id) AS first_id, if(x = 0, 0, x) AS x, if(y = 0, 0, y) AS y, count(*) AS occurrences
FROM p GROUP BY p.x, p.y"""
