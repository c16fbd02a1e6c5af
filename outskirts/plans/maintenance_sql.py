"""DuckDB reference SQL for the exact results of `plans.maintenance`, each as a full recompute."""

from outskirts.plans.common_sql import (
    HAS_VALID_COORDINATES,
    POINTS_BY_DAY,
    SQUARED_DISTANCE,
    grid,
    neighbors,
    traversal,
)

_MERGED = f"""
WITH latest AS (
    SELECT * FROM point_changes
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT point_id, set_id, if(changed_at IS NULL, points.x, latest.x) AS x,
           if(changed_at IS NULL, points.y, latest.y) AS y, changed_at
    FROM points FULL JOIN latest USING (point_id) WHERE deleted IS NOT true),
p AS (
    SELECT 'old' AS g, point_id, x, y FROM points WHERE {HAS_VALID_COORDINATES}
    UNION ALL
    SELECT 'new', point_id, x, y FROM merged WHERE {HAS_VALID_COORDINATES})"""

POINT_TABLE_MERGE = f"{_MERGED} SELECT * FROM merged"

CELL_COUNTS_MERGE = f"""{_MERGED}, {grid(1, 5)}
SELECT i, j, count(*) FILTER (g = 'old') AS old_size, count(*) FILTER (g = 'new') AS new_size
FROM placed GROUP BY i, j HAVING old_size != new_size"""

OUTLIER_STATUS_CHANGES = f"""{_MERGED}, {neighbors(1)}
SELECT point_id, coalesce(min(status) FILTER (g = 'old'), 'absent') AS old_status,
       coalesce(min(status) FILTER (g = 'new'), 'absent') AS new_status,
       point_id IN (SELECT point_id FROM point_changes) AS touched
FROM (SELECT *, if(neighbors < 5, 'outlier', 'inlier') AS status FROM counted)
GROUP BY point_id HAVING (old_status = 'outlier') != (new_status = 'outlier')"""

DAILY_CORESET_MERGE = f"""
WITH RECURSIVE {POINTS_BY_DAY}, {traversal("coresets", "p", 20)},
days AS (SELECT g, count(*) AS points FROM p GROUP BY g),
so_far AS (SELECT days.g, point_id, x, y FROM days JOIN coresets ON coresets.g <= days.g),
{traversal("centers", "so_far", 20)},
gaps AS (SELECT b.g, min({SQUARED_DISTANCE}) AS squared FROM p a JOIN centers b ON a.g <= b.g GROUP BY b.g, a.point_id)
SELECT g AS day, points, center_ids, radius
FROM days
JOIN (SELECT g, list(point_id ORDER BY pick) AS center_ids FROM centers GROUP BY g) USING (g)
JOIN (SELECT g, sqrt(max(squared)) AS radius FROM gaps GROUP BY g) USING (g)"""
