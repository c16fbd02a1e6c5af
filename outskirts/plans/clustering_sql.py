"""DuckDB reference SQL for the queries in `plans.clustering`."""

from outskirts.plans.common_sql import (
    HAS_VALID_COORDINATES,
    POINTS,
    POINTS_BY_SET,
    SQUARED_DISTANCE,
    clustering,
    grid,
    nearest_center_cte,
    neighbors,
    traversal,
)

_CLUSTERING_CTES = f"WITH RECURSIVE {POINTS}, {clustering()}"
_SITE_ASSIGNMENT_CTES = f"""
WITH RECURSIVE {POINTS},
centers AS (SELECT site_id AS pick, site_id AS point_id, x, y FROM sites WHERE {HAS_VALID_COORDINATES}),
{nearest_center_cte("assigned", "p")}"""
_CANDIDATE_TOTALS_CTE = """
totals AS (
    SELECT g, count(*) FILTER (cell_class = 'sure') AS sure,
           count(*) FILTER (cell_class = 'uncertain') AS uncertain
    FROM classed GROUP BY g)"""

FARTHEST_FIRST = f"WITH RECURSIVE {POINTS}, {traversal('picks', 'p', 50)} SELECT * EXCLUDE (g) FROM picks"

KCENTER_CORESET = (
    f"{_CLUSTERING_CTES} SELECT g::INT AS bucket, pick, point_id, x, y FROM coreset"
)

KCENTER_CENTERS = f"""{_CLUSTERING_CTES}
SELECT pick, point_id, x, y, (SELECT sqrt(max(squared)) FROM assigned) AS radius FROM centers"""

KCENTER_RADIUS = f"{_CLUSTERING_CTES} SELECT sqrt(max(squared)) AS radius FROM assigned"

KCENTER_ASSIGNMENTS = f"{_CLUSTERING_CTES} SELECT point_id, center_id, sqrt(squared) AS distance FROM assigned"

KCENTER_RADIUS_CURVE = f"""
WITH RECURSIVE {POINTS}, {clustering(150, 128)}
SELECT k, center_id, max(distance) AS radius, avg(distance) AS mean_distance
FROM (SELECT b.pick AS k, b.point_id AS center_id,
             sqrt(min({SQUARED_DISTANCE}) OVER (PARTITION BY a.point_id ORDER BY b.pick)) AS distance
      FROM p a, centers b)
GROUP BY ALL"""

KCENTER_WITHOUT_OUTLIERS = f"""
WITH RECURSIVE {POINTS}, {neighbors(1)},
kept AS (SELECT * FROM counted WHERE neighbors >= 5), {clustering(source="kept")}
SELECT pick, center_id, count(*) AS points, sqrt(max(squared)) AS radius FROM assigned GROUP BY ALL"""

CLUSTER_OUTLIER_PROFILE = f"""{_CLUSTERING_CTES}, {neighbors(1)}
SELECT center_id, count(*) AS points, sqrt(max(squared)) AS radius, count(*) FILTER (neighbors < 5) AS outliers,
       bool_or(point_id = center_id AND neighbors < 5) AS center_is_outlier
FROM assigned JOIN counted USING (point_id) GROUP BY center_id"""

CLUSTER_SILHOUETTES = f"""{_CLUSTERING_CTES},
apart AS (
    SELECT a.point_id, a.center_id, a.center_id = b.center_id AS own, sum({SQUARED_DISTANCE}) AS total, count(*) AS size
    FROM assigned a, assigned b GROUP BY a.point_id, a.center_id, b.center_id),
sides AS (
    SELECT center_id, min(total / (size - 1)) FILTER (own AND size > 1) AS a,
           min(total / size) FILTER (NOT own) AS b
    FROM apart GROUP BY point_id, center_id)
SELECT center_id, count(*) AS points, avg(coalesce((b - a) / greatest(a, b), 0)) AS silhouette
FROM sides GROUP BY center_id"""

_LLOYD_ITERATIONS = ",".join(
    f"""
means_{step + 1} AS MATERIALIZED (
    SELECT pick, c.point_id, coalesce(avg(a.x), c.x) AS x, coalesce(avg(a.y), c.y) AS y
    FROM means_{step} c LEFT JOIN members_{step} a USING (pick) GROUP BY pick, c.point_id, c.x, c.y),
{nearest_center_cte(f"members_{step + 1}", "p", centers=f"means_{step + 1}")}"""
    for step in range(10)
)

KMEANS_REFINEMENT = f"""{_CLUSTERING_CTES},
means_0 AS (FROM centers), members_0 AS (FROM assigned), {_LLOYD_ITERATIONS}
SELECT pick, c.x, c.y, count(squared) AS points, if(sum(squared) >= 1e-9, sum(squared), 0) AS cost
FROM means_10 c LEFT JOIN members_10 USING (pick) GROUP BY pick, c.x, c.y"""

NEAREST_CENTER = f"""{_SITE_ASSIGNMENT_CTES}
SELECT point_id, center_id AS site_id, sqrt(squared) AS distance FROM p LEFT JOIN assigned USING (point_id)"""

SITE_COVERAGE = f"""{_SITE_ASSIGNMENT_CTES}
SELECT pick AS site_id, count(squared) AS points, sqrt(max(squared)) AS radius,
       avg(sqrt(squared)) AS mean_distance, arg_min(a.point_id, (-squared, a.point_id)) AS farthest_id
FROM centers LEFT JOIN assigned a USING (pick) GROUP BY pick"""

SITE_EXTENSION = f"""{_SITE_ASSIGNMENT_CTES},
served AS (SELECT p.*, squared FROM p LEFT JOIN assigned USING (point_id)),
{traversal("picks", "served", 20, gap="coalesce(squared, 'inf'::DOUBLE)")}
SELECT * EXCLUDE (g) FROM picks"""

SITE_SELECTION = f"""
WITH RECURSIVE {POINTS},
covers AS MATERIALIZED (
    SELECT list(site_id) AS site_ids FROM p a, (FROM sites WHERE {HAS_VALID_COORDINATES}) b
    WHERE sqrt({SQUARED_DISTANCE}) < 25 GROUP BY point_id),
picks(pick, chosen, site_id, gained) AS (
    SELECT 0, []::BIGINT[], NULL::BIGINT, 0::BIGINT
    UNION ALL
    SELECT pick + 1, list_append(chosen, candidate), candidate, count(*)
    FROM (SELECT pick, chosen, unnest(site_ids) AS candidate FROM picks, covers
          WHERE pick < 20 AND NOT list_has_any(site_ids, chosen))
    GROUP BY pick, chosen, candidate QUALIFY row_number() OVER (ORDER BY count(*) DESC, candidate) = 1)
SELECT pick, site_id, gained, ((SELECT count(*) FROM p) - sum(gained) OVER (ORDER BY pick))::BIGINT AS uncovered
FROM picks WHERE pick > 0"""

# Evaluate every possible swap by brute force, recomputing its coverage from scratch.
SITE_SWAPS = f"""
WITH RECURSIVE {POINTS},
places AS (SELECT min(site_id) AS site_id, x, y FROM sites WHERE {HAS_VALID_COORDINATES} GROUP BY x, y),
regions AS MATERIALIZED (
    SELECT near, count(*) AS weight
    FROM (SELECT list(site_id ORDER BY site_id) AS near FROM p a, places b WHERE sqrt({SQUARED_DISTANCE}) < 25 GROUP BY point_id)
    GROUP BY near),
greedy AS MATERIALIZED ({SITE_SELECTION}),
steps(swap, closed_id, opened_id, site_ids, covered) AS (
    SELECT 0, NULL::BIGINT, NULL::BIGINT, list(site_id ORDER BY site_id), sum(gained)::BIGINT
    FROM greedy HAVING count(*) > 0
    UNION ALL
    SELECT swap + 1, leaving, entering, tried, sum(weight)::BIGINT
    FROM (SELECT *, list_sort(list_append(list_filter(site_ids, lambda id: id != leaving), entering)) AS tried
          FROM (SELECT *, unnest(site_ids) AS leaving FROM steps), (SELECT site_id AS entering FROM places)), regions
    WHERE list_has_any(near, tried) GROUP BY swap, covered, leaving, entering, tried HAVING sum(weight) > covered
    QUALIFY row_number() OVER (ORDER BY sum(weight) DESC, entering, leaving) = 1),
held AS (
    SELECT near, weight, holders, len(list_intersect(near, site_ids)) >= holders AS granted, len(site_ids) AS k
    FROM regions, (FROM steps ORDER BY swap DESC LIMIT 1), range(3) levels(holders)),
terms AS (
    SELECT holders, weight FROM held WHERE granted
    UNION ALL
    SELECT holders, sum(weight) FROM (SELECT *, unnest(near) AS site_id FROM held WHERE NOT granted)
    GROUP BY holders, site_id, k QUALIFY row_number() OVER (PARTITION BY holders ORDER BY sum(weight) DESC) <= k)
SELECT *, (SELECT sum(weight) AS bound FROM terms GROUP BY holders ORDER BY bound LIMIT 1)::BIGINT AS upper_bound
FROM steps"""

SITE_PLAN = f"""
WITH {POINTS},
opened AS MATERIALIZED (FROM sites WHERE site_id IN (SELECT unnest(arg_max(site_ids, swap)) FROM ({SITE_SWAPS}))),
served AS (
    SELECT site_id, sqrt({SQUARED_DISTANCE}) AS distance FROM p a LEFT JOIN opened b ON true
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {SQUARED_DISTANCE}, site_id) = 1)
SELECT site_id, count(*) FILTER (distance < 25) AS covered, count(*) - covered AS uncovered, max(distance) AS reach
FROM served GROUP BY site_id"""

RADIUS_OUTLIERS = f"""{_CLUSTERING_CTES},
scaled AS (SELECT * FROM p, (SELECT sqrt(max(squared)) AS radius FROM assigned) WHERE radius > 0),
{grid("radius", 10, "scaled")}
SELECT a.point_id, radius, cell_class, count(*) FILTER (sqrt({SQUARED_DISTANCE}) < radius) - 1 < 10 AS is_outlier
FROM classed a, p b WHERE cell_class != 'inlier' GROUP BY a.point_id, radius, cell_class"""

RADIUS_OUTLIERS_PER_SET = f"""
WITH RECURSIVE {POINTS_BY_SET}, {traversal("picks", "p", 10)},
sets AS (SELECT g, list(point_id ORDER BY pick) AS center_ids, min(radius) AS radius FROM picks GROUP BY g),
scaled AS (SELECT p.*, radius FROM p JOIN sets USING (g) WHERE radius > 0),
{grid("radius", 3, "scaled")}, {_CANDIDATE_TOTALS_CTE}
SELECT g AS set_id, points, center_ids, radius, sure, uncertain
FROM sets JOIN (SELECT g, count(*) AS points FROM p GROUP BY g) USING (g) LEFT JOIN totals USING (g)"""

RADIUS_OUTLIER_SWEEP = f"""
WITH RECURSIVE {POINTS},
runs AS (
    SELECT run_id, m, k, l, coalesce(m > 0 AND k > 0 AND l > 0, false) AS valid
    FROM point_runs WHERE d IS NULL),
bucketed AS (
    SELECT {{'run': run_id, 'k': k, 'bucket': (point_id % l + l) % l}} AS g, k, point_id, x, y
    FROM p, runs WHERE valid),
{traversal("coreset", "bucketed", "k")},
{traversal("picks", "(SELECT g.run AS g, g.k AS k, point_id, x, y FROM coreset)", "k")},
clusterings AS (
    SELECT g, max(centers)::INT AS centers, sqrt(max(squared)) AS radius
    FROM (SELECT b.g, count(*) AS centers, min({SQUARED_DISTANCE}) AS squared
          FROM p a, picks b GROUP BY b.g, a.point_id)
    GROUP BY g),
scaled AS (SELECT c.g, m, radius, x, y FROM p, clusterings c JOIN runs ON c.g = run_id WHERE radius > 0),
{grid("radius", "m", "scaled")}, {_CANDIDATE_TOTALS_CTE}
SELECT run_id, valid, if(valid, coalesce(centers, 0), NULL) AS centers, radius, sure, uncertain
FROM runs LEFT JOIN clusterings ON g = run_id LEFT JOIN totals USING (g)"""
