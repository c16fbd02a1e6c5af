"""DuckDB reference SQL for the results of `plans.neighbors`."""

from outskirts.plans.common_sql import (
    INCOMING_POINTS,
    HAS_VALID_COORDINATES,
    POINTS,
    SQUARED_DISTANCE,
    neighbors,
)

# Distances from each point to its ten nearest neighbors, preceded by the distance to the point itself.
_KNN_DISTANCES = f"""
WITH {POINTS},
closest AS (
    SELECT a.x, a.y, min(sqrt({SQUARED_DISTANCE}), 11) AS distances
    FROM (SELECT DISTINCT x, y FROM p) a, p b GROUP BY a.x, a.y),
measured AS (SELECT p.*, distances FROM p JOIN closest USING (x, y))"""

DISTANCE_PAIRS = f"""
WITH {POINTS}, {neighbors(0.25)}
SELECT id_a, id_b, distance,
       if(id_a = id_b, weight_a * (weight_a - 1) // 2, weight_a * weight_b) AS point_pairs
FROM pairs WHERE id_a <= id_b AND point_pairs > 0"""

NEIGHBOR_COUNTS = (
    f"WITH {POINTS}, {neighbors(1)} SELECT point_id, neighbors FROM counted"
)

INCOMING_POINT_OUTLIERS = f"""
WITH {POINTS}, {INCOMING_POINTS},
hits AS (SELECT incoming_id, count(*) AS found FROM incoming a, p b WHERE sqrt({SQUARED_DISTANCE}) < 1 GROUP BY ALL)
SELECT incoming_id, coalesce(found, 0) AS neighbors, neighbors < 5 AS is_outlier
FROM incoming LEFT JOIN hits USING (incoming_id)"""

NEIGHBOR_DISTANCES = f"{_KNN_DISTANCES} SELECT point_id, distances[2] AS nearest, distances[6] AS reach FROM measured"

ISOLATION_RANKING = f"""{_KNN_DISTANCES}
SELECT (row_number() OVER (ORDER BY distances[11] DESC, point_id))::INT AS place, point_id, x, y,
       distances[11] AS reach
FROM measured WHERE reach IS NOT NULL QUALIFY place <= 100"""

OUTLIER_DISTANCE_FOR_SHARE = f"""{_KNN_DISTANCES}
SELECT per_mille, target, d
FROM (SELECT distances[6] AS d, row_number() OVER (ORDER BY d DESC) AS target, count(*) OVER () AS n
      FROM measured), unnest([1, 10, 50]) t(per_mille)
WHERE n > 5 AND target = ceil(n * per_mille / 1000)"""

OUTLIER_NEAREST_INLIER = f"""
WITH {POINTS}, {neighbors(1)},
closest AS (
    SELECT a.point_id, min({{'distance': sqrt({SQUARED_DISTANCE}), 'id': b.point_id}}) AS inlier
    FROM counted a, counted b WHERE a.neighbors < 5 AND b.neighbors >= 5 GROUP BY ALL)
SELECT point_id, inlier.id AS inlier_id, inlier.distance
FROM counted LEFT JOIN closest USING (point_id) WHERE neighbors < 5"""

LOCAL_OUTLIER_FACTORS = f"""
WITH {POINTS},
places AS (SELECT min(point_id) AS id, x, y FROM p GROUP BY x, y),
reaches AS (
    SELECT a.id, a.x, a.y, min(sqrt({SQUARED_DISTANCE}), 6)[6] AS far FROM places a, places b GROUP BY a.id, a.x, a.y),
edges AS (
    SELECT a.id, a.far, b.id AS other, greatest(b.far, sqrt({SQUARED_DISTANCE})) AS step
    FROM reaches a, reaches b WHERE a.id != b.id AND sqrt({SQUARED_DISTANCE}) <= a.far
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY sqrt({SQUARED_DISTANCE}), b.id) <= 5),
spreads AS (SELECT id, avg(step) AS spread FROM edges GROUP BY id)
SELECT edges.id AS location_id, far, avg(own.spread / others.spread) AS factor
FROM edges JOIN spreads own ON own.id = edges.id JOIN spreads others ON others.id = other GROUP BY ALL"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE {POINTS}, {neighbors(1)},
cores AS (SELECT DISTINCT id FROM counted WHERE neighbors >= 5),
links AS MATERIALIZED (SELECT id_a, id_b FROM pairs WHERE id_a IN (FROM cores) AND id_b IN (FROM cores)),
reached(id, origin) AS (
    SELECT id_a, id_a FROM links GROUP BY id_a HAVING id_a = min(id_b)
    UNION
    SELECT id_b, origin FROM reached JOIN links ON id = id_a WHERE id_b > origin),
clusters AS (SELECT id AS id_b, min(origin) AS origin FROM reached GROUP BY id),
members AS (
    SELECT id_a AS id, arg_min(origin, (distance, id_b)) AS cluster_id
    FROM pairs JOIN clusters USING (id_b) GROUP BY id_a)
SELECT point_id,
       CASE WHEN neighbors >= 5 THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS kind,
       cluster_id
FROM counted LEFT JOIN members USING (id)"""

EMERGING_CLUSTERS = f"""
WITH RECURSIVE {POINTS},
delivery AS (SELECT DISTINCT * FROM incoming_points WHERE {HAS_VALID_COORDINATES}),
counted AS (
    SELECT *, (SELECT count(*) FROM p b WHERE sqrt({SQUARED_DISTANCE}) < 1) AS stored,
           (SELECT count(*) - 1 FROM delivery b WHERE sqrt({SQUARED_DISTANCE}) < 1) AS fresh
    FROM delivery a),
emerging AS MATERIALIZED (FROM counted WHERE stored < 5 AND stored + fresh >= 5),
links AS MATERIALIZED (
    SELECT a.incoming_id AS id_a, b.incoming_id AS id_b FROM emerging a, emerging b WHERE sqrt({SQUARED_DISTANCE}) < 1),
reached(incoming_id, origin) AS (
    SELECT id_a, id_a FROM links GROUP BY id_a HAVING id_a = min(id_b)
    UNION
    SELECT id_b, origin FROM reached JOIN links ON incoming_id = id_a WHERE id_b > origin)
SELECT cluster_id, count(*) AS points, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       min(observed_at) AS first_seen, max(stored) = 0 AS detached
FROM emerging JOIN (SELECT incoming_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (incoming_id)
GROUP BY cluster_id"""

# Prim's algorithm: each step adds the location with the shortest edge, then updates the best edge of the rest.
POINT_SPANNING_TREE = f"""
WITH RECURSIVE {POINTS},
outside(id, x, y, squared, id_a, id_b) AS (
    SELECT min(point_id), x, y, 'inf'::DOUBLE, min(point_id), min(point_id) FROM p GROUP BY x, y
    UNION ALL
    SELECT id, x, y, if(better, offer, squared), if(better, low, id_a), if(better, high, id_b)
    FROM (SELECT a.*, {SQUARED_DISTANCE} AS offer, least(a.id, b.id) AS low, greatest(a.id, b.id) AS high,
                 offer < a.squared OR offer = a.squared AND (low, high) < (a.id_a, a.id_b) AS better
          FROM outside a, (FROM outside ORDER BY squared, id_a, id_b LIMIT 1) b WHERE a.id != b.id))
SELECT link[2] AS id_a, link[3] AS id_b, sqrt(link[1]) AS distance
FROM (SELECT min((squared, id_a, id_b)) AS link FROM (SELECT DISTINCT id, squared, id_a, id_b FROM outside) GROUP BY id)
WHERE id_a < id_b"""

LINKAGE_CLUSTERS = f"""
WITH RECURSIVE {POINTS}, {neighbors(1)},
reached(id, origin) AS (
    SELECT id_a, id_a FROM pairs GROUP BY id_a HAVING id_a = min(id_b)
    UNION
    SELECT id_b, origin FROM reached JOIN pairs ON id = id_a WHERE id_b > origin)
SELECT point_id, min(origin) AS cluster_id FROM counted JOIN reached USING (id) GROUP BY point_id"""
