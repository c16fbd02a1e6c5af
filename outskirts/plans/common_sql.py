"""DuckDB SQL fragments shared by the `*_sql` modules.

The fragments implement the definitions as directly as SQL allows and share no code with the operators:
pairs use a plain range join, and traversals use a recursive query with one step per selected center.
Each fragment is a list of common table expressions (CTEs) over `p(g, point_id, x, y)`, where `g` is
the group key.
"""

# Parquet statistics exclude NaN, so without `isfinite` DuckDB may optimize the range check away as always true.
HAS_VALID_COORDINATES = "isfinite(x + y) AND abs(x) <= 1e9 AND abs(y) <= 1e9"
SQUARED_DISTANCE = "((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"

POINTS = (
    f"p AS (SELECT 0 AS g, point_id, x, y FROM points WHERE {HAS_VALID_COORDINATES})"
)
POINTS_BY_SET = f"p AS (SELECT set_id AS g, point_id, x, y FROM points WHERE {HAS_VALID_COORDINATES} AND set_id IS NOT NULL)"
POINTS_BY_DAY = f"""p AS (
    SELECT observed_at::DATE AS g, point_id, x, y FROM points WHERE {HAS_VALID_COORDINATES} AND observed_at IS NOT NULL)"""
INCOMING_POINTS = f"incoming AS (SELECT DISTINCT incoming_id, x, y FROM incoming_points WHERE {HAS_VALID_COORDINATES})"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_NUMBER_PATTERN = rf"{_WHITESPACE_PATTERN}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}"

PARSED_POINT_LINES = f"""
fields AS (
    SELECT *, regexp_extract(line, '^{_NUMBER_PATTERN},{_NUMBER_PATTERN}$', ['x', 'y']) AS field FROM point_lines),
judged_lines AS (
    SELECT line_id, file_name, TRY_CAST(field.x AS DOUBLE) AS x, TRY_CAST(field.y AS DOUBLE) AS y,
           CASE WHEN line IS NULL OR regexp_full_match(line, '{_WHITESPACE_PATTERN}') THEN 'blank'
                WHEN len(string_split(line, ',')) != 2 THEN 'fields'
                WHEN field.x = '' THEN 'number'
                WHEN {HAS_VALID_COORDINATES} THEN 'ok' ELSE 'range' END AS status
    FROM fields),
parsed AS (
    SELECT line_id, file_name, status, if(status = 'ok', x, NULL) AS x, if(status = 'ok', y, NULL) AS y
    FROM judged_lines)"""

PARSED_ITEM_LINES = f"""
parsed AS (
    SELECT DISTINCT line_id, port, batch_time,
           TRY_CAST(regexp_extract(line, '^{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}$', 1) AS BIGINT) AS item
    FROM item_lines)"""

ITEM_COUNTS = """
counts AS (
    SELECT port, item, count(*) AS freq, (sum(count(*)) OVER (PARTITION BY port))::BIGINT AS n
    FROM item_stream WHERE item IS NOT NULL GROUP BY port, item)"""

DAILY_ITEM_COUNTS = """
daily AS (
    SELECT port, day, item, count(*) AS freq, (sum(count(*)) OVER (PARTITION BY port, day))::BIGINT AS n
    FROM (SELECT *, sent_at::DATE AS day FROM item_stream WHERE item IS NOT NULL AND sent_at IS NOT NULL)
    GROUP BY port, day, item)"""


def grid(d: float | str, m: int | str, source: str = "p") -> str:
    """Build the CTEs `cells(g, i, j, size, n3, n7, cell_class)` and `classed` (each point joined to its cell)."""
    return f"""
placed AS (
    SELECT *, {m} AS threshold, floor(x / ({d} / (2 * sqrt(2))))::BIGINT AS i,
           floor(y / ({d} / (2 * sqrt(2))))::BIGINT AS j
    FROM {source}),
sizes AS (SELECT g, threshold, i, j, count(*) AS size FROM placed GROUP BY ALL),
shifted AS (SELECT *, i + di AS oi, j + dj AS oj FROM sizes, range(-3, 4) s(di), range(-3, 4) t(dj)),
cells AS MATERIALIZED (
    SELECT a.g, a.i, a.j, a.size, sum(b.size) FILTER (abs(di) <= 1 AND abs(dj) <= 1)::BIGINT AS n3,
           sum(b.size)::BIGINT AS n7,
           CASE WHEN n7 <= a.threshold THEN 'sure' WHEN n3 <= a.threshold THEN 'uncertain'
                ELSE 'inlier' END AS cell_class
    FROM shifted a JOIN sizes b ON a.g = b.g AND oi = b.i AND oj = b.j
    GROUP BY a.g, a.i, a.j, a.size, a.threshold),
classed AS MATERIALIZED (SELECT * FROM placed JOIN cells USING (g, i, j))"""


def neighbors(d: float | str, source: str = "p") -> str:
    """Build the CTEs `places(g, id, x, y, weight)` (distinct locations), `pairs` (ordered location pairs closer
    than `d`, including self-pairs) and `counted` (each point with its location `id` and `neighbors` count).
    """
    return f"""
places AS (
    SELECT g, x, y, ({d})::DOUBLE AS reach, min(point_id) AS id, count(*) AS weight
    FROM {source} GROUP BY ALL),
pairs AS MATERIALIZED (
    SELECT a.g, a.id AS id_a, b.id AS id_b, a.weight AS weight_a, b.weight AS weight_b,
           sqrt({SQUARED_DISTANCE}) AS distance
    FROM places a JOIN places b ON a.g = b.g AND b.x BETWEEN a.x - a.reach AND a.x + a.reach
    WHERE distance < a.reach),
counted AS MATERIALIZED (
    SELECT {source}.*, id, neighbors FROM {source} JOIN places USING (g, x, y)
    JOIN (SELECT g, id_a AS id, sum(weight_b)::BIGINT - 1 AS neighbors FROM pairs GROUP BY ALL) USING (g, id))"""


def traversal(name: str, source: str, k: int | str, gap: str = "'inf'::DOUBLE") -> str:
    """Build the CTE `name(g, pick, point_id, x, y, radius)`, a farthest-first traversal of each group in `source`."""
    return f"""
{name}_steps AS (
    SELECT g, {k} AS picks, 1 AS pick, point_id, x, y, {gap} AS gap FROM {source}
    UNION ALL
    SELECT g, picks, pick + 1, point_id, a.x, a.y, least(gap, {SQUARED_DISTANCE})
    FROM (SELECT *, first({{'x': x, 'y': y}}) OVER (PARTITION BY g ORDER BY gap DESC, point_id) AS b
          FROM {name}_steps WHERE gap > 0 AND pick <= picks) a),
{name} AS (
    SELECT g, pick, best.point_id, best.x, best.y,
           sqrt(lead(widest) OVER (PARTITION BY g ORDER BY pick)) AS radius
    FROM (SELECT g, pick, max(gap) AS widest,
                 min({{'gap': -gap, 'point_id': point_id, 'x': x, 'y': y}}) AS best
          FROM {name}_steps GROUP BY ALL)
    QUALIFY radius IS NOT NULL)"""


def nearest_center_cte(
    name: str, source: str, key: str = "point_id", centers: str = "centers"
) -> str:
    """Build the CTE `name`: each `source` row with its nearest center's `pick`, `center_id` and `squared` distance."""
    return f"""
{name} AS (
    SELECT {key}, x, y, best.pick, best.center_id, best.squared
    FROM (SELECT a.{key}, a.x, a.y,
                 min({{'squared': {SQUARED_DISTANCE}, 'pick': b.pick, 'center_id': b.point_id}}) AS best
          FROM {source} a, {centers} b GROUP BY ALL))"""


def clustering(k: int = 50, buckets: int = 64, source: str = "p") -> str:
    """Build the k-center CTEs `coreset` (with the bucket as `g`), `centers` and `assigned`."""
    return f"""
bucketed AS (SELECT (point_id % {buckets} + {buckets}) % {buckets} AS g, point_id, x, y FROM {source}),
{traversal("coreset", "bucketed", k)},
{traversal("centers", "(SELECT 0 AS g, point_id, x, y FROM coreset)", k)},
{nearest_center_cte("assigned", source)}"""
