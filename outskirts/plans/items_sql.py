"""DuckDB reference SQL for the queries in `plans.items` that do not use random sampling."""

from outskirts.plans import common_sql
from outskirts.plans.common_sql import DAILY_ITEM_COUNTS

_COUNTS = f"WITH {common_sql.ITEM_COUNTS}"

STREAM_PREFIX = """
SELECT port, seq, item, ceil(4 * count(*) OVER (PARTITION BY port) / 5)::BIGINT AS n
FROM item_stream WHERE item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY port ORDER BY seq) <= n"""

ITEM_COUNTS = f"{_COUNTS} SELECT port, item, freq FROM counts"

FREQUENT_ITEMS_EXACT = f"""{_COUNTS}
SELECT *, freq / n AS share
FROM (SELECT 'port' AS scope, port, item, n, freq FROM counts
      UNION ALL
      SELECT 'all', NULL, item, (sum(sum(freq)) OVER ())::BIGINT, sum(freq)::BIGINT FROM counts GROUP BY item)
WHERE freq >= 0.05::DOUBLE * n"""

TOP_ITEMS = f"""{_COUNTS}
SELECT port, (row_number() OVER ranked)::INT AS place, item, freq, freq / n AS share,
       sum(freq) OVER ranked / n AS cumulative_share
FROM counts WINDOW ranked AS (PARTITION BY port ORDER BY freq DESC, item) QUALIFY place <= 20"""

FREQUENCY_THRESHOLD_PROFILE = f"""{_COUNTS}
SELECT port, per_million, n, count(*) AS distinct_items,
       count(*) FILTER (freq * 1000000 >= per_million * n) AS frequent_items,
       coalesce(sum(freq) FILTER (freq * 1000000 >= per_million * n), 0)::BIGINT AS covered
FROM counts, unnest([10, 100, 1000, 10000, 50000, 100000]) t(per_million) GROUP BY port, per_million, n"""

FREQUENT_ITEM_CHANGES = f"""
WITH {DAILY_ITEM_COUNTS},
earlier AS (SELECT port, day + 1 AS day, item, freq AS earlier_freq, n AS earlier_n FROM daily),
compared AS (
    SELECT port, day, item, coalesce(freq, 0) AS freq, coalesce(earlier_freq, 0) AS previous_freq,
           max(n) OVER same_day AS n, max(earlier_n) OVER same_day AS previous_n
    FROM daily FULL JOIN earlier USING (port, day, item) WINDOW same_day AS (PARTITION BY port, day))
SELECT port, day, item, if(freq >= 0.05::DOUBLE * n, 'entered', 'left') AS trend, freq, previous_freq,
       freq / n AS share, previous_freq / previous_n AS previous_share
FROM compared WHERE (freq >= 0.05::DOUBLE * n) != (previous_freq >= 0.05::DOUBLE * previous_n)"""

# Check every prefix length between an item's consecutive arrivals, up to where its count can still meet the threshold.
_FREQUENT_PREFIX_LENGTHS = """
WITH placed AS (
    SELECT port, item, row_number() OVER (PARTITION BY port ORDER BY seq) AS position,
           count(*) OVER (PARTITION BY port) AS n
    FROM item_stream WHERE item IS NOT NULL),
counted AS (
    SELECT *, row_number() OVER own AS freq, lead(position, 1, n + 1) OVER own AS next_position
    FROM placed WINDOW own AS (PARTITION BY port, item ORDER BY position)),
frequent AS (
    SELECT *, t - 1 IS DISTINCT FROM lag(t) OVER (PARTITION BY port, item ORDER BY t) AS enters
    FROM (SELECT *, unnest(range(position, least(next_position, 20 * freq + 2))) AS t FROM counted)
    WHERE freq >= 0.05::DOUBLE * t)"""

FREQUENT_ITEM_SPELLS = f"""{_FREQUENT_PREFIX_LENGTHS}
SELECT port, item, n, min(t) AS first_at, max(t) AS last_at
FROM (SELECT *, t - row_number() OVER (PARTITION BY port, item ORDER BY t) AS spell FROM frequent)
GROUP BY port, item, n, spell"""

EARLY_STOP_ERRORS = f"""{_FREQUENT_PREFIX_LENGTHS},
judged AS (SELECT port, t AS stop, max(t) OVER (PARTITION BY port, item) = n AS lasts FROM frequent),
streams AS (SELECT port, n, count(*) FILTER (t = n) AS wanted FROM frequent GROUP BY port, n),
stops AS (SELECT port, n, wanted, 1::BIGINT << power AS stop FROM streams, range(62) powers(power) WHERE stop <= n)
SELECT port, n, stop, count(lasts) AS reported, count(*) FILTER (NOT lasts) AS spurious,
       wanted - count(*) FILTER (lasts) AS missed
FROM stops LEFT JOIN judged USING (port, stop) GROUP BY port, n, stop, wanted"""

FREQUENT_ITEM_SETTLING = f"""{_FREQUENT_PREFIX_LENGTHS}
SELECT port, item, n, min(t) AS first_at, count(*) AS lengths, max(t) = n AS is_frequent,
       if(max(t) = n, max(t) FILTER (enters), max(t) + 1) AS settled_at
FROM frequent GROUP BY port, item, n"""

SETTLED_STREAM_LENGTHS = f"""
SELECT port, n, max(settled_at) AS settled_at, count(*) FILTER (is_frequent) AS frequent,
       count(*) FILTER (NOT is_frequent) AS passing
FROM ({FREQUENT_ITEM_SETTLING}) GROUP BY port, n"""

# Ground truth for `distinct_item_estimates`.
EXACT_DISTINCT_ITEMS = f"""
WITH {DAILY_ITEM_COUNTS}
SELECT port, day, sum(freq)::BIGINT AS arrivals, count(*) AS distinct_day,
       (SELECT count(DISTINCT item) FROM daily b WHERE b.port = a.port AND b.day <= a.day) AS distinct_so_far
FROM daily a GROUP BY port, day"""
