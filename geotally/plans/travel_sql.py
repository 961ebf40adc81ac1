"""DuckDB reference SQL of the travel queries."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES

CURRENT_CTE = """
, current_lines AS (
  SELECT line_id FROM parsed WHERE photo_id IS NOT NULL AND photo_id <> ''
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY arrived_at DESC, line_id DESC) = 1
)"""

_DATED_CTE = CURRENT_CTE + r"""
, dated AS (
  SELECT owner, photo_id, country, try_strptime(substr(taken_raw, 1, 19), '%Y-%m-%d %H:%M:%S') AS taken_at
  FROM geocoded WHERE line_id IN (SELECT line_id FROM current_lines) AND owner <> '' AND NOT starts_with(taken_raw, '0000')
    AND regexp_full_match(taken_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
)
, walked AS (
  SELECT *, lag(country) OVER w AS from_country, lag(taken_at) OVER w AS before FROM dated WHERE taken_at IS NOT NULL
  WINDOW w AS (PARTITION BY owner ORDER BY taken_at, photo_id)
)"""

COUNTRY_MOVES_SQL = PHOTO_CTES + _DATED_CTE + """
SELECT from_country, country AS to_country, count(*)::BIGINT AS moves, count(DISTINCT owner)::BIGINT AS owners
FROM walked WHERE from_country <> country GROUP BY ALL"""

OWNER_TRIPS_SQL = PHOTO_CTES + _DATED_CTE + """
, numbered_trips AS (
  SELECT *, count(*) FILTER (before IS NULL OR taken_at - before > INTERVAL 48 HOUR)
              OVER (PARTITION BY owner ORDER BY taken_at, photo_id ROWS UNBOUNDED PRECEDING) AS trip
  FROM walked
)
SELECT owner, min(taken_at) AS started, max(taken_at) AS ended, count(*)::BIGINT AS photos,
       list_sort(list(DISTINCT country)) AS countries
FROM numbered_trips GROUP BY owner, trip"""
