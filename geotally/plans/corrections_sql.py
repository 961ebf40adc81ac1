"""DuckDB reference SQL of the checks and corrections of tag counts."""

from __future__ import annotations

from geotally.plans.batches_sql import FIRST_DELIVERY_TOTALS_SQL
from geotally.plans.sql_common import PHOTO_CTES, split_tags

COUNT_DIFFERENCES_SQL = PHOTO_CTES + f"""
, delivered AS ({FIRST_DELIVERY_TOTALS_SQL})
, counted AS (SELECT country, tag, count(*) AS n FROM guarded_pairs GROUP BY country, tag)
SELECT coalesce(d.country, c.country) AS country, coalesce(d.tag, c.tag) AS tag,
       coalesce(d.n, 0)::BIGINT AS delivered_n, coalesce(c.n, 0)::BIGINT AS counted_n,
       (coalesce(d.n, 0) - coalesce(c.n, 0))::BIGINT AS difference
FROM delivered d FULL JOIN counted c ON d.country = c.country AND d.tag = c.tag
WHERE coalesce(d.n, 0) <> coalesce(c.n, 0)"""

# The full count of every day's state, compared with that of the day before.
TAG_COUNT_CHANGES_SQL = PHOTO_CTES + f"""
, days AS (SELECT DISTINCT arrived_at::DATE AS day FROM photo_lines)
, states AS (
  SELECT d.day, p.line_id FROM days d JOIN parsed p ON p.arrived_at::DATE <= d.day
  WHERE p.photo_id IS NOT NULL AND p.photo_id <> ''
  QUALIFY row_number() OVER (PARTITION BY d.day, p.photo_id ORDER BY p.arrived_at DESC, p.line_id DESC) = 1
)
, tagged AS (SELECT s.day, g.country, unnest({split_tags('g.tags')}) AS tag FROM states s JOIN geocoded g USING (line_id))
, counts AS (SELECT day, country, tag, count(*) AS n FROM tagged GROUP BY ALL)
, keys AS (SELECT DISTINCT country, tag FROM counts)
, filled AS (
  SELECT d.day, k.country, k.tag, coalesce(c.n, 0) AS n
  FROM days d CROSS JOIN keys k LEFT JOIN counts c ON c.day = d.day AND c.country = k.country AND c.tag = k.tag
)
SELECT day, country, tag, change::BIGINT AS change, n::BIGINT AS n FROM (
  SELECT *, n - coalesce(lag(n) OVER (PARTITION BY country, tag ORDER BY day), 0) AS change FROM filled)
WHERE change <> 0"""
