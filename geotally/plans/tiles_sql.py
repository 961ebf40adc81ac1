"""DuckDB reference SQL of the map tiles."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES, split_tags
from geotally.plans.travel_sql import CURRENT_CTE

MAPPED_CTE = CURRENT_CTE + f"""
, mapped AS (
  SELECT photo_id, lon, lat, list_filter({split_tags('tags')}, lambda t: t <> '') AS tags
  FROM lenient WHERE line_id IN (SELECT line_id FROM current_lines) AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)"""

MAP_TILES_SQL = PHOTO_CTES + MAPPED_CTE + """
, placed AS (
  SELECT photo_id, tags, z::INTEGER AS zoom,
         least(floor((lon + 180) / 180 * pow(2, z)), pow(2, z + 1) - 1)::INTEGER AS x,
         least(floor((90 - lat) / 180 * pow(2, z)), pow(2, z) - 1)::INTEGER AS y
  FROM mapped, range(9) r(z)
)
, uses AS (
  SELECT zoom, x, y, tag, count(*) AS n FROM (SELECT zoom, x, y, unnest(tags) AS tag FROM placed) GROUP BY zoom, x, y, tag
  QUALIFY row_number() OVER (PARTITION BY zoom, x, y ORDER BY n DESC, tag) = 1
)
SELECT zoom, x, y, count(*)::BIGINT AS photos, any_value(u.tag) AS top_tag
FROM placed LEFT JOIN uses u USING (zoom, x, y) GROUP BY zoom, x, y"""
