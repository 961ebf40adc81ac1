"""DuckDB reference SQL of the hotspots and the nearest photos, by comparing all photos with all."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES
from geotally.plans.tiles_sql import MAPPED_CTE

HOTSPOTS_SQL = PHOTO_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + MAPPED_CTE + """
, near AS (
  SELECT a.photo_id AS a, b.photo_id AS b FROM mapped a JOIN mapped b
    ON b.lat BETWEEN a.lat - 0.011 AND a.lat + 0.011 AND sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) <= 0.01
)
, dense AS (SELECT a AS photo_id FROM near GROUP BY a HAVING count(*) >= 5)
, links AS (SELECT a, b FROM near WHERE a IN (FROM dense) AND b IN (FROM dense))
, reached(photo_id, start) AS (
  SELECT photo_id, photo_id FROM dense
  UNION
  SELECT l.b, r.start FROM reached r JOIN links l ON l.a = r.photo_id WHERE r.start < l.b
)
, members AS (SELECT photo_id, min(start) AS hotspot FROM reached GROUP BY photo_id)
, uses AS (
  SELECT hotspot, tag FROM (SELECT hotspot, unnest(tags) AS tag FROM members JOIN mapped USING (photo_id)) GROUP BY hotspot, tag
  QUALIFY row_number() OVER (PARTITION BY hotspot ORDER BY count(*) DESC, tag) = 1
)
SELECT hotspot, count(*)::BIGINT AS photos, avg(lon) AS lon, avg(lat) AS lat, any_value(u.tag) AS top_tag
FROM members JOIN mapped USING (photo_id) LEFT JOIN uses u USING (hotspot) GROUP BY hotspot"""

NEAREST_PHOTOS_SQL = PHOTO_CTES + MAPPED_CTE + """
SELECT a.photo_id, (row_number() OVER w)::BIGINT AS rank, b.photo_id AS neighbour_id,
       sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)) AS distance
FROM mapped a JOIN mapped b ON len(a.tags) = 0 AND len(b.tags) > 0
WINDOW w AS (PARTITION BY a.photo_id ORDER BY sqrt(pow(a.lat - b.lat, 2) + pow(a.lon - b.lon, 2)), b.photo_id)
QUALIFY row_number() OVER w <= 5"""
