"""DuckDB reference SQL for the data-quality queries of :mod:`geotally.plans.quality`."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES, decimal_integer, split_tags

_CATEGORY = """
  CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 9 THEN 'short' WHEN n_fields < 12 THEN 'no_coordinates'
       WHEN lon_raw = '' OR lat_raw = '' THEN 'empty_coordinate' WHEN lon IS NULL OR lat IS NULL THEN 'bad_number'
       WHEN country IS NULL THEN 'no_country' ELSE 'ok' END"""

LINE_DEFECTS_BY_FILE_SQL = PHOTO_CTES + f"""
SELECT source_file, category, count(*)::BIGINT AS lines FROM (SELECT source_file, {_CATEGORY} AS category FROM located)
GROUP BY source_file, category"""

QUARANTINED_LINES_SQL = PHOTO_CTES + f"""
SELECT line_id, source_file, arrived_at, reason, value FROM (
  SELECT line_id, source_file, arrived_at, {_CATEGORY} AS reason, value FROM located) WHERE reason <> 'ok'"""

REPEATED_PHOTO_IDS_SQL = PHOTO_CTES + """
SELECT photo_id, count(*)::BIGINT AS lines, count(DISTINCT value)::BIGINT AS distinct_values,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM parsed WHERE photo_id IS NOT NULL AND photo_id <> '' GROUP BY photo_id HAVING count(*) >= 2"""

LATEST_LINE_PER_PHOTO_SQL = PHOTO_CTES + """
SELECT photo_id, line_id, source_file, arrived_at, value FROM parsed
WHERE photo_id IS NOT NULL AND photo_id <> ''
QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY arrived_at DESC, line_id DESC) = 1"""

DEDUPED_TOP_TAGS_SQL = PHOTO_CTES + f"""
, latest AS (
  SELECT line_id FROM parsed WHERE photo_id IS NOT NULL AND photo_id <> ''
  QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY arrived_at DESC, line_id DESC) = 1
),
pairs AS (
  SELECT country, unnest({split_tags('tags')}) AS tag FROM geocoded WHERE line_id IN (SELECT line_id FROM latest)
)
SELECT country, tag, n, rank FROM (
  SELECT country, tag, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM pairs GROUP BY country, tag) WHERE rank <= 8"""

LATE_ARRIVALS_BY_DAY_SQL = PHOTO_CTES + f"""
, d AS (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(arrived_at) - {decimal_integer('uploaded_raw')}::HUGEINT * 1000000) AS delay_us
  FROM parsed WHERE {decimal_integer('uploaded_raw')} IS NOT NULL
)
SELECT day, count(*)::BIGINT AS lines, count(*) FILTER (WHERE delay_us > 86400000000)::BIGINT AS late_lines,
       (max(delay_us)::DOUBLE / 3600000000.0) AS max_delay_hours
FROM d GROUP BY day"""

UNMATCHED_POINT_CELLS_SQL = PHOTO_CTES + """
SELECT CAST(floor(lon / 10) AS INTEGER) AS cell_lon, CAST(floor(lat / 10) AS INTEGER) AS cell_lat, count(*)::BIGINT AS points
FROM (SELECT l.lon, l.lat FROM lenient l LEFT JOIN best b USING (line_id)
      WHERE b.country IS NULL AND isfinite(l.lon) AND isfinite(l.lat))
GROUP BY 1, 2"""

AMBIGUOUS_POINTS_SQL = PHOTO_CTES + """
, ranked AS (
  SELECT line_id, country, distance,
         row_number() OVER (PARTITION BY line_id ORDER BY distance, country_id) AS r,
         count(*) OVER (PARTITION BY line_id) AS containing
  FROM hits
),
pairs AS (
  SELECT a.country, b.country AS runner_up, a.distance = b.distance AS tie
  FROM ranked a JOIN ranked b ON a.line_id = b.line_id AND a.r = 1 AND b.r = 2
)
SELECT country, runner_up, count(*)::BIGINT AS points, count(*) FILTER (WHERE tie)::BIGINT AS ties
FROM pairs GROUP BY country, runner_up"""

BOX_OVERLAPS_SQL = """
SELECT a.country_id AS id_a, b.country_id AS id_b,
       least(a.max_lon, b.max_lon) - greatest(a.min_lon, b.min_lon) AS lon_span,
       least(a.max_lat, b.max_lat) - greatest(a.min_lat, b.min_lat) AS lat_span
FROM country_boxes a JOIN country_boxes b ON a.country_id < b.country_id
WHERE a.min_lon <= a.max_lon AND a.min_lat <= a.max_lat AND b.min_lon <= b.max_lon AND b.min_lat <= b.max_lat
  AND greatest(a.min_lon, b.min_lon) <= least(a.max_lon, b.max_lon)
  AND greatest(a.min_lat, b.min_lat) <= least(a.max_lat, b.max_lat)"""

BOX_DEFECTS_SQL = f"""
WITH pairs AS ({BOX_OVERLAPS_SQL}),
degree AS (SELECT id, count(*) AS overlaps FROM (SELECT id_a AS id FROM pairs UNION ALL SELECT id_b FROM pairs) GROUP BY id)
SELECT country_id, country,
       (min_lon > max_lon OR min_lat > max_lat) AS inverted,
       (min_lon = max_lon AND min_lat = max_lat) AS point_box,
       (centre_lat BETWEEN min_lat AND max_lat AND centre_lon BETWEEN min_lon AND max_lon) AS centre_inside,
       coalesce(d.overlaps, 0)::INTEGER AS overlaps,
       CASE WHEN NOT (min_lon > max_lon OR min_lat > max_lat) THEN (max_lon - min_lon) * (max_lat - min_lat) END AS area
FROM country_boxes LEFT JOIN degree d ON d.id = country_id"""
