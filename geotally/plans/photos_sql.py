"""DuckDB reference SQL for the photo-line queries of :mod:`geotally.plans.photos`."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES, decimal_integer, split_tags

PARSED_FIELDS_SQL = PHOTO_CTES + """
SELECT line_id, n_fields, photo_id, owner, uploaded_raw, tags, lon_raw, lat_raw FROM parsed"""

TAG_PIECES_SQL = PHOTO_CTES + f"""
SELECT line_id, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS tag
FROM (SELECT line_id, {split_tags('tags')} AS t FROM parsed WHERE tags IS NOT NULL)"""

LENIENT_LINES_SQL = PHOTO_CTES + "SELECT line_id, tags, lon, lat FROM lenient"

GUARDED_LINES_SQL = PHOTO_CTES + "SELECT line_id, tags, lon, lat FROM guarded"

GUARDED_FAILURES_SQL = PHOTO_CTES + """
SELECT line_id, reason FROM (
  SELECT line_id,
         CASE WHEN n_fields < 9 THEN 'short'
              WHEN n_fields < 12 AND tags <> '' THEN 'no_coordinates'
              WHEN n_fields >= 12 AND tags <> '' AND lon_raw <> '' AND lat_raw <> ''
                   AND (lon IS NULL OR lat IS NULL) THEN 'bad_number' END AS reason
  FROM numbered) WHERE reason IS NOT NULL"""

NEAREST_BOX_SQL = PHOTO_CTES + """
SELECT l.line_id, l.lon, l.lat, b.country_id, b.country FROM lenient l LEFT JOIN best b USING (line_id)"""

CONTAINING_BOXES_SQL = PHOTO_CTES + "SELECT line_id, country_id, country, distance FROM hits"

COUNTRY_TAG_PAIRS_SQL = PHOTO_CTES + "SELECT line_id, pos::INTEGER AS pos, country, tag FROM lenient_pairs"

COUNTRY_TAG_COUNTS_SQL = PHOTO_CTES + """
SELECT country, tag, count(*)::BIGINT AS n FROM lenient_pairs GROUP BY country, tag"""

TOP_TAGS_PER_COUNTRY_SQL = PHOTO_CTES + """
SELECT country, tag, n, rank FROM (
  SELECT country, tag, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM lenient_pairs GROUP BY country, tag) WHERE rank <= 8"""

GUARDED_TOP_TAGS_PER_COUNTRY_SQL = PHOTO_CTES + """
SELECT country, tag, n, rank FROM (
  SELECT country, tag, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM guarded_pairs GROUP BY country, tag) WHERE rank <= 8"""

SHARD_TOP_TAGS_SQL = PHOTO_CTES + """
SELECT shard, country, tag, n, rank FROM (
  SELECT source_file AS shard, country, tag, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY source_file, country ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM guarded_pairs GROUP BY source_file, country, tag) WHERE rank <= 8"""

SHARD_PRUNED_TOP_TAGS_SQL = PHOTO_CTES + """
, kept AS (
  SELECT * FROM (
    SELECT source_file, country, tag, count(*) AS n,
           row_number() OVER (PARTITION BY source_file, country ORDER BY count(*) DESC, tag) AS r
    FROM guarded_pairs GROUP BY source_file, country, tag) WHERE r <= 8
)
SELECT country, tag, n, rank FROM (
  SELECT country, tag, sum(n)::BIGINT AS n,
         (row_number() OVER (PARTITION BY country ORDER BY sum(n) DESC, tag))::BIGINT AS rank
  FROM kept GROUP BY country, tag) WHERE rank <= 8"""

GLOBAL_TOP_TAGS_SQL = PHOTO_CTES + """
SELECT tag, n, countries, rank FROM (
  SELECT tag, count(*)::BIGINT AS n, count(DISTINCT country)::BIGINT AS countries,
         (row_number() OVER (ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM lenient_pairs GROUP BY tag) WHERE rank <= 20"""

TAG_COUNTRY_SPREAD_SQL = PHOTO_CTES + """
, per AS (SELECT tag, country, count(*) AS c FROM lenient_pairs GROUP BY tag, country)
SELECT tag, sum(c)::BIGINT AS n, count(*)::BIGINT AS countries,
       arg_min(country, (-c, country)) AS top_country,
       (max(c) / sum(c))::DOUBLE AS top_share
FROM per GROUP BY tag"""

TOP_TAGS_BY_UPLOADERS_SQL = PHOTO_CTES + """
SELECT country, tag, owners, n, rank FROM (
  SELECT country, tag, count(DISTINCT owner)::BIGINT AS owners, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT owner) DESC, count(*) DESC, tag))::BIGINT AS rank
  FROM lenient_pairs GROUP BY country, tag) WHERE rank <= 8"""

DAILY_TAG_COUNTS_SQL = PHOTO_CTES + f"""
SELECT day, country, tag, count(*)::BIGINT AS n FROM (
  SELECT country, tag, CAST(to_timestamp({decimal_integer('uploaded_raw')}) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM lenient_pairs) WHERE day IS NOT NULL GROUP BY day, country, tag"""

MONTHLY_COUNTRY_LINES_SQL = PHOTO_CTES + """
SELECT country, month, count(*)::BIGINT AS lines FROM (
  SELECT country,
         CASE WHEN regexp_full_match(taken_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
                   AND substr(taken_raw, 1, 4) <> '0000'
                   AND try_strptime(substr(taken_raw, 1, 10), '%Y-%m-%d') IS NOT NULL
              THEN substr(taken_raw, 1, 7) END AS month
  FROM geocoded) GROUP BY country, month"""

COUNTRY_LINE_COUNTS_SQL = PHOTO_CTES + """
SELECT country, count(*)::BIGINT AS lines, count(DISTINCT photo_id)::BIGINT AS photos,
       count(DISTINCT owner)::BIGINT AS owners, count(*) FILTER (WHERE tags <> '')::BIGINT AS tagged_lines
FROM geocoded GROUP BY country"""

OWNER_ACTIVITY_SQL = PHOTO_CTES + """
SELECT owner, count(*)::BIGINT AS lines, count(DISTINCT photo_id)::BIGINT AS photos,
       count(DISTINCT country)::BIGINT AS countries,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM located WHERE owner IS NOT NULL AND owner <> '' GROUP BY owner"""

TAG_JOB_COUNTERS_SQL = PHOTO_CTES + """
SELECT (SELECT count(*) FROM photo_lines)::BIGINT AS input_lines,
       (SELECT count(*) FROM geocoded)::BIGINT AS kept_lines,
       (SELECT count(*) FROM lenient_pairs)::BIGINT AS emitted_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT source_file, country, tag FROM lenient_pairs))::BIGINT AS partial_rows,
       (SELECT count(*) FROM (SELECT DISTINCT country, tag FROM lenient_pairs))::BIGINT AS groups"""

TAG_PAIR_LINE_COUNTS_SQL = PHOTO_CTES + f"""
, line_tags AS (
  SELECT line_id, country, list_distinct(list_filter({split_tags('tags')}, lambda x: x <> '')) AS t FROM geocoded
),
pairs AS (
  SELECT l.country, a.tag_a, b.tag_b FROM line_tags l,
         unnest(l.t) AS a(tag_a), unnest(l.t) AS b(tag_b)
  WHERE a.tag_a < b.tag_b
)
SELECT country, tag_a, tag_b, count(*)::BIGINT AS lines FROM pairs
GROUP BY country, tag_a, tag_b HAVING count(*) >= 5"""

OWNER_TOP_TAGS_SQL = PHOTO_CTES + """
SELECT owner, tag, n, rank FROM (
  SELECT owner, tag, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY owner ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM lenient_pairs WHERE owner IS NOT NULL AND owner <> '' GROUP BY owner, tag) WHERE rank <= 8"""

TAG_MONTHLY_TREND_SQL = PHOTO_CTES + """
, monthly AS (
  SELECT country, tag, month, count(*)::BIGINT AS n FROM (
    SELECT country, tag,
           CASE WHEN regexp_full_match(taken_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
                     AND substr(taken_raw, 1, 4) <> '0000'
                     AND try_strptime(substr(taken_raw, 1, 10), '%Y-%m-%d') IS NOT NULL
                THEN substr(taken_raw, 1, 7) END AS month
    FROM lenient_pairs) WHERE month IS NOT NULL GROUP BY country, tag, month
)
SELECT m.country, m.tag, m.month, m.n, coalesce(p.n, 0)::BIGINT AS prev_n, (m.n - coalesce(p.n, 0))::BIGINT AS change
FROM monthly m LEFT JOIN monthly p
  ON p.country = m.country AND p.tag = m.tag
 AND strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.month"""

OWNER_COUNTRY_TOP_TAGS_SQL = PHOTO_CTES + """
SELECT owner, country, tag, n, rank FROM (
  SELECT owner, country, tag, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY owner, country ORDER BY count(*) DESC, tag))::BIGINT AS rank
  FROM lenient_pairs WHERE owner IS NOT NULL AND owner <> '' GROUP BY owner, country, tag) WHERE rank <= 8"""
