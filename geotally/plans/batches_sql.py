"""DuckDB reference SQL for the delivered-batch queries."""

from __future__ import annotations

PARTIAL_COUNT_TOTALS_SQL = """
SELECT country, tag, sum(n)::BIGINT AS n FROM count_batches GROUP BY country, tag"""

DELIVERED_CODE_LOOKUP_SQL = """
SELECT c.country, b.country_id, b.min_lon, b.min_lat, b.max_lon, b.max_lat, b.centre_lon, b.centre_lat
FROM (SELECT DISTINCT country FROM count_batches WHERE country IS NOT NULL) c
LEFT JOIN country_boxes b ON b.country = c.country"""

LATEST_DELIVERY_TOP_TAGS_SQL = """
WITH latest AS (SELECT batch_id, max(delivered_at) AS delivered_at FROM count_batches GROUP BY batch_id),
kept AS (SELECT c.* FROM count_batches c JOIN latest USING (batch_id, delivered_at) WHERE c.country IS NOT NULL)
SELECT country, tag, n, rank FROM (
  SELECT country, tag, sum(n)::BIGINT AS n,
         (row_number() OVER (PARTITION BY country ORDER BY sum(n) DESC, tag))::BIGINT AS rank
  FROM kept GROUP BY country, tag) WHERE rank <= 8"""

FIRST_DELIVERY_TOTALS_SQL = """
WITH earliest AS (SELECT batch_id, min(delivered_at) AS delivered_at FROM count_batches GROUP BY batch_id),
kept AS (SELECT c.* FROM count_batches c JOIN earliest USING (batch_id, delivered_at) WHERE c.country IS NOT NULL)
SELECT country, tag, sum(n)::BIGINT AS n, max(batch_id) AS last_batch_id, max(delivered_at) AS updated_at
FROM kept GROUP BY country, tag"""
