"""DuckDB reference SQL of the repeated lines in the feed."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES

REPEATED_LINES_SQL = PHOTO_CTES + """
SELECT b.line_id, b.photo_id, a.line_id AS first_line_id,
       (epoch_us(b.arrived_at) - epoch_us(a.arrived_at)) / 1e6 AS delay_seconds, a.value <> b.value AS changed
FROM parsed a JOIN parsed b ON a.photo_id = b.photo_id AND a.photo_id <> '' AND (a.arrived_at, a.line_id) < (b.arrived_at, b.line_id)
  AND b.arrived_at - a.arrived_at <= INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY b.line_id ORDER BY a.arrived_at, a.line_id) = 1"""
