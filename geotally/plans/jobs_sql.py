"""DuckDB reference SQL for the file-writing jobs of :mod:`geotally.plans.jobs`."""

from __future__ import annotations

from geotally.plans.sql_common import PHOTO_CTES, decimal_integer, split_tags

TYPED_PHOTOS_SQL = PHOTO_CTES + f"""
SELECT line_id, {decimal_integer('photo_id')} AS photo_id, owner,
       to_timestamp({decimal_integer('uploaded_raw')}) AS uploaded_at,
       {split_tags('tags')} AS tags, lon, lat, country, source_file, arrived_at
FROM located WHERE n_fields >= 12"""
