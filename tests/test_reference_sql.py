"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import tempfile

import pytest

from compare import assert_same_rows, table_folder
from geotally.plans import (
    batches,
    batches_sql,
    corpus,
    corpus_sql,
    corrections,
    corrections_sql,
    jobs,
    jobs_sql,
    photos,
    photos_sql,
    places,
    places_sql,
    quality,
    quality_sql,
    search,
    search_sql,
    tiles,
    tiles_sql,
    travel,
    travel_sql,
    upsert,
)
from geotally.plans.cooccurrence import tag_pair_counts
from geotally.sources import tables


def photo_feed_ingest_job(spark, folder):
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    tables.photo_lines(spark, folder).write.json(feed, timestampFormat=jobs.FEED_TIME_FORMAT)
    return jobs.photo_feed_ingest_job(spark, feed, tables.table_path(folder, "country_boxes"))


CASES = [
    (photos.photo_tsv_parse, photos_sql.PARSED_FIELDS_SQL),
    (photos.explode_tags, photos_sql.TAG_PIECES_SQL),
    (photos.photo_lenient_filter, photos_sql.LENIENT_LINES_SQL),
    (photos.photo_guarded_filter, photos_sql.GUARDED_LINES_SQL),
    (photos.guarded_failure_lines, photos_sql.GUARDED_FAILURES_SQL),
    (photos.reverse_geocode, photos_sql.NEAREST_BOX_SQL),
    (photos.bbox_join, photos_sql.CONTAINING_BOXES_SQL),
    (photos.country_tag_pairs, photos_sql.COUNTRY_TAG_PAIRS_SQL),
    (photos.country_tag_count, photos_sql.COUNTRY_TAG_COUNTS_SQL),
    (photos.top_tags, photos_sql.TOP_TAGS_PER_COUNTRY_SQL),
    (photos.top_tags_guarded, photos_sql.GUARDED_TOP_TAGS_PER_COUNTRY_SQL),
    (photos.shard_top_tags, photos_sql.SHARD_TOP_TAGS_SQL),
    (photos.top_tags_shard_pruned, photos_sql.SHARD_PRUNED_TOP_TAGS_SQL),
    (photos.global_top_tags, photos_sql.GLOBAL_TOP_TAGS_SQL),
    (photos.tag_country_spread, photos_sql.TAG_COUNTRY_SPREAD_SQL),
    (photos.top_tags_by_uploaders, photos_sql.TOP_TAGS_BY_UPLOADERS_SQL),
    (photos.daily_tag_counts, photos_sql.DAILY_TAG_COUNTS_SQL),
    (photos.monthly_country_photo_counts, photos_sql.MONTHLY_COUNTRY_LINES_SQL),
    (photos.country_photo_counts, photos_sql.COUNTRY_LINE_COUNTS_SQL),
    (photos.owner_activity, photos_sql.OWNER_ACTIVITY_SQL),
    (photos.tag_job_counters, photos_sql.TAG_JOB_COUNTERS_SQL),
    (photos.owner_top_tags, photos_sql.OWNER_TOP_TAGS_SQL),
    (photos.owner_country_top_tags, photos_sql.OWNER_COUNTRY_TOP_TAGS_SQL),
    (photos.tag_monthly_trend, photos_sql.TAG_MONTHLY_TREND_SQL),
    (tag_pair_counts, photos_sql.TAG_PAIR_LINE_COUNTS_SQL),
    (quality.malformed_line_report, quality_sql.LINE_DEFECTS_BY_FILE_SQL),
    (quality.photo_quarantine, quality_sql.QUARANTINED_LINES_SQL),
    (quality.duplicate_photo_report, quality_sql.REPEATED_PHOTO_IDS_SQL),
    (quality.photo_dedup, quality_sql.LATEST_LINE_PER_PHOTO_SQL),
    (quality.top_tags_dedup, quality_sql.DEDUPED_TOP_TAGS_SQL),
    (quality.late_arrival_report, quality_sql.LATE_ARRIVALS_BY_DAY_SQL),
    (quality.unmatched_points_by_cell, quality_sql.UNMATCHED_POINT_CELLS_SQL),
    (quality.ambiguous_points_summary, quality_sql.AMBIGUOUS_POINTS_SQL),
    (quality.box_overlap_pairs, quality_sql.BOX_OVERLAPS_SQL),
    (quality.box_quality_report, quality_sql.BOX_DEFECTS_SQL),
    (corpus.tokenize_lines, corpus_sql.LINE_WORDS_SQL),
    (corpus.word_count, corpus_sql.WORD_COUNTS_SQL),
    (corpus.word_counts_by_volume, corpus_sql.VOLUME_WORD_COUNTS_SQL),
    (corpus.top_words, corpus_sql.TOP_WORDS_SQL),
    (corpus.top_words_per_volume, corpus_sql.TOP_WORDS_PER_VOLUME_SQL),
    (corpus.normalized_word_count, corpus_sql.NORMALIZED_WORD_COUNTS_SQL),
    (corpus.corpus_job_counters, corpus_sql.CORPUS_COUNTERS_SQL),
    (batches.merge_partial_counts, batches_sql.PARTIAL_COUNT_TOTALS_SQL),
    (batches.country_lookup, batches_sql.DELIVERED_CODE_LOOKUP_SQL),
    (jobs.staged_counts_rank_job, batches_sql.LATEST_DELIVERY_TOP_TAGS_SQL),
    (jobs.country_tag_counts_sharded_export, photos_sql.COUNTRY_TAG_COUNTS_SQL),
    (photo_feed_ingest_job, jobs_sql.TYPED_PHOTOS_SQL),
    (upsert.count_batches_upsert, batches_sql.FIRST_DELIVERY_TOTALS_SQL),
    (corrections.delivered_counts_audit_job, corrections_sql.COUNT_DIFFERENCES_SQL),
    (corrections.tag_count_changes_job, corrections_sql.TAG_COUNT_CHANGES_SQL),
    (travel.country_travel_flows_job, travel_sql.COUNTRY_MOVES_SQL),
    (travel.owner_trips, travel_sql.OWNER_TRIPS_SQL),
    (tiles.photo_map_tiles_job, tiles_sql.MAP_TILES_SQL),
    (search.corpus_index_job, search_sql.CORPUS_INDEX_SQL),
    (search.word_collocations_job, search_sql.COLLOCATIONS_SQL),
    (places.photo_hotspots, places_sql.HOTSPOTS_SQL),
    (places.nearest_photos, places_sql.NEAREST_PHOTOS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, name):
    folder = table_folder(name)
    assert_same_rows(query(spark, folder), folder, sql)
