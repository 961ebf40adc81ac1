"""DuckDB reference SQL for the corpus queries of :mod:`geotally.plans.corpus`."""

from __future__ import annotations

from geotally.plans.sql_common import WORDS_CTE

LINE_WORDS_SQL = WORDS_CTE + "SELECT line_id, volume, pos::INTEGER AS pos, word FROM words"

WORD_COUNTS_SQL = WORDS_CTE + "SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word"

VOLUME_WORD_COUNTS_SQL = WORDS_CTE + "SELECT volume, word, count(*)::BIGINT AS n FROM words GROUP BY volume, word"

TOP_WORDS_SQL = WORDS_CTE + """
SELECT word, n, rank FROM (
  SELECT word, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY count(*) DESC, word))::BIGINT AS rank
  FROM words GROUP BY word) WHERE rank <= 10"""

TOP_WORDS_PER_VOLUME_SQL = WORDS_CTE + """
SELECT volume, word, n, rank FROM (
  SELECT volume, word, count(*)::BIGINT AS n,
         (row_number() OVER (PARTITION BY volume ORDER BY count(*) DESC, word))::BIGINT AS rank
  FROM words GROUP BY volume, word) WHERE rank <= 10"""

NORMALIZED_WORD_COUNTS_SQL = WORDS_CTE + r"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT regexp_replace(lower(word), '^\p{P}+|\p{P}+$', '', 'g') AS word FROM words) WHERE word <> ''
GROUP BY word"""

CORPUS_COUNTERS_SQL = WORDS_CTE + """
SELECT *, CASE WHEN partial_rows > 0 THEN emitted_words / partial_rows END::DOUBLE AS combine_ratio FROM (
  SELECT (SELECT count(*) FROM corpus_lines)::BIGINT AS input_lines,
         (SELECT count(*) FROM words)::BIGINT AS emitted_words,
         (SELECT count(*) FROM (SELECT DISTINCT volume, word FROM words))::BIGINT AS partial_rows,
         (SELECT count(DISTINCT word) FROM words)::BIGINT AS groups)"""
