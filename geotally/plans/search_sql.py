"""DuckDB reference SQL of the corpus index and the collocations."""

from __future__ import annotations

from geotally.plans.sql_common import WORDS_CTE

_NORMAL_CTE = WORDS_CTE + r"""
, normal AS (
  SELECT * FROM (SELECT line_id, volume, pos, regexp_replace(lower(word), '^\p{P}+|\p{P}+$', '', 'g') AS word FROM words)
  WHERE word <> ''
)"""

CORPUS_INDEX_SQL = _NORMAL_CTE + """
SELECT word, line_id, volume, list(pos::INTEGER ORDER BY pos) AS positions FROM normal GROUP BY word, line_id, volume"""

COLLOCATIONS_SQL = _NORMAL_CTE + """
, pairs AS (
  SELECT * FROM (SELECT word AS first, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS second FROM normal)
  WHERE second IS NOT NULL
)
, counts AS (SELECT first, second, count(*) AS n FROM pairs GROUP BY first, second)
SELECT first, second, n::BIGINT AS n,
       n::DOUBLE * (SELECT count(*) FROM pairs) / (f.as_first::DOUBLE * s.as_second) AS lift
FROM counts
JOIN (SELECT first, count(*) AS as_first FROM pairs GROUP BY first) f USING (first)
JOIN (SELECT second, count(*) AS as_second FROM pairs GROUP BY second) s USING (second)
WHERE n >= 5"""
