"""Common table expressions shared by the DuckDB reference SQL of the queries.

The reference SQL restates each query independently of Spark, over the
input tables registered as views under their own names (``photo_lines``,
``corpus_lines``, ``country_boxes``, ``count_batches``).  Tests run it in
DuckDB and compare the rows with the Spark result.
"""

from __future__ import annotations

# Characters Java's String.trim() removes, as a DuckDB regular expression.
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
# The Java floating literal grammar.
JAVA_DOUBLE_RE = (
    r"'^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$'"
)


def java_double(x: str) -> str:
    """DuckDB expression: the Java-parsed double of text ``x``, or NULL."""
    t = f"regexp_replace({x}, {_TRIM}, '', 'g')"
    sign = f"(CASE WHEN {t} LIKE '-%' THEN -1.0 ELSE 1.0 END)"
    hex_int = f"regexp_extract({t}, '0[xX]([0-9a-fA-F]*)', 1)"
    hex_frac = f"regexp_extract({t}, '0[xX][0-9a-fA-F]*\\.([0-9a-fA-F]*)', 1)"
    hex_exp = f"CAST(regexp_extract({t}, '[pP]([+-]?[0-9]+)', 1) AS INTEGER)"
    hex_value = (
        f"{sign} * CAST(CAST('0x' || {hex_int} || {hex_frac} AS HUGEINT) AS DOUBLE)"
        f" / pow(16.0, length({hex_frac})) * pow(2.0, {hex_exp})"
    )
    return (
        f"(CASE WHEN NOT regexp_full_match({t}, {JAVA_DOUBLE_RE}) THEN NULL "
        f"WHEN {t} LIKE '%NaN' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {t} LIKE '%Infinity' THEN {sign} * CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?0[xX].*') THEN {hex_value} "
        f"ELSE CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) END)"
    )


def split_tags(x: str) -> str:
    """DuckDB expression: Java ``split(",")`` of ``x`` as a list."""
    return f"(CASE WHEN regexp_full_match({x}, ',+') THEN []::VARCHAR[] ELSE string_split(rtrim({x}, ','), ',') END)"


def decimal_integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


PARSED_CTE = f"""
parsed AS (
  SELECT line_id, source_file, arrived_at, value, len(f) AS n_fields,
         f[1] AS photo_id, f[2] AS owner, f[4] AS taken_raw, f[5] AS uploaded_raw,
         f[9] AS tags, f[11] AS lon_raw, f[12] AS lat_raw
  FROM (SELECT *, CASE WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS f
        FROM photo_lines)
),
numbered AS (
  SELECT *, CASE WHEN n_fields >= 12 THEN {java_double('lon_raw')} END AS lon,
            CASE WHEN n_fields >= 12 THEN {java_double('lat_raw')} END AS lat
  FROM parsed
),
lenient AS (
  SELECT * FROM numbered WHERE n_fields >= 12 AND lon IS NOT NULL AND lat IS NOT NULL
),
guarded AS (
  SELECT * FROM lenient WHERE tags <> '' AND lon_raw <> '' AND lat_raw <> ''
)"""

# Every (point, containing box) pair and each point's nearest box.
GEOCODE_CTE = """
hits AS (
  SELECT p.line_id, b.country_id, b.country,
         sqrt((b.centre_lat - p.lat) * (b.centre_lat - p.lat)
              + (b.centre_lon - p.lon) * (b.centre_lon - p.lon)) AS distance
  FROM lenient p JOIN country_boxes b
    ON p.lat BETWEEN b.min_lat AND b.max_lat AND p.lon BETWEEN b.min_lon AND b.max_lon
),
best AS (
  SELECT line_id, country_id, country, distance FROM hits
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY distance, country_id) = 1
),
located AS (
  SELECT n.*, b.country_id, b.country FROM numbered n LEFT JOIN best b USING (line_id)
),
geocoded AS (
  SELECT l.*, b.country_id, b.country FROM lenient l JOIN best b USING (line_id)
)"""

PAIRS_CTE = f"""
lenient_pairs AS (
  SELECT line_id, source_file, arrived_at, owner, uploaded_raw, taken_raw, country, unnest(t) AS tag, unnest(range(len(t))) AS pos
  FROM (SELECT *, {split_tags('tags')} AS t FROM geocoded)
),
guarded_pairs AS (
  SELECT line_id, source_file, owner, country, unnest(t) AS tag, unnest(range(len(t))) AS pos
  FROM (SELECT g.*, {split_tags('g.tags')} AS t FROM geocoded g WHERE g.tags <> '' AND g.lon_raw <> '' AND g.lat_raw <> '')
)"""

PHOTO_CTES = "WITH " + ",".join([PARSED_CTE, GEOCODE_CTE, PAIRS_CTE]) + "\n"

WORDS_CTE = r"""WITH words AS (
  SELECT line_id, volume, unnest(w) AS word, unnest(range(len(w))) AS pos
  FROM (SELECT *, regexp_extract_all(value, '[^ \t\n\r\f]+') AS w FROM corpus_lines)
)
"""
