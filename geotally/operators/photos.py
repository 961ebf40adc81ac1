"""Parsing and validation of raw geotagged photo lines.

A photo line is tab-separated with no header or quoting.  By position,
field 0 is the photo id, 1 the owner, 3 the date taken, 4 the upload time
(epoch seconds), 8 the comma-separated tags, 10 the longitude and 11 the
latitude.  Two validation policies exist:

* **lenient** (plain counting and ranking jobs): keep lines with at least 12
  fields and two readable coordinates; empty tags are kept and count as the
  tag ``''``;
* **guarded** (combiner jobs): also require non-empty tags and coordinates;
  in ``fail`` mode an unreadable line stops the job instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions import parse_java_double, split_tags, split_tsv, tsv_field_count

# Zero-based positions of the fields the jobs read.
PHOTO_ID, OWNER, TAKEN, UPLOADED, TAGS, LON, LAT = 0, 1, 3, 4, 8, 10, 11

PARSED_COLUMNS = [
    "n_fields",
    "photo_id",
    "owner",
    "taken_raw",
    "uploaded_raw",
    "tags",
    "lon_raw",
    "lat_raw",
    "lon",
    "lat",
]

ON_MALFORMED = ("drop", "fail")


def parse_photo_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the positional fields of each line, keeping every input column and row.

    ``n_fields`` counts the fields left after trailing empty ones are
    removed (a blank line has 0).  A field at position ``n_fields`` or more is
    null; an empty field before the last non-empty one is ``''``.  ``lon``
    and ``lat`` are the coordinates parsed as Java numbers for lines with 12
    or more fields, null otherwise (NaN and infinities kept).
    """
    # The split is computed once in a projection; the fields then come out
    # of a one-row generator over it.  Filters on the fields stay above the
    # generator instead of being pushed down as copies of the split, so each
    # line is split, and each coordinate parsed, exactly once, all inside
    # whole-stage code generation.
    f = F.col("_fields")
    n = tsv_field_count(f)

    def field(i: int) -> Column:
        return F.when(n > i, F.get(f, i))

    fields = F.struct(
        n.cast("int").alias("n_fields"),
        field(PHOTO_ID).alias("photo_id"),
        field(OWNER).alias("owner"),
        field(TAKEN).alias("taken_raw"),
        field(UPLOADED).alias("uploaded_raw"),
        field(TAGS).alias("tags"),
        field(LON).alias("lon_raw"),
        field(LAT).alias("lat_raw"),
        F.when(n >= 12, parse_java_double(F.get(f, LON))).alias("lon"),
        F.when(n >= 12, parse_java_double(F.get(f, LAT))).alias("lat"),
    )
    split = lines.withColumn("_fields", split_tsv(F.col(value_col)))
    return split.select(*[F.col(c) for c in lines.columns], F.inline(F.array(fields)))


def lenient_condition() -> Column:
    """Lines with at least 12 fields and two coordinates that are numbers."""
    return F.col("lon").isNotNull() & F.col("lat").isNotNull()


def with_coordinates(parsed: DataFrame) -> DataFrame:
    """``parsed`` with ``lon`` and ``lat`` (already there for :func:`parse_photo_lines` output)."""
    if "lon" in parsed.columns and "lat" in parsed.columns:
        return parsed
    full = F.col("n_fields") >= 12
    return parsed.withColumn("lon", F.when(full, parse_java_double(F.col("lon_raw")))).withColumn(
        "lat", F.when(full, parse_java_double(F.col("lat_raw")))
    )


def lenient_lines(parsed: DataFrame) -> DataFrame:
    """Keep the lines of the lenient policy (with their ``lon`` and ``lat``).

    NaN and infinite coordinates are kept as values; they lie in no box.
    """
    return with_coordinates(parsed.where(lenient_condition()))


def guarded_failure_reason() -> Column:
    """Why a guarded job in fail mode would stop on a line, or null when it would not.

    ``short``: fewer than 9 fields.  ``no_coordinates``: 9 to 11 fields with
    tags present.  ``bad_number``: tags and both coordinates present but a
    coordinate is not a number.  Lines with empty tags or an empty
    coordinate are dropped silently and have no reason.
    """
    m = F.col("n_fields")
    present = (F.col("tags") != "") & (F.col("lon_raw") != "") & (F.col("lat_raw") != "")
    numeric = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return (
        F.when(m < 9, F.lit("short"))
        .when((m < 12) & (F.col("tags") != ""), F.lit("no_coordinates"))
        .when((m >= 12) & present & ~numeric, F.lit("bad_number"))
    )


def guarded_condition() -> Column:
    """Lines of the guarded policy: 12 or more fields, tags and coordinates present and numeric."""
    return (
        (F.col("tags") != "")
        & (F.col("lon_raw") != "")
        & (F.col("lat_raw") != "")
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
    )


def guarded_lines(parsed: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Keep the lines of the guarded policy (with their ``lon`` and ``lat``).

    With ``on_malformed='fail'`` the query raises an error as soon as it
    meets a line that :func:`guarded_failure_reason` rejects; the check is a
    single ordered ``CASE`` inside the filter, so the optimizer cannot prune
    it away.  With ``'drop'`` such lines are skipped.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")
    if on_malformed == "drop":
        keep = guarded_condition()
    else:
        reason = guarded_failure_reason()
        keep = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit("unreadable photo line ("), reason, F.lit(")"))),
        ).otherwise(guarded_condition())
    return with_coordinates(parsed.where(keep))


def guarded_failures(parsed: DataFrame) -> DataFrame:
    """The parsed lines that stop a guarded job in fail mode, with ``reason``."""
    return parsed.withColumn("reason", guarded_failure_reason()).where(F.col("reason").isNotNull())


def explode_tags(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    """One row per tag piece with its zero-based ``pos``; null tags give no rows.

    Split rules are those of Java's ``split(",")``: ``''`` gives one tag
    ``''``, a value of only commas gives none, trailing empty pieces are
    removed.  Repeated tags stay separate rows.
    """
    others = [F.col(c) for c in df.columns if c != tags_col]
    return df.select(*others, F.posexplode(split_tags(F.col(tags_col))).alias("pos", "tag")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def line_category(country_col: str = "country") -> Column:
    """First matching defect of a geocoded line, or ``ok``.

    In order: ``blank`` (no fields), ``short`` (under 9), ``no_coordinates``
    (under 12), ``empty_coordinate``, ``bad_number``, ``no_country`` (in no
    box).  Needs the parsed fields and the ``country`` of reverse geocoding.
    """
    m = F.col("n_fields")
    return (
        F.when(m == 0, F.lit("blank"))
        .when(m < 9, F.lit("short"))
        .when(m < 12, F.lit("no_coordinates"))
        .when((F.col("lon_raw") == "") | (F.col("lat_raw") == ""), F.lit("empty_coordinate"))
        .when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("bad_number"))
        .when(F.col(country_col).isNull(), F.lit("no_country"))
        .otherwise(F.lit("ok"))
    )
