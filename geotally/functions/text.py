"""String splitting and normalisation expressions.

The split rules follow the Java calls that the original MapReduce jobs made:
``StringTokenizer`` for words and ``String.split`` (which drops trailing
empty pieces) for tab-separated fields and comma-separated tags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters a default java.util.StringTokenizer splits on:
# space, tab, line feed, carriage return and form feed.  Vertical tab and
# no-break space are part of words.
WORD_SEPARATORS = " \t\n\r\f"
_WORD_PATTERN = r"[^ \t\n\r\f]+"


def words(col: Column) -> Column:
    """Array of the maximal runs of non-separator characters of ``col``."""
    return F.regexp_extract_all(col, F.lit(_WORD_PATTERN), 0)


def split_tsv(col: Column) -> Column:
    """Tab-separated fields with trailing empty fields removed.

    A blank line, or one made only of tabs, gives ``['']``: callers count it
    as no field at all (see :func:`tsv_field_count`).  An empty field before
    the last non-empty one stays an empty string.
    """
    return F.split(F.rtrim(col, F.lit("\t")), "\t", -1)


def tsv_field_count(fields: Column) -> Column:
    """Number of fields in a :func:`split_tsv` array: 0 for a blank line."""
    return F.when((F.size(fields) == 1) & (F.get(fields, 0) == ""), F.lit(0)).otherwise(F.size(fields))



def split_tags(col: Column) -> Column:
    """Comma-separated tags with Java's ``split(",")`` rules.

    ``''`` gives ``['']``; a value made only of commas gives ``[]``;
    trailing empty pieces are removed, leading and inner ones kept.  Tags are
    not trimmed, decoded or case-folded.
    """
    kept = F.rtrim(col, F.lit(","))
    only_commas = (kept == "") & (col != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(kept, ",", -1))


def decode_tag(col: Column) -> Column:
    """URL-decoded, lower-cased tag with outer white space removed.

    ``+`` becomes a space and ``%XX`` sequences become bytes read as UTF-8.
    When a ``%`` is not followed by two hex digits, or the bytes are not
    valid UTF-8, the raw tag is used instead.  Invalid UTF-8 is detected by
    counting replacement characters: the decoder emits U+FFFD for each bad
    sequence, so the decoded text has more of them than the raw text spells
    out (literally or as ``%EF%BF%BD``).
    """
    # The decoder itself takes '%+d' for a byte, so the escapes are checked first.
    decoded = F.when(~col.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(col))
    replacement = "�"
    produced = F.size(F.split(decoded, replacement, -1)) - 1
    literal = F.size(F.split(col, replacement, -1)) - 1
    encoded = F.size(F.split(F.upper(col), "%EF%BF%BD", -1)) - 1
    valid = decoded.isNotNull() & (produced <= literal + encoded)
    chosen = F.when(valid, decoded).otherwise(col)
    return F.regexp_replace(F.lower(chosen), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def normalize_word(col: Column) -> Column:
    """Lower-cased word without leading or trailing Unicode punctuation (P*).

    Inner punctuation stays, so ``l'homme`` and ``peut-être`` are kept whole.
    Each character is lowered by itself: a capital sigma always becomes ``σ``,
    also at the end of a word, where lower-casing a whole word gives ``ς``.
    """
    lowered = F.lower(F.translate(col, "Σ", "σ"))
    return F.regexp_replace(lowered, r"^\p{P}+|\p{P}+\z", "")
