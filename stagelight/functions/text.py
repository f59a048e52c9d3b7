"""Text clean-up and percent-decoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructType

# Unicode white space as Python's str.isspace sees it: ASCII blanks, separators
# (no-break spaces included), the information separators and next-line.
_WS = r"[\s\p{Z}\u001c-\u001f\u0085]"


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def _enclosed(c: Column) -> Column:
    """A JSON object that only parses to its end if the text is one whole JSON value.

    Spark's JSON functions stop after the first value, so text after it would go unnoticed.
    """
    return F.concat(F.lit('{"value":'), c, F.lit(',"after it":0}'))


def is_json(c: Column) -> Column:
    """Whether a text is one whole JSON value. Objects may repeat a key."""
    return F.coalesce(F.size(F.json_object_keys(_enclosed(c))) == 2, F.lit(False))


def parse_json(c: Column, schema: DataType, options: dict[str, str] | None = None) -> Column:
    """An array with the parsed value of a text, or none if it is not one whole JSON value of that type.

    Explode it to keep the rows that parse: a filter on a parsed column would be
    pushed down and parse every text a second time.
    """
    parsed = F.from_json(_enclosed(c), StructType().add("value", schema).add("after it", IntegerType()), options)
    valid = F.filter(F.array(parsed), lambda p: (p["after it"] == 0) & p["value"].isNotNull())
    return F.transform(valid, lambda p: p["value"])


def shorten(c: Column, n: int) -> Column:
    """``c`` if it has at most ``n`` code points, else its first ``n`` and ``...``."""
    return F.when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_FFFD = "�"


def url_decode_keep_plus(c: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8; ``+`` stays ``+``; malformed escapes stay as written.

    Invalid UTF-8 byte sequences decode to U+FFFD.
    """
    escaped = F.regexp_replace(F.regexp_replace(c, _BAD_ESCAPE, "%25"), r"\+", "%2B")
    return F.url_decode(escaped)


def url_decode_sql(c: Column) -> Column:
    """The forgiving decoder: ``+`` is a space; any malformed escape or invalid UTF-8 returns the input."""
    spaced = F.regexp_replace(c, r"\+", " ")
    decoded = F.try_url_decode(spaced)
    # A decoded U+FFFD that the input did not spell out marks invalid UTF-8.
    spelled = F.regexp_count(spaced, F.lit("(?i)%EF%BF%BD")) + F.regexp_count(spaced, F.lit(_FFFD))
    replaced = F.regexp_count(decoded, F.lit(_FFFD)) > spelled
    bad = spaced.rlike(_BAD_ESCAPE) | decoded.isNull() | replaced
    return F.when(c.isNull(), F.lit(None).cast("string")).when(bad, c).otherwise(decoded)


def all_digits(c: Column) -> Column:
    """True when ``c`` is one or more ASCII digits and nothing else."""
    return F.coalesce(c.rlike("^[0-9]+$"), F.lit(False))


def digits_to_long(c: Column) -> Column:
    """All-digit text as a bigint, else null (``-1``, `` 12`` and ``12a`` give null)."""
    return F.when(all_digits(c), c.try_cast("bigint"))
