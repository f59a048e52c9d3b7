"""Typed coercion of loosely typed columns: per-column rules, time formats, epochs and colours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# A rule is a Spark type (cast), a value map (lookup, unmapped values become null),
# a callable taking the column, or a list of rules tried in order per row.
Rule = "DataType | Mapping | Callable[[Column], Column] | Sequence"


def _apply(rule, c: Column) -> Column:
    if isinstance(rule, DataType):
        return c.try_cast(rule)
    if isinstance(rule, Mapping):
        pairs = []
        for k, v in rule.items():
            pairs += [F.lit(k), F.lit(v)]
        return F.try_element_at(F.create_map(*pairs), c)
    if callable(rule):
        return rule(c)
    if isinstance(rule, Sequence) and not isinstance(rule, str):
        return F.coalesce(*[_apply(r, c) for r in rule])
    raise TypeError(f"unsupported rule {rule!r}")


def enforce_schema(df: DataFrame, schema: StructType, rules: Mapping[str, object] | None = None,
                   errors: str = "coerce") -> DataFrame:
    """One ``select`` that gives ``df`` exactly ``schema``'s columns and types.

    Columns missing from ``df`` are added as typed nulls; an explicit rule for
    a column wins over the plain cast to its declared type. With
    ``errors="raise"`` a value that fails its rule (non-null in, null out)
    raises when the rows are computed.
    """
    rules = rules or {}
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f.name)
        out = _apply(rules.get(f.name, f.dataType), src).cast(f.dataType)
        if errors == "raise":
            out = F.when(src.isNotNull() & out.isNull(),
                         F.raise_error(F.lit(f"value of {f.name} does not fit its rule"))).otherwise(out)
        cols.append(out.alias(f.name))
    return df.select(*cols)


def coerce_timestamp(c: Column, formats: Sequence[str] = (), epoch_millis: bool = True) -> Column:
    """Text to an instant: ISO-8601 first, then each format in turn, then epoch milliseconds; per row."""
    tries = [F.try_to_timestamp(c)] + [F.try_to_timestamp(c, F.lit(f)) for f in formats]
    if epoch_millis:
        tries.append(F.when(c.rlike(r"^-?[0-9]{1,18}$"), F.timestamp_millis(c.try_cast("bigint"))))
    return F.coalesce(*tries)


def coerce_time_of_day(c: Column) -> Column:
    """A valid ``HH:mm:ss`` (or ``HH:mm``, padded) time of day as text, else null."""
    t = F.when(c.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$"), F.concat(c, F.lit(":00"))).otherwise(c)
    return F.when(t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"), t)


def epoch_nanos_to_ts(c: Column) -> Column:
    """Epoch nanoseconds (as stored by some Parquet writers) to an instant, micro-second precision."""
    return F.timestamp_micros(F.floor(c.cast("decimal(20,0)") / F.lit(1000)).cast("bigint"))


def epoch_text_to_ts(c: Column) -> Column:
    """Text of whole nanoseconds (16 digits or more) or milliseconds since 1970 to an instant."""
    nanos = F.when(c.rlike("^-?[0-9]{16,19}$"), epoch_nanos_to_ts(c))
    return F.coalesce(nanos, F.when(c.rlike("^-?[0-9]{1,15}$"), F.timestamp_millis(c.try_cast("bigint"))))


def coerce_date(c: Column) -> Column:
    """``yyyy-MM-dd``, or milliseconds since 1970 at the date's midnight in UTC, to a date."""
    days = F.floor(F.when(c.rlike("^-?[0-9]{5,15}$"), c.try_cast("bigint")) / 86_400_000)
    return F.coalesce(F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date")), F.date_from_unix_date(days.cast("int")))


def rgb_to_hex(c: Column) -> Column:
    """``rgb(r, g, b)`` to ``#rrggbb``; other text gives null."""
    pat = r"^\s*rgb\(\s*(\d{1,3})\s*,\s*(\d{1,3})\s*,\s*(\d{1,3})\s*\)\s*$"
    parts = [F.regexp_extract(c, pat, i).try_cast("int") for i in (1, 2, 3)]
    ok = c.rlike(pat) & (F.greatest(*parts) <= 255)
    return F.when(ok, F.format_string("#%02x%02x%02x", *parts))


def hex_to_rgb(c: Column, separator: str = ", ") -> Column:
    """``#rrggbb`` to ``rgb(r, g, b)``; other text gives null."""
    ok = c.rlike(r"^#[0-9a-fA-F]{6}$")
    comp = [F.conv(F.substring(c, i, 2), 16, 10) for i in (2, 4, 6)]
    return F.when(ok, F.concat(F.lit("rgb("), F.concat_ws(separator, *comp), F.lit(")")))
