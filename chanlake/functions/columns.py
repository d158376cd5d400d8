"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none calls Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around topics: spaces, tabs and line breaks.
_WS = r"[ \t\n\r]"
_INTEGER = r"\A *([+-]?[0-9]+) *\z"
_NON_ASCII = r"[^\x00-\x7F]"
_DATE_IN_KEY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_counter(c: Column | str) -> Column:
    """Text counter -> bigint: optional sign and ASCII digits, surrounding spaces
    ignored, signed 64-bit; anything else (including null) gives null."""
    c = col_of(c)
    digits = F.regexp_extract(c, _INTEGER, 1)
    return F.when(c.rlike(_INTEGER), digits.try_cast("bigint"))


def total(c: Column | str) -> Column:
    """Sum of a text counter over a group, exact whatever its size on the way; null when
    the total itself is no signed 64-bit number."""
    return F.sum(parse_counter(c).cast("decimal(20,0)")).try_cast("bigint")


def is_bad_counter(c: Column | str) -> Column:
    """True when the counter is present but does not parse; false for null."""
    c = col_of(c)
    return F.coalesce(c.isNotNull() & parse_counter(c).isNull(), F.lit(False))


def eligible(subscribers: Column, views: Column, videos: Column,
             min_subscribers: int = 1000, min_views: int = 10000, min_videos: int = 10) -> Column:
    """Strict thresholds on parsed counters; a null counter makes the row ineligible."""
    return F.coalesce(
        (subscribers > F.lit(min_subscribers))
        & (views > F.lit(min_views))
        & (videos > F.lit(min_videos)),
        F.lit(False),
    )


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks (Spark's trim keeps
    line breaks)."""
    return F.regexp_replace(col_of(c), rf"\A{_WS}+|{_WS}+\z", "")


def normalize_topic(c: Column | str) -> Column:
    """A topic as searched: white space stripped, lower-cased."""
    return F.lower(strip_ws(c))


def is_ascii(c: Column | str) -> Column:
    """True when the text is non-null and every code point is in U+0000..U+007F."""
    c = col_of(c)
    return F.coalesce(~c.rlike(_NON_ASCII), F.lit(False))


def first_non_ascii_pos(c: Column | str) -> Column:
    """1-based code-point position of the first non-ASCII character, null if none.
    Everything before the first match is ASCII, so the UTF-16 offset equals it."""
    c = col_of(c)
    pos = F.regexp_instr(c, F.lit(_NON_ASCII))
    return F.when(pos > 0, pos.cast("int"))


def date_in_key(c: Column | str) -> Column:
    """The YYYY-MM-DD just before '.json' in an object key, as a date."""
    s = F.regexp_extract(col_of(c), _DATE_IN_KEY, 1)
    return F.when(s != "", s.try_cast("date"))


def is_json_key(c: Column | str) -> Column:
    return col_of(c).endswith(".json")


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(c).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
