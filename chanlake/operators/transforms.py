"""Row-level transforms of channel records: parsing counters, cutting and testing
descriptions, flattening, tagging and eligibility. Each is a ``DataFrame -> DataFrame``
function built from Spark expressions, usable in batch and streaming plans alike."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.functions.columns import eligible, is_ascii, parse_counter, utc_date
from chanlake.functions.language import with_language


def parse_counts(df: DataFrame, prefix: str = "statistics.") -> DataFrame:
    """Adds ``views``, ``subscribers`` and ``videos`` as bigint parsed from the text
    counters, leaving the text unchanged. ``prefix`` locates the counters: the nested
    ``statistics.`` of a raw record or ``""`` on the flat table."""
    return df.withColumns(
        {
            "views": parse_counter(F.col(f"{prefix}viewCount")),
            "subscribers": parse_counter(F.col(f"{prefix}subscriberCount")),
            "videos": parse_counter(F.col(f"{prefix}videoCount")),
        }
    )


def eligible_flag(df: DataFrame, min_subscribers: int = S.MIN_SUBSCRIBERS,
                  min_views: int = S.MIN_VIEWS, min_videos: int = S.MIN_VIDEOS) -> DataFrame:
    """Adds ``eligible`` from the parsed counters (``parse_counts`` first)."""
    return df.withColumn(
        "eligible",
        eligible(F.col("subscribers"), F.col("views"), F.col("videos"),
                 min_subscribers, min_views, min_videos),
    )


def filter_eligible(df: DataFrame, min_subscribers: int = S.MIN_SUBSCRIBERS,
                    min_views: int = S.MIN_VIEWS, min_videos: int = S.MIN_VIDEOS,
                    prefix: str = "statistics.") -> DataFrame:
    """Keep records whose subscriber, view and video counts all strictly exceed the
    thresholds. A null, absent or unparsable counter fails; the hidden-subscriber flag
    is not consulted."""
    parsed = parse_counts(df, prefix)
    return parsed.filter(
        eligible(F.col("subscribers"), F.col("views"), F.col("videos"),
                 min_subscribers, min_views, min_videos)
    )


def truncate_text(df: DataFrame, column: str = "description", n: int = S.DESCRIPTION_LENGTH,
                  source: str | None = None) -> DataFrame:
    """Cut a text column to its first ``n`` code points (nulls stay null)."""
    src = F.col(source or column)
    return df.withColumn(column, F.substring(src, 1, n))


def explode_topics(df: DataFrame, column: str = "topics_text") -> DataFrame:
    """Split topic text on commas into ``(topic_pos, query)`` rows, keeping spaces,
    repeats and empty items; ``consume_order`` numbers items last to first, the order
    in which the collector works through them. Null text gives no rows."""
    parts = F.split(F.col(column), ",", -1)
    out = df.select(
        "*", F.posexplode(parts).alias("topic_pos", "query"), F.size(parts).alias("_n")
    )
    return out.withColumn("consume_order", (F.col("_n") - F.col("topic_pos")).cast("int")).drop("_n")


def tag_topic(records: DataFrame, query=None) -> DataFrame:
    """Set the record's ``query`` field to the topic that found it: a literal topic, or
    a column of the hit already joined to the record."""
    q = F.lit(query) if isinstance(query, str) else (query if query is not None else F.col("query"))
    return records.withColumn("query", q)


def flatten_channels(records: DataFrame, keep: tuple[str, ...] = (),
                     n: int = S.DESCRIPTION_LENGTH, mapping: dict[str, str] | None = None) -> DataFrame:
    """Nested raw records -> flat columns, by default the 15 table columns in table
    order (``mapping``: output name -> nested path), with the description cut to ``n``
    code points. ``keep`` names extra columns to carry."""
    mapping = mapping or S.FLAT_PATHS
    cols = [F.col(c) for c in keep]
    for name, path in mapping.items():
        c = F.col(path)
        if name == "description":
            c = F.substring(c, 1, n)
        cols.append(c.alias(name))
    return records.select(*cols)


def filter_ascii(df: DataFrame, column: str = "description") -> DataFrame:
    """Keep rows whose text is non-null and entirely 7-bit ASCII (U+0000..U+007F)."""
    return df.filter(is_ascii(column))


def filter_english(df: DataFrame, column: str = "description") -> DataFrame:
    """Keep rows whose text is in English, whatever characters it has, or empty. Null texts,
    and texts without a word that tells their language, are dropped."""
    found = with_language(df, column, "_language", "_confidence")
    return found.filter((F.col("_language") == "en") | (F.col(column) == "")).drop("_language", "_confidence")


def curate_channels(records: DataFrame, keep: tuple[str, ...] = (),
                    accept: Callable[[DataFrame], DataFrame] = filter_ascii) -> DataFrame:
    """The load transform: flatten, cut descriptions to 300 code points, then keep what
    ``accept`` lets through, by default ASCII descriptions. Cutting comes first, so a
    non-ASCII character beyond the cut does not drop the record."""
    return records.transform(lambda d: flatten_channels(d, keep)).transform(accept)


def snapshot_name(df: DataFrame, ts: str = "finished_at", fallback: str = "started_at",
                  collector: str = "collector") -> DataFrame:
    """Adds ``name`` = the UTC date on which collection ended as YYYY-MM-DD.json, and
    ``object_key`` = collector/name. A crashed run (no end time) uses its start."""
    d = utc_date(F.coalesce(F.col(ts), F.col(fallback)))
    name = F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit(".json"))
    return df.withColumn("name", name).withColumn(
        "object_key", F.concat(F.col(collector), F.lit("/"), F.col("name"))
    )
