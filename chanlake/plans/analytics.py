"""Analytical jobs: topic similarity, near-copy channels, topic communities, frequent
channels, country prediction and description language. Each takes
``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.functions.columns import normalize_topic
from chanlake.functions.language import with_language
from chanlake.operators import similarity as sim
from chanlake.sources import snapshots as sn
from chanlake.sources import tables as tb


def _topic_channels(spark: SparkSession, folder: str) -> DataFrame:
    h = tb.hits(spark, folder).filter((F.col("rank") <= S.HITS_PER_TOPIC) & F.col("channel_id").isNotNull())
    return h.select(normalize_topic("query").alias("topic"), "channel_id").filter(F.col("topic") != "")


def topic_similarity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each topic, the k most similar other topics by channel overlap."""
    top = sim.jaccard_top_k(_topic_channels(spark, folder), "topic", "channel_id", k)
    return top.select(F.col("a").alias("topic"), "rank", F.col("b").alias("other"), "common", "jaccard")


def near_duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of catalog channels whose descriptions are near copies."""
    cat = tb.catalog(spark, folder).select("id", F.col("snippet.description").alias("description"))
    return sim.near_duplicates(cat, "id", "description")


def channel_topic_components(spark: SparkSession, folder: str) -> DataFrame:
    """Channels grouped into communities connected through shared topics."""
    edges = _topic_channels(spark, folder)
    comps = sim.connected_components(edges, "channel_id", "topic")
    # Channels found only under blank topics still form their own component.
    all_ch = tb.hits(spark, folder).filter(
        (F.col("rank") <= S.HITS_PER_TOPIC) & F.col("channel_id").isNotNull()
    ).select("channel_id").distinct()
    lone = all_ch.join(comps.select("channel_id"), "channel_id", "left_anti").select(
        "channel_id", F.col("channel_id").alias("component"), F.lit(1).cast("long").alias("size")
    )
    return comps.unionByName(lone)


def approx_frequent_channels(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    """Channels with at least ``share`` of all recorded hits (repeats included). The
    count per channel is an exact partial aggregate, combined map-side, so a channel
    holding a large share of the hits never gathers its rows in one task."""
    h = tb.read_table(spark, folder, "search_hits").filter(F.col("channel_id").isNotNull())
    counts = h.groupBy("channel_id").agg(F.count(F.lit(1)).alias("hits_approx"))
    total = counts.agg(F.sum("hits_approx")).first()[0] or 0
    return counts.filter(F.col("hits_approx") >= F.lit(share * total))


# About one channel in five: the code points of its id add up to a multiple of 5.
HELD_OUT = "aggregate(split(id, ''), 0, (sum, c) -> sum + ascii(c)) % 5 = 0"


def predict_missing_country(spark: SparkSession, folder: str, min_support: int = 20,
                            holdout: str = HELD_OUT) -> DataFrame:
    """Predict the country of catalog channels that declare none.

    The model is the most frequent country among training channels with the same
    declared language, backed off to the overall most frequent country when a
    language has fewer than ``min_support`` training channels; confidence is that
    country's share within the group used. Labelled channels for which ``holdout`` (SQL over id)
    is true are not trained on but predicted too, to measure accuracy."""
    cat = tb.catalog(spark, folder).select(
        "id", F.col("snippet.country").alias("country"),
        F.coalesce(F.col("snippet.defaultLanguage"), F.lit("")).alias("lang"),
    )
    labelled = F.col("country").isNotNull()
    cat = cat.withColumn("_hold", labelled & F.expr(holdout))
    train = cat.filter(labelled & ~F.col("_hold"))
    by_lang = train.groupBy("lang", "country").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("lang").orderBy(F.col("n").desc(), F.col("country").asc())
    lang_tot = F.sum("n").over(Window.partitionBy("lang"))
    lang_mode = by_lang.withColumn("_tot", lang_tot).withColumn("_r", F.row_number().over(w)).filter(
        (F.col("_r") == 1) & (F.col("_tot") >= min_support)
    ).select("lang", F.col("country").alias("_lc"), (F.col("n") / F.col("_tot")).alias("_lconf"))
    overall = train.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    total = overall.agg(F.sum("n")).first()[0] or 0
    top = overall.orderBy(F.col("n").desc(), F.col("country").asc()).first()
    g_country, g_conf = (top["country"], top["n"] / total) if top else (None, 0.0)
    targets = cat.filter(~labelled | F.col("_hold"))
    out = targets.join(lang_mode, "lang", "left")
    return out.select(
        "id",
        F.coalesce(F.col("_lc"), F.lit(g_country)).alias("predicted_country"),
        F.coalesce(F.col("_lconf"), F.lit(g_conf)).cast("double").alias("confidence"),
        F.col("_hold").alias("holdout"),
    )


def description_language_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each arrived record's description, beside its declared language
    and the ASCII rule's result, so the load can filter by language instead."""
    recs = sn.read_records(tb.files(spark, folder), tb.lines(spark, folder), require_json_key=True)
    desc = F.col("snippet.description")
    base = recs.select(
        "file_id", "line_no", "id",
        F.col("snippet.defaultLanguage").alias("declared_language"),
        desc.alias("_d"),
        F.coalesce(~desc.rlike(r"[^\x00-\x7F]"), F.lit(False)).alias("ascii_only"),
    )
    out = with_language(base, "_d", "detected_language", "confidence")
    return out.select("file_id", "line_no", "id", "declared_language", "detected_language",
                      "confidence", "ascii_only")
