"""Collection jobs over a deployment folder: runs, recorded search hits and the channel
catalog. Each function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.functions.columns import normalize_topic, strip_ws, utc_date
from chanlake.operators import discovery as D
from chanlake.operators import search
from chanlake.operators import transforms as T
from chanlake.operators.coverage import cover_greedily
from chanlake.operators.lookups import plan_lookups
from chanlake.session import run_dir
from chanlake.sources import tables as tb
from chanlake.sources.judged_rows import JudgedRows


def explode_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's topic text split on commas into positioned topics."""
    runs = tb.runs(spark, folder).select("run_id", "topics_text")
    return T.explode_topics(runs).select(
        "run_id", F.col("topic_pos").cast("int"), "query", F.col("consume_order").cast("int")
    )


def parse_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog counters parsed to 64-bit integers beside their stored text."""
    cat = tb.catalog(spark, folder).select("id", "statistics")
    return T.parse_counts(cat).select(
        "id", F.col("statistics.viewCount").alias("viewCount"),
        F.col("statistics.subscriberCount").alias("subscriberCount"),
        F.col("statistics.videoCount").alias("videoCount"), "views", "subscribers", "videos",
    )


def truncate_text(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog descriptions cut to 300 code points, with whether they were cut."""
    cat = tb.catalog(spark, folder).select("id", F.col("snippet.description").alias("_orig"))
    out = T.truncate_text(cat, "description", source="_orig")
    return out.select(
        "id", "description",
        F.when(F.col("_orig").isNotNull(), F.char_length("_orig") > S.DESCRIPTION_LENGTH).alias("was_cut"),
    )


def filter_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog channels passing the audience thresholds, with parsed counters."""
    cat = tb.catalog(spark, folder).select("id", "statistics")
    return T.filter_eligible(cat).select("id", "subscribers", "views", "videos")


def snapshot_name(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot file name and object key of each run."""
    runs = tb.runs(spark, folder).select("run_id", "collector", "started_at", "finished_at")
    return T.snapshot_name(runs).select("run_id", "name", "object_key")


def _looked_up(spark: SparkSession, folder: str, how: str = "left") -> DataFrame:
    hits = tb.hits(spark, folder)
    return D.lookup_details(hits, tb.catalog(spark, folder), how)


def tag_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Found channel records tagged with the topic of the hit that found them."""
    rec = _looked_up(spark, folder, "inner")
    return T.tag_topic(rec, F.col("query")).select(
        "run_id", "topic_pos", "rank", "query", *S.RECORD_COLUMNS
    )


def lookup_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded hit with its catalog record, or nulls when it has none."""
    return _looked_up(spark, folder).select(
        "run_id", "topic_pos", "rank", "channel_id", "found",
        "kind", "etag", "snippet", "contentDetails", "statistics",
    )


def limit_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The first 50 hits of every run and topic position."""
    return D.limit_per_topic(tb.hits_by_topic(spark, folder)).select(
        "run_id", "topic_pos", "query", "rank", "channel_id", "searched_at"
    )


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every hit with its reject reason (null when good) and eligibility, as written to the
    tables of good hits and rejects. A rerun replaces the hits of its runs."""
    hits = D.split_rejects(_looked_up(spark, folder)).select(
        "run_id", "topic_pos", "rank", "channel_id", "reason", "eligible"
    )
    judged = JudgedRows(spark, run_dir(spark, "judged_hits"), hits.schema, "run_id")
    judged.write(hits, F.col("reason").isNotNull())
    return judged.read()


def _runs_with_topics(spark: SparkSession, folder: str) -> DataFrame:
    runs = tb.runs(spark, folder).filter(F.col("topics_text").isNotNull())
    return runs.select(
        "run_id", "collector",
        utc_date(F.coalesce("finished_at", "started_at")).alias("snapshot_date"),
    )


def discover_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every kept hit of every run that had topics."""
    hits = tb.hits_by_topic(spark, folder).join(
        _runs_with_topics(spark, folder).select("run_id"), "run_id", "left_semi")
    return D.discover_channels(hits, tb.catalog(spark, folder)).select(
        "run_id", "topic_pos", "rank", "query", "channel_id", "etag", "status"
    )


def collected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible records of each run with its collector and snapshot date."""
    runs = _runs_with_topics(spark, folder)
    hits = tb.hits_by_topic(spark, folder).join(runs.select("run_id"), "run_id", "left_semi")
    st = D.discover_channels(hits, tb.catalog(spark, folder)).filter(F.col("status") == "eligible")
    return st.join(runs, "run_id").select(
        "run_id", "collector", "snapshot_date", "topic_pos", "rank", "query", *S.RECORD_COLUMNS
    )


def collect_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The records each run publishes in its daily snapshot."""
    return collected_records(spark, folder).drop("collector")


def search_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog matches for each run's topics, ranked, 50 per topic."""
    topics = explode_topics(spark, folder)
    return search.search_catalog(topics, tb.catalog(spark, folder))


def search_by_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 listed channels most relevant to each suggested topic by their words."""
    return search.search_by_relevance(explode_topics(spark, folder), tb.listings(spark, folder))


def plan_channel_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The lookups that the recorded hits need when a record may be a week old."""
    return plan_lookups(tb.hits(spark, folder).filter((F.col("rank") <= S.HITS_PER_TOPIC) & F.col("channel_id").isNotNull()))


def _topic_hits(spark: SparkSession, folder: str, max_rank: int | None = S.HITS_PER_TOPIC) -> DataFrame:
    h = tb.hits(spark, folder)
    if max_rank is not None:
        h = h.filter(F.col("rank") <= max_rank)
    return h.withColumn("topic", normalize_topic("query")).filter(F.col("topic") != "")


def topic_yield_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalized topic: runs, hits, distinct channels, found and eligible hits."""
    h = _topic_hits(spark, folder)
    cat = T.eligible_flag(T.parse_counts(tb.catalog(spark, folder).select("id", "statistics")))
    cat = cat.select(F.col("id").alias("channel_id"), F.lit(True).alias("_found"), F.col("eligible").alias("_elig"))
    j = h.join(cat, "channel_id", "left")
    return j.groupBy("topic").agg(
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("channel_id").alias("channels"),
        F.count("_found").alias("found"),
        F.count(F.when(F.col("_elig"), 1)).alias("eligible_hits"),
    ).withColumn("eligible_rate", F.col("eligible_hits") / F.col("hits"))


def collection_funnel_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: topics, hits, kept hits, found, missing, bad counters, eligible."""
    runs = tb.runs(spark, folder).select("run_id", "topics_text")
    topics = runs.select(
        "run_id",
        F.when(F.col("topics_text").isNull(), 0).otherwise(F.size(F.split("topics_text", ",", -1))).alias("topics"),
        F.col("topics_text").isNotNull().alias("_has_topics"),
    )
    h = tb.hits(spark, folder)
    hits_n = h.groupBy("run_id").agg(F.count(F.lit(1)).alias("hits"))
    kept = D.split_rejects(D.lookup_details(h.filter(F.col("rank") <= S.HITS_PER_TOPIC), tb.catalog(spark, folder)))
    agg = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count(F.when(F.col("found"), 1)).alias("found"),
        F.count(F.when(F.col("reason") == "bad_counter", 1)).alias("bad_counter"),
        F.count(F.when(F.col("eligible"), 1)).alias("_eligible"),
    )
    out = topics.join(hits_n, "run_id", "left").join(agg, "run_id", "left").fillna(
        0, ["hits", "kept", "found", "bad_counter", "_eligible"]
    )
    return out.select(
        "run_id", F.col("topics").cast("long").alias("topics"), F.col("hits").cast("long"),
        F.col("kept").cast("long"), F.col("found").cast("long"),
        (F.col("kept") - F.col("found")).cast("long").alias("missing"),
        F.col("bad_counter").cast("long"),
        F.when(F.col("_has_topics"), F.col("_eligible")).otherwise(0).cast("long").alias("eligible"),
    )


def reject_reasons_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of rejected hits (rank up to 50) by reason."""
    h = tb.hits(spark, folder).filter(F.col("rank") <= S.HITS_PER_TOPIC)
    rej = D.split_rejects(D.lookup_details(h, tb.catalog(spark, folder))).filter(F.col("reason").isNotNull())
    runs = tb.runs(spark, folder).select("run_id", "run_date")
    return rej.join(runs, "run_id").groupBy("run_date", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.countDistinct("channel_id").alias("channels")
    )


def channel_topic_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Channels found under two or more distinct topic texts in one run."""
    h = tb.hits(spark, folder).filter((F.col("rank") <= S.HITS_PER_TOPIC) & F.col("channel_id").isNotNull())
    g = h.groupBy("run_id", "channel_id").agg(
        F.countDistinct("query").alias("topics"),
        F.count(F.lit(1)).alias("hits"),
        F.array_sort(F.collect_set("query")).alias("queries"),
    )
    return g.filter(F.col("topics") >= 2)


def top_found_channels(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k channels found most often, with the runs and topics that found them."""
    h = tb.hits(spark, folder).filter(F.col("channel_id").isNotNull())
    g = h.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("run_id").alias("runs"),
        F.countDistinct(normalize_topic("query")).alias("topics"),
    )
    return top_k(g, k, [F.col("hits").desc(), F.col("channel_id").asc()]).select(
        "rank", "channel_id", "hits", "runs", "topics"
    )


def top_k(df: DataFrame, k: int, order: list) -> DataFrame:
    """The first k rows by ``order`` with their 1-based rank. ``orderBy().limit()``
    runs as a per-partition top-k merged on one task, so only k rows per partition
    move; the rank is then numbered over those k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def topic_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: item count, empty, repeated, numbered and padded topics."""
    items = explode_topics(spark, folder)
    t = items.withColumn("_trim", strip_ws("query")).withColumn("_norm", F.lower("_trim"))
    g = t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("_trim") == "", 1)).alias("empty"),
        F.count(F.when(F.col("_trim") != "", 1)).alias("_nonempty"),
        F.countDistinct(F.when(F.col("_trim") != "", F.col("_norm"))).alias("_distinct"),
        F.count(F.when(F.col("_trim").rlike(r"^[0-9]+\."), 1)).alias("numbered"),
        F.count(F.when(F.col("_trim") != F.col("query"), 1)).alias("padded"),
    )
    return g.select(
        "run_id", "items", "empty", (F.col("_nonempty") - F.col("_distinct")).alias("repeated"),
        "numbered", "padded", (F.col("_distinct") == 40).alias("exactly_40"),
    )


def collector_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector and day: runs, collection minutes, hits and uploads."""
    runs = tb.runs(spark, folder).select("run_id", "collector", "run_date", "started_at", "finished_at")
    secs = F.unix_micros("finished_at") - F.unix_micros("started_at")
    per_run_hits = tb.hits(spark, folder).groupBy("run_id").agg(F.count(F.lit(1)).alias("_hits"))
    per_run_up = (
        tb.files(spark, folder).filter(F.col("object_key").endswith(".json"))
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("_uploads"))
    )
    r = runs.join(per_run_hits, "run_id", "left").join(per_run_up, "run_id", "left")
    return r.groupBy("collector", "run_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(F.col("finished_at").isNotNull(), secs / F.lit(60_000_000.0))).alias("minutes"),
        F.coalesce(F.sum("_hits"), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.sum("_uploads"), F.lit(0)).cast("long").alias("uploads"),
    )


def upload_latency_by_collector(spark: SparkSession, folder: str) -> DataFrame:
    """Per collector: seconds from the end of a run to its snapshot's first arrival."""
    runs = tb.runs(spark, folder).filter(F.col("finished_at").isNotNull()).select("run_id", "collector", "finished_at")
    first = (
        tb.files(spark, folder).filter(F.col("object_key").endswith(".json"))
        .groupBy("run_id").agg(F.min("arrived_at").alias("_first"))
    )
    lat = runs.join(first, "run_id").withColumn(
        "_lat", (F.unix_micros("_first") - F.unix_micros("finished_at")) / F.lit(1_000_000.0)
    )
    return lat.groupBy("collector").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("_lat").alias("avg_latency_s"),
        F.floor(F.max("_lat")).cast("long").alias("max_latency_s"),
    )


def choose_topics(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """The k topics of one to five words that together found the most different eligible
    channels, as the next run's topic list, in the order in which they were chosen."""
    eligible = T.filter_eligible(tb.catalog(spark, folder).select("id", "statistics")).select(F.col("id").alias("channel_id"))
    found = _topic_hits(spark, folder).filter(F.size(F.split("topic", r"[ \t\n\r]+")) <= 5).join(eligible, "channel_id")
    chosen, covered, rows = cover_greedily(found, "topic", "channel_id", k), 0, []
    for position, (topic, new) in enumerate(chosen, 1):
        covered += new
        rows.append((position, topic, new, covered))
    return spark.createDataFrame(rows, "position int, topic string, new_channels long, covered long")


def load_english_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The load's English rule on whole texts: documents stand for channels, the first 300
    characters of each for its description."""
    records = tb.read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), F.col("text").alias("description"))
    return records.transform(T.truncate_text).transform(T.filter_english)
