"""Jobs over arrived snapshot objects: parsing, curation, audits and channel history.
Each public function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.functions.columns import (
    date_in_key, eligible, first_non_ascii_pos, is_ascii, parse_counter, total, utc_date,
)
from chanlake.operators import transforms as T
from chanlake.operators.record_fields import count_fields, schema_paths
from chanlake.plans.loading import curated_rows
from chanlake.session import run_dir
from chanlake.sources import snapshots as sn
from chanlake.sources import tables as tb
from chanlake.sources.judged_rows import JudgedRows


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every well-formed array or lines object."""
    return sn.read_snapshot(tb.files(spark, folder), tb.lines(spark, folder))


def _json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of well-formed '.json' objects with object_key, arrived_at, snapshot_date."""
    return sn.read_records(tb.files(spark, folder), tb.lines(spark, folder), require_json_key=True)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All well-formed objects' records concatenated by column name. Records of
    array objects and of lines objects are read as separate batches whose columns come
    in different orders, and combined with a by-name union."""
    files = tb.files(spark, folder)
    lines = tb.lines(spark, folder)
    objs = sn.well_formed_objects(files, lines, require_json_key=True)
    parsed = sn.parse_records(lines.select("file_id", "line_no", "line")).drop("line", "good")
    arrays = parsed.join(objs.filter(F.col("layout") == "array").select("file_id"), "file_id", "left_semi")
    jsonl = parsed.join(objs.filter(F.col("layout") == "lines").select("file_id"), "file_id", "left_semi")
    jsonl = jsonl.select(*reversed(jsonl.columns))
    return sn.union_batches(arrays, jsonl).select("file_id", "line_no", *S.RAW_COLUMNS)


def flatten_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is a JSON object, flattened to the 15 table columns."""
    parsed = sn.parse_records(tb.lines(spark, folder)).filter("good")
    return T.flatten_channels(parsed, keep=("file_id", "line_no"))


def filter_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened lines whose cut description is non-null 7-bit ASCII."""
    return T.filter_ascii(flatten_channels(spark, folder))


def curate_channels(spark: SparkSession, folder: str) -> DataFrame:
    """The load transform over every well-formed '.json' object."""
    return curated_rows(tb.files(spark, folder), tb.lines(spark, folder)).select(
        "file_id", "line_no", *S.FLAT_COLUMNS
    )


def validate_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: loadable, state and counts of records, channels and bad records, as written
    to the validation ledger, which keeps objects that can't be loaded apart."""
    files = tb.files(spark, folder)
    lines = tb.lines(spark, folder)
    parsed = sn.parse_records(lines.select("file_id", "line_no", "line"))
    bad_counter = (
        T.parse_counts(parsed).select(
            "*",
            ((F.col("statistics.viewCount").isNotNull() & F.col("views").isNull())
             | (F.col("statistics.subscriberCount").isNotNull() & F.col("subscribers").isNull())
             | (F.col("statistics.videoCount").isNotNull() & F.col("videos").isNull())).alias("_bc"),
        )
    )
    per = bad_counter.groupBy("file_id").agg(
        F.count(F.when(F.col("good"), 1)).alias("records"),
        F.count(F.when(~F.col("good"), 1)).alias("malformed"),
        F.countDistinct(F.when(F.col("good"), F.col("id"))).alias("channels"),
        F.count(F.when(F.col("good") & (F.col("kind").isNull() | F.col("etag").isNull() | F.col("id").isNull()), 1)).alias("missing_key"),
        F.count(F.when(F.col("good") & F.col("_bc"), 1)).alias("bad_counter"),
    )
    out = files.select("file_id", "object_key", "layout").join(per, "file_id", "left").fillna(
        0, ["records", "malformed", "channels", "missing_key", "bad_counter"]
    )
    json_key = F.col("object_key").endswith(".json")
    loadable = json_key & F.col("layout").isin(*sn.LOADABLE_LAYOUTS) & (F.col("malformed") == 0)
    ledger = out.select(
        "file_id", "object_key", "layout", loadable.alias("loadable"),
        F.when(loadable, "SUCCEEDED").when(json_key, "FAILED").otherwise("SKIPPED").alias("state"),
        *[F.col(c).cast("long").alias(c) for c in ["records", "malformed", "channels", "missing_key", "bad_counter"]],
    )
    judged = JudgedRows(spark, run_dir(spark, "validated_objects"), ledger.schema, "file_id")
    judged.write(ledger, ~F.col("loadable"))
    return judged.read()


def counter_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counter values that are not plain digit strings, and whether they parse."""
    parsed = sn.parse_records(tb.lines(spark, folder).select("line")).filter("good")
    fields = ["viewCount", "subscriberCount", "videoCount"]
    stacked = parsed.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"statistics.{f}").alias("value")) for f in fields
    ])).alias("_c")).select("_c.field", "_c.value")
    odd = stacked.filter(F.col("value").isNotNull() & ~F.col("value").rlike(r"\A[0-9]+\z"))
    return odd.groupBy("field", "value").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "parses", parse_counter("value").isNotNull()
    ).select("field", "value", "parses", "records")


def ascii_filter_loss_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """How the ASCII rule drops records, by declared language and country."""
    recs = _json_records(spark, folder)
    flat = T.flatten_channels(recs)
    return flat.groupBy("defaultlanguage", "country").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_ascii("description"), 1)).alias("kept"),
        F.count(F.when(F.col("description").isNull(), 1)).alias("dropped_null"),
        F.count(F.when(F.col("description").isNotNull() & ~is_ascii("description"), 1)).alias("dropped_non_ascii"),
    ).withColumn("kept_share", F.col("kept") / F.col("records"))


def curation_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a '.json' object that the load does not merge, with the reason: the
    quarantine side of all judged lines. Loaded lines are noted beside it, without their
    text, so that a rerun also releases lines that have become good."""
    files = tb.files(spark, folder)
    lines = tb.lines(spark, folder)
    st = sn.object_status(files, lines).filter(
        F.col("object_key").endswith(".json") & F.col("layout").isin(*sn.LOADABLE_LAYOUTS)
    ).select("file_id", (F.col("malformed") > 0).alias("_failed"))
    parsed = sn.parse_records(lines.join(st, "file_id"))
    cut = F.substring(F.col("snippet.description"), 1, S.DESCRIPTION_LENGTH)
    reason = (
        F.when(~F.col("good"), "malformed")
        .when(F.col("_failed"), "object_failed")
        .when(cut.isNull(), "null_description")
        .when(~is_ascii(cut), "non_ascii")
    )
    out = parsed.select("file_id", "line_no", reason.alias("reason"), "id",
                        F.when(reason == "non_ascii", first_non_ascii_pos(cut)).alias("first_bad_pos"))
    judged = JudgedRows(spark, run_dir(spark, "judged_lines"), out.schema, "file_id")
    judged.write(out, F.col("reason").isNotNull())
    return judged.rejected()


def snapshot_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that records of well-formed '.json' objects hold, at any depth, with its
    types, dates and whether the raw schema reads it: shows fields that appear, vanish or
    change type before a load loses them."""
    lines = tb.lines(spark, folder)
    objects = sn.well_formed_objects(tb.files(spark, folder), lines).select("file_id", "snapshot_date")
    held = count_fields(lines.select("file_id", "line").join(objects, "file_id"))
    return held.withColumn("in_schema", F.col("path").isin(schema_paths(S.RAW)))


def _latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the row with the greatest arrived_at, file_id, line_no. Uses a
    partial ``max`` over a struct, so a key with many records is combined map-side."""
    others = [c for c in df.columns if c not in keys + ["arrived_at", "file_id", "line_no"]]
    best = df.groupBy(*keys).agg(
        F.max(F.struct("arrived_at", "file_id", "line_no", *others)).alias("_b")
    )
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in ["arrived_at", "file_id", "line_no"] + others])


def latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    rows = curated_rows(tb.files(spark, folder), tb.lines(spark, folder)).filter(F.col("id").isNotNull())
    return _latest_per(rows.drop("object_key"), ["id"])


def channel_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently arrived curated record of every channel."""
    cols = ["id"] + [c for c in S.FLAT_COLUMNS if c != "id"] + ["file_id", "line_no", "arrived_at"]
    return latest_versions(spark, folder).select(*cols)


def channel_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and etag: first and last seen, observations, first counters and
    when the next version replaced it."""
    rows = curated_rows(tb.files(spark, folder), tb.lines(spark, folder)).filter(
        F.col("id").isNotNull() & F.col("etag").isNotNull()
    ).withColumn("snapshot_date", date_in_key("object_key"))
    rows = rows.withColumns({"views": parse_counter("viewCount"), "subscribers": parse_counter("subscriberCount"),
                             "videos": parse_counter("videoCount")})
    g = rows.groupBy("id", "etag").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.min(F.struct("snapshot_date", "arrived_at", "file_id", "line_no",
                       "views", "subscribers", "videos")).alias("_f"),
    )
    w = Window.partitionBy("id").orderBy("first_seen", "etag")
    return g.select(
        "id", "etag", "first_seen", "last_seen",
        F.lead("first_seen").over(w).alias("valid_to"),
        "observations", F.col("_f.views").alias("views"),
        F.col("_f.subscribers").alias("subscribers"), F.col("_f.videos").alias("videos"),
    )


def _country_sums(df: DataFrame, count_name: str) -> DataFrame:
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias(count_name),
        total("videoCount").alias("videos"),
        total("viewCount").alias("views"),
    )


def country_totals_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Videos and views per country, each channel counted once at its latest record."""
    return _country_sums(latest_versions(spark, folder), "channels")


def country_totals_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date and country, totals with each channel counted once per day."""
    rows = curated_rows(tb.files(spark, folder), tb.lines(spark, folder)).filter(F.col("id").isNotNull())
    rows = rows.withColumn("snapshot_date", date_in_key("object_key")).drop("object_key")
    kept = _latest_per(rows, ["snapshot_date", "id"])
    return kept.groupBy("snapshot_date", "country").agg(
        F.count(F.lit(1)).alias("channels"),
        total("videoCount").alias("videos"),
        total("viewCount").alias("views"),
    )


def country_totals_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per week (starting Monday, by snapshot date) and country: channels, videos and
    views, each channel counted once per week at its latest arrived curated record of
    that week. This is the weekly view behind comparing countries over a week of loads."""
    rows = curated_rows(tb.files(spark, folder), tb.lines(spark, folder)).filter(F.col("id").isNotNull())
    rows = rows.withColumn("week_start", F.date_trunc("week", date_in_key("object_key")).cast("date"))
    kept = _latest_per(rows.drop("object_key"), ["week_start", "id"])
    return kept.groupBy("week_start", "country").agg(
        F.count(F.lit(1)).alias("channels"),
        total("videoCount").alias("videos"),
        total("viewCount").alias("views"),
    )


def top_channels_by_views(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k channels with the most views in each country, at their latest record."""
    lv = latest_versions(spark, folder).withColumn("views", parse_counter("viewCount"))
    lv = lv.filter(F.col("country").isNotNull() & F.col("views").isNotNull())
    w = Window.partitionBy("country").orderBy(F.col("views").desc(), F.col("id").asc())
    return lv.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "country", F.col("rank").cast("int"), "id", "title", "views"
    )


def _daily_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per (id, snapshot_date): the latest arrived, counters parsed."""
    recs = _json_records(spark, folder).filter(F.col("id").isNotNull())
    recs = T.parse_counts(recs).select("id", "snapshot_date", "arrived_at", "file_id", "line_no",
                                       "views", "subscribers", "videos")
    return _latest_per(recs, ["id", "snapshot_date"])


def channel_daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each channel's counters across snapshot dates."""
    d = _daily_records(spark, folder)
    w = Window.partitionBy("id").orderBy("snapshot_date")
    out = d.select(
        "id", "snapshot_date", "views", "subscribers", "videos",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        (F.col("views") - F.lag("views").over(w)).alias("d_views"),
        (F.col("subscribers") - F.lag("subscribers").over(w)).alias("d_subscribers"),
        (F.col("videos") - F.lag("videos").over(w)).alias("d_videos"),
    )
    return out


def channel_eligibility_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose eligibility changed between consecutive observed dates."""
    d = _daily_records(spark, folder).withColumn(
        "_e", eligible(F.col("subscribers"), F.col("views"), F.col("videos"))
    )
    w = Window.partitionBy("id").orderBy("snapshot_date")
    x = d.select("id", "snapshot_date", "_e",
                 F.lag("snapshot_date").over(w).alias("prev_date"), F.lag("_e").over(w).alias("_pe"))
    return x.filter(F.col("prev_date").isNotNull() & (F.col("_e") != F.col("_pe"))).select(
        "id", "snapshot_date", "prev_date",
        F.when(F.col("_e"), "eligible").otherwise("ineligible").alias("became"),
    )


def new_channels_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: records, channels and channels seen for the first time."""
    recs = _json_records(spark, folder).filter(F.col("id").isNotNull()).select("id", "snapshot_date")
    per_day = recs.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("channels")
    )
    first = recs.groupBy("id").agg(F.min("snapshot_date").alias("snapshot_date"))
    new = first.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_channels"))
    return per_day.join(new, "snapshot_date", "left").fillna(0, ["new_channels"]).select(
        "snapshot_date", "records", "channels", F.col("new_channels").cast("long")
    )


def stale_channels(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Channels not seen in the last ``days`` days of snapshots."""
    recs = _json_records(spark, folder).filter(F.col("id").isNotNull()).select("id", "snapshot_date")
    per = recs.groupBy("id").agg(F.max("snapshot_date").alias("last_seen"), F.count(F.lit(1)).alias("records"))
    # The newest snapshot date is one scalar: computed first, then used as a literal.
    newest = recs.agg(F.max("snapshot_date")).first()[0]
    out = per.withColumn("days_since", F.datediff(F.lit(newest), F.col("last_seen")))
    return out.filter(F.col("days_since") > days).select("id", "last_seen", F.col("days_since").cast("int"), "records")


def catalog_vs_snapshot_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalog record against the latest arrived snapshot record."""
    lv = latest_versions(spark, folder).select(
        "id", F.col("etag").alias("latest_etag"), parse_counter("viewCount").alias("latest_views")
    )
    cat = tb.catalog(spark, folder).select(
        "id", F.col("etag").alias("catalog_etag"), parse_counter("statistics.viewCount").alias("catalog_views")
    )
    j = cat.join(lv, "id")
    return j.select(
        "id", "catalog_etag", "latest_etag", (F.col("catalog_etag") == F.col("latest_etag")).alias("same_etag"),
        "catalog_views", "latest_views", (F.col("catalog_views") - F.col("latest_views")).alias("d_views"),
    )


def reupload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Object keys uploaded more than once and whether the uploads hold the same
    records. Records compare as parsed JSON values (key order, escaping and layout do
    not matter); a line that does not parse compares as its text. Multisets are
    compared exactly with two aggregations, so no upload is gathered in one task."""
    files = tb.files(spark, folder).select("file_id", "object_key", "arrived_at")
    multi = files.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("uploads"), F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ).filter(F.col("uploads") >= 2)
    multi_files = files.join(multi.select("object_key"), "object_key", "left_semi")
    lines = tb.lines(spark, folder).join(multi_files.select("file_id", "object_key"), "file_id")
    canon = F.coalesce(canonical_json("line"), F.concat(F.lit("text:"), F.col("line")))
    per_file = lines.groupBy("object_key", "file_id", canon.alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    per_rec = per_file.groupBy("object_key", "_c").agg(
        F.countDistinct("_n").alias("_counts"), F.count(F.lit(1)).alias("_files")
    )
    differ = per_rec.join(multi.select("object_key", "uploads"), "object_key").filter(
        (F.col("_counts") > 1) | (F.col("_files") != F.col("uploads"))
    ).select("object_key").distinct()
    return multi.join(differ.withColumn("_d", F.lit(True)), "object_key", "left").select(
        "object_key", "uploads", "first_arrival", "last_arrival",
        F.col("_d").isNull().alias("same_records"),
    )


def canonical_json(c: str) -> F.Column:
    """Canonical text of a JSON object line: parsed as a variant and written back,
    which orders object keys and normalizes escapes; null when it is not an object."""
    return F.when(sn.is_json_object(c), F.to_json(F.try_parse_json(F.col(c))))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """'.json' objects arriving a day or more after the date in their name."""
    files = tb.files(spark, folder).filter(F.col("object_key").endswith(".json"))
    f = files.withColumn("snapshot_date", date_in_key("object_key")).withColumn(
        "days_late", F.datediff(utc_date("arrived_at"), F.col("snapshot_date"))
    )
    w = Window.partitionBy("object_key").orderBy("arrived_at", "file_id")
    f = f.withColumn("reupload", F.row_number().over(w) > 1)
    return f.filter(F.col("days_late") >= 1).select(
        "file_id", "object_key", "snapshot_date", "arrived_at", F.col("days_late").cast("int"), "reupload"
    )


def approx_distinct_channels_by_country(spark: SparkSession, folder: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct channels per snapshot date and country. Each group keeps a
    HyperLogLog sketch (about 1.6% standard error at lg_k 12, exact while small); the
    sketches are mergeable, so per-part results can be combined for dashboards."""
    recs = _json_records(spark, folder).filter(F.col("id").isNotNull())
    return recs.groupBy("snapshot_date", F.col("snippet.country").alias("country")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("channels_approx")
    )


def approx_view_quantiles_by_country(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of views per country over latest records."""
    lv = latest_versions(spark, folder).withColumn("_v", parse_counter("viewCount")).filter(F.col("_v").isNotNull())
    return lv.groupBy("country").agg(
        F.count(F.lit(1)).alias("channels"),
        F.percentile_approx("_v", 0.5, accuracy).alias("p50_views"),
        F.percentile_approx("_v", 0.9, accuracy).alias("p90_views"),
    )
