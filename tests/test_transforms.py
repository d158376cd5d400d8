"""Counters, eligibility, descriptions and topics, on small rows built here."""

from pyspark.sql import functions as F

from chanlake.functions.columns import first_non_ascii_pos, is_ascii, parse_counter, utc_date
from chanlake.operators import transforms as T


def test_parse_counter_cases(spark):
    cases = [
        (" 12 ", 12), ("+5", 5), ("-5", -5), ("1_001", None), ("١٢", None), ("1.5", None),
        ("1e3", None), ("12.0", None), ("", None), ("abc", None), ("9223372036854775808", None),
        ("9223372036854775807", 9223372036854775807), ("3000000000", 3000000000), (None, None),
        ("\t7\n", None), ("0012", 12),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_counter("v")).collect()]
    assert got == [want for _, want in cases]


def _stats_rows(spark, rows):
    return spark.createDataFrame(
        [(str(i), (v, s, h, n) if (v, s, n) != ("<none>",) * 3 else None) for i, (s, v, n, h) in enumerate(rows)],
        "id string, statistics struct<viewCount:string,subscriberCount:string,hiddenSubscriberCount:boolean,videoCount:string>",
    )


def test_eligibility_is_strict_and_null_safe(spark):
    rows = [
        ("1001", "10001", "11", False),      # keep
        ("1000", "10001", "11", False),      # subscribers equal: drop
        ("1001", "10000", "11", False),      # views equal: drop
        ("1001", "10001", "10", False),      # videos equal: drop
        ("1001", "3000000000", "11", True),  # needs 64 bits; hidden flag not consulted
        (None, "10001", "11", True),         # null subscribers: drop
        ("abc", "10001", "11", False),       # unparsable: drop
    ]
    df = _stats_rows(spark, rows)
    kept = sorted(r.id for r in T.filter_eligible(df).collect())
    assert kept == ["0", "4"]


def test_null_statistics_is_ineligible(spark):
    df = spark.createDataFrame(
        [("x", None)],
        "id string, statistics struct<viewCount:string,subscriberCount:string,hiddenSubscriberCount:boolean,videoCount:string>",
    )
    assert T.filter_eligible(df).count() == 0


def test_ascii_rule_and_cut_before_test(spark):
    cases = [
        (None, False), ("", True), ("hola mundo", True), ("abc\n", True), ("\u0000\u007f", True),
        ("\u0080", False), ("it’s", False), ("abc\u0085", False), ("abc ", False),
        ("emoji \U0001F600", False), ("nbsp ", False),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    got = [r[0] for r in df.select(is_ascii("d")).collect()]
    assert got == [w for _, w in cases]


def _records(spark, descriptions):
    rows = [(f"q{i}", "channel", f"e{i}", f"C{i}", (f"t{i}", d, "2020", "US", "en"), None, None)
            for i, d in enumerate(descriptions)]
    return spark.createDataFrame(
        rows,
        "query string, kind string, etag string, id string, "
        "snippet struct<title:string,description:string,publishedAt:string,country:string,defaultLanguage:string>, "
        "contentDetails struct<relatedPlaylists:struct<likes:string,uploads:string>>, "
        "statistics struct<viewCount:string,subscriberCount:string,hiddenSubscriberCount:boolean,videoCount:string>",
    )


def test_curate_cuts_then_filters(spark):
    recs = _records(spark, ["a" * 300 + "é", "a" * 299 + "é", None, "", "\U0001F600" * 301 + "x"])
    out = {r.id: r.description for r in T.curate_channels(recs).collect()}
    assert out == {"C0": "a" * 300, "C3": ""}


def test_truncate_counts_code_points(spark):
    recs = _records(spark, ["\U0001F600" * 301, "  padded  ", None])
    flat = T.flatten_channels(recs).select("id", "description").collect()
    d = {r.id: r.description for r in flat}
    assert d["C0"] == "\U0001F600" * 300
    assert d["C1"] == "  padded  "
    assert d["C2"] is None


def test_first_non_ascii_position(spark):
    df = spark.createDataFrame([("abcé\U0001F600",), ("plain",)], "d string")
    assert [r[0] for r in df.select(first_non_ascii_pos("d")).collect()] == [4, None]


def test_explode_topics_keeps_everything(spark):
    df = spark.createDataFrame([(1, "a, b,,a,"), (2, None), (3, "one"), (4, "1. x\n2. y")], "run_id long, topics_text string")
    rows = T.explode_topics(df).select("run_id", "topic_pos", "query", "consume_order").collect()
    got = [(r.run_id, r.topic_pos, r.query, r.consume_order) for r in rows]
    assert sorted(got) == [
        (1, 0, "a", 5), (1, 1, " b", 4), (1, 2, "", 3), (1, 3, "a", 2), (1, 4, "", 1),
        (3, 0, "one", 1), (4, 0, "1. x\n2. y", 1),
    ]


def test_snapshot_name_is_utc_and_ignores_session_zone(spark):
    # Instants given as epoch seconds, so they do not depend on the session zone:
    # 2026-03-05T23:30:00Z, and 2026-03-05T08:00:00Z to 2026-03-06T00:10:00Z.
    df = spark.createDataFrame(
        [(1, "h1", 1772753400, None), (2, "h2", 1772697600, 1772755800)],
        "run_id long, collector string, started_at long, finished_at long",
    ).select("run_id", "collector", F.timestamp_seconds("started_at").alias("started_at"),
             F.timestamp_seconds("finished_at").alias("finished_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        rows = {r.run_id: r.object_key for r in T.snapshot_name(df).collect()}
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows2 = {r.run_id: r.object_key for r in T.snapshot_name(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == {1: "h1/2026-03-05.json", 2: "h2/2026-03-06.json"}
    # The stored instants are the same, so the UTC date does not move with the zone.
    assert rows2 == rows


def test_utc_date_of_instant(spark):
    df = spark.createDataFrame([("2026-03-01T23:59:59Z",)], "t string").select(F.to_timestamp("t").alias("t"))
    assert str(df.select(utc_date("t")).first()[0]) == "2026-03-01"


def test_counters_and_records_end_where_the_text_ends(spark):
    from chanlake.functions.columns import parse_counter
    from chanlake.sources.snapshots import is_json_object

    counters = [" 12 ", "12\u0085", "12\u2028", "12\n", "\t12", "+5"]
    got = spark.createDataFrame([(c,) for c in counters], "c string").select(parse_counter("c")).collect()
    assert [r[0] for r in got] == [12, None, None, None, None, 5]
    # Deliberately broken records, made up for the test.
    lines = ['{"a":1}', ' {"a":{"b":[1]}} ', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1} junk}', '{"a":1},{"b":2}', '[1]', '{"a":', '', None]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(is_json_object("line")).collect()
    assert [r[0] for r in got] == [True, True] + [False] * 8
