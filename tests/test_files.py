"""Snapshot files on storage: reading by layout, loading one arrival, writing dated
snapshots, archiving and moving routed files. All files are made up for the test."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.operators.routing import copy_routed_files, decide_outcomes, still_in_inbox
from chanlake.plans import loading, tables
from chanlake.plans.loading import load_snapshot, processed_objects
from chanlake.session import run_dir
from chanlake.sources import snapshots as sn
from chanlake.sources.channel_table import ChannelTable
from chanlake.sources.snapshots import read_snapshot_files


def rec(i, desc="plain text", country="US", **extra):
    r = {"kind": "channel", "etag": f"e{i}", "id": f"C{i}",
         "snippet": {"title": f"T{i}", "description": desc, "publishedAt": "2020-01-01T00:00:00Z",
                     "country": country, "defaultLanguage": "en"},
         "contentDetails": {"relatedPlaylists": {"likes": "", "uploads": f"U{i}"}},
         "statistics": {"viewCount": "3000000000", "subscriberCount": "1500",
                        "hiddenSubscriberCount": False, "videoCount": "42"},
         "query": " home baking"}
    r.update(extra)
    return r


def inbox_with(files):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in files.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return d


def test_read_by_layout_and_fail_whole_object(spark):
    good = [rec(1), rec(2, desc="café")]
    d = inbox_with({
        "indented.json": json.dumps(good, indent=4),                       # the collector's own layout
        "compact.json": "[" + ",".join(json.dumps(r, ensure_ascii=True) for r in good) + "]",
        "lines.json": "\n".join(json.dumps(r, ensure_ascii=False, sort_keys=True) for r in good) + "\n",
        "truncated.json": "[" + json.dumps(good[0]) + "," + json.dumps(good[1])[:40],
        "truncated_lines.json": json.dumps(good[0]) + "\n" + json.dumps(good[1])[:40],
        "empty.json": "[]",
        "blank.json": "",
        "numbers.json": "[" + json.dumps(rec(3, statistics={"viewCount": 12345, "videoCount": "7"})) + "]",
    })
    df = read_snapshot_files(spark, d)
    got = {}
    for r in df.collect():
        got.setdefault(os.path.basename(r.path), []).append((r.line_no, r.id, r.snippet.description if r.snippet else None))
    assert sorted(got) == ["compact.json", "indented.json", "lines.json", "numbers.json"]
    for name in ("compact.json", "indented.json", "lines.json"):
        assert sorted(got[name]) == [(0, "C1", "plain text"), (1, "C2", "café")]
    num = df.filter(F.col("id") == "C3").first()
    assert num.statistics.viewCount == "12345" and num.statistics.subscriberCount is None


def test_case_sensitive_field_names(spark):
    r = rec(1)
    r["contentdetails"] = r.pop("contentDetails")
    d = inbox_with({"x.json": json.dumps([r])})
    row = read_snapshot_files(spark, d).first()
    assert row.contentDetails is None and row.snippet.title == "T1"


def test_load_snapshot_entry_point(spark):
    d = inbox_with({
        "good.json": json.dumps([rec(1), rec(1), rec(2, desc=None), rec(3, desc="“quoted”")]),
        "bad.json": "[" + json.dumps(rec(4))[:30],
    })
    table = ChannelTable(spark, run_dir(spark, "test-entry"))
    staging = run_dir(spark, "staging")
    assert load_snapshot(spark, table, os.path.join(d, "bad.json"), 2, "c/bad.json", staging) == "FAILED"
    assert table.read().count() == 0
    assert load_snapshot(spark, table, os.path.join(d, "good.json"), 1, "c/good.json", staging) == "SUCCEEDED"
    rows = table.read().collect()
    assert [r.id for r in rows] == ["C1"]
    assert rows[0].description == "plain text"
    states = {(r.file_id, r.state) for r in processed_objects(table).collect()}
    assert states == {(1, "SUCCEEDED"), (2, "FAILED")}


def _written(spark, rows):
    data = [("h1", d, r["query"], r["kind"], r["etag"], r["id"],
             tuple(r["snippet"].values()), ((r["contentDetails"]["relatedPlaylists"]["likes"],
                                             r["contentDetails"]["relatedPlaylists"]["uploads"]),),
             tuple(r["statistics"].values()))
            for d, r in rows]
    schema = "collector string, snapshot_date string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in S.RAW.fields)
    return spark.createDataFrame(data, schema).withColumn("snapshot_date", F.to_date("snapshot_date"))


def test_archiving_judges_lines_once(spark, monkeypatch):
    folder, root, calls = run_dir(spark, "test-input"), run_dir(spark, "test-archive"), []
    day = dt.datetime(2026, 3, 1)
    # Made up: a good object with a repeated line, a broken one, one with a null line, an empty one and a log.
    files = [(1, "a/2026-03-01.json", "lines", day), (2, "a/2026-03-02.json", "lines", day), (3, "a/x.json", "array", day),
             (4, "a/2026-03-04.json", "lines", day), (5, "a/x.log", "text", day)]
    lines = [(1, 0, '{"id":"A"}'), (1, 0, '{"id":"A"}'), (1, 1, "{}"), (2, 0, '{"id":"B"}'), (2, 1, '{"id":'), (3, 0, None), (5, 0, "{}"), (None, 0, "{}")]
    spark.createDataFrame(files, "file_id long, object_key string, layout string, arrived_at timestamp").write.parquet(f"{folder}/snapshot_files.parquet")
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{folder}/snapshot_lines.parquet")
    judge = sn.object_status
    for module in (sn, loading):
        monkeypatch.setattr(module, "object_status", lambda *given: calls.append(1) or judge(*given))
    monkeypatch.setattr(tables, "run_dir", lambda *_: root)
    got = tables.archive_raw_snapshots(spark, folder).collect()
    assert sorted((r.file_id, r.line_no, r.id) for r in got if r.id) == [(1, 0, "A")] * 2 and len(got) == 3
    assert sorted((r.file_id, r.line_no) for r in spark.read.parquet(f"{root}/quarantine").collect()) == [(2, 0), (2, 1), (3, 0)]
    assert len(calls) == 1


def test_route_and_copy_files(spark):
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ok_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    bad_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for key in ("c/2026-03-01.json", "c/2026-03-02.json", "c/2026-03-03.json", "c/x.log.txt"):
        os.makedirs(os.path.join(inbox, "c"), exist_ok=True)
        with open(os.path.join(inbox, key), "w") as fh:
            fh.write("[]")
    files = spark.createDataFrame(
        [(1, "c/2026-03-01.json", "2026-03-01 10:00:00"), (2, "c/2026-03-02.json", "2026-03-02 10:00:00"),
         (3, "c/2026-03-03.json", "2026-03-03 10:00:00"), (4, "c/x.log.txt", "2026-03-03 10:00:00"),
         (5, "c/2026-03-01.json", "2026-03-04 10:00:00")],
        "file_id long, object_key string, arrived_at string").withColumn("arrived_at", F.to_timestamp("arrived_at"))
    # Duplicate, out-of-order and skewed deliveries; an unknown state; a late FAILED.
    events = spark.createDataFrame(
        [(1, "c/2026-03-01.json", "SUCCEEDED", "2026-03-01 10:05:00"),
         (2, "c/2026-03-01.json", "SUCCEEDED", "2026-03-01 10:05:00"),
         (3, "c/2026-03-02.json", "FAILED", "2026-03-02 09:55:00"),
         (4, "c/2026-03-02.json", "RUNNING", "2026-03-02 11:00:00"),
         (5, "c/2026-03-03.json", "TIMEOUT", "2026-03-03 10:05:00"),
         (6, "c/2026-03-01.json", "FAILED", "2026-03-01 09:00:00")],
        "event_id long, object_key string, state string, event_time string",
    ).withColumn("event_time", F.to_timestamp("event_time")).withColumn("job_run_id", F.lit("jr"))
    routes = decide_outcomes(files, events)
    got = {r.file_id: (r.location, r.state) for r in routes.collect()}
    assert got == {1: ("success", "SUCCEEDED"), 2: ("failure", "FAILED"), 3: ("inbox", None), 4: ("inbox", None), 5: ("inbox", None)}
    copy_routed_files(routes, inbox, ok_dir, bad_dir)
    copy_routed_files(routes, inbox, ok_dir, bad_dir)  # a retry copies nothing twice
    assert os.listdir(os.path.join(ok_dir, "c")) == ["2026-03-01.json"]
    assert os.listdir(os.path.join(bad_dir, "c")) == ["2026-03-02.json"]
    assert sorted(r.file_id for r in still_in_inbox(files, routes).collect()) == [3, 4, 5]


def test_explicit_layout(spark):
    good = [rec(1), rec(2)]
    d = inbox_with({"a.json": json.dumps(good), "l.json": "\n".join(json.dumps(r) for r in good)})
    arrays = read_snapshot_files(spark, os.path.join(d, "a.json"), layout="array")
    assert sorted(r.id for r in arrays.collect()) == ["C1", "C2"]
    # Read with the wrong layout, an object is not well-formed and yields nothing.
    assert read_snapshot_files(spark, os.path.join(d, "l.json"), layout="array").count() == 0
    assert read_snapshot_files(spark, os.path.join(d, "l.json"), layout="lines").count() == 2
