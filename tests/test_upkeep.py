"""Retries, restored snapshots, refreshed channels and the feed of changes."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.plans import collection, tables, upkeep
from chanlake.session import run_dir
from chanlake.sources import tables as tb
from chanlake.sources.routed_objects import RoutedObjects
from tests.conftest import sf_dir


def rows_of(df):
    return Counter(tuple(r) for r in df.select(*S.FLAT_COLUMNS).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return sf_dir(request.param)


def whole(row):
    return None not in (row[1], row[2], row[3])


def merge(table, batch):
    """The plainest merge: per key the greatest record, nulls lowest."""
    best = {}
    for row in filter(whole, batch):
        best[row[1:4]] = max(best.get(row[1:4], row), row, key=lambda r: [(v is not None, v) for v in r])
    held = {row[1:4] for row in table}
    table = [best.get(row[1:4], row) if whole(row) else row for row in table]
    return table + [r for k, r in best.items() if k not in held] + [r for r in batch if not whole(r)]


def test_changes_applied_load_by_load_give_the_loaded_table(spark, folder):
    table = [tuple(r) for r in tb.warehouse(spark, folder).select(*S.FLAT_COLUMNS).collect()]
    arrived = {r.file_id: (r.arrived_at, r.file_id) for r in tb.files(spark, folder).collect()}
    changes = sorted(upkeep.channel_table_changes(spark, folder).collect(), key=lambda r: arrived[r.file_id])
    assert changes
    for change in changes:
        new = tuple(change)[2:]
        if change.change == "insert":
            table.append(new)
            continue
        at = [i for i, row in enumerate(table) if row[1:4] == new[1:4]]
        assert any(table[i] != new for i in at)
        for i in at:
            table[i] = new
    assert Counter(table) == rows_of(tables.load_inbox_batch(spark, folder))


def test_refresh_merges_current_records_and_reports_missing_channels(spark, folder):
    table = upkeep._after_all_loads(spark, folder)
    before = [tuple(r) for r in table.read().collect()]
    catalog = tb.catalog(spark, folder)
    gone = upkeep.refresh_channels(spark, table, catalog, run_dir(spark, "staging"))
    query = {}
    for row in before:
        if row[3] is not None:
            query[row[3]] = max((q for q in (query.get(row[3]), row[0]) if q is not None), default=None)
    current = []
    for c in catalog.collect():
        text = c.snippet and c.snippet.description and c.snippet.description[:300] or (c.snippet.description if c.snippet else None)
        if c.id in query and text is not None and text.isascii():
            s, lists, n = c.snippet, c.contentDetails and c.contentDetails.relatedPlaylists, c.statistics
            current.append((query[c.id], c.kind, c.etag, c.id, s.title, text, s.publishedAt, s.country, s.defaultLanguage, lists and lists.likes, lists and lists.uploads,
                            n and n.viewCount, n and n.subscriberCount, n and n.hiddenSubscriberCount, n and n.videoCount))
    assert rows_of(table.read()) == Counter(merge(before, current))
    assert {r.id for r in gone.collect()} == set(query) - {r.id for r in catalog.select("id").collect()}


def test_lost_snapshots_are_restored_once(spark, folder):
    table, root = upkeep._after_all_loads(spark, folder), run_dir(spark, "restored")
    before = [tuple(r) for r in table.read().collect()]
    files, lines, records = tb.files(spark, folder), tb.lines(spark, folder), collection.collected_records(spark, folder)
    restore = lambda: upkeep.restore_snapshots(spark, table, tb.runs(spark, folder), records, files, lines, root)
    restore()
    state = {r.file_id: r.state for r in tables.load_and_route_inbox(spark, folder).collect()}
    arrived = {r.run_id for r in files.collect() if state[r.file_id] == "SUCCEEDED"}
    rows = upkeep.T.curate_channels(records, keep=("run_id", "snapshot_date")).collect()
    runs = sorted({(r.snapshot_date, r.run_id) for r in rows if r.run_id not in arrived})
    want = before
    for date, run in runs:
        want = merge(want, [tuple(r)[2:] for r in rows if r.run_id == run])
    assert rows_of(table.read()) == Counter(want)
    version = table.current_version()
    restore()
    assert table.current_version() == version


def test_failed_object_is_loaded_by_a_retry_and_overwrites_later_arrivals(spark):
    from tests.test_inbox_and_cycle import DAY, FILES, LINES, RoutedObjects, load_and_route, new_table, record
    table, store, staging = new_table(spark), RoutedObjects(spark, run_dir(spark, "objects")), run_dir(spark, "staging")
    # Made up: the first object is broken when it is loaded, and whole when it is tried again.
    files = spark.createDataFrame([(1, "a/x.json", "lines", DAY), (2, "a/y.json", "lines", DAY + dt.timedelta(1))], FILES)
    broken = spark.createDataFrame([(1, 0, '{"id":'), (2, 0, record("c", "later"))], LINES)
    load_and_route(spark, table, store, files, broken, staging)
    assert load_and_route(spark, table, store, files, broken, staging, retry=True).select("file_id", "state").collect() == [(1, "FAILED")]
    mended = broken.withColumn("line", F.when(F.col("file_id") == 1, record("c", "retried")).otherwise(F.col("line")))
    load_and_route(spark, table, store, files, mended, staging, retry=True)
    assert {r.file_id: r.location for r in store.moved().collect()} == {1: "success", 2: "success"}
    assert [r.description for r in table.read().collect()] == ["retried"]
    assert not load_and_route(spark, table, store, files, mended, staging, retry=True).count()


def test_repeated_lines_are_moved_once(spark):
    store = RoutedObjects(spark, run_dir(spark, "test-repeats"))
    lines = spark.createDataFrame([(1, 0, "a"), (1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (4, 0, "stays")], "file_id long, line_no int, line string")
    routes = spark.createDataFrame([(1, "k1.json", "success"), (2, "k2.json", "failure"), (3, "k3.json", "success")], "file_id long, object_key string, location string")
    store.move(routes, lines)
    assert {r.file_id: (r.location, r.lines) for r in store.moved().collect()} == {1: ("success", 2), 2: ("failure", 1), 3: ("success", 0)}
    assert sorted(r.line for r in store.read("success").collect()) == ["a", "b"]
