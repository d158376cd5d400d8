"""Objects that follow their own load out of the inbox, and a daily job that can stop anywhere."""

import datetime as dt

import pytest
from chanlake.operators.transforms import filter_english
from chanlake.plans import loading, tables
from chanlake.plans.loading import load_and_route, load_objects
from chanlake.session import run_dir
from chanlake.sources import tables as tb
from chanlake.sources.channel_table import ChannelTable
from chanlake.sources.routed_objects import RoutedObjects
from chanlake.sources.snapshots import parse_records
from tests.conftest import sf_dir

FILES = "file_id long, object_key string, layout string, arrived_at timestamp"
LINES = "file_id long, line_no int, line string"
DAY = dt.datetime(2026, 3, 1)


def record(i, text="about"):
    return '{"kind":"channel","etag":"e","id":"%s","snippet":{"description":"%s"}}' % (i, text)


def new_table(spark):
    table = ChannelTable(spark, run_dir(spark, "table"))
    table.ensure()
    return table


def test_each_upload_follows_its_own_load(spark):
    table, store, staging = new_table(spark), RoutedObjects(spark, run_dir(spark, "objects")), run_dir(spark, "staging")
    # Made up: a broken object, uploaded again later; an empty one; one that is never loaded.
    files = spark.createDataFrame([(1, "a/x.json", "lines", DAY), (2, "a/y.json", "lines", DAY), (3, "a/z.log", "text", DAY)], FILES)
    lines = spark.createDataFrame([(1, 0, record("c1")), (1, 1, '{"id":'), (3, 0, "log")], LINES)
    got = {r.file_id: tuple(r)[2:] for r in load_and_route(spark, table, store, files, lines, staging).collect()}
    assert got == {1: ("FAILED", 0, 0), 2: ("SUCCEEDED", 0, 0)}
    assert {r.file_id: r.location for r in store.moved().collect()} == {1: "failure", 2: "success"}
    assert [r.file_id for r in store.waiting(files).collect()] == [3]
    again = files.union(spark.createDataFrame([(4, "a/x.json", "lines", DAY + dt.timedelta(1)), (5, "a/y.json", "lines", DAY + dt.timedelta(1))], FILES))
    more = lines.union(spark.createDataFrame([(4, 0, record("c1")), (5, 0, record("c2"))], LINES))
    assert {r.file_id for r in load_and_route(spark, table, store, again, more, staging).collect()} == {4, 5}
    assert sorted((r.object_key, r.file_id, r.line) for r in store.read("success").collect()) == [("a/x.json", 4, record("c1")), ("a/y.json", 5, record("c2"))]
    assert {r.id for r in table.read().collect()} == {"c1", "c2"}
    assert not load_and_route(spark, table, store, again, more, staging).count()


def test_a_load_parses_only_the_lines_of_its_objects(spark, monkeypatch):
    table, plans, stage = new_table(spark), [], loading.stage_batch

    def seen(spark, batch, *where):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
        return stage(spark, batch, *where)

    monkeypatch.setattr(loading, "stage_batch", seen)
    # Made up: a good object, one with a null line, and lines without an object.
    files = spark.createDataFrame([(1, "a/x.json", "lines", DAY), (2, "a/y.json", "lines", DAY)], FILES)
    lines = spark.createDataFrame([(1, 0, record("c1")), (1, 1, "{}"), (2, 0, record("c2")), (2, 1, None), (3, 0, record("c3")), (None, 0, record("c4"))], LINES)
    got = load_objects(spark, table, files, lines, run_dir(spark, "staging")).collect()
    assert {r.file_id: tuple(r)[2:] for r in got} == {1: ("SUCCEEDED", 2, 1), 2: ("FAILED", 0, 0)}
    assert [r.id for r in table.read().collect()] == ["c1"]
    below = plans[0].split("Join Inner")[1].split("\n", 1)[1]
    assert "from_json" not in below


def test_objects_loaded_before_a_stop_are_moved_after_it(spark):
    table, store, staging = new_table(spark), RoutedObjects(spark, run_dir(spark, "objects")), run_dir(spark, "staging")
    files = spark.createDataFrame([(1, "a/x.json", "lines", DAY)], FILES)
    lines = spark.createDataFrame([(1, 0, record("c1"))], LINES)
    load_objects(spark, table, files, lines, staging)
    version = table.current_version()
    assert not load_and_route(spark, table, store, files, lines, staging).count()
    assert table.current_version() == version and [r.location for r in store.moved().collect()] == ["success"]


def test_the_english_rule_replaces_the_ascii_rule(spark):
    table = new_table(spark)
    files = spark.createDataFrame([(1, "a/x.json", "lines", DAY)], FILES)
    texts = {"c1": "all about the games that we play \U0001f600", "c2": "la casa de los juegos para todos", "c3": ""}
    lines = spark.createDataFrame([(1, n, record(i, t)) for n, (i, t) in enumerate(texts.items())], LINES)
    got = load_objects(spark, table, files, lines, run_dir(spark, "staging"), accept=filter_english).first()
    assert (got.records, got.curated) == (3, 2) and {r.id for r in table.read().collect()} == {"c1", "c3"}


def test_routes_and_table_of_a_whole_inbox(spark):
    d = sf_dir("odd")
    got = tables.load_and_route_inbox(spark, d).collect()
    checked = {r.file_id: r for r in tb.files(spark, d).collect()}
    assert {r.file_id for r in got} == set(checked) and len(got) == len(checked)
    for r in got:
        assert r.location == {None: "inbox", "SUCCEEDED": "success", "FAILED": "failure"}[r.state]
        assert (r.state is None) == (not r.object_key.endswith(".json")) and r.curated <= r.records
