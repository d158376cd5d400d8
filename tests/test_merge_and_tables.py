"""Keyed merge, the versioned table, staging and loads, on rows built here and on
the small supplied tables."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.operators.merge import MergeCardinalityError, merge_compacted, merge_upsert
from chanlake.plans.loading import load_objects
from chanlake.plans.tables import totals_by_country
from chanlake.session import run_dir
from chanlake.sources import tables as tb
from chanlake.sources.channel_table import ChannelTable, StagedBatch, ensure_table
from tests.conftest import sf_dir


def flat(spark, rows):
    """Rows given as (etag, id, query, country); kind is 'channel' unless etag says otherwise."""
    full = []
    for r in rows:
        etag, cid, q, country = r[:4]
        kind = r[4] if len(r) > 4 else "channel"
        full.append((q, kind, etag, cid, "t", "d", "p", country, "en", "", "u", "1", "2", False, "3"))
    return spark.createDataFrame(full, S.FLAT)


def keyset(df):
    return sorted(((r.etag, r.id, r.query, r.country) for r in df.collect()), key=repr)


def bag(rows):
    return sorted(rows, key=repr)


def test_merge_cases(spark):
    target = flat(spark, [("e1", "A", "old", "US"), ("e1", "B", "old", "IN"), ("e1", "C", "old", "GB"),
                          (None, "N", "old", "FR")])
    source = flat(spark, [("e1", "A", "new", None), ("e2", "B", "new", "IN"), ("e1", "D", "new", "DE"),
                          (None, "N", "new", "FR")])
    once = merge_upsert(target, source)
    assert keyset(once) == bag([
        ("e1", "A", "new", None), ("e1", "B", "old", "IN"), ("e2", "B", "new", "IN"),
        ("e1", "C", "old", "GB"), ("e1", "D", "new", "DE"), (None, "N", "old", "FR"), (None, "N", "new", "FR"),
    ])
    twice = merge_upsert(once, source)
    # Merging again changes nothing except that the null-key row is added once more.
    assert len(twice.collect()) == 8
    assert keyset(twice) == bag(keyset(once) + [(None, "N", "new", "FR")])


def test_resolve_keeps_greatest_query(spark):
    target = flat(spark, [("e1", "K", "old", "US")])
    source = flat(spark, [("e1", "K", "a", "US"), ("e1", "K", "b", "US"), ("e1", "M", "a", "US"), ("e1", "M", "b", "US")])
    out = keyset(merge_upsert(target, source))
    assert out == [("e1", "K", "b", "US"), ("e1", "M", "b", "US")]


def test_strict_inserts_unmatched_duplicates_and_fails_on_matched(spark):
    target = flat(spark, [("e1", "K", "old", "US")])
    new_dups = flat(spark, [("e1", "M", "a", "US"), ("e1", "M", "b", "US")])
    assert keyset(merge_upsert(target, new_dups, duplicates="strict")) == [
        ("e1", "K", "old", "US"), ("e1", "M", "a", "US"), ("e1", "M", "b", "US")]
    matched_dups = flat(spark, [("e1", "K", "a", "US"), ("e1", "K", "b", "US")])
    with pytest.raises(MergeCardinalityError):
        merge_upsert(target, matched_dups, duplicates="strict")


def test_duplicate_target_rows_stay_copies(spark):
    target = flat(spark, [("e1", "A", "old", "US"), ("e1", "A", "old", "US")])
    out = keyset(merge_upsert(target, flat(spark, [("e1", "A", "new", "IN")])))
    assert out == [("e1", "A", "new", "IN"), ("e1", "A", "new", "IN")]


def test_compacted_equals_sequential_merges(spark):
    target = flat(spark, [("e1", "A", "t", "US"), ("e1", "A", "t", "US"), (None, "Z", "t", "FR")])
    batches = [
        [("e1", "A", "b1", "IN"), ("e1", "B", "b1", "DE"), (None, "Z", "b1", "FR")],
        [("e1", "A", "b2", "GB"), ("e1", "A", "a2", "NL"), ("e2", "B", "b2", "DE")],
        [("e1", "B", "b3", None), (None, "Z", "b3", "FR")],
    ]
    seq = target
    for b in batches:
        seq = merge_upsert(seq, flat(spark, b))
    tagged = None
    for i, b in enumerate(batches):
        d = flat(spark, b).withColumn("seq", F.lit(i))
        tagged = d if tagged is None else tagged.unionByName(d)
    one = merge_compacted(target, tagged, ["seq"])
    assert keyset(one) == keyset(seq)
    small = merge_compacted(target, tagged, ["seq"], broadcast_limit=1000)
    assert keyset(small) == keyset(seq)


def test_table_versions_and_failed_publish(spark):
    root = run_dir(spark, "test-table")
    t = ensure_table(spark, root)
    assert t.read().count() == 0
    ensure_table(spark, root)
    assert t.current_version() == 1
    t.publish(flat(spark, [("e1", "A", "q", "US")]))
    bad = flat(spark, [("e1", "B", "q", "US")]).withColumn("country", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        t.publish(bad)
    fresh = ChannelTable(spark, root)
    assert fresh.current_version() == 2
    assert keyset(fresh.read()) == [("e1", "A", "q", "US")]


def test_staging_is_replaced_under_the_same_run_id(spark):
    s = StagedBatch(spark, run_dir(spark, "test-staging"), "run").write(flat(spark, [("e1", "A", "q", "US")]))
    s.write(flat(spark, [("e1", "B", "q", "US"), ("e1", "C", "q", "US")]))
    assert s.read().count() == 2
    s.drop()
    assert not s.exists()


def test_a_load_that_fails_after_staging_leaves_nothing(spark, monkeypatch):
    d = sf_dir("sf0.001")
    t, staging = ensure_table(spark, run_dir(spark, "test-failing")), run_dir(spark, "test-staging")
    staged = []

    def fail(merged, ledger):
        staged.append(StagedBatch(spark, staging, "run").exists())
        raise OSError("the store is away")
    with monkeypatch.context() as m:
        m.setattr(t, "publish", fail)
        with pytest.raises(OSError):
            load_objects(spark, t, tb.files(spark, d), tb.lines(spark, d), staging, run_id="run")
    assert staged == [True] and not StagedBatch(spark, staging, "run").exists()
    assert t.read().isEmpty() and t.ledger().isEmpty()


def test_totals_by_country(spark):
    most = str(2**63 - 1)
    rows = [("US", "2", "10"), ("US", "+3", "x"), (None, None, "7"), ("IN", "1", most), ("IN", "1", most),
            ("FR", "1", most), ("FR", "1", "1"), ("FR", "1", "-1")]
    got = totals_by_country(spark.createDataFrame(rows, "country string, videoCount string, viewCount string"))
    assert {tuple(r) for r in got.collect()} == {
        ("US", 2, 5, 10), (None, 1, None, 7), ("IN", 2, 2, None), ("FR", 3, 3, 2**63 - 1)}


def test_per_object_and_compacted_loads_agree(spark):
    d = sf_dir("sf0.001")
    files, lines = tb.files(spark, d), tb.lines(spark, d)
    results = []
    for mode in ("compacted", "per_object"):
        t = ChannelTable(spark, run_dir(spark, f"test-load-{mode}"))
        t.publish(tb.warehouse(spark, d))
        load_objects(spark, t, files, lines, run_dir(spark, "staging"), mode=mode)
        results.append(bag(tuple(r) for r in t.read().collect()))
    assert results[0] == results[1]


def test_resume_skips_loaded_objects(spark):
    d = sf_dir("sf0.01")
    files, lines = tb.files(spark, d), tb.lines(spark, d)
    staging = run_dir(spark, "staging")
    full = ChannelTable(spark, run_dir(spark, "test-full"))
    full.publish(tb.warehouse(spark, d))
    load_objects(spark, full, files, lines, staging)
    part = ChannelTable(spark, run_dir(spark, "test-part"))
    part.publish(tb.warehouse(spark, d))
    cut = files.orderBy("arrived_at", "file_id").limit(7)
    load_objects(spark, part, cut, lines, staging)
    load_objects(spark, part, files, lines, staging)
    # A third run finds everything in the ledger and changes nothing.
    v = part.current_version()
    load_objects(spark, part, files, lines, staging)
    assert bag(tuple(r) for r in part.read().collect()) == bag(tuple(r) for r in full.read().collect())
    assert part.ledger().select("file_id").distinct().count() == part.ledger().count()
    assert part.current_version() == v


def test_malformed_object_leaves_table_unchanged(spark):
    # A made-up inbox: one good object and one truncated mid-record.
    files = spark.createDataFrame(
        [(1, "b", "c/2026-03-01.json", "lines", 10, 1, "2026-03-01 10:00:00"),
         (2, "b", "c/2026-03-02.json", "array", 10, 2, "2026-03-02 10:00:00")],
        "file_id long, bucket string, object_key string, layout string, byte_size long, run_id long, arrived_at string",
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    good = '{"kind":"channel","etag":"e1","id":"A","snippet":{"description":"ok","country":"US"},"query":"q"}'
    lines = spark.createDataFrame(
        [(1, 0, good), (2, 0, good.replace('"A"', '"B"')), (2, 1, '{"kind": "channel", "etag": "e2", "id": "C", "sni')],
        "file_id long, line_no int, line string",
    )
    t = ChannelTable(spark, run_dir(spark, "test-malformed"))
    ledger = load_objects(spark, t, files, lines, run_dir(spark, "staging"))
    assert {(r.file_id, r.state) for r in ledger.collect()} == {(1, "SUCCEEDED"), (2, "FAILED")}
    assert [r.id for r in t.read().collect()] == ["A"]


def test_checkpoint_folder_is_required():
    from chanlake.session import shared_dir

    class NoDir:
        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(RuntimeError):
        shared_dir(NoDir())


def test_run_dirs_are_unique(spark):
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and os.path.basename(a) != os.path.basename(b)
    assert uuid.UUID(os.path.basename(a))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_history_ends_in_the_loaded_table(spark, folder):
    from chanlake.plans import tables

    d = sf_dir(folder)
    rows = sorted(tables.loaded_table_history(spark, d).collect())
    assert [r.version for r in rows] == list(range(len(rows))) and rows[0].file_id is None
    counts = [(r.rows, r.distinct_keys, r.null_key_rows) for r in rows]
    assert all(a <= b for one, next_ in zip(counts, counts[1:]) for a, b in zip(one, next_))
    table = tables.load_inbox_batch(spark, d).select("kind", "etag", "id").collect()
    whole = [tuple(r) for r in table if None not in tuple(r)]
    assert counts[-1] == (len(table), len(set(whole)), len(table) - len(whole))
