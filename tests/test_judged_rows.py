"""Good and rejected rows over several runs, fields that records hold, and large JSON Lines
files. All rows are made up for the test."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from chanlake.operators.record_fields import count_fields
from chanlake.session import run_dir
from chanlake.sources.judged_rows import JudgedRows
from chanlake.sources.snapshots import read_snapshot_files
from tests.test_files import inbox_with, rec


def test_a_rerun_replaces_the_rows_of_its_keys(spark):
    schema = "run int, hit string, reason string"
    rows = lambda data: spark.createDataFrame(data, schema)
    judged = JudgedRows(spark, run_dir(spark, "judged"), rows([]).schema, "run")
    bad = F.col("reason").isNotNull()
    judged.write(rows([]), bad)
    assert judged.read().count() == 0
    judged.write(rows([(1, "a", None), (1, "b", "missing"), (1, "b", "missing"), (2, "c", "missing"), (None, "d", "missing")]), bad)
    assert sorted(r.hit for r in judged.rejected().collect()) == ["b", "b", "c", "d"]
    judged.write(rows([(1, "a", None), (1, "b", None), (None, "e", "missing")]), bad)  # b was mended
    assert sorted(r.hit for r in judged.rejected().collect()) == ["c", "e"]
    assert sorted(r.hit for r in judged.good().collect()) == ["a", "b"]
    judged.write(rows([]), bad)
    assert judged.read().count() == 4


def test_fields_at_any_depth(spark):
    first, last = dt.date(2026, 3, 1), dt.date(2026, 3, 9)
    deep = '{"a":' * 300 + "1" + "}" * 300
    records = [
        ('{"id": "x", "snippet": {"title": null, "tags": ["p", "q", 3, {"k": true}, []]}}', last),
        ('{"id": 7, "id": "last one counts", "snippet": {"title": "t"}}', first),
        ('{"id": ' + "9" * 5000 + ', "snippet": {}}', None),
        ('{"\\ud83d": 1.5e3}', first), ("{}", first), (deep, first),
    ]
    got = {(r.path, r.type): (r.records, r.first_date, r.last_date)
           for r in count_fields(spark.createDataFrame(records, "line string, snapshot_date date")).collect()}
    assert got.pop((".".join("a" * 300), "number")) == (1, first, first)
    for depth in range(1, 300):
        assert got.pop((".".join("a" * depth), "object")) == (1, first, first)
    assert got == {
        ("id", "string"): (2, first, last), ("id", "number"): (1, None, None), ("snippet", "object"): (3, first, last),
        ("snippet.title", "null"): (1, last, last), ("snippet.title", "string"): (1, first, first),
        ("snippet.tags", "array"): (1, last, last), ("snippet.tags[]", "string"): (1, last, last),
        ("snippet.tags[]", "number"): (1, last, last), ("snippet.tags[]", "object"): (1, last, last),
        ("snippet.tags[]", "array"): (1, last, last), ("snippet.tags[].k", "boolean"): (1, last, last),
        ("?", "number"): (1, first, first),
    }


def test_a_large_lines_file_is_read_by_several_tasks(spark):
    texts = [json.dumps(rec(i, desc="é" * (i % 90))) for i in range(3000)]
    folder = inbox_with({
        "whole.json": "\n \r\n" + "\r\n".join(texts) + "\n\n",
        "broken.json": "\n".join(texts[:2000] + ['{"id": '] + texts[2000:]),
        "gap.json": "\n".join(texts[:2000] + [""] + texts[2000:]),
        "small.json": texts[5], "blank.json": " \n\n", "empty.json": "",
    })
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = read_snapshot_files(spark, folder, layout="lines")
        rows = [(os.path.basename(r.path), r.line_no, r.id) for r in read.collect()]
        blocks = spark.read.text(os.path.join(folder, "whole.json")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 4
    assert sorted(rows) == [("small.json", 0, "C5")] + [("whole.json", i, f"C{i}") for i in range(3000)]
