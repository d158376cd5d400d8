"""Streaming jobs over an inbox of made-up snapshot files: stop and restart from the
checkpoint, replays, running totals and first-seen alerts."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from chanlake import schemas as S
from chanlake.operators.merge import merge_upsert
from chanlake.sources.snapshots import parse_records


def rec(cid, etag, query, country="US", views="20000", kind="channel"):
    return {"kind": kind, "etag": etag, "id": cid, "query": query,
            "snippet": {"title": f"T{cid}", "description": "plain", "country": country},
            "statistics": {"viewCount": views, "subscriberCount": "2000", "videoCount": "20"}}


# Made-up arrivals, in order: the second object updates A, the third is truncated,
# the fourth carries a null-key record and a non-ASCII description.
OBJECTS = [
    ("o1.json", [rec("A", "e1", "x"), rec("B", "e1", "x", country="IN")]),
    ("o2.json", [rec("A", "e1", "y", views="30000"), rec("A", "e1", "z", views="31000")]),
    ("o3.json", None),
    ("o4.json", [rec("C", "e1", "x", kind=None), dict(rec("D", "e1", "x"), snippet={"description": "café"})]),
    ("o5.log.txt", [rec("E", "e1", "x")]),
]


def write_objects(inbox, objects, start):
    for i, (name, records) in enumerate(objects):
        path = os.path.join(inbox, name)
        with open(path, "w", encoding="utf-8") as fh:
            if records is None:
                fh.write('[{"kind": "channel", "etag": "e9", "id": "Z", "sni')
            else:
                fh.write(json.dumps(records))
        os.utime(path, (start + i * 60, start + i * 60))


def expected_table(spark):
    table = spark.createDataFrame([], S.FLAT)
    from chanlake.operators.transforms import curate_channels
    for _, records in OBJECTS[:4]:
        if records is None:
            continue
        raw = spark.createDataFrame([json.dumps(r) for r in records], "string").select(
            F.from_json("value", S.RAW).alias("r")).select("r.*")
        table = merge_upsert(table, curate_channels(raw))
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_checked_records_are_parsed_alike(spark):
    lines = spark.createDataFrame([(json.dumps(rec("A", "e1", "x")),), (None,), ('{"id": 7}',)], "line string")
    assert parse_records(lines, checked=True).collect() == parse_records(lines).collect()
