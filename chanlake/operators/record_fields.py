"""Which fields records really hold, at any depth, whatever the schema expects.

A schema read with Spark's JSON reader silently drops fields that it doesn't name, and
nesting of unknown depth can't be unfolded with column functions. So each task walks its
records and counts fields per Arrow batch; only these counts are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def fields_of(record: str) -> set[tuple[str, str]]:
    """(path, type) of every value inside a JSON object; elements of an array have its path
    and '[]'. Of a name repeated within one object the last counts."""
    found, todo = set(), list(json.loads(record, parse_int=float, strict=False).items())
    while todo:
        path, value = todo.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}", below) for name, below in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", element) for element in value]
    return found


def count_fields(records: DataFrame) -> DataFrame:
    """Records (line: the text of a JSON object, snapshot_date) -> per path and type, how many
    records hold such a value and the first and last date of these. Dates may be null."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Counter()
            for line, date in zip(batch.column("line").to_pylist(), batch.column("snapshot_date").to_pylist()):
                held.update((path, kind, date) for path, kind in fields_of(line))
            if held:
                paths, kinds, dates = zip(*held)
                # A name may hold half of a surrogate pair, which UTF-8 can't express.
                paths = [path.encode("utf-8", "replace").decode() for path in paths]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(dates, pa.date32()), pa.array(held.values(), pa.int64())],
                    ["path", "type", "date", "records"])

    return (records.select("line", "snapshot_date").mapInArrow(count, "path string, type string, date date, records long")
            .groupBy("path", "type").agg(F.sum("records").alias("records"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def schema_paths(schema: T.StructType, above: str = "") -> list[str]:
    """The paths of a schema's columns and of the fields inside them."""
    paths = []
    for field in schema.fields:
        paths.append(above + field.name)
        if isinstance(field.dataType, T.StructType):
            paths += schema_paths(field.dataType, f"{above}{field.name}.")
    return paths
