"""Snapshot objects: parsing their records and judging whether an object is loadable.

A snapshot object holds channel records either as one JSON array ("array" layout) or
as JSON Lines ("lines" layout). Both reduce to the same shape, one row per record text
``(file_id, line_no, line)``, which is parsed in parallel with the explicit raw schema.
An object is loadable only when every record is a JSON object: one broken record
fails the whole object, as a load job reading the file in fail-fast mode would.

Whole-object checks are a small aggregate per object (one row each) joined back to
the records, so the record rows themselves are never gathered into one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake import schemas as S
from chanlake.functions.columns import date_in_key, is_json_key

LOADABLE_LAYOUTS = ("array", "lines")
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": S.CORRUPT}


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(line: Column | str) -> Column:
    """True when the text is one JSON object and nothing else; a key may occur twice. Spark's
    parser stops after the first value, so the text is read as an array's first element,
    before a number that the text itself cannot well hold."""
    line = F.col(line) if isinstance(line, str) else line
    mark = F.crc32(line).cast("string")
    parts = F.from_json(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")), T.ArrayType(T.StringType()), _STRICT)
    return F.coalesce((F.size(parts) == 2) & parts[0].startswith("{") & (parts[1] == mark) & line.rlike(r"\A[ \t\r\n]*\{"), F.lit(False))


def parse_records(lines: DataFrame, line_col: str = "line", checked: bool | str = False) -> DataFrame:
    """Adds ``good`` (the text is one JSON object) and the raw columns, parsed with the
    explicit schema: absent fields are null, unknown fields ignored, field names
    matched case-sensitively, and a JSON number read into a text field keeps its text.
    Raw columns are null on lines that are not good. Lines that are known to be good, or
    null, are parsed without a second look if they are ``checked``. This can also name a
    column that tells which lines are good, such as an object's ``loadable``."""
    parsed = F.from_json(F.col(line_col), S.RAW_WITH_CORRUPT, _PARSE_OPTIONS)
    if isinstance(checked, str):
        good = F.col(checked)
    else:
        good = F.col(line_col).isNotNull() if checked else is_json_object(line_col)
    out = lines.withColumn("good", good).withColumn("_rec", F.when(F.col("good"), parsed))
    return out.select(
        *[c for c in lines.columns], "good",
        *[F.col("_rec").getField(c).alias(c) for c in S.RAW_COLUMNS],
    )


def object_status(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per object: its file columns plus ``lines``, ``malformed`` and
    ``loadable`` (key ends in .json, layout array or lines, no malformed line; an object
    without lines is loadable)."""
    per_object = (
        lines.select("file_id", (~is_json_object("line")).cast("int").alias("bad"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("bad").alias("malformed"))
    )
    out = files.join(per_object, "file_id", "left").fillna(0, ["lines", "malformed"])
    return out.withColumn(
        "loadable",
        is_json_key("object_key")
        & F.col("layout").isin(*LOADABLE_LAYOUTS)
        & (F.col("malformed") == 0),
    )


def well_formed_objects(files: DataFrame, lines: DataFrame, require_json_key: bool = True,
                        status: DataFrame | None = None) -> DataFrame:
    """Objects whose records can be read: layout array or lines, every line a JSON
    object, and (by default) a key ending in '.json'. ``status`` is what
    :func:`object_status` gives for them, if the caller has it."""
    st = object_status(files, lines) if status is None else status
    ok = F.col("layout").isin(*LOADABLE_LAYOUTS) & (F.col("malformed") == 0)
    if require_json_key:
        ok = ok & is_json_key("object_key")
    return st.filter(ok).select(
        "file_id", "object_key", "layout", "arrived_at",
        date_in_key("object_key").alias("snapshot_date"),
    )


def read_records(files: DataFrame, lines: DataFrame, require_json_key: bool = True,
                 status: DataFrame | None = None) -> DataFrame:
    """Records of well-formed objects: file_id, line_no, the raw columns, and the
    object's object_key, arrived_at and snapshot_date. With the objects' ``status`` at hand,
    no line is judged again."""
    objs = well_formed_objects(files, lines, require_json_key, status)
    recs = parse_records(lines.select("file_id", "line_no", "line"), checked=status is not None).drop("line", "good")
    return recs.join(objs.drop("layout"), "file_id")


def read_snapshot(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of every well-formed array or lines object, one row per record."""
    return read_records(files, lines, require_json_key=False).select(
        "file_id", "line_no", *S.RAW_COLUMNS
    )


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate separately read record batches, keeping duplicates; columns are
    matched by name and a column missing from a batch is null."""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------------------
# Files on storage.


def split_object_text(text: Column, layout: str | None = None) -> Column:
    """Record texts of one object's content: the elements of a JSON array (an invalid
    array yields null, so the whole object fails) or the lines of a JSON Lines text.
    ``layout`` is "array", "lines", or None to tell them apart by the first character."""
    stripped = F.btrim(text, F.lit(" \t\r\n"))
    as_array = F.from_json(stripped, T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"})
    as_lines = F.split(stripped, r"\r?\n")
    if layout == "array":
        return as_array
    if layout == "lines":
        return as_lines
    if layout is not None:
        raise ValueError(f"layout must be 'array', 'lines' or None, not {layout!r}")
    return F.when(stripped.startswith("["), as_array).otherwise(as_lines)


def with_object_records(objects: DataFrame, text_col: str = "value", layout: str | None = None) -> DataFrame:
    """Whole-object texts -> adds ``records`` (the record texts; empty for an empty
    object) and ``ok`` (every record is a JSON object). The check runs inside each
    object's own row, so no grouping across rows is needed."""
    text = F.col(text_col)
    blank = F.btrim(text, F.lit(" \t\r\n")) == ""
    records = F.when(blank, F.array().cast("array<string>")).otherwise(split_object_text(text, layout))
    ok = F.coalesce(records.isNotNull() & F.forall(records, lambda x: is_json_object(x)), F.lit(False))
    return objects.withColumn("records", records).withColumn("ok", ok)


def exploded_records(objects: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Records of well-formed objects (``with_object_records`` first), parsed with
    the raw schema: the ``keep`` columns, line_no and the raw columns."""
    good = objects.filter("ok").select(*keep, F.posexplode("records").alias("line_no", "line"))
    return parse_records(good, checked=True).drop("line", "good")


def read_snapshot_files(spark: SparkSession, paths: str | list[str], layout: str | None = None) -> DataFrame:
    """Read snapshot files with the explicit raw schema, one row per record, with the
    file's path. ``layout`` says whether files hold one JSON array or JSON Lines; by
    default each file's first character decides. Files in which any record is not a
    JSON object yield no rows. Files of unknown layout and arrays are read whole (a daily
    snapshot is bounded by the collector's page limits), one task per file; large files of
    JSON Lines are split among tasks if the layout says so."""
    if layout == "lines":
        return read_lines_files(spark, paths)
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value"
    )
    return exploded_records(with_object_records(raw, layout=layout), ("path",))


def read_lines_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of JSON Lines files: path, line_no (from 0) and the raw columns. A file may be
    read by many tasks, in blocks, and still fails as a whole: it yields no rows if a line
    between its first and last record is blank or not a JSON object.

    Row ids rise within a block, so a record's number follows from its id and the number of
    lines in the file's earlier blocks. Only one row per block is shuffled for this."""
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"),
    )
    filled = ~F.col("line").rlike(r"\A[ \t\r]*\z")
    blocks = lines.groupBy("path", "_block").agg(
        F.min("_row").alias("start"), F.count(F.lit(1)).alias("lines"), F.count_if(is_json_object("line")).alias("good"),
        F.min(F.when(filled, F.col("_row"))).alias("first"), F.max(F.when(filled, F.col("_row"))).alias("last"),
    )
    file = Window.partitionBy("path")
    before = file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = (
        blocks.withColumn("_shift", F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("start"))
        .select("path", "_block", "_shift", F.min(F.col("first") + F.col("_shift")).over(file).alias("first"),
                F.max(F.col("last") + F.col("_shift")).over(file).alias("last"), F.sum("good").over(file).alias("good"))
        .filter(F.col("good") == F.col("last") - F.col("first") + 1)
        .select("path", "_block", (F.col("_shift") - F.col("first")).alias("_shift"))
    )
    records = lines.filter(filled).join(whole, ["path", "_block"])
    numbered = records.select("path", (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"), "line")
    return parse_records(numbered).drop("line", "good")
