"""Keyed merge of a batch into the channel table.

The table is keyed by (kind, etag, id), which identifies a version of a channel. A
merge overwrites every column of each matched target row (source nulls included),
inserts unmatched source rows and deletes nothing. Null never equals null, so a row
with a null key part never matches and is inserted by every merge that carries it.

The merge is expressed as joins and aggregates over keys, so its cost grows with the
table and batch, and a key that holds many rows is pre-aggregated map-side before the
shuffle instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake import schemas as S


class MergeCardinalityError(RuntimeError):
    """A target row matched several source rows in a strict merge."""


def _key_not_null(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def resolve_duplicates(source: DataFrame, keys=S.MERGE_KEY, order: list[str] | None = None) -> DataFrame:
    """Keep one source row per non-null key: the greatest by ``order`` (default: the
    table columns in order, nulls lowest). Rows with a null key part all pass through.
    ``max`` over a struct is a partial aggregate, so a hot key is combined map-side."""
    cols = source.columns
    order = order or cols
    rest = [c for c in cols if c not in order]
    nn = source.filter(_key_not_null(keys))
    best = nn.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best"))
    resolved = best.select(*[F.col("_best").getField(c).alias(c) for c in cols])
    return resolved.unionByName(source.filter(~_key_not_null(keys)))


def _apply(target: DataFrame, unique_source: DataFrame, null_key_source: DataFrame, keys,
           broadcast_source: bool = False) -> DataFrame:
    """Merge a source that is unique on its non-null keys. With ``broadcast_source``
    (for a source whose size was checked to be small) the target is only scanned and
    filtered against the broadcast keys, never shuffled."""
    cols = target.columns
    src_keys = unique_source.select(*keys)
    if broadcast_source:
        src_keys = F.broadcast(src_keys)
    kept = target.join(src_keys, list(keys), "left_anti")
    # Only target rows whose key the source holds are counted (and moved).
    target_counts = (target.join(src_keys, list(keys), "left_semi")
                     .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    # Each source row replaces every target row of its key (identical copies stay
    # copies) or is inserted once when the key is new.
    copies = unique_source.join(target_counts, list(keys), "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))))
    )
    return kept.select(*cols).unionByName(copies.select(*cols)).unionByName(null_key_source.select(*cols))


def merge_upsert(target: DataFrame, source: DataFrame, keys=S.MERGE_KEY,
                 duplicates: str = "resolve") -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` and return the resulting table.

    ``duplicates="resolve"`` first keeps one source row per key (greatest query, then
    the other columns). ``duplicates="strict"`` follows the standard rule: unmatched
    duplicate keys are all inserted, and a target row matched by several source rows
    raises :class:`MergeCardinalityError` (checked before anything is written).
    """
    keys = tuple(keys)
    source = source.select(*target.columns)
    if duplicates == "resolve":
        resolved = resolve_duplicates(source, keys)
        return _apply(target, resolved.filter(_key_not_null(keys)),
                      resolved.filter(~_key_not_null(keys)), keys)
    if duplicates != "strict":
        raise ValueError(f"duplicates must be 'resolve' or 'strict', not {duplicates!r}")
    nn = source.filter(_key_not_null(keys))
    multi = nn.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).filter(F.col("_m") > 1)
    conflict = target.select(*keys).join(multi, list(keys), "left_semi").limit(1).count()
    if conflict:
        raise MergeCardinalityError("a target row matches several source rows")
    cols = target.columns
    matched_keys = target.filter(_key_not_null(keys)).select(*keys).distinct()
    # Keys present in the target have exactly one source row here: overwrite.
    matched = _apply(target, nn.join(matched_keys, list(keys), "left_semi"),
                     nn.filter(F.lit(False)), keys)
    # Source rows whose key is new are all inserted, duplicates included.
    new_rows = nn.join(matched_keys, list(keys), "left_anti")
    return matched.unionByName(new_rows.select(*cols)).unionByName(
        source.filter(~_key_not_null(keys)).select(*cols)
    )


def compact_batches(batches: DataFrame, order: list[str], keys=S.MERGE_KEY,
                    columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Collapse many batches, to be merged one after another in ``order``, into one
    batch with the same effect: per non-null key, the row that the last merge would
    leave (greatest ``order``, then greatest columns); rows with a null key part are
    kept from every batch. Returns (unique rows, null-key rows)."""
    columns = columns or S.FLAT_COLUMNS
    nn = batches.filter(_key_not_null(keys))
    best = nn.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order + columns])).alias("_best")
    )
    unique = best.select(*[F.col("_best").getField(c).alias(c) for c in columns])
    nulls = batches.filter(~_key_not_null(keys)).select(*columns)
    return unique, nulls


def merge_compacted(target: DataFrame, batches: DataFrame, order: list[str],
                    keys=S.MERGE_KEY, broadcast_limit: int = 0, known_rows: int | None = None) -> DataFrame:
    """The table after merging each batch in ``order``, in resolve mode, computed in
    one pass (see :func:`compact_batches`). When ``broadcast_limit`` is positive, the
    batch's keys are broadcast if it has at most that many rows: ``known_rows`` when
    the caller already knows the count, else the compacted batch is counted."""
    unique, nulls = compact_batches(batches, order, keys, target.columns)
    small = False
    if broadcast_limit > 0:
        if known_rows is None:
            unique = unique.persist()
            known_rows = unique.count()
        small = known_rows <= broadcast_limit
    return _apply(target, unique, nulls, tuple(keys), broadcast_source=small)
