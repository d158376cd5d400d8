"""Exact duplicates by deterministic naming of text blocks, in DataFrame operations only.

White space (space, U+0009 to U+000D) is deleted and the rest cut into blocks of equal
length. Equal blocks get one integer name, the place of their first occurrence. Names of
adjacent blocks are then paired and each distinct pair named in the same way, until one
name is left per document. Names stand for the texts themselves, so different texts never
share an identity.

A block or pair that many documents share is combined within each task before it is
shuffled, and its name goes back by a join that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: F.Column) -> F.Column:
    """The text without white space, null as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def find_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """For docs (doc_id, text; other columns are ignored), per document: doc_id, keep_id,
    group_size, kept, text_sha256 (of the text without white space) and text_hash, which
    tells rows of one doc_id apart.

    Of equal texts, the one with the most code points before white space was deleted
    stays, then the smallest doc_id, null last. Null, empty and blank texts are all equal.
    Rows that repeat both doc_id and text are one document. Needs a checkpoint folder."""
    cut = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = (
        docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), without_white_space(F.col("text")).alias("norm"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
        .select("row", "chars", F.sha2("norm", 256).alias("sha"),
                F.when(F.length("norm") <= block_chars, F.array("norm")).otherwise(cut).alias("all"))
        .select("row", "chars", "sha", F.size("all").alias("blocks"), F.posexplode("all").alias("place", "block"))
    )
    names = blocks.groupBy("block").agg(F.min(F.struct("row", "place")).alias("name"))
    parts = blocks.join(names, "block").drop("block").checkpoint()
    most = parts.agg(F.max("blocks")).first()[0] or 0
    named, span = [], 1
    while not named or span < most:
        side = F.col("place") % 2
        pairs = parts.groupBy("row", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max("chars").alias("chars"), F.max("sha").alias("sha"),
            F.max(F.when(side == 0, F.col("name"))).alias("left"), F.max(F.when(side == 1, F.col("name"))).alias("right"))
        names = (pairs.filter("right is not null").groupBy("left", "right")
                 .agg(F.min(F.struct("row", "place")).alias("name")))
        # A last name without a neighbour stays. Documents of one length are paired alike,
        # so the final name identifies a text together with its number of blocks.
        level = (pairs.join(names, ["left", "right"], "left")
                 .select("row", "chars", "sha", "blocks", "place", F.coalesce("name", "left").alias("name")).checkpoint())
        span *= 2
        named.append(level.filter(F.col("blocks") <= span))
        parts = level.filter(F.col("blocks") > span)
    texts = named[0]
    for more in named[1:]:
        texts = texts.union(more)
    groups = texts.groupBy("blocks", "name").agg(
        F.min(F.struct(-F.col("chars"), F.col("row.doc_id").isNull(), F.col("row").alias("row"))).alias("best"),
        F.count("*").alias("group_size"))
    return texts.join(groups, ["blocks", "name"]).select(
        "row.doc_id", F.col("best.row.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("sha").alias("text_sha256"), "row.text_hash")
