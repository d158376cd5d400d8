"""From raw documents to token ids: five stages, each written and read again.

A stage takes (spark, docs, folder) and returns the documents that it keeps, with all
their columns; the last returns token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import bpe_trie, exact_dedup, language_id, near_dedup, source_mix
from chanlake.llm.queries import tokenizer_file
from chanlake.session import run_dir
from chanlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language is ambiguous. The
    languages are those of the documents that name theirs; if none does, every document
    with a letter stays."""
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return language_id.identify_languages(rows, model).filter(
        (F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space, and one of all rows
    that repeat both doc_id and text."""
    copies = exact_dedup.find_duplicates(docs).filter("not kept").select(
        F.struct("doc_id", "text_hash").alias("copy"))
    return docs.join(copies, F.struct(docs["doc_id"], F.xxhash64(docs["text"])) == copies["copy"], "left_anti").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates. Rows are told apart by doc_id and
    text, so different texts under one doc_id are judged each by itself."""
    row = F.xxhash64("doc_id", "text")
    copies = near_dedup.link_near_duplicates(docs.select(row.alias("doc_id"), "text")).filter("not kept").select(F.col("doc_id").alias("copy"))
    return docs.join(copies, F.xxhash64(docs["doc_id"], docs["text"]) == copies["copy"], "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source to its share of words: documents are left out or repeated."""
    plan = source_mix.mix_sources(docs).filter("copies > 0").select(
        F.struct("doc_id", "source").alias("of"), F.sequence(F.lit(1), "copies").alias("times")).distinct()
    taken = docs.join(plan, F.struct(docs["doc_id"], docs["source"]) == plan["of"])
    return taken.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.explode(plan["times"])).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids of every row of the mix; a null text has no ids."""
    return bpe_trie.encode_and_decode(docs, tokenizer_file(), decode=False).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, path = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
