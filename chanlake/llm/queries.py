"""The corpus operators applied to whole tables of a folder.

Each function takes (spark, folder) and returns one row per document, vector or
conversation. Tokenizer files lie in the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import (bpe_trie, exact_dedup, language_id, near_dedup, repeated_passages, repeated_windows, rule_forest, source_mix,
                          token_alignment, token_files, vector_dedup, whitening)
from chanlake.session import run_dir, written
from chanlake.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and describe what they hold."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Words that stay after windows of 13 words which an earlier document holds are gone."""
    found = repeated_windows.remove_repeated_windows(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal but for white space, with the one that stays."""
    return exact_dedup.find_duplicates(read_table(spark, folder, "documents")).drop("text_hash")


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur earlier in the corpus."""
    return repeated_passages.find_repeated_passages(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their pairs of neighbouring words."""
    return near_dedup.link_near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_trie.encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out``
    marks the others, on which accuracy can be measured."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", F.expr("crc32(cast(doc_id as string)) % 4 = 2").alias("held_out"))
    model = language_id.fit_languages(docs.filter("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), model).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that its source reaches its share of words."""
    return source_mix.mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept. Statistics are written
    once, as the forests are fitted on some of them before all are judged."""
    counts = written(rule_forest.rule_statistics(read_table(spark, folder, "documents")), "rules")
    return rule_forest.judge(counts, rule_forest.fit_forests(counts, read_table(spark, folder, "labels")))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every valid embedding, a row for each, with how
    far the covariance of all of them is from the identity."""
    vectors = whitening.valid_vectors(read_table(spark, folder, "embeddings"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    how = whitening.fit_whitening(vectors)
    if how is None:
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    white = written(whitening.whiten(vectors, how), "whitened")
    error = whitening.identity_error(white, len(how.variances))
    share = F.array(*map(F.lit, how.explained.tolist())).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", share.alias("explained"))).alias("place", "of"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(how.n).cast("long").alias("n"), "deviation", "of.whitened", "of.explained",
                    F.lit(error).alias("identity_error")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document."""
    piece_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_file(), piece_file)
