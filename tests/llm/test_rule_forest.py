"""Rule statistics against a plain count, and forests on made-up documents."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chanlake.llm import rule_forest

WORD = re.compile("[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def texts():
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["a", "bé", "\U0001f600c", "d#", "e|f", "gg"]) for _ in range(n))
    line = say(9)
    return [None, "", " \n\t ", "one", "a\xa0b", f"{line}\n{line}\n {line}\n\n\n{line}", "x y z a b x y z a b x", "w " * 20000,
            *(say(n) for n in (3, 5, 6, 40, 3000)), "\r\n".join([line] * 3)]


def test_statistics_equal_a_plain_count(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate([*texts(), *texts()])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, score string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in rule_forest.rule_statistics(docs).collect()}
    assert got == {i: counted(t) for i, t, *_ in rows}


def documents(spark, n=600):
    """Every tenth document is full of symbols, every fifth repeats a line, which is fine."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        if i % 10 == 0:
            words = [w + rng.choice(["%%", "$$", "|"]) for w in words]
        text = " ".join(words)
        rows.append((i, text + "\nsame line\nsame line" if i % 5 == 1 else text))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_unusual_documents_are_found_and_others_stay(spark):
    counts = rule_forest.rule_statistics(documents(spark)).cache()
    labels = counts.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"), F.lit("x").alias("n_words"))
    odd = spark.createDataFrame([(0, None, "x"), (None, 1, "x"), (3, 1, "x")], "doc_id long, quality int, n_words string")
    forests = rule_forest.fit_forests(counts, labels.union(odd))
    got = {r.doc_id: r for r in rule_forest.judge(counts, forests).collect()}
    assert {i for i, r in got.items() if not r.kept} == {i for i in got if i % 10 == 0}
    assert all("symbols" in r.unusual for i, r in got.items() if i % 10 == 0)


@pytest.mark.parametrize("quality", [None, 0, 1])
def test_only_fixed_rules_count_without_labels_of_both_kinds(spark, quality):
    docs = documents(spark, 40).union(spark.createDataFrame([(100, None), (101, "too few words"), (102, "a b c d e " * 9)], "doc_id long, text string"))
    counts = rule_forest.rule_statistics(docs)
    labels = docs.select("doc_id", F.lit(quality).cast("int").alias("quality"))
    got = rule_forest.judge(counts, rule_forest.fit_forests(counts, labels))
    assert {r.doc_id for r in got.collect() if not r.kept} == {100, 101, 102}
    assert not rule_forest.judge(counts.limit(0), rule_forest.fit_forests(counts.limit(0), labels)).count()


def test_every_document_grows_a_tree_and_every_label_counts(spark):
    # Made up: counts of documents that pass the fixed rules; one alone has many symbols.
    one = "id = 77777"
    counts = spark.range(100_000).selectExpr("id as doc_id", "100L as n_words", "500 + id % 7 as word_chars", f"if({one}, 90L, id % 3) as n_symbols",
                                             "0L as n_dup_lines", "0L as n_repeat_words")
    forests = rule_forest.fit_forests(counts, counts.selectExpr("doc_id", "if(doc_id = 77777, 0, 1) as quality"), trees=10)
    assert [r.doc_id for r in rule_forest.judge(counts, forests).filter("not kept").collect()] == [77777]
