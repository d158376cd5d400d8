"""The corpus operators against brute-force versions and exact round trips, on small rows
with nulls, empty and blank texts, a long one, copies, repeated rows and clashing columns.
All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chanlake.llm import (bpe_trie, chat_format, exact_dedup, language_id, near_dedup, repeated_passages, repeated_windows,
                          source_mix, token_files, vector_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, size string, chunk string, id string, part string"
WORD = re.compile("[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR holds no byte_bpe_50k.json")


def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    found = [None, "", " \n\t", "One", "one", "...", "a <|endoftext|>  b", "İx  y z \U0001f600 "]
    passage = make(70)
    for n in (20, 60, 200, 5000):
        words = make(n)
        found += [" ".join(words), "\n".join(words), " ".join(words[: n // 2] + passage + words[n // 2:])]
        for _ in range(4):
            found.append(" ".join(w if rng.random() > 0.04 else "new" for w in words).upper().replace("É", "é"))
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("en", "fr", None)[i % 3], (None, "b", "a", "é")[i % 4], "x", "x", "x", "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def components(ids, links):
    root = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_exact_duplicates(docs):
    groups = {}
    for i, t in enumerate(texts()):
        groups.setdefault("".join(WORD.findall(t or "")), []).append((-len(t or ""), i))
    got = by_id(exact_dedup.find_duplicates(docs, block_chars=16))
    for text, members in groups.items():
        for _, i in members:
            want = (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(text.encode()).hexdigest())
            assert tuple(got[i])[1:5] == want


def test_repeated_windows(docs):
    first, got = {}, by_id(repeated_windows.remove_repeated_windows(docs, chunks=5))
    for i, t in enumerate(texts()):
        words = WORD.findall(t or "")
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].text == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert {at for s in got[i].removed for at in range(s.start, s.end)} == gone


def passages(docs):
    """The words of each document that find_repeated_passages reports."""
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    found = {i: set() for i in words}
    for r in repeated_passages.find_repeated_passages(docs).collect():
        assert (r.of_doc_id, r.of_start) < (r.doc_id, r.start)
        assert words[r.doc_id][r.start:r.start + 50] == words[r.of_doc_id][r.of_start:r.of_start + 50]
        assert not found[r.doc_id] & set(range(r.start, r.end))
        found[r.doc_id].update(range(r.start, r.end))
    return words, found


def test_repeated_passages(docs):
    words, found = passages(docs)
    seen, want = set(), {i: set() for i in words}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            key = tuple(words[i][at:at + 50])
            if key in seen:
                want[i].update(range(at, at + 50))
            seen.add(key)
    assert found == want
    assert sum(map(len, found.values())) > 5000


def test_shorter_passages_are_not_reported(spark):
    rng = random.Random(2)
    make = lambda n: [str(rng.random()) for _ in range(n)]
    rows = []
    for i in range(40):
        shared = make(49 if i % 2 else 45)
        rows += [(2 * i + k, " ".join(make(30) + shared + make(30))) for k in (0, 1)]
    assert not any(passages(spark.createDataFrame(rows, "doc_id long, text string"))[1].values())


def test_near_duplicates(docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [WORD.findall((t or "").translate(lower)) for t in texts()]
    sets = [set(zip(w, w[1:])) or ({tuple(w)} if w else set()) for w in words]
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components(range(len(sets)), linked)
    assert len(linked) > 20
    for tile in (1000, 3):  # whole clusters, and clusters over several tiles
        got = by_id(near_dedup.link_near_duplicates(docs, shingle_words=2, tile_docs=tile))
        assert {i: tuple(r)[1:] for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


@needs_tokenizer
def test_tokens_equal_those_of_the_library(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(TOKENIZER), 0
    coded = by_id(bpe_trie.encode_and_decode(docs, TOKENIZER))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, TOKENIZER)
    files = token_files.read_token_files(spark, path)
    read, sums = by_id(files), by_id(token_files.token_checksums(files))
    for i, t in enumerate(texts()):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[i].ids, "<u4").tolist() == ids
        assert coded[i].decoded == library.decode(ids, skip_special_tokens=False) == (t or "")
        assert (read[i].start, read[i].n_tokens, read[i].ids) == (start, len(ids) + 1, [*ids, 0])
        assert sums[i].ids_crc32 == zlib.crc32(np.array([*ids, 0], "<u4").tobytes())
        start += len(ids) + 1
    plan = files.filter("doc_id = 3")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,3)" in plan


def test_languages(spark):
    # Made-up words over two different alphabets' frequent syllables.
    rng = random.Random(1)
    say = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    parts = {"xa": ["the", "ing", "and"], "xb": ["der", "sch", "ung"], "xc": ["eau", "que", "ion"], "xd": ["ado", "los", "zar"]}
    rows = [(i, say(parts[lang]), lang) for i, lang in enumerate(list(parts) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.filter("doc_id < 60"))
    got = language_id.identify_languages(docs.filter("doc_id >= 60"), model)
    assert got.filter("lang = lang_pred and score > 0.9 and not ambiguous").count() == 60
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r)[2:] for r in language_id.identify_languages(odd, model).collect()} == {("und", 0.0, False)}
    none = language_id.fit_languages(docs.filter("lang is null"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_chats(spark):
    # Made-up turns: control strings, escapes, nulls, repeated rows and equal turn numbers.
    rows = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|im_sep|>\n<"), (1, 2, "assistant", "|a<"),
            (1, 2, "assistant", "|a<"), (2, None, None, None), (2, 0, "a<|b", ""), (3, 0, "assistant", ""), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(turns).select("conv_id", chat_format.formatted().alias("text"), chat_format.loss_text().alias("loss"))
    got = by_id(chats.select("conv_id", chat_format.parse_chat(F.col("text")).alias("turns"), "loss", "text"))
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].loss == "".join(t for r, t in own if r == "assistant")
    assert got[1].text.count("<|im_start|>") == 2 and got[1].text.count("<|im_sep|>") == 2


def test_source_mix(docs):
    rows = source_mix.mix_sources(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts())}
    assert {r.doc_id: r.size for r in rows} == sizes
    total, weights = sum(sizes.values()), {"a": 5, "b": 2, "é": 1, None: 5}
    for source in weights:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1e-6
        assert all(0 <= r.copies <= 3 and r.taken == r.size * r.copies for r in own)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs.repartition(7)).collect()))


def test_source_targets():
    assert source_mix.source_targets({"a": 10, "b": 100, None: 90}, (5, 2, 1), 3) == {"a": 30.0, "b": 170 * 2 / 3, None: 170 / 3}
    assert source_mix.source_targets({"a": 0}, (1,), 3) == {"a": 0.0}


def test_linked_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(8, 24))
    rows = [(i, [float(x) for x in (base[i % 8] * 3 + rng.normal(size=24) * (i % 5) * 0.5).astype("f4")]) for i in range(120)]
    rows += [(200, rows[7][1]), (201, rows[7][1]), (202, [0.0] * 24), (203, None), (204, []), (205, [1.0, None]), (206, [float("nan")] * 24),
             (207, [float("inf")] * 24), (208, [1e-30, 2e-30]), (209, [1e30, 2e30])]
    good = [(i, np.array(v) / np.abs(v).max()) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    good = [(i, v / np.linalg.norm(v)) for i, v in good]
    links = [(a, b) for a, v in good for b, w in good if a < b and len(v) == len(w) and v @ w >= 0.9]
    root = components([r[0] for r in rows], links)
    got = by_id(vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile_rows=40))
    want = {i: (sum(i in pair for pair in links), root[i], root[i] == i) for i, _ in rows}
    assert len(links) > 200 and {i: tuple(r)[1:] for i, r in got.items()} == want


@pytest.mark.parametrize("copies", [0, 2])
def test_empty_tables_and_repeated_rows(docs, copies):
    rows = docs.filter("doc_id in (0, 9, 12)")
    rows = rows.limit(0) if not copies else rows.union(rows)
    runs = [exact_dedup.find_duplicates, repeated_windows.remove_repeated_windows, repeated_passages.find_repeated_passages,
            near_dedup.link_near_duplicates, source_mix.mix_sources]
    sizes = [run(rows).count() for run in runs]
    assert sizes[0] == 3 * (copies > 0) and sizes[1] == sizes[3] == sizes[4] == 3 * copies
    turns = rows.select(F.col("doc_id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), "text")
    assert chat_format.digest_chats(turns).count() == 3 * (copies > 0)
    vectors = rows.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0), F.col("doc_id").cast("double")).alias("embedding"))
    assert vector_dedup.link_vectors(vectors).count() == 3 * copies


def test_documents_stay_if_none_names_its_language(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.keep_known_languages(spark, docs, "").collect())) == rows[:2]


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "some words", "a"), (2, "some  words", "a"), (3, "other words", None), (None, "no id", "b"), (5, None, "b")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string").repartition(3)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[1:], key=str)


def test_two_texts_under_one_id_are_judged_apart(spark):
    words = [str(i) for i in range(60)]
    rows = [(1, " ".join(words), "a"), (2, " ".join([*words, "more"]), "a"), (2, "another text", None), (3, None, None), (4, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _time string").repartition(2)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sum(r in kept for r in rows[:2]) == 1 and all(r in kept for r in rows[2:]) and len(kept) == 4


@needs_tokenizer
def test_mixing_and_encoding_keep_columns_and_rows(spark):
    rows = [(i, "some words here" if i % 3 else None, "ab"[i % 2], "x") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _time string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    tokens = corpus_pipeline.encode(spark, docs, "").collect()
    assert {(r.doc_id, r.n_tokens) for r in tokens} == {(i, 3 if t else 0) for i, t, *_ in rows}
    assert not corpus_pipeline.encode(spark, docs.limit(0), "").count()
