"""Aligned tokens against a walk along both tokenizers' tokens. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from chanlake.llm import token_alignment, token_columns

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="TOKENIZER_DIR lacks the tokenizer files")


def texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeinorst", k=rng.randint(1, 9)))
    return [None, "", " ", "a", " a", "a ", "a  b", "\n a\n b \n", "x▁y z", "<|endoftext|> a </s>", "é　b  c \x85d", "日本語 テキスト", "\U0001f600 \U0001f468‍\U0001f469",
            "a\x00b", "same text", "same text", *(" ".join(word() for _ in range(n)) for n in (5, 50, 50, 20_000))]


def walk(ends_a, ends_b):
    i = j = 0
    while i < len(ends_a):
        yield i, j, ends_a[i] == ends_b[j]
        a, b = ends_a[i], ends_b[j]
        i, j = i + (a <= b), j + (b <= a)


def test_equal_to_a_walk(spark):
    from tokenizers import Tokenizer

    a, b = token_columns.plain_byte_level(FILES[0]), token_columns.sentence_pieces(FILES[1])
    library = Tokenizer.from_file(FILES[0])
    library.encode_special_tokens = True
    assert a.encode([t or "" for t in texts()]) == [library.encode(t or "", add_special_tokens=False).ids for t in texts()]
    links, rows, counts = {}, {}, Counter()
    for i, text in enumerate(texts()):
        spaced = " " + (text or "")
        ids = [v.encode([spaced])[0] for v in (a, b)]
        if not text or any(b"".join(v.tokens[t] for t in x) != spaced.encode() for v, x in zip((a, b), ids)):
            links[i], rows[i] = [], (0, 0, 0, "")
            continue
        found = list(walk(*(np.cumsum([len(v.tokens[t]) for t in x]).tolist() for v, x in zip((a, b), ids))))
        groups, own = [], (set(), set())
        for p, q, both in found:
            own[0].add(p), own[1].add(q)
            if both:
                groups.append("|".join(",".join(str(x[k]) for k in sorted(o)) for x, o in zip(ids, own)))
                own = (set(), set())
        links[i] = [(ids[0][p], ids[1][q]) for p, q, _ in found]
        rows[i] = (len(ids[0]), len(ids[1]), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
        counts.update(set(links[i]))
    most = {}
    for (p, _), n in counts.items():
        most[p] = max(most.get(p, 0), n)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts())], "doc_id long, text string, part int, links string").repartition(3)
    got = {r.doc_id: r for r in token_alignment.align_tokens(docs, *FILES).collect()}
    assert rows[8] == (0, 0, 0, "") and rows[6][0] and len(got) == len(rows)
    for i, r in got.items():
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == rows[i]
        assert (r.n_links, r.count_sum, r.n_best) == (len(links[i]), sum(counts[p] for p in links[i]), sum(counts[p] == most[p[0]] for p in links[i]))


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id long, text string")
    assert not token_alignment.align_tokens(docs.limit(0), *FILES).count()
    assert [r.count_sum for r in token_alignment.align_tokens(docs, *FILES).orderBy("doc_id").collect()] == [1, 4, 4]


def test_gallop_finds_what_halving_finds():
    rng = np.random.default_rng(2)
    ends = np.unique(rng.integers(0, 10_000, 3000))
    wanted = rng.integers(0, ends[-1] + 1, 2000)
    for start in (np.zeros(2000, np.int64), rng.integers(0, len(ends), 2000)):
        assert (token_alignment.gallop(ends, wanted, start) == np.searchsorted(ends, wanted)).all()
