"""Quality rules judged by isolation forests.

A document's rule statistics (length of words, symbols, repeated lines, repeated words)
become rates. A tree parts a few documents by random splits until each stands alone; a
document that is parted from the others after few splits is unusual. One forest splits all
rates and one more each rate alone. Each document grows at least one tree of every forest.
How unusual a document may be in each of them follows from all labelled documents, as not
everything unusual is bad.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import Words, mix, windows, word_batches
from chanlake.session import written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 5  # words
SYMBOLS = b"#*$%&|<>"
WHITE = " \t\n\v\f\r"


def _repeated_words(words: Words) -> np.ndarray:
    """Per document, the words in windows that it holds twice or more."""
    hashes, at = windows(words.hashes(), words.first, WINDOW)
    document = np.searchsorted(words.first, at, "right").astype(np.uint64)
    keys = hashes + mix(document)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    covered = np.zeros(len(words) + WINDOW, np.int64)
    np.add.at(covered, twice, 1)
    np.subtract.at(covered, twice + WINDOW, 1)
    return np.diff(np.append(0, np.cumsum(np.cumsum(covered) > 0))[words.first])


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text; other columns are ignored): doc_id, n_words,
    word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines with
    a word that equal an earlier line) and n_repeat_words (words in windows of five that the
    text holds twice or more). A null text is empty, and all its counts are 0."""
    symbol, letter = np.zeros(256, np.int64), np.ones(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    letter[[*map(ord, WHITE), *range(0x80, 0xC0)]] = 0  # white space and the later bytes of a character

    def count(batches):
        for batch in batches:
            texts = batch.column("text")
            for at, to, words in word_batches(texts):
                of = lambda kind: np.diff(np.append(0, np.cumsum(kind[words.data]))[words.offsets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, to - at),
                     *map(pa.array, (words.counts, of(letter), of(symbol), [_repeated_lines(t) for t in texts.slice(at, to - at).to_pylist()],
                                     _repeated_words(words)))], ["doc_id", *COUNTS])

    read = docs.select("doc_id", "text")
    kind = read.schema["doc_id"].dataType.simpleString()
    return read.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def fails_rules() -> F.Column:
    """Too few words, or over 20% of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


RATES = {"all": [0, 1, 2, 3], "characters": [0], "symbols": [1], "repeated lines": [2], "repeated words": [3]}


def rates(counts: np.ndarray) -> np.ndarray:
    """What the trees split: characters, symbols, repeated lines and repeated words for
    each word. ``counts`` has a row per document, in the order of COUNTS."""
    return counts[:, 1:] / np.maximum(counts[:, :1], 1)


@dataclass
class Forest:
    """Trees in which the children of node i are 2i + 1 and 2i + 2. A document whose
    ``score`` is above ``limit`` is unusual; scores are between 0 and 1, to four decimals."""

    rate: np.ndarray
    split: np.ndarray
    length: np.ndarray  # path length at each place of the last level
    usual: float  # mean path length of a search among as many documents as a tree has
    limit: float = math.inf

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for rate, split, length in zip(self.rate, self.split, self.length):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(split):
                node = 2 * node + 1 + (rows[every, rate[node]] > split[node])
            total += length[node - len(split)]
        return np.round(2.0 ** (-total / len(self.split) / self.usual), 4)


def _mean_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n documents."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


def grow_tree(rows: np.ndarray, of: list[int], depth: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rate, split and length (see :class:`Forest`) of a tree over ``rows``. A node splits one
    of the rates ``of`` that differs among its rows, at a random value between its least and
    its greatest."""
    inner = 2 ** depth - 1
    rates, splits, lengths = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
    todo = [(0, 0, rows)]
    while todo:
        node, level, own = todo.pop()
        low, high = (own.min(0), own.max(0)) if len(own) else (rows[0], rows[0])
        differ = [r for r in of if low[r] < high[r]]
        if level == depth or not differ:
            first = (node + 1) << (depth - level)  # the leftmost place below, counted from 1
            lengths[first - 1 - inner] = level + _mean_path(len(own))
            continue
        rate = random.choice(differ)
        split = random.uniform(low[rate], high[rate])
        rates[node], splits[node] = rate, split
        right = own[:, rate] > split
        todo += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return rates, splits, lengths


def grow_forests(counts: DataFrame, trees: int, tree_rows: int, seed: int = 7) -> dict[str, Forest]:
    """The forests of RATES over all documents of ``counts``, which are dealt out to the trees:
    each to one, or to as many as it takes to give a tree about ``tree_rows`` of them."""
    total, depth = counts.count(), max(1, math.ceil(math.log2(tree_rows)))
    copies = min(trees, -(-trees * tree_rows // max(total, 1)))
    first = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(trees))
    dealt = counts.select(*COUNTS, F.explode(F.sequence(first, first + copies - 1)).alias("tree")).withColumn("tree", F.col("tree") % trees)

    def grow(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        rows = rates(own[COUNTS].to_numpy(float))
        return pd.DataFrame([(key[0], name, *grow_tree(rows, of, depth, np.random.default_rng([seed, key[0], place])))
                             for place, (name, of) in enumerate(RATES.items())], columns=["tree", "name", "rate", "split", "length"])

    grown = dealt.groupBy("tree").applyInPandas(grow, "tree long, name string, rate array<long>, split array<double>, length array<double>")
    of: dict[str, list] = {name: [] for name in RATES}
    for tree in sorted(grown.collect(), key=lambda t: t.tree):
        of[tree.name].append(tree)
    usual = _mean_path(total * copies / trees) or 1.0
    return {name: Forest(*(np.array([t[part] for t in own]) for part in ("rate", "split", "length")), usual) for name, own in of.items()}


def best_limit(scores: np.ndarray, gains: np.ndarray) -> tuple[float, float]:
    """(gain, score): documents above that score gain the most, which is the sum of ``gains``
    of their scores; ``scores`` are distinct. (0, infinity) if none gain anything."""
    order = np.argsort(-scores)
    scores, gain = scores[order], np.cumsum(gains[order])[:-1]
    best = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[best]), float(scores[best] + scores[best + 1]) / 2) if len(gain) and gain[best] > 0 else (0.0, math.inf)


def fit_forests(counts: DataFrame, labels: DataFrame, trees: int = 100, tree_rows: int = 256,
                weight: float = 10.0) -> dict[str, Forest]:
    """Forests by name for the documents of ``counts`` (see :func:`rule_statistics`) that
    pass the fixed rules; they grow from all of these. Their limits come from all of those
    with a ``quality`` (0 or 1) in ``labels``: the forest that best parts them gets its limit
    first, the next one for what then remains, while that helps. Losing a share of the good
    documents weighs as much as keeping ``weight`` times that share of the bad ones. Without
    labels of both kinds no document is unusual. Only trees, and how many labelled documents
    have each score, are brought together."""
    passed = counts.filter(~fails_rules())
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = passed.join(known, "doc_id").select(*COUNTS, (F.col("quality") > 0).alias("good"))
    kinds = {r.good: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(kinds) < 2:
        return {}
    weight *= kinds[False] / kinds[True]
    grown = grow_forests(passed, trees, tree_rows)

    def score(batches):
        for batch in batches:
            rows = rates(np.stack([batch.column(c).to_numpy().astype(float) for c in COUNTS], axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("good"), *(pa.array(f.scores(rows)) for f in grown.values())], ["good", *grown])

    left = written(labelled.mapInArrow(score, "good boolean, " + ", ".join(f"`{name}` double" for name in grown)), "scores")
    found: dict[str, Forest] = {}
    while len(found) < len(grown):
        limits = {}
        for name in grown.keys() - found.keys():
            gain = F.sum(F.when(F.col("good"), -weight).otherwise(1.0))
            scores = np.array(left.groupBy(name).agg(gain).collect(), float).reshape(-1, 2)  # at most 10,001
            limits[name] = best_limit(scores[:, 0], scores[:, 1])
        name = max(sorted(limits), key=limits.get)
        if limits[name][0] <= 0:
            break
        found[name], grown[name].limit = grown[name], limits[name][1]
        left = left.filter(F.col(name) <= grown[name].limit)
    return found


def judge(counts: DataFrame, forests: dict[str, Forest]) -> DataFrame:
    """counts with base_failed (the fixed rules), unusual (the forests that find the document
    unusual) and kept: neither failed by the fixed rules nor unusual."""
    def score(batches):
        for batch in batches:
            rows = rates(np.stack([batch.column(c).to_numpy().astype(float) for c in COUNTS], axis=1))
            over = {name: (f.scores(rows) > f.limit).tolist() for name, f in forests.items()}
            yield batch.append_column("unusual", pa.array([[n for n in over if over[n][i]] for i in range(len(batch))], pa.list_(pa.string())))

    kind = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    return (counts.mapInArrow(score, f"{kind}, unusual array<string>").withColumn("base_failed", fails_rules())
            .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0)))
