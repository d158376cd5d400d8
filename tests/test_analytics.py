"""Search, similarity, components, sketches, prediction and language detection,
checked against brute-force versions, exact counts or held-out accuracy."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chanlake.functions.language import with_language
from chanlake.operators.coverage import cover_greedily
from chanlake.operators.similarity import connected_components, jaccard_top_k, near_duplicates, word_shingles, words_of
from chanlake.plans import analytics, collection, snapshots
from chanlake.sources import tables as tb
from tests.conftest import sf_dir

CATALOG = ("id string, snippet struct<title:string,description:string,publishedAt:string,"
           "country:string,defaultLanguage:string>")


def test_greedy_cover_against_brute_force(spark):
    rng = random.Random(3)
    pairs = [(f"t{i}", rng.randrange(60)) for i in range(25) for _ in range(rng.randint(0, 12))] + [(None, 1), ("t1", None)]
    sets = {}
    for t, c in pairs:
        if t and c is not None:
            sets.setdefault(t, set()).add(c)
    want, covered = [], set()
    while (best := min((-len(v - covered), t) for t, v in sets.items()))[0]:
        want.append((best[1], -best[0]))
        covered |= sets[best[1]]
    df = spark.createDataFrame(pairs, "topic string, channel int")
    for candidates in (1, 3, 100):
        assert cover_greedily(df, "topic", "channel", 40, candidates) == want
    assert cover_greedily(df, "topic", "channel", 3) == want[:3] and cover_greedily(df.limit(0), "topic", "channel", 3) == []


def test_english_descriptions(spark):
    d = sf_dir("sf0.01")
    kept = {r.id for r in collection.load_english_descriptions(spark, d).collect()}
    docs = [r for r in tb.read_table(spark, d, "documents").collect() if r.lang and len(re.findall(r"[^\W\d_]+", (r.text or "")[:300])) >= 20]
    english = {r.doc_id for r in docs if r.lang == "en"}
    right = len(english & kept)
    assert right >= 0.95 * len(english) and right >= 0.95 * len(kept & {r.doc_id for r in docs})


def _shingles(text):
    words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_shingles_match_python(spark):
    text = "One two three, four-five six! Seven 8 nine"
    df = spark.createDataFrame([(text,)], "t string").select(words_of(F.col("t")).alias("w"))
    got = set(df.select(word_shingles(F.col("w"))).first()[0])
    assert got == _shingles(text)


def test_near_duplicates_against_brute_force(spark):
    base = ("alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron "
            "pi rho sigma tau upsilon phi chi psi omega").split()
    docs = {
        "A": " ".join(base),
        "B": " ".join(base[:-1] + ["changed"]),          # near copy of A
        "C": " ".join(base[::-1]),                        # same words, other order
        "D": " ".join(base[:10]),                         # too short
        "E": " ".join(base + ["extra", "words"]),         # near copy of A
        "F": None,
    }
    # Exact copies of A held by several channels: every pair among them is returned.
    docs.update({f"G{i}": docs["A"] for i in range(6)})
    df = spark.createDataFrame(list(docs.items()), "id string, d string")
    got = {(r.id_a, r.id_b): round(r.jaccard, 9) for r in near_duplicates(df, "id", "d").collect()}
    want = {}
    ok = {k: v for k, v in docs.items() if v and len(v.split()) >= 20}
    for a, b in itertools.combinations(sorted(ok), 2):
        sa, sb = _shingles(ok[a]), _shingles(ok[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = round(j, 9)
    assert got == want and want


def test_near_duplicate_descriptions_on_catalog(spark):
    d = sf_dir("sf0.01")
    got = {(r.id_a, r.id_b) for r in analytics.near_duplicate_descriptions(spark, d).collect()}
    cat = [(r.id, r.d) for r in tb.catalog(spark, d).select("id", F.col("snippet.description").alias("d")).collect()]
    sh = {i: _shingles(t) for i, t in cat if t and len(re.findall(r"[^\W_]+", t)) >= 20}
    by_gram = defaultdict(set)
    for i, s in sh.items():
        for g in s:
            by_gram[g].add(i)
    cand = set()
    for ids in by_gram.values():
        if len(ids) < 50:
            cand.update(itertools.combinations(sorted(ids), 2))
    true = {(a, b) for a, b in cand if len(sh[a] & sh[b]) / len(sh[a] | sh[b]) >= 0.8}
    assert got <= true
    assert len(got & true) >= 0.95 * len(true)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, v) for i in range(300) for v in (i, i + 1)], "channel_id long, topic long")
    got = connected_components(chain, "channel_id", "topic").collect()
    assert len(got) == 300 and {(r.component, r.size) for r in got} == {(0, 300)}


def test_components_against_union_find(spark):
    edges = [("c1", "t1"), ("c2", "t1"), ("c2", "t2"), ("c3", "t2"), ("c4", "t3"), ("c5", "t4"),
             ("c6", "t4"), ("c6", "t5"), ("c7", "t5"), ("c1", "t1")]
    df = spark.createDataFrame(edges, "channel_id string, topic string")
    got = {r.channel_id: (r.component, r.size) for r in connected_components(df, "channel_id", "topic").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_topic = defaultdict(list)
    for c, t in edges:
        by_topic[t].append(c)
        find(c)
    for cs in by_topic.values():
        for c in cs[1:]:
            ra, rb = find(cs[0]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == want


def test_frequent_channels_are_exact(spark):
    d = sf_dir("sf0.01")
    got = {r.channel_id: r.hits_approx for r in analytics.approx_frequent_channels(spark, d).collect()}
    rows = [r.channel_id for r in tb.read_table(spark, d, "search_hits").select("channel_id").collect() if r.channel_id]
    c = Counter(rows)
    n = len(rows)
    assert got == {k: v for k, v in c.items() if v >= 0.005 * n}


def test_distinct_estimates_within_bounds(spark):
    d = sf_dir("sf0.01")
    approx = {(r.snapshot_date, r.country): r.channels_approx
              for r in snapshots.approx_distinct_channels_by_country(spark, d).collect()}
    recs = snapshots._json_records(spark, d).filter(F.col("id").isNotNull())
    exact = {(r.snapshot_date, r.country): r.n for r in recs.groupBy(
        "snapshot_date", F.col("snippet.country").alias("country")).agg(F.countDistinct("id").alias("n")).collect()}
    assert set(approx) == set(exact)
    errs = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_view_quantiles_within_bounds(spark):
    d = sf_dir("sf0.01")
    got = {r.country: r for r in snapshots.approx_view_quantiles_by_country(spark, d).collect()}
    lv = snapshots.latest_versions(spark, d).select("country", "viewCount").collect()
    groups = defaultdict(list)
    for r in lv:
        v = r.viewCount.strip(" \t\n\r") if r.viewCount is not None else None
        if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63:
            groups[r.country].append(int(v))
    assert set(got) == set(groups)
    for country, vals in groups.items():
        vals.sort()
        n = len(vals)
        tol = max(1, math.floor(0.01 * n))
        for q, name in ((0.5, "p50_views"), (0.9, "p90_views")):
            pos = math.ceil(q * n)
            allowed = set(vals[max(0, pos - 1 - tol): pos + tol])
            assert getattr(got[country], name) in allowed
        assert got[country].channels == n


def test_country_prediction_beats_majority_on_holdout(spark):
    d = sf_dir("sf0.1")
    pred = analytics.predict_missing_country(spark, d)
    cat = tb.catalog(spark, d).select("id", F.col("snippet.country").alias("country"))
    hold_ids = pred.filter("holdout").select("id")
    assert hold_ids.count() > 0
    train = cat.filter(F.col("country").isNotNull()).join(hold_ids, "id", "left_anti")
    top = train.groupBy("country").count().orderBy(F.desc("count"), "country").first()
    majority = top["count"] / train.count()
    hold = pred.filter("holdout").join(cat, "id")
    acc = hold.select(F.avg((F.col("predicted_country") == F.col("country")).cast("double"))).first()[0]
    assert acc >= majority - 0.01
    labels = {r.country for r in train.select("country").distinct().collect()}
    rows = pred.collect()
    assert all(r.predicted_country in labels and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert pred.filter(~F.col("holdout")).count() == cat.filter(F.col("country").isNull()).count()


def test_language_detection(spark):
    texts = [("the best videos for you and your family", "en"),
             ("los mejores videos para la familia y los amigos", "es"),
             ("die besten Videos für dich und deine Familie mit uns", "de"),
             ("Лучшие видео для всей семьи", "ru"),
             ("最高のビデオをあなたに", "ja"),
             ("xq zzv", "unknown"), (None, None)]
    df = spark.createDataFrame(texts, "t string, want string")
    got = with_language(df, "t").collect()
    for r in got:
        assert r.language == r.want
        assert (r.confidence is None) == (r.t is None)


def test_core_plans_run_without_python(spark):
    d = sf_dir("sf0.001")
    from chanlake.plans import collection
    for df in (snapshots.curate_channels(spark, d), collection.discover_channels(spark, d)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_near_duplicates_between_copied_texts(spark):
    words = [f"w{i}" for i in range(60)]  # made-up texts, each held by 20 documents
    texts = [" ".join(words), " ".join([*words[:-1], "other"])]
    df = spark.createDataFrame([(f"{i:02}{k}", text) for k, text in enumerate(texts) for i in range(20)], "id string, d string")
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicates(df, "id", "d").collect()}
    assert got == {(a, b): 1.0 if a[-1] == b[-1] else 57 / 59 for a, b in itertools.combinations(sorted(r.id for r in df.collect()), 2)}


def test_similar_items_are_counted_once_for_both_directions(spark):
    sets = {"a": {1, 2, 3}, "b": {1, 2}, "c": {1}, "d": {1}, "e": {9}}
    top = jaccard_top_k(spark.createDataFrame([(i, m) for i, s in sets.items() for m in s], "item string, member int"), "item", "member", 2)
    got = {}
    for r in sorted(top.collect()):
        got.setdefault(r.a, []).append((r.b, r.common))
    assert got == {"a": [("b", 2), ("c", 1)], "b": [("a", 2), ("c", 1)], "c": [("d", 1), ("b", 1)], "d": [("c", 1), ("b", 1)]}
    assert "xxhash64(item" in top._jdf.queryExecution().optimizedPlan().toString()  # names aren't held for each pair
