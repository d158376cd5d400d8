"""Lookups that recent ones save, and search by relevance, each beside its plainest version."""

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from chanlake.operators.lookups import plan_lookups
from chanlake.plans import collection
from chanlake.sources import tables as tb
from tests.conftest import sf_dir

WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lookups_are_reused_for_a_week(spark, folder):
    hits = tb.hits(spark, sf_dir(folder)).filter("rank <= 50 and channel_id is not null").collect()
    want, last = {}, {}
    for h in sorted(hits, key=lambda h: (h.channel_id, h.searched_at, h.run_id, h.topic_pos, h["rank"])):
        at = last.get(h.channel_id)
        if at and h.searched_at - want[at][1] < WEEK:
            want[at][2] += 1
        else:
            last[h.channel_id] = at = (h.run_id, h.topic_pos, h["rank"], h.channel_id)
            want[at] = [h.channel_id, h.searched_at, 0]
    got = collection.plan_channel_lookups(spark, sf_dir(folder)).collect()
    assert sorted(map(tuple, got)) == sorted((*k[:3], *v) for k, v in want.items())
    assert len(got) + sum(r.reused for r in got) == len(hits)


def test_no_hits_need_no_lookup(spark):
    none = spark.createDataFrame([], "run_id long, topic_pos int, rank int, channel_id string, searched_at timestamp")
    assert plan_lookups(none).count() == 0
    with pytest.raises(ValueError):
        plan_lookups(none, dt.timedelta(0))


def relevance(topics, listed, k):
    words = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    texts = [(c, Counter(words(f"{t or ''} {d or ''}"))) for c, t, d in listed]
    spread, mean = Counter(w for _, t in texts for w in t), sum(sum(t.values()) for _, t in texts) / len(texts)
    out = []
    for topic in {" ".join(words(t)) for t in topics} - {""}:
        best = {}
        for channel, text in texts:
            found = [w for w in set(topic.split()) if w in text]
            if found and channel is not None:
                score = sum(math.log(1 + (len(texts) - spread[w] + .5) / (spread[w] + .5)) * 2.2 * text[w] / (text[w] + .3 + .9 * sum(text.values()) / mean) for w in found)
                best[channel] = max(best.get(channel, 0), round(score, 6))
        out += [(topic, i, c, s) for i, (c, s) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]
    return sorted(out)


def test_relevance_of_given_listings(spark):
    folder = sf_dir("sf0.001")
    listed = tb.listings(spark, folder).select("channel_id", "title", "description").collect()
    topics = [r.query for r in collection.explode_topics(spark, folder).filter(F.col("topic_pos") == 3).distinct().collect()]
    got = {tuple(r)[:2]: r.score for r in collection.search_by_relevance(spark, folder).collect()}
    want = {w[:2]: w[3] for w in relevance(topics, listed, 50)}
    assert want and all(abs(got[key] - score) < 2e-6 for key, score in want.items())
