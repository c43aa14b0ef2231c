"""Approximate, graph and learned jobs checked against exact brute force,
a numpy power iteration and held-out data."""

import collections

import numpy as np
from pyspark.sql import functions as F

from tagwave.operators import posts as po
from tagwave.plans import approx, forecast, graph, sentiment
from tagwave.sources.tables import read_table
from tests import oracle

BASE = "sf0.01"


def _tags(spark, base):
    return po.post_tags(read_table(spark, base, "statuses"), keep=["post_id", "user_id", "ts"])


def test_distinct_tags_estimate_within_bound(spark):
    base = oracle.data_dir(BASE)
    tags = _tags(spark, base)
    exact = {r[0]: (r[1], r[2]) for r in tags.groupBy(F.window("ts", "60 seconds", "30 seconds").end)
             .agg(F.countDistinct("hashtag"), F.count("*")).collect()}
    got = approx.approx_distinct_tags(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        d, n = exact[r["window_end"]]
        assert r["tags"] == n
        assert abs(r["distinct_est"] - d) <= 0.05 * d + 2


def test_tag_reach_estimate_within_bound(spark):
    base = oracle.data_dir(BASE)
    exact = {r[0]: (r[1], r[2]) for r in _tags(spark, base).groupBy("hashtag")
             .agg(F.countDistinct("user_id"), F.count("*")).collect()}
    got = approx.approx_tag_reach(spark, base).collect()
    assert {r["hashtag"] for r in got} == set(exact)
    for r in got:
        users, cnt = exact[r["hashtag"]]
        assert r["cnt"] == cnt and abs(r["users"] - users) <= 0.05 * users + 2


def test_heavy_hitters_band(spark):
    base = oracle.data_dir(BASE)
    tags = _tags(spark, base).withColumn("hour", F.date_trunc("hour", "ts"))
    counts = collections.defaultdict(dict)
    for r in tags.groupBy("hour", "hashtag").count().collect():
        counts[r["hour"]][r["hashtag"]] = r["count"]
    got = collections.defaultdict(dict)
    for r in approx.approx_heavy_hitters(spark, base).collect():
        got[r["hour"]][r["hashtag"]] = r["est"]
    for hour, per_tag in counts.items():
        n = sum(per_tag.values())
        for tag, c in per_tag.items():
            if c >= 0.01 * n:
                assert tag in got[hour]
            if c < 0.005 * n:
                assert tag not in got[hour]
        for tag, est in got[hour].items():
            assert abs(est - per_tag[tag]) <= 0.005 * n


def test_quantiles_rank_within_one_percent(spark):
    base = oracle.data_dir(BASE)
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["ts", "hashtags"])
    sizes = collections.defaultdict(list)
    for r in posts.select(F.date_trunc("hour", "ts").alias("h"), F.coalesce(F.size("hashtags"), F.lit(0))).collect():
        sizes[r[0]].append(r[1])
    for r in approx.approx_tags_per_post_quantiles(spark, base).collect():
        ns = sorted(sizes[r["hour"]])
        assert r["posts"] == len(ns)
        lo = sum(1 for x in ns if x < r["value"])
        hi = sum(1 for x in ns if x <= r["value"])
        target = r["q"] * len(ns)
        assert lo - 0.01 * len(ns) <= target <= hi + 0.01 * len(ns)


def test_centrality_is_the_pagerank_fixed_point(spark):
    base = oracle.data_dir("sf0.001")
    edges = graph.tag_cooccurrence(spark, base).collect()
    nodes = sorted({e["tag_a"] for e in edges} | {e["tag_b"] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for e in edges:
        w[ix[e["tag_a"]], ix[e["tag_b"]]] = w[ix[e["tag_b"]], ix[e["tag_a"]]] = e["posts"]
    moves = w / w.sum(axis=0)
    s = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        s = 0.15 / len(nodes) + 0.85 * moves @ s
    got = {r["hashtag"]: r["score"] for r in graph.tag_centrality(spark, base).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n in nodes:
        assert abs(got[n] - s[ix[n]]) < 1e-8


def test_classifier_accuracy_on_held_out_posts(spark):
    base = oracle.data_dir(BASE)
    _, _, acc = sentiment.train(spark, base)
    assert acc >= 0.70
    labelled = sentiment.sentiment_classifier(spark, base)
    rows = labelled.collect()
    assert len(rows) == labelled.select("post_id").distinct().count()
    assert {r["sentiment"] for r in rows} <= {"positive", "negative", "neutral"}
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)


def test_forecast_beats_nothing_and_covers_ten_minutes(spark):
    base = oracle.data_dir(BASE)
    fc = forecast.tag_volume_forecast(spark, base)
    per_tag = fc.groupBy("hashtag").count().collect()
    assert per_tag and all(r["count"] == 10 for r in per_tag)
    assert fc.where(F.col("forecast") < 0).count() == 0
    scores = forecast.backtest(spark, base)
    assert scores["mae"] is not None and scores["mae"] <= 1.5 * scores["flat_mae"] + 1
