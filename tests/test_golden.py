"""Small hand-made cases for the edges of each rule. All rows are made up
for these tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.operators import audit, graph
from tagwave.operators import posts as po
from tagwave.sources import feed as fd

T0 = dt.datetime(2024, 1, 1)


def _at(s):
    return T0 + dt.timedelta(seconds=s)


def test_tokens_split_like_the_trending_job(spark):
    cases = [("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
             ("", [""]), (" ", []), ("a\tb", ["a\tb"]), (None, None)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v STRING")
    got = [r[0] for r in df.select(tx.split_tokens(F.col("v"))).collect()]
    assert got == [want for _, want in cases]


def test_keyword_and_hashtag_rules(spark):
    rows = [("India wins! #Cricket #india", True, ["Cricket", "india"]),
            ("Monsoon in INDIA. #rain #Rain", True, ["rain", "Rain"]),
            ("Indiana corn #farm", False, ["farm"]),
            ("india without tags", True, []),
            ("#India #भारत #2019 a#b &#x27;", True, ["India", "भारत"]),
            ("@india #straße", True, ["straße"]),
            (None, False, [])]
    df = spark.createDataFrame([(t,) for t, _, _ in rows], "text STRING")
    got = df.select(tx.mentions(F.col("text"), "india").alias("m"),
                    F.coalesce(tx.extract_hashtags(F.col("text")), F.array().cast("array<string>")).alias("h"),
                    tx.normalize_tag(F.lit("straße")).alias("u")).collect()
    assert [r["m"] for r in got] == [m for _, m, _ in rows]
    assert [list(r["h"]) for r in got] == [h for _, _, h in rows]
    assert got[0]["u"] == "STRASSE"


def test_several_keywords_and_matches(spark):
    df = spark.createDataFrame([("Rain in the monsoon, not rainy",), ("phone-launch today",)], "text STRING")
    got = df.select(tx.matched_keywords(F.col("text"), "  Monsoon rain  launch ")).collect()
    assert sorted(got[0][0]) == ["monsoon", "rain"] and list(got[1][0]) == ["launch"]


def _tokens(spark):
    rows = [(5, "a A"), (29, "b"), (30, "B"), (59, "c"), (60, "a"), (200, "d"), (205, "D")]
    df = spark.createDataFrame([(_at(s), v) for s, v in rows], "ts TIMESTAMP, v STRING")
    return df.select("ts", F.explode(tx.split_tokens(F.col("v"))).alias("t")).select(
        "ts", tx.normalize_tag(F.col("t")).alias("hashtag"))


def test_feed_message_kinds(spark):
    lines = ['{"id":1,"timestamp_ms":"1704067205000","text":"India #x","user":{"id":7},'
             '"entities":{"hashtags":[{"text":"x"}]}}',
             '{"delete":{"status":{"id":1}}}', '{"limit":{"track":12}}',
             '{"scrub_geo":{"user_id":7,"up_to_status_id":5}}', '{"warning":{"code":"FALLING_BEHIND"}}',
             '{broken', '["not", "an", "object"]']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no BIGINT, line STRING")
    routed = fd.route(fd.parse(df)).orderBy("line_no").collect()
    assert [r["kind"] for r in routed] == ["post", "delete", "limit", "scrub_geo", "stall", "error", "error"]
    assert routed[1]["status_id"] == 1 and routed[2]["track"] == 12 and routed[4]["code"] == "FALLING_BEHIND"
    assert routed[3]["user_id"] == 7 and routed[3]["status_id"] == 5
    post = fd.posts(fd.parse(df)).first()
    assert post["post_id"] == 1 and list(post["hashtags"]) == ["x"] and post["ts"] == _at(5)


def test_delivery_statuses(spark):
    sent = spark.createDataFrame([(str(k),) for k in [0, 1, 2, 3, 4, 5]], "key STRING")
    got = spark.createDataFrame([(str(k),) for k in [0, 1, 1, 4, 9]] + [(None,)], "key STRING")
    rows = {r["key"]: (r["sent"], r["received"], r["status"]) for r in audit.reconcile(sent, got).collect()}
    assert rows == {"0": (1, 1, "ok"), "4": (1, 1, "ok"), "1": (1, 2, "duplicated"), "2": (1, 0, "lost"),
                    "3": (1, 0, "lost"), "5": (1, 0, "lost"), "9": (0, 1, "unexpected"),
                    None: (0, 1, "unexpected")}


def test_text_after_an_object_is_an_error(spark):
    lines = ['{"id": 1}', '{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}', ' {"id": 1} ', "", "[1]"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_no long, line string")
    assert [r.kind for r in fd.parse(rows).orderBy("line_no").collect()] == [
        "post", "error", "error", "error", "post", "error", "error"]


def test_any_number_of_rules_with_any_characters(spark):
    posts = spark.createDataFrame([(1, "India-wide rain (50%) ☂ now", ["a"]), (2, "indian w19999", ["b"])],
                                  "post_id long, text string, hashtags array<string>")
    words = ["india", "rain", "india-wide", "50%", "☂", "wide rain", "indi", "n-wide", *(f"w{i}" for i in range(20_000))]
    found = po.match_posts(posts, spark.createDataFrame([(w,) for w in words], "keyword string"), [])
    assert sorted((r.post_id, r.keyword) for r in found.collect()) == [
        (1, "50%"), (1, "india"), (1, "india-wide"), (1, "rain"), (1, "wide rain"), (1, "☂"), (2, "w19999")]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("lpad(id, 4, '0') as tag_a", "lpad(id + 1, 4, '0') as tag_b")
    found = graph.connected_components(edges).collect()
    assert len(found) == 301 and {r.cluster for r in found} == {"0000"}
