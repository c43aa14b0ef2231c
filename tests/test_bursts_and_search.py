"""Hand-made cases of burst snapshots, tag context, full ranks, long keyword
lists and the stored search index. All rows are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.operators import ranking
from tagwave.plans import bursts
from tagwave.session import run_folder
from tagwave.sources import schemas
from tagwave.sources.search import PARTS, SearchIndex

NOON = dt.datetime(2024, 5, 6, 12)


def after(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def post(number, seconds, text, tags):
    return (number, after(seconds), 1, text, tags, "en", after(seconds))


def save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_burst_shows_in_the_windows_after_its_minute(spark, tmp_path):
    # Five posts from 12:01:00 to 12:01:59 make a burst; four a minute later don't.
    posts = [post(i, 60 + s, "x", ["spike"]) for i, s in enumerate((0, 10, 20, 30, 59))]
    posts += [post(10 + i, 120 + i, "x", ["spike"]) for i in range(4)]
    values = [b"spike", b"other other", b"spike"] * 2
    records = [(b"0", v, "trend_tags", 0, i, after(s), 0)
               for i, (v, s) in enumerate(zip(values, (75, 75, 95, 121, 121, 185), strict=True))]
    base = save(spark, tmp_path, statuses=posts, topic_records=records)
    found = {int((r.window_end - NOON).total_seconds()): (r.hashtags, r.counts, r.total)
             for r in bursts.burst_tag_snapshots(spark, base).collect()}
    # 12:02:00 and 12:02:30 follow the minute from 12:01, 12:01:30 and 12:03:00 don't.
    assert found == {120: (["SPIKE"], {"SPIKE": 2}, 1), 150: (["SPIKE"], {"SPIKE": 2}, 1)}


def test_words_that_set_a_tag_apart(spark, tmp_path):
    posts = [post(1, 0, "Goal goal! by #team @goalie http://goal.x", ["A", "a"]), post(2, 0, "goal\tBy night", ["a"]),
             post(3, 0, "by day", ["b"]), post(4, 0, "by sea", None), post(5, 0, None, ["a"])]
    rows = bursts.tag_context(spark, save(spark, tmp_path, statuses=posts)).collect()
    assert [tuple(r) for r in rows] == [("A", 1, "goal", 2, 0.5)]       # 'by' is in all posts


def test_a_window_with_most_rows_is_ranked_by_many_tasks(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 10 == 0, F.lit(1)).otherwise(2).alias("w"),
                                    (F.col("id") % 7).alias("cnt"), F.format_string("t%05d", "id").alias("hashtag"))
    ranked = ranking.rank_rows(rows, ["w"]).persist()
    plain = {}
    for r in sorted(rows.collect(), key=lambda r: (r.w, -r.cnt, r.hashtag)):
        plain.setdefault(r.w, []).append(r.hashtag)
    assert {(r.w, r.rnk): r.hashtag for r in ranked.collect()} == {
        (w, i + 1): tag for w, tags in plain.items() for i, tag in enumerate(tags)}
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [row_number" not in plan


def test_long_keyword_lists(spark):
    texts = ["we like c++!", "c+", "word19999", "xword7", "word7_", "Word7.", "a.b", "ab", "word", None, "in word19"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    keywords = [f"word{i}" for i in range(20_000)] + ["c++", "a.b"] + [f"no.{i}" for i in range(500)]
    found = [r[0] for r in frame.select(tx.mentions(F.col("t"), keywords)).collect()]
    assert found == [True, False, True, False, False, True, True, False, False, False, True]
    few = [r[0] for r in frame.select(tx.mentions(F.col("t"), "word7 word19999 word19 c++ a.b")).collect()]
    assert few == found


def document(tags, keyword="India"):
    return json.dumps({"TrendingKeyword": keyword, "hashtags": tags, "hashTaglists": dict.fromkeys(tags, 1),
                       "UpdatedDate": "Mon May 06 12:00:00 UTC 2024"})


def test_search_index_follows_newer_versions(spark):
    folder = run_folder(spark, "search")
    index = SearchIndex(spark, folder)

    def update(*rows):
        index.update(spark.createDataFrame(rows, "doc_id string, seq_no long, source string"))

    def ids(field, term):
        return sorted(tuple(r) for r in index.lookup(field, term).collect())

    update(("d1", 5, document(["Rain_Day", "Sun"])), ("d2", 6, document(["sun"])), ("d3", 7, "not json"))
    assert ids("hashtags", "sun") == [("d1", 5), ("d2", 6)] and ids("hashtags.keyword", "Sun") == [("d1", 5)]
    assert ids("hashtags", "rain") == [("d1", 5)]
    update(("d1", 9, document(["Snow"])), ("d2", 2, document(["old"])))
    assert ids("hashtags", "sun") == [("d2", 6)] and ids("hashtags", "old") == [] and ids("hashtags", "snow") == [("d1", 9)]
    assert ids("TrendingKeyword", "india") == [("d1", 9), ("d2", 6)]

    wait = index.tables.write                   # an update that stops half way changes no lookup and is made again
    index.tables.write = lambda name, *args: wait(name, *args) if name == "terms" else 1 / 0
    newest = ("d2", 12, document(["Fog"]))
    try:
        update(newest)
    except ZeroDivisionError:
        pass
    assert ids("hashtags", "sun") == [("d2", 6)] and ids("hashtags", "fog") == []
    index.tables.write = wait
    update(newest)
    assert ids("hashtags", "sun") == [] and ids("hashtags", "fog") == [("d2", 12)]
    one_part = index.tables.read("terms", slots=[3]).inputFiles()
    assert len(one_part) < len(index.tables.read("terms").inputFiles()) <= 1 + 3 * PARTS
