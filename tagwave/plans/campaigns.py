"""Campaigns: groups of accounts that keep posting the same texts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.operators import graph as gr
from tagwave.operators import posts as po
from tagwave.plans import sqlparts as sp
from tagwave.session import materialize, prepare
from tagwave.sources.tables import read_table


def text_form(text: Column) -> Column:
    """A text without differences of case and spacing; null if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))
    return F.when(spaced != "", spaced)


def linked_accounts(acts: DataFrame, shared: int) -> DataFrame:
    """Links (tag_a, tag_b) between accounts that have at least ``shared``
    acts in common, from distinct (user_id, act).

    Enough links are made for every group to be connected, not all pairs.
    Accounts with the same acts are linked to the smallest of them, which
    alone is compared with others. Two accounts with ``shared`` acts in common
    also share one that is not among the last ``shared - 1`` of either, in any
    fixed order of acts. Ordered from the rarest, accounts therefore never meet
    over their commonest acts, and a text that everyone posts costs little.
    """
    # an act of one account alone links nobody
    common = acts.groupBy("act").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    sets = (acts.join(common, "act").groupBy("user_id")
                .agg(F.array_sort(F.collect_list(F.struct("holders", "act"))).alias("acts"))
                .where(F.size("acts") >= shared))
    same = materialize(sets.groupBy("acts").agg(F.min("user_id").alias("user_id")))
    twins = sets.join(same.withColumnRenamed("user_id", "tag_a"), "acts").where("user_id != tag_a").select(
        "tag_a", F.col("user_id").alias("tag_b"))
    keys = same.select("user_id", F.explode(F.slice("acts", F.lit(1), F.size("acts") - (shared - 1))).alias("key"))
    a, b = keys.alias("a"), keys.alias("b")
    met = (a.join(b, F.col("a.key") == F.col("b.key")).where("a.user_id < b.user_id")
            .select(F.col("a.user_id").alias("tag_a"), F.col("b.user_id").alias("tag_b")).distinct())
    both = (met.join(same.select(F.col("user_id").alias("tag_a"), F.col("acts").alias("acts_a")), "tag_a")
               .join(same.select(F.col("user_id").alias("tag_b"), F.col("acts").alias("acts_b")), "tag_b"))
    return both.where(F.size(F.array_intersect("acts_a", "acts_b")) >= shared).select("tag_a", "tag_b").unionByName(twins)


def tag_campaigns(spark: SparkSession, base: str, slot_s: int = 300, shared: int = 3) -> DataFrame:
    """How much of each hashtag's volume comes from accounts that act together.

    Two accounts are linked if at least ``shared`` times they posted the same
    text, apart from case and spacing, in the same slot of ``slot_s`` seconds.
    A campaign is a group of accounts connected by links and is named after
    the smallest. ``pushed`` counts a tag's uses by the campaign's accounts,
    ``total`` its uses by everyone.
    """
    prepare(spark)
    statuses = read_table(spark, base, "statuses")
    forms = po.unique_posts(statuses.withColumn("form", F.sha2(text_form(F.col("text")), 256)), ["user_id", "ts", "form"])
    slot = F.floor(F.unix_micros("ts") / (slot_s * 1_000_000))
    acts = forms.where("form IS NOT NULL").select("user_id", F.struct(F.col("form"), slot.alias("slot")).alias("act")).distinct()
    members = gr.connected_components(linked_accounts(materialize(acts), shared)).select(
        F.col("node").alias("user_id"), F.col("cluster").alias("campaign"))
    members = members.join(members.groupBy("campaign").agg(F.count(F.lit(1)).alias("accounts")), "campaign")
    # uses per account and tag; the totals of the tags are added up from them
    uses = materialize(po.post_tags(statuses, ["user_id"]).groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    pushed = uses.join(members, "user_id").groupBy("campaign", "accounts", "hashtag").agg(F.sum("n").alias("pushed"))
    totals = uses.groupBy("hashtag").agg(F.sum("n").alias("total"))
    return pushed.join(totals, "hashtag").select("campaign", "hashtag", "accounts", "pushed", "total")


TAG_CAMPAIGNS_SQL = sp.TAGS.replace("WITH posts AS", "WITH RECURSIVE posts AS", 1) + r""", acts AS (
  SELECT DISTINCT user_id, form, slot FROM (
    SELECT user_id, trim(regexp_replace(lower(text), '[ \t\r\n]+', ' ', 'g')) AS form, epoch_us(ts) // 300000000 AS slot
    FROM posts)
  WHERE form <> ''
), links AS (
  SELECT a.user_id AS x, b.user_id AS y FROM acts a JOIN acts b ON a.form = b.form AND a.slot = b.slot AND a.user_id <> b.user_id
  GROUP BY ALL HAVING count(*) >= 3
), reach AS (
  SELECT x AS node, x AS other FROM links
  UNION
  SELECT r.node, l.y FROM reach r JOIN links l ON l.x = r.other
), members AS (SELECT node AS user_id, min(other) AS campaign FROM reach GROUP BY node
), sizes AS (SELECT campaign, count(*) AS accounts FROM members GROUP BY campaign
), totals AS (SELECT hashtag, count(*) AS total FROM tags GROUP BY hashtag)
SELECT campaign, hashtag, accounts, count(*) AS pushed, any_value(total) AS total
FROM tags JOIN members USING (user_id) JOIN sizes USING (campaign) JOIN totals USING (hashtag)
GROUP BY campaign, hashtag, accounts"""
