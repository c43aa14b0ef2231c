"""Accounts that act together, and the sentiment of hashtags."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tagwave.operators.graph import connected_components
from tagwave.plans import campaigns, sentiment
from tests import oracle


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_campaigns_match_sql(spark, data_set):
    base = oracle.data_dir(data_set)
    oracle.assert_same(campaigns.tag_campaigns(spark, base), oracle.duck(base), campaigns.TAG_CAMPAIGNS_SQL, "tag_campaigns")


def test_accounts_are_grouped_as_by_comparing_all_pairs(spark):
    rnd = random.Random(5)
    # act 0 is common to nearly everyone; some accounts have equal acts, some too few
    held = {u: {0} | set(rnd.sample(range(1, 40), rnd.randint(0, 6))) for u in range(60)}
    held |= {100 + u: held[u] for u in range(0, 60, 7)}
    group = {u: {u} for u in held}
    for a, b in itertools.combinations(held, 2):
        if len(held[a] & held[b]) >= 3 and group[a] is not group[b]:
            group[a] |= group[b]
            for u in group[b]:
                group[u] = group[a]
    expected = {(u, min(g)) for u, g in group.items() if len(g) > 1}
    acts = spark.createDataFrame([(u, a) for u, own in held.items() for a in own], "user_id long, act long")
    found = connected_components(campaigns.linked_accounts(acts, 3))
    assert {tuple(r) for r in found.collect()} == expected
    assert 0 < len(expected) < len(held)


def test_case_and_spacing_do_not_matter(spark):
    rows = spark.createDataFrame([("A  b\n",), (" a\tB",), (" \n",), (None,)], "text string")
    assert [r[0] for r in rows.select(campaigns.text_form(F.col("text"))).collect()] == ["a b", "a b", None, None]


def test_sentiment_of_tags_adds_up(spark):
    base = oracle.data_dir("sf0.01")
    rows = sentiment.tag_sentiment(spark, base).collect()
    posts = oracle.duck(base).execute(campaigns.sp.TAGS + " SELECT hashtag, count(DISTINCT post_id) FROM tags GROUP BY 1").fetchall()
    assert {(r.hashtag, r.posts) for r in rows} == set(posts)
    assert all(r.positive + r.negative + r.neutral == r.posts >= r.checked >= r.confirmed for r in rows)
    checked = sum(r.checked for r in rows)
    assert checked > 0 and sum(r.confirmed for r in rows) >= 0.7 * checked
