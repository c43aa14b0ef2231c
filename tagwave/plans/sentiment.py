"""Post sentiment learned from the hand labels.

A Spark ML pipeline (word tokens, word presence, chi-square word
selection, multinomial logistic regression) trains on the labelled posts, is saved
under the run folder, and labels every post. Labels come from the
annotators' majority; posts whose id is a multiple of five are held out
of training and measure the accuracy.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizer, IndexToString, RegexTokenizer, StringIndexer,
                                UnivariateFeatureSelector)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.functions import text as tx
from tagwave.operators import posts as po
from tagwave.operators import windows
from tagwave.plans.labels import label_consensus
from tagwave.session import prepare, run_folder
from tagwave.sources.tables import read_table

HOLD_OUT_MOD = 5


def training_labels(labels: DataFrame) -> DataFrame:
    """Most frequent label per post; a tie goes to the latest labelled."""
    per = labels.groupBy("post_id", "sentiment").agg(F.count(F.lit(1)).alias("n"),
                                                      F.max("labeled_at").alias("last"))
    return per.groupBy("post_id").agg(F.max_by("sentiment", F.struct("n", "last")).alias("label"))


def build_pipeline(top_words: int = 25) -> Pipeline:
    """Words present in a post (at least three posts use them), the words
    that best separate the labels by a chi-square test, and a multinomial
    logistic regression over them."""
    selector = (UnivariateFeatureSelector(featuresCol="tf", outputCol="features", labelCol="y",
                                          selectionMode="numTopFeatures")
                .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(top_words))
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="body", outputCol="words", pattern=r"[\p{L}\p{M}\p{N}_']+", gaps=False),
        CountVectorizer(inputCol="words", outputCol="tf", minDF=3, binary=True, vocabSize=2**31 - 1),
        selector,
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.01,
                           family="multinomial"),
    ])


def train(spark: SparkSession, base: str, model_dir: str | None = None, columns: Sequence[str] = ()):
    """Fit on the labelled posts not held out; return (model, posts,
    held-out accuracy). The model is saved when ``model_dir`` is given.
    The posts come with their text and the given columns."""
    posts = po.unique_posts(read_table(spark, base, "statuses"), ["text", *columns])
    posts = posts.withColumn("body", F.coalesce(F.lower("text"), F.lit("")))
    labelled = posts.join(training_labels(read_table(spark, base, "post_labels")), "post_id")
    held = F.col("post_id") % HOLD_OUT_MOD == 0
    model = build_pipeline().fit(labelled.where(~held))
    if model_dir:
        model.write().overwrite().save(model_dir)
    scored = model.transform(labelled.where(held))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labelsArray[0])
    checked = to_label.transform(scored)
    acc = checked.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    return model, posts, acc


def label_posts(model: PipelineModel, posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(post_id, sentiment, score) for every post, and its columns ``keep``;
    score is the predicted class probability."""
    stages = model.stages[1:]
    scored = PipelineModel(stages).transform(posts)
    to_label = IndexToString(inputCol="prediction", outputCol="sentiment", labels=model.stages[0].labelsArray[0])
    out = to_label.transform(scored)
    return out.select("post_id", "sentiment", F.array_max(vector_to_array("probability")).alias("score"), *keep)


def sentiment_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Label every post positive, negative or neutral; the model and its
    held-out accuracy are saved in a new run folder."""
    prepare(spark)
    run = run_folder(spark, "sentiment")
    model, posts, acc = train(spark, base, f"{run}/model")
    spark.createDataFrame([(json.dumps({"held_out_accuracy": acc}),)], "report STRING") \
         .coalesce(1).write.mode("overwrite").text(f"{run}/report")
    print(f"sentiment model saved to {run}/model; held-out accuracy {acc:.3f}")
    return label_posts(model, posts)


def keyword_sentiment_trend(spark: SparkSession, base: str, keywords: str = "india",
                            length_s: int = 60, slide_s: int = 30) -> DataFrame:
    """Per sliding window, the share of positive and negative posts among
    those mentioning the keyword, from the learned classifier."""
    prepare(spark)
    model, posts, _ = train(spark, base)
    labelled = label_posts(model, posts)
    kw = po.track(po.unique_posts(read_table(spark, base, "statuses"), ["ts", "text"]), keywords)
    joined = kw.join(labelled, "post_id").select("ts", "sentiment")
    counts = windows.window_counts(joined, length_s, slide_s, keys=["sentiment"])
    per = counts.groupBy("window_start", "window_end").agg(
        F.sum("cnt").alias("posts"),
        F.sum(F.when(F.col("sentiment") == "positive", F.col("cnt")).otherwise(0)).alias("positive"),
        F.sum(F.when(F.col("sentiment") == "negative", F.col("cnt")).otherwise(0)).alias("negative"))
    return per.select("window_end", "posts",
                      (F.col("positive") / F.col("posts")).alias("positive_share"),
                      (F.col("negative") / F.col("posts")).alias("negative_share"))


def tag_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """How people feel about each hashtag: its posts by learned sentiment.

    ``checked`` counts those of its posts that carry a hand label and were
    held out of training, ``confirmed`` those whose learned sentiment equals
    that label. A tag repeated in a post counts once.
    """
    prepare(spark)
    model, posts, _ = train(spark, base, columns=["hashtags"])
    held = label_consensus(spark, base).where(F.col("post_id") % HOLD_OUT_MOD == 0).select(
        "post_id", F.col("sentiment").alias("label"))
    tags = F.array_distinct(F.transform("hashtags", tx.normalize_tag))
    tagged = posts.where(F.size("hashtags") > 0)        # only these need a sentiment
    felt = label_posts(model, tagged, ["hashtags"]).join(held, "post_id", "left")
    return felt.select(F.explode(tags).alias("hashtag"), "sentiment", "label").groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        *(F.count_if(F.col("sentiment") == kind).alias(kind) for kind in ("positive", "negative", "neutral")),
        F.count("label").alias("checked"),
        F.count_if(F.col("sentiment") == F.col("label")).alias("confirmed"))
