"""Mixing sources to target weights by Pareto order sampling.

A document of size s from a source of total size S and target T should enter
the mix T / S times. The whole part of that rate is certain: so many copies
are taken outright. For the rest, every document draws u / (1 - u) from a
uniform u, divided by the odds p / (1 - p) of its remaining rate p, and the
documents with the smallest quotients are taken. That gives a sample of
fixed size in which each document's chance is its rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagwave.llm.words import word_count
from tagwave.sources.tables import table_path

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix, as a share of all documents' sizes.
SHARE = 1.5
#: Most copies of a source in the mix.
MOST = 2
#: Cells into which the draws of a source are counted to find where to stop.
CELLS = 4096


def source_targets(sizes: DataFrame, share: float = SHARE, most: float = MOST,
                   weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Targets are in proportion to the weights, but no more than ``most`` times
    the source; what exceeds that is shared again among the others. Sources
    are few (one row each), so one task ranks them. With c = size * most /
    weight, the sources of smallest c stop at their limit; the others share
    the rest by weight.
    """
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    limits = (ranked.withColumn("weight", weight.cast("double"))
                    .withColumn("limit", F.col("source_size") * F.lit(float(most)))
                    .withColumn("fills_at", F.col("limit") / F.col("weight")))
    by_fill = Window.orderBy("fills_at", "place")
    below = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("fills_at", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total, weights_left = F.sum("source_size").over(everything) * share, F.sum("weight").over(everything)
    # the level at which a source would be filled if all before it stopped at their limits
    level = (total - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / (
        weights_left - F.coalesce(F.sum("weight").over(below), F.lit(0.0)))
    levels = limits.withColumn("level", level).withColumn("full", F.col("fills_at") <= F.col("level"))
    open_level = F.min(F.when(~F.col("full"), F.struct("fills_at", "place", "level"))).over(everything)["level"]
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("open_level")).alias("target"))


def _draw(key: Column, seed: int) -> Column:
    """A number in (0, 1) that depends on the key and the seed alone."""
    return (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix(docs: DataFrame, size: str = "size", key: str = "doc_id", source: str = "source", share: float = SHARE,
        most: float = MOST, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document.

    ``copies`` says how often the mix takes the document: never, or a number
    of times up to ``most``. A source's copies add up to its target within
    the size of one document. A null source is a source of its own; sizes
    below 1 or null never count; repeated rows are sampled alike. The same
    documents and seed give the same mix, however they are partitioned.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                       F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), share, most, weights)
    # as many rows as sources: small beside the documents, and left to Spark to broadcast
    rated = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    certain = F.floor(rate + F.lit(1e-9))
    chance = F.greatest(rate - certain, F.lit(0.0))
    draw = _draw(F.col("doc_id"), seed)
    # the smaller, the sooner taken; mapped to (0, 1) without changing the order
    odds = (draw / (F.lit(1.0) - draw)) / (chance / (F.lit(1.0) - chance))
    drawn = (rated.withColumn("certain", certain)
                  .withColumn("place", F.when(chance > 1e-9, odds / (F.lit(1.0) + odds)))
                  .withColumn("cell", F.floor(F.col("place") * CELLS).cast("int"))
                  .withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size")))
    # Sizes are summed by cell first, so a source of any size is counted where its rows lie. Only the
    # documents of the one cell in which the source reaches its target are put in order.
    cells = (drawn.where("place is not null").groupBy("source", "cell")
                  .agg(F.sum("size").alias("cell_size"), F.first("wanted").alias("cell_wanted")))
    until = F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell"))
    last = (cells.withColumn("until", until).where(F.col("until") > F.col("cell_wanted"))
                 .groupBy("source").agg(F.min(F.struct("cell", (F.col("until") - F.col("cell_size")).alias("before")))
                                        .alias("last"))
                 .select(F.col("source").alias("of"), "last.cell", "last.before")
                 .withColumnRenamed("cell", "last_cell"))
    placed = drawn.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    edge = F.col("cell") == F.col("last_cell")
    running = (placed.where(edge)
                     .withColumn("until", F.col("before") + F.sum("size").over(
                         Window.partitionBy("source").orderBy("place", "doc_id", "size")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                     .withColumn("extra", (F.col("until") - F.col("size") / 2 <= F.col("wanted")).cast("int")))
    others = placed.where(~F.coalesce(edge, F.lit(False))).withColumn(
        "extra", F.when(F.col("place").isNull(), 0)
                  .when(F.col("last_cell").isNull() | (F.col("cell") < F.col("last_cell")), 1).otherwise(0))
    columns = ["doc_id", "source", "size", "source_size", "target",
               (F.col("certain") + F.col("extra")).cast("long").alias("copies")]
    return others.select(*columns).unionByName(running.select(*columns))


def corpus_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.col("copies")).alias("taken"))
