"""Top-k per group.

``row_number`` compared with a literal lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each task sends at most k rows
per group, however many distinct tags a window holds. A group-wide count
beside the rank would disable that, so totals are aggregated separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwave.operators import keys


def by_count(cnt: str = "cnt", tag: str = "hashtag") -> list[Column]:
    """Count descending, then tag ascending by code point (binary order)."""
    return [F.col(cnt).desc(), F.col(tag).asc()]


def rank_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column] | None = None,
              rank_col: str = "rnk") -> DataFrame:
    """Add a distinct 1-based rank within each group (no cut).

    All rows are numbered in the order of group and rank by ranges of equal
    size, so a group that holds most rows is ranked by many tasks; the rank is
    the distance to the group's first number. Rows with a null group column
    are left out.
    """
    numbered = keys.dense_keys(df.dropna(subset=list(by)), [*by, *(order or by_count())], "_number")
    first = numbered.groupBy(*by).agg(F.min("_number").alias("_first"))
    return numbered.join(first, list(by)).withColumn(rank_col, F.col("_number") - F.col("_first") + 1).select(
        *df.columns, rank_col)


def top_k(df: DataFrame, by: Sequence[str], k: int, order: Sequence[Column] | None = None,
          rank_col: str = "rnk") -> DataFrame:
    """Keep ranks 1..k of each group; ties never extend the list."""
    w = Window.partitionBy(*by).orderBy(*(order or by_count()))
    tmp = f"__{rank_col}"
    return (df.withColumn(tmp, F.row_number().over(w))
              .where(F.col(tmp) <= F.lit(int(k)))
              .withColumn(rank_col, F.col(tmp).cast("long"))
              .drop(tmp))
