"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt: Column,
    slices: int = 64,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group under ``order``, ranked 1..k.

    ``order`` must be a total order (break ties explicitly). Each group is
    first cut into ``slices`` by ``salt`` (a hash of the row's identity) and
    ranked within the slices, keeping k rows of each; the overall top k are
    among those, so the final ranking sees at most ``k * slices`` rows per
    group no matter how large the group is.
    """
    by = list(by)
    sliced = df.withColumn("_slice", F.pmod(salt, F.lit(slices)))
    w1 = Window.partitionBy(*by, "_slice").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*by).orderBy(*order)
    ranked = candidates.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)
    return ranked.drop("_slice", "_r")
