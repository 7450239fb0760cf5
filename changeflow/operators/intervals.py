"""Joining rows whose intervals overlap.

Two intervals overlap when one of them holds the other's start. So each pair is
found once by looking up starts in intervals. The range of all starts is cut into
bins, and the bins into a binary tree: an interval is filed under the few nodes
that cover it exactly, and a start looks at the nodes above its bin. That makes an
equality join, without comparing every pair and without a row for each bin of a
long interval.

That takes a dozen rows for one interval, which only keys with many intervals repay.
The intervals of other keys are compared with each other, each shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.session import write_table


def _node(level: int, place: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), place.alias("place"))


def _covering(first: Column, last: Column, levels: int) -> Column:
    """The tree nodes that together hold the bins ``first`` to ``last``, each bin once."""
    nodes = []
    for level in range(levels + 1):
        left, right = F.shiftright(first + F.lit((1 << level) - 1), level), F.shiftright(last + F.lit(1), level)
        nodes.append(F.when((left < right) & (left % 2 == 1), _node(level, left)))
        nodes.append(F.when((left < right) & (right % 2 == 1), _node(level, right - 1)))
    return F.array_compact(F.array(*nodes))


def _pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """Rows with equal ``keys`` that meet a condition on ``left.`` and ``right.`` columns, as structs without ``_node``."""
    equal = [F.col(f"left.{key}") == F.col(f"right.{key}") for key in keys]
    packed = [F.struct(*[F.col(f"{name}.{c}") for c in rows.columns if c != "_node"]).alias(name) for name, rows in (("left", left), ("right", right))]
    return left.alias("left").join(right.alias("right"), [*equal, condition]).select(*packed)


def overlapping(left: DataFrame, right: DataFrame, on: Sequence[str], start: str, end: str, levels: int = 8, few: int = 1000) -> DataFrame:
    """Pairs ``(left, right)`` of rows, as structs, that agree in ``on`` and whose intervals overlap.

    An interval holds the integers from ``start`` up to, but not including,
    ``end``; a null end leaves it open. Both tables are read several times, so
    pass stored ones. Only keys with more than ``few`` intervals use bins;
    ``levels`` sets their number, 2 to that power. Both change speed, never results.
    """
    first, last = F.col(start), F.col(end)
    left, right = (rows.where(first.isNotNull() & (last.isNull() | (last > first))) for rows in (left, right))
    keys = left.select(*on, start).unionByName(right.select(*on, start)).groupBy(*on).agg(
        F.count("*").alias("_rows"), F.min(start).alias("_low"), F.max(start).alias("_high"))
    crowded = write_table(keys.where(F.col("_rows") > few), "crowded-keys")
    low, high = crowded.agg(F.min("_low"), F.max("_high")).first()
    ends_after = lambda holder, point: F.col(f"{holder}.{end}").isNull() | (F.col(f"{point}.{start}") < F.col(f"{holder}.{end}"))
    both = ends_after("left", "right") & ends_after("right", "left")
    if low is None:
        return _pairs(left, right, on, both)

    part = lambda rows, how: rows.join(crowded.select(*on), [*on], how).select(*rows.columns)
    compared = _pairs(part(left, "left_anti"), part(right, "left_anti"), on, both)
    left, right = part(left, "left_semi"), part(right, "left_semi")
    width = (high - low) // (1 << levels) + 1
    bin_of = lambda value: F.call_function("div", value - F.lit(low), F.lit(width)).cast("bigint")
    inner_end = F.least(F.coalesce(last, F.lit(high + 1)), F.lit(high + 1)) - 1
    filed = lambda rows: rows.withColumn("_node", F.explode(_covering(bin_of(first), bin_of(inner_end), levels)))
    above = F.array(*[_node(level, F.shiftright(bin_of(first), level)) for level in range(levels + 1)])
    looked_up = lambda rows: rows.withColumn("_node", F.explode(above))
    nodes, left_start, right_start = [*on, "_node"], F.col(f"left.{start}"), F.col(f"right.{start}")
    return compared.unionByName(
        _pairs(looked_up(left), filed(right), nodes, (right_start <= left_start) & ends_after("right", "left"))).unionByName(
        _pairs(filed(left), looked_up(right), nodes, (left_start < right_start) & ends_after("left", "right")))
