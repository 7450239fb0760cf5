"""Hash trees over table copies: find where two copies differ without joining their rows.

Rows are dealt into ranges of their key's hash. A range's digest sums up the
distinct rows in it, whatever their order; 256 neighbouring ranges make a range of
the level above, up to one range for the whole copy. Two copies are compared
from the top: below a range with equal digests nothing is looked at. Trees of
different depth have the same ranges on the levels that both have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a key's hash that each level adds, and rows that a range of the lowest level should hold.
LEVEL_BITS, RANGE_ROWS = 8, 1_000
MAX_DEPTH = 6


def depth_for(rows: int) -> int:
    """Levels below the top that leave about RANGE_ROWS rows, or fewer, in each of the lowest ranges."""
    depth = 1
    while depth < MAX_DEPTH and rows > RANGE_ROWS << (LEVEL_BITS * depth):
        depth += 1
    return depth


def range_of(key: Sequence[str], level: int) -> Column:
    """The number of the range that a row's key falls into on a level: the leading bits of the key's hash."""
    if level == 0:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(F.xxhash64(*_with_nulls(key)), 64 - LEVEL_BITS * level)


def _with_nulls(columns: Sequence[str]) -> list[Column]:
    """The columns and which of them are null, as a hash passes over nulls wherever they stand."""
    return [F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns)), *(F.col(c) for c in columns)]


def hash_tree(rows: DataFrame, key: Sequence[str], values: Sequence[str], depth: int) -> DataFrame:
    """The tree of a copy: ``level, range, n, digest_0, digest_1`` for each range that holds rows.

    ``n`` counts distinct rows. Only hashes are shuffled, not the rows; repeated
    rows count once. The columns may have any type but a map.
    """
    columns = _with_nulls([*key, *values])
    hashes = rows.select(range_of(key, depth).alias("range"), F.xxhash64(*columns).alias("h0"), F.xxhash64(F.lit(1), *columns).alias("h1")).distinct()
    lowest = hashes.groupBy("range").agg(F.count("*").alias("n"), F.bit_xor("h0").alias("digest_0"), F.bit_xor("h1").alias("digest_1"))
    levels = F.explode(F.array(*(
        F.struct(F.lit(level).alias("level"), F.shiftrightunsigned("range", LEVEL_BITS * (depth - level)).alias("range")) for level in range(depth + 1))))
    return lowest.select(levels.alias("at"), "n", "digest_0", "digest_1").groupBy("at.level", "at.range").agg(
        F.sum("n").alias("n"), F.bit_xor("digest_0").alias("digest_0"), F.bit_xor("digest_1").alias("digest_1"))


def differing_ranges(old: DataFrame, new: DataFrame, depth: int) -> DataFrame:
    """The ranges, as ``range``, of level ``depth`` whose rows differ between the copies of two stored trees."""
    found = None
    for level in range(depth + 1):
        sides = [tree.where(F.col("level") == level).select("range", F.struct("n", "digest_0", "digest_1").alias(name)) for tree, name in ((old, "old"), (new, "new"))]
        if found is not None:
            above = found.withColumnRenamed("range", "above")
            sides = [side.join(above, F.shiftrightunsigned("range", LEVEL_BITS) == F.col("above"), "left_semi") for side in sides]
        found = sides[0].join(sides[1], "range", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select("range")
    return found


def rows_in(rows: DataFrame, key: Sequence[str], ranges: DataFrame, depth: int) -> DataFrame:
    """The rows whose key falls into one of the ``ranges`` of level ``depth``."""
    return rows.join(ranges, range_of(key, depth) == ranges["range"], "left_semi")
