"""Exact de-duplication by deterministic block naming.

A text without white space is cut into blocks of a fixed size. Equal blocks get
one integer name, different blocks different names. Then adjacent pairs of names
are named in the same way, until every document has a single name. Names come
from sorting the distinct values themselves, so no two texts share an identity.

A text itself is shuffled once, to find the distinct blocks. After that a
block is known by two 64-bit hashes, which have been checked to tell all
distinct blocks apart; else new hashes are drawn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.common import let, stored

#: Bytes of a block.
BLOCK = 2048
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROW = ["row_id", "row_hash"]


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _cut(text: Column, each: Callable[[Column], list[Column]], whole: Callable[[Column], list[Column]] = lambda _: []) -> Column:
    """Array of a text's blocks: position, number of the last block, ``each(block)``, and ``whole(bytes)`` at the first."""
    def cut(value: Column) -> Column:
        last = (F.greatest(F.ceil(F.length(value) / BLOCK), F.lit(1)) - 1).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.alias("pos"), last.alias("last"), *each(F.substr(value, i * BLOCK + 1, F.lit(BLOCK))),
            *(F.when(i == 0, x).alias(f"whole_{n}") for n, x in enumerate(whole(value)))))

    return let(squeezed(text).cast("binary"), cut)


def _named(values: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows with an integer ``name`` each, given in sorted order within a partition."""
    return values.select(*columns).distinct().sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _hashes(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + i), block).alias(f"h{i}") for i in range(2)]


def _block_names(docs: DataFrame, text: Column) -> tuple[DataFrame, int]:
    """Names of all distinct blocks by their two hashes, and the seed of these hashes."""
    seed = 0
    while True:
        blocks = docs.select(F.inline(_cut(text, lambda b: [*_hashes(b, seed), b.alias("block")])))
        names = stored(_named(blocks, ["h0", "h1", "block"]).drop("block"), "block-names")
        if names.groupBy("h0", "h1").count().filter("count > 1").isEmpty():
            return names, seed
        seed += 1


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal without ASCII white space.

    Of each group the row with the longest original text, then the smallest id,
    stays. Returns ``id_column, keep_id`` (id of the row that stays),
    ``group_size, kept, text_sha256`` (of the text without white space, in
    UTF-8). A null text counts as empty. Rows that repeat both id and text are
    one document; an id may be null. Further columns are ignored.
    """
    text = F.col(text_column)
    names, seed = _block_names(docs, text)
    blocks = docs.select(
        F.col(id_column).alias("row_id"), F.xxhash64(text).alias("row_hash"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
        F.inline(_cut(text, lambda b: _hashes(b, seed), lambda value: [F.sha2(value, 256)])))
    first = stored(blocks.join(names, ["h0", "h1"]).drop("h0", "h1"), "named-blocks")
    nodes, level = first.select(*ROW, "pos", "last", "name"), 0
    found = nodes.filter("last = 0")
    found = found.select(*ROW, F.lit(level).alias("level"), "name")
    longest = first.agg(F.max("last")).first()[0] or 0
    while longest >> level:
        level += 1
        odd = F.col("pos") % 2 == 1
        pairs = stored(nodes.filter("last > 0").groupBy(*ROW, F.shiftright("pos", 1).alias("pos"), F.shiftright("last", 1).alias("last")).agg(
            F.max(F.when(~odd, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(odd, F.col("name"))), F.lit(-1)).alias("right")), "name-pairs")
        nodes = stored(pairs.join(stored(_named(pairs, ["left", "right"]), "pair-names"), ["left", "right"]).drop("left", "right"), "named-pairs")
        found = found.unionByName(nodes.filter("last = 0").select(*ROW, F.lit(level).alias("level"), "name"))
    heads = first.filter("pos = 0").select(F.col("row_id").alias("id"), F.col("row_hash").alias("hash"), "chars", F.col("whole_0").alias("text_sha256")).distinct()
    rows = heads.join(found.distinct(), F.col("id").eqNullSafe(F.col("row_id")) & (F.col("hash") == F.col("row_hash")))
    groups = rows.groupBy("level", "name").agg(
        F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("size"), F.col("id"), F.col("hash"))).alias("best"))
    best = F.col("best")
    return rows.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_column), best["id"].alias("keep_id"), "group_size",
        (F.col("id").eqNullSafe(best["id"]) & (F.col("hash") == best["hash"])).alias("kept"), "text_sha256")
