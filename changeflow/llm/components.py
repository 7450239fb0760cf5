"""Groups of linked nodes, found in distributed steps.

``linked_groups`` finds every link among nodes that share a key without
comparing all pairs of a large group: a few times, each node is compared with one
node under its key, which joins near copies to one group; then only nodes whose
groups still differ are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.common import stored

#: Times that nodes are compared with one other node under their key before what is left is compared in full.
CENTRE_ROUNDS = 2


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Every round hangs all neighbours of a node on the smallest of them, once for
    the larger and once for the smaller neighbours, until every node hangs on its
    component's smallest one alone. A chain of n links takes about log n rounds.
    """
    def named(edges: DataFrame) -> DataFrame:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("b").alias("component")))

    def finished(edges: DataFrame) -> bool:
        names = named(edges).groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return names.filter("low < high").isEmpty()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    while not finished(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.unionByName(least.filter("low < a").select("a", F.col("low").alias("b"))).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select("a", F.col("low").alias("b")).unionByName(small.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = stored(small.distinct(), "links")
    return named(edges).distinct()


def linked_groups(shared: DataFrame, keys: list[str], verify: Callable[[DataFrame], DataFrame], extra: Sequence[str] = (),
                  possible: str = "true", typical: str = "0",
                  describe: Callable[[DataFrame], DataFrame] | None = None, alike: str = "true") -> DataFrame:
    """``node, component`` of all nodes linked by pairs that share a key and pass ``verify``.

    ``shared`` is a stored table with a row ``keys, node`` for each key of a node.
    ``verify`` takes distinct pairs ``a, b`` with a < b and returns those that
    are links. Nodes without a link are left out. ``possible`` is a symmetric
    condition on the ``extra`` columns of two nodes, with ``_a`` and ``_b`` after
    their names; every link must meet it under the smallest key that its nodes
    share. Pairs that don't meet it are never verified. ``typical`` is high for nodes
    that are like most others under their keys; such a node is the first centre, as
    a text that many others were edited from links them all at once. ``describe`` takes
    the distinct nodes ``node`` that are still to be compared in full and returns them with
    further columns; ``alike`` is a condition on these, like ``possible``, that every link
    meets. It keeps nodes that only share a key from being paired.
    """
    marks = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"mark_{i}") for i in range(2)]
    groups = shared.groupBy(*keys).agg(F.count("*").alias("n"), *marks).filter("n > 1")
    # keys with the same nodes, as the shingles of one shared passage, tell the same pairs
    groups = groups.groupBy("n", "mark_0", "mark_1").agg(F.min(F.struct(*keys)).alias("key")).select("key.*")
    rows = stored(shared.join(stored(groups, "key-groups"), keys), "keyed-nodes")
    rows, links = rows.withColumn("part", F.col("node")), None
    for turn in range(CENTRE_ROUNDS):
        centres = rows.groupBy(*keys).agg(F.min(F.struct(F.expr(f"-({typical})") if turn == 0 else F.lit(0), F.xxhash64("node", F.lit(turn)), "node", "part", *extra)).alias("c"))
        centres = centres.select(*keys, "c.node", "c.part", *(f"c.{c}" for c in extra)).toDF(*keys, *(f"{c}_b" for c in ("node", "part", *extra)))
        pairs = rows.withColumnsRenamed({c: f"{c}_a" for c in ("node", "part", *extra)}).join(stored(centres, "centres"), keys)
        pairs = pairs.filter(f"part_a <> part_b and {possible}").select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
        new = stored(verify(pairs.distinct()), "links")
        links = new if links is None else links.unionByName(new)
        found = connected(links)
        links = found.toDF("a", "b")  # says the same in fewer links
        parts = rows.drop("part").join(found, "node", "left").select(*keys, "node", *extra, F.coalesce("component", "node").alias("part"))
        parts = stored(parts, "key-parts")
        apart = parts.groupBy(*keys).agg(F.min("part").alias("x"), F.max("part").alias("y")).filter("x < y").select(*keys)
        rows = stored(parts.join(apart, keys, "left_semi"), "key-parts")
        if new.isEmpty():
            break
    if describe is not None:
        rows = stored(rows.join(stored(describe(rows.select("node").distinct()), "described-nodes"), "node"), "key-parts")
    one, two = (rows.select(*keys, F.col("node").alias(n), *(F.col(c).alias(f"{c}_{n}") for c in rows.columns if c not in (*keys, "node"))) for n in "ab")
    rest = one.join(two, keys).filter(f"a < b and part_a <> part_b and {possible} and {alike}").select("a", "b").distinct()
    return connected(links.unionByName(verify(stored(rest, "pairs"))))
