"""The tree of all turn sequences that begin some conversation.

Conversations are sorted by their turns and cut into ranges of bounded size. In a
range the common prefixes of neighbours (LCPs) form an array; a sparse table gives
the least value of any stretch of it. Every prefix then finds its own members by
two binary searches for where the shared part ends, to the left and to the right.
Prefixes that reach over the ends of a range are few; their sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.common import spread, stored

#: Turns of a range on average.
RANGE_TURNS = 500_000
#: Bytes that stand for a turn: a digest of its role and text.
KEY = 16
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinimum:
    """Least values of stretches of an array, and how far a stretch can grow."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The least value of each stretch ``[start, end)``, none of them empty."""
        level = np.frexp((end - start).astype(float))[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - 2**k])
        return found

    def extent(self, at: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest ``[left, right)`` around ``at`` in which all values after ``left`` are ``bound`` or more."""
        left, right, size = at.copy(), at + 1, len(self.levels[0])
        for k in reversed(range(len(self.levels))):
            first = np.maximum(left - 2**k + 1, 0)
            left = np.where((left - 2**k >= 0) & (self.levels[k][first] >= bound), left - 2**k, left)
            first = np.minimum(right, size - 2**k)
            right = np.where((right + 2**k <= size) & (self.levels[k][first] >= bound), right + 2**k, right)
        return left, right


def _common(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of turns that each sequence shares with the one before it; -1 for the first."""
    least = np.minimum(lengths[1:], lengths[:-1])
    differ = np.flatnonzero((turns[spread(starts[:-1], least)] != turns[spread(starts[1:], least)]).any(1))
    pair, place = np.repeat(np.arange(len(least)), least)[differ], spread(np.zeros_like(least), least)[differ]
    common = least.copy()
    common[pair[::-1]] = place[::-1]  # the first difference is written last
    return np.append(-1, common)


def _range_nodes(table: pa.Table, kind: pa.DataType) -> pa.Table:
    """Nodes of one range, with what its conversations add to each.

    Rows with ``side`` -1 and 1 are the neighbours before and after the range. Of
    a node that they share, ``key`` and the children's ``parent_key`` tell which
    it is; elsewhere these are null.
    """
    table = table.combine_chunks()
    paths, side = table.column("path").to_pylist(), table.column("side").to_pylist()
    ranks = np.empty(len(table), np.int64)
    by_id = np.array(pa.compute.sort_indices(table.column("id"), null_placement="at_start"))
    ranks[by_id] = np.arange(len(table))
    order = np.array(sorted(range(len(paths)), key=lambda i: (side[i], paths[i], ranks[i])))
    side, ranks = np.array(side)[order], ranks[order]
    paths = [paths[i] for i in order]
    lengths = np.array([len(p) // KEY for p in paths], np.int64)
    starts = np.cumsum(lengths) - lengths
    common = _common(np.frombuffer(b"".join(paths), np.uint64).reshape(-1, KEY // 8), starts, lengths)
    words = table.column("words").combine_chunks().take(pa.array(order)).flatten().to_numpy().astype(np.int64)
    words = np.append(0, np.cumsum(words))

    own = np.flatnonzero(side == 0)
    after = np.append(common, -1)[own + 1]  # turns shared with the next conversation, beyond the range too
    shared = int(common[own[0]])  # turns that the first one shares with the range before
    paths, lengths, starts, common, ranks = paths[own[0] : own[-1] + 1], lengths[own], starts[own], common[own].copy(), ranks[own]
    common[0] = -1
    n = len(own)

    row = np.repeat(np.arange(n), lengths - common)
    depth = spread(common + 1, lengths - common).astype(np.int64)
    number = np.cumsum(lengths - common) - (lengths - common)  # of a conversation's first node
    lcp = RangeMinimum(common)
    _, right = lcp.extent(row, depth)
    first, _ = lcp.extent(row, depth - 1)
    parent = np.where(depth > 0, number[first] + depth - 1 - common[first] - 1, -1)
    new = (row > 0) | (depth > shared)

    upto = lambda r, d: words[starts[r] + d] - words[starts[r]]  # words of a conversation's first d turns
    every = np.arange(n)
    total, fresh = upto(every, lengths), upto(every, lengths) - upto(every, np.maximum(common, 0))
    leaf = after < lengths
    total, fresh, leaves = (np.append(0, np.cumsum(x)) for x in (total, fresh, leaf))
    before = np.maximum(depth - 1, 0)
    known = np.where(row > 0, before, np.maximum(before, min(shared, lengths[0])))
    once = fresh[right] - fresh[row + 1] + upto(row, lengths[row]) - upto(row, np.maximum(known, 0))
    again = total[right] - total[row] - (right - row) * upto(row, before)

    across = ((row == 0) & (depth <= shared)) | ((right == n) & (depth <= after[-1]))
    key = lambda i: hashlib.blake2b(paths[row[i]][: KEY * depth[i]], digest_size=KEY).digest()
    keys = {int(i): key(i) for i in np.flatnonzero(across)}
    least = by_id[RangeMinimum(ranks).least(row, right)]
    ids = table.column("id").combine_chunks()
    owner = ids.take(pa.array(least))
    same = (common == lengths) & (np.append(0, lengths[:-1]) == lengths) & (every > 0)
    ends = np.append(np.flatnonzero(~same), n)
    ending = np.zeros(len(row), np.int64)
    at = number[ends[:-1]] + (lengths - common)[ends[:-1]] - 1
    ending[at] = np.diff(ends)
    members = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ending)).astype(np.int32)), ids.take(pa.array(by_id[ranks])))
    inside = np.array([p >= 0 and p not in keys for p in parent.tolist()], bool)
    return pa.table({
        "key": pa.array([keys.get(i) for i in range(len(row))], pa.binary()), "parent_key": pa.array([keys.get(p) for p in parent.tolist()], pa.binary()),
        "conv_id": owner, "depth": depth, "parent_conv_id": owner.take(pa.array(np.where(inside, parent, 0), mask=~inside)),
        "n_convs": right - row, "n_children": np.bincount(parent[new & (depth > 0)], minlength=len(row)).astype(np.int64),
        "n_leaves": (leaves[right] - leaves[row]).astype(np.int64), "saved_tokens": again - once, "ends": members.cast(pa.list_(kind))})


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Every distinct sequence of first turns, and which conversations end there.

    A conversation's turns are ordered by number, null first; turns of one number
    by their content. Null roles and texts count as empty, a null id is an id like
    others, a repeated row is a further turn and other columns are ignored.
    ``conversations`` may name ids without turns, which only belong to the root.

    The first table has a row for each node: ``conv_id`` (its smallest member),
    ``depth``, ``parent_conv_id`` (the parent's), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes from here down) and ``saved_tokens`` (words
    from here down that need not be stored again). The second lists the ids that
    end at a node, ascending from ``part`` to ``part``: ``conv_id, depth, part,
    ends``. A conversation takes about 30 bytes a turn in one task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    turn = F.struct(F.col(turn_column).alias("turn"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col(id_column).alias("id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).alias("id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    rows = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = stored(rows.select("id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words")), "turn-paths")
    ranges = (rows.agg(F.sum(F.size("words"))).first()[0] or 0) // RANGE_TURNS + 1
    # the id is part of the order, so many equal conversations spread over ranges
    rows = stored(rows.repartitionByRange(ranges, "path", "id").withColumn("part", F.spark_partition_id()), "turn-ranges")
    edge = F.struct("path", "id")
    edges = rows.groupBy("part").agg(F.min(edge)["path"].alias("first"), F.max(edge)["path"].alias("last"))
    by_part = Window.orderBy("part")  # one row for each range
    edges = edges.select("part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after"))
    beside = edges.select("part", F.inline(F.array(*(F.struct(F.lit(side).alias("side"), F.col(c).alias("path")) for side, c in ((-1, "before"), (1, "after"))))))
    beside = beside.where("path is not null").select(
        F.lit(None).cast(rows.schema["id"].dataType).alias("id"), "path", F.array_repeat(F.lit(0), (F.length("path") / KEY).cast("int")).alias("words"), "part", "side")
    kind = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("key", T.BinaryType()), T.StructField("parent_key", T.BinaryType()),
                           T.StructField("conv_id", kind), T.StructField("depth", T.LongType()), T.StructField("parent_conv_id", kind),
                           *(T.StructField(c, T.LongType()) for c in SUMS), T.StructField("ends", T.ArrayType(kind))])

    def run(key: tuple, group: pa.Table) -> pa.Table:
        nodes = _range_nodes(group, group.schema.field("id").type)
        return nodes.add_column(0, "part", pa.array(np.full(len(nodes), key[0].as_py(), np.int32)))

    found = stored(rows.withColumn("side", F.lit(0)).unionByName(beside).groupBy("part").applyInArrow(run, schema), "range-nodes")
    across = found.where("key is not null")
    sums = across.groupBy("key").agg(F.min("part").alias("part"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                                     F.first("depth").alias("depth"), F.lit(None).cast(kind).alias("parent_conv_id"), *(F.sum(c).alias(c) for c in SUMS))
    sums = stored(sums, "shared-nodes")
    names = stored(across.select("part", "key").join(sums.select("key", F.col("conv_id").alias("named")), "key"), "shared-names")
    nodes = found.where("key is null").drop("ends").unionByName(sums)
    below = nodes.where("parent_key is not null").join(names.withColumnRenamed("key", "parent_key"), ["part", "parent_key"]).withColumn("parent_conv_id", F.col("named"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS]
    nodes = nodes.where("parent_key is null").select(*columns).unionByName(below.select(*columns))
    ends = found.where("size(ends) > 0").select("part", "key", "conv_id", "depth", "ends")
    named = ends.where("key is not null").join(names, ["part", "key"]).withColumn("conv_id", F.col("named"))
    columns = ["conv_id", "depth", "part", "ends"]
    return nodes, ends.where("key is null").select(*columns).unionByName(named.select(*columns))


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: SHA-256 of the ids that end at each node, joined by commas.

    The ids of a node are hashed as they stream by, however many they are.
    """
    kind = ends.schema["conv_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], ["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            types, done = [batch.schema.field("conv_id").type, pa.int64(), pa.string()], []
            for new in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "text")), strict=True):
                if new[:2] != node:
                    if digest:
                        done.append((*node, digest.hexdigest()))
                    node, digest = new[:2], hashlib.sha256(new[2].encode())
                else:
                    digest.update(b"," + new[2].encode())
            if done:
                yield row()
        if digest:
            done = [(*node, digest.hexdigest())]
            yield row()

    schema = T.StructType([T.StructField("conv_id", kind), T.StructField("depth", T.LongType()), T.StructField("ends_sha256", T.StringType())])
    texts = ends.select("conv_id", "depth", "part", F.array_join("ends", ",").alias("text"))
    return texts.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").drop("part").mapInArrow(run, schema)
