"""Exact similarity join of texts by the Jaccard similarity of their word n-grams.

Texts with the same set of shingles are one set from the start. A set can only
have a partner if enough of its shingles occur in other sets. One counting pass
over the least hashes of all sets rules most of them out, a second one over all
shingles of the rest more. What is left is compared in tiles: sets of one
size band that share one of their rarest shingles. In a tile, hashed bitmap
signatures bound the overlap of two sets from above; only pairs that may reach
the threshold have their sorted shingle arrays intersected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from changeflow.llm.common import binary_array, match_ids, stored, strings, text_slices, word_table
from changeflow.llm.components import linked_groups

SIGNATURE_BITS = 1024
#: Shingles that one task counts at a time, and sets whose counts one task adds up.
BUCKET_SHINGLES, PART_SETS = 1 << 20, 200_000
#: Bytes of text handled at a time, and shingles handed on at a time.
SLICE, BATCH_SHINGLES = 4 << 20, 1 << 18
#: Odd multipliers that mix word hashes by their place in a shingle.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_sets(text: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    table, codes, offsets = word_table(pc.ascii_lower(text))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, strings(table)), np.uint64, len(table))[codes]
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[: len(hashes) - i] = (rolled[: len(hashes) - i] ^ (rolled[: len(hashes) - i] >> np.uint64(29))) * MIX[0] + hashes[i:]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * MIX[1]
    rolled ^= rolled >> np.uint64(29)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= words:
            found = np.sort(rolled[start : end - words + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            short = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())
            sets.append(np.array([short] if end > start else [], np.uint64))
    return sets


def _signatures(sets: list[np.ndarray]) -> pa.Array:
    bits = np.zeros((len(sets), SIGNATURE_BITS), bool)
    for row, found in zip(bits, sets, strict=True):
        row[(found >> np.uint64(20)) % np.uint64(SIGNATURE_BITS)] = True
    return binary_array(np.packbits(bits, axis=1).reshape(-1), np.arange(len(sets) + 1) * (SIGNATURE_BITS // 8))


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int64)


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Shingles are runs of ``words`` words, split at ASCII white space with A-Z in
    lower case. Returns ``id_column, n_shingles, component_id`` (the smallest id
    of the group). A null or blank text has no shingles and is alone. Repeated
    rows give repeated results; further columns are ignored.
    """
    docs = docs.select(id_column, text_column)
    kind = docs.schema[id_column]

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_slices(batches, text_column, SLICE):
            sets = shingle_sets(text, words)
            yield pa.RecordBatch.from_arrays([
                rows.column(id_column), pa.array([_set_key(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64())], [id_column, "set_key", "n"])

    def arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in text_slices(batches, text_column, SLICE):
            sets = shingle_sets(text, words)
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_key(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()), _signatures(sets), binary_array(*_flat(sets))], ["set_key", "n", "bits", "shingles"])

    members = stored(docs.mapInArrow(describe, T.StructType([kind, T.StructField("set_key", T.LongType()), T.StructField("n", T.LongType())])), "shingle-sets")
    sets = members.filter("n > 0").groupBy("set_key").agg(F.max("n").alias("n"), F.min(id_column).alias("first_id"))
    sets = stored(sets, "set-sizes")

    def still_open(rows: DataFrame, among: DataFrame, head: Callable[[np.ndarray], np.ndarray], sent: str, least: str) -> DataFrame:
        """The sets of ``among`` that share at least ``least`` of their ``sent`` first shingles, counted over the texts ``rows``."""
        total, count = among.agg(F.coalesce(F.sum(F.expr(sent)), F.lit(0)), F.count("*")).first()
        own = _own_shingles(rows, text_column, words, head, int(total), count)
        return stored(among.join(own, "set_key", "left").filter(F.expr(f"{sent} - coalesce(own, 0) >= {least}")).drop("own"), "open-sets")

    def texts_of(rows: DataFrame, among: DataFrame) -> DataFrame:
        return match_ids(rows, stored(among.select(F.col("first_id").alias(id_column)).distinct(), "open-ids"), id_column, "left_semi")

    # Of the shingles in order of their hashes, the first k that two similar sets share stand among the first n - overlap + k of
    # either. A set sends that many for k = n / 10; its partner may be smaller, so only a tenth of the overlap must be found.
    overlap = f"cast(ceil({percent} * n / 100) as long)"
    open_sets = still_open(docs, sets, lambda n: n + (percent * n // -100) - (n // -10), f"(n - {overlap} + cast(ceil(n / 10) as long))", f"ceil({overlap} / 10)")
    texts = stored(texts_of(docs, open_sets), "open-texts")
    open_sets = still_open(texts, open_sets, lambda n: n, "n", overlap)
    texts = texts_of(texts, open_sets)
    full = stored(texts.mapInArrow(arrays, "set_key long, n long, bits binary, shingles binary").dropDuplicates(["set_key"]), "open-shingles")
    # at the first shingle that two sets share, what follows it in either must hold the whole overlap
    reach = f"1 + least(n_a - place_a, n_b - place_b) >= ceil({percent} * (n_a + n_b) / {100 + percent})"
    groups = linked_groups(_tiles(full, percent), ["count", "shingle", "band"], lambda pairs: _overlapping(pairs, full, percent), ["n", "place", "others"], reach, "others / n")
    named = groups.join(sets, groups["node"] == sets["set_key"]).select("set_key", "component", "first_id")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id")
    names = stored(sets.join(named, "set_key", "left").select("set_key", F.coalesce("component_id", "first_id").alias("component_id")), "set-groups")
    return members.join(names, "set_key", "left").select(
        id_column, F.col("n").alias("n_shingles"), F.coalesce("component_id", F.col(id_column)).alias("component_id"))


def deal_shingles(flat: np.ndarray, owner: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row ``bucket, owners, shingles`` for each bucket of the shingles ``flat`` of the sets ``owner``; a repeated one stands once, for set 0."""
    order = np.argsort(flat)
    flat, owner = flat[order], owner[order]
    again = np.append(False, flat[1:] == flat[:-1])[: len(flat)]
    owner[again | np.append(again[1:], False)[: len(flat)]] = 0
    flat, owner = flat[~again], owner[~again]
    bucket = ((flat * MIX[2] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first, len(flat))
    return pa.RecordBatch.from_arrays([
        pa.array(found), binary_array(owner[order], ends), binary_array(flat[order].astype(np.uint32), ends)], ["bucket", "owners", "shingles"])


def _own_shingles(docs: DataFrame, text_column: str, words: int, head: Callable[[np.ndarray], np.ndarray], total: int, sets: int) -> DataFrame:
    """``set_key, own``: how many of the first ``head(n)`` shingles of a set of n are among those of no other set.

    The ``total`` shingles are dealt by a hash into buckets of about
    BUCKET_SHINGLES. Each takes 12 bytes, however many buckets there are. A
    shingle that a slice of documents holds in several sets is sent once, without
    a set, so a frequent one stays small. 32 bits of a shingle are sent beside its
    bucket: a clash only keeps a set that has no partner.
    """
    buckets, parts = total // BUCKET_SHINGLES + 1, sets // PART_SETS + 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in text_slices(batches, text_column, SLICE):
            distinct = {_set_key(x): x for x in shingle_sets(text, words) if len(x)}
            sizes = head(np.fromiter(map(len, distinct.values()), np.int64, len(distinct)))
            flat, _ = _flat([x[:size] for x, size in zip(distinct.values(), sizes, strict=True)])
            yield deal_shingles(flat, np.repeat(np.fromiter(distinct, np.int64, len(distinct)), sizes), buckets)

    def count(group: pa.Table) -> pa.Table:
        owner, shingles = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("owners", np.int64), ("shingles", np.uint32)))
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        low = np.minimum.reduceat(owner, starts)
        keys, own = np.unique(low[(low == np.maximum.reduceat(owner, starts)) & (low != 0)], return_counts=True)
        part = keys.view(np.uint64) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        found, first = np.unique(part[order], return_index=True)
        ends = np.append(first, len(keys))
        return pa.table({"part": found.astype(np.int64), "keys": binary_array(keys[order], ends), "own": binary_array(own[order].astype(np.int32), ends)})

    def add(group: pa.Table) -> pa.Table:
        keys, own = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("keys", np.int64), ("own", np.int32)))
        keys, place = np.unique(keys, return_inverse=True)
        return pa.table({"set_key": keys, "own": np.bincount(place, own, len(keys)).astype(np.int64)})

    dealt = docs.mapInArrow(deal, "bucket long, owners binary, shingles binary")
    counted = dealt.groupBy("bucket").applyInArrow(count, "part long, keys binary, own binary")
    return counted.groupBy("part").applyInArrow(add, "set_key long, own long")


def _set_key(found: np.ndarray) -> int | None:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """A row ``count, shingle, band, node, n, place, others`` for each tile of a set.

    ``place`` is the shingle's in the set, rarest first; ``others`` says how many sets hold the set's shingles, summed.

    Two similar sets of n shingles share one of the n - percent * n + 1 rarest
    of each, and their sizes lie in the same band or in adjacent ones.
    """
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, first = np.cumsum(batch.column("n").to_numpy()), 0
            while first < len(batch):
                last = max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BATCH_SHINGLES, "right")), first + 1)
                part = batch.slice(first, last - first)
                size = part.column("n").to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(part.column("set_key").to_numpy(), size)), pa.array(np.repeat(size, size)),
                    pa.array(np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.int64))], ["node", "n", "shingle"])
                first = last

    rows = sets.select("set_key", "n", "shingles").mapInArrow(each, "node long, n long, shingle long")
    often = rows.groupBy("shingle").count().filter("count > 1")
    by_set = Window.partitionBy("node")
    ranked = rows.join(often, "shingle").withColumn("shared", F.count("*").over(by_set)).withColumn("others", F.sum("count").over(by_set)).withColumn("rank", F.row_number().over(by_set.orderBy("count", "shingle")))
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)
    rare = ranked.filter(F.expr(f"rank <= shared - ceil({percent} * n / 100) + 1"))
    place = F.expr("n - shared + rank").alias("place")
    return stored(rare.select("count", "shingle", F.explode(F.array(band, band + 1)).alias("band"), "node", "n", place, "others"), "tiles")


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the threshold."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [batch.column(f"n_{x}").to_numpy() for x in "ab"]
            bits = [np.frombuffer(b"".join(batch.column(f"bits_{x}").to_pylist()), np.uint64).reshape(len(batch), -1) for x in "ab"]
            most = np.minimum(*(n[i] - np.bitwise_count(bits[i] & ~bits[1 - i]).sum(1, dtype=np.int64) for i in (0, 1)))
            keep = np.flatnonzero(100 * most >= percent * (n[0] + n[1] - most))
            near = batch.take(pa.array(keep))
            left, right = (near.column(f"shingles_{x}") for x in "ab")
            same = np.array([len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), assume_unique=True))
                             for x, y in zip(left, right, strict=True)], np.int64)
            linked = 100 * same >= percent * (n[0][keep] + n[1][keep] - same)
            yield near.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    for x in "ab":
        pairs = pairs.join(sets.select(F.col("set_key").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "bits", "shingles"))), x)
        if x == "b":
            pairs = pairs.filter(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))
    return pairs.mapInArrow(compare, "a long, b long")
