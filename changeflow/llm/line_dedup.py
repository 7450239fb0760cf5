"""Remove lines that nearly repeat another line of the corpus.

Lines are compared regardless of case and spacing. Equal lines belong together
whatever their length. Other lines are compared by their overlapping character
shingles: MinHash values, taken in bands, find lines that may be alike. One bit of
every value tells most of the others apart. Lines that share a long passage but are
not alike are told apart by maps of their shingles, so that their pairs are never made;
what is left has its whole shingle sets compared exactly. Of each group of linked
lines one stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.common import binary_array, match_ids, spread, stored, strings, text_slices
from changeflow.llm.components import linked_groups

#: Characters of a shingle; a shorter line only repeats lines that are equal to it.
SHINGLE_CHARS = 5
#: With these, lines at a similarity of 0.8 share a band with a chance of 99 %.
BANDS, BAND_VALUES = 16, 6
#: 64-bit numbers of a shingle map, and lines that are mapped at a time.
MAP_WORDS, MAP_LINES = 16, 2048
#: Band keys that one task searches for repeated ones at a time.
BUCKET_KEYS = 1 << 20
#: Bytes of text handled at a time, and shingles.
SLICE, CACHED = 1 << 19, 1 << 15
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def normal_lines(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts, in lower case with single spaces between words, and the offsets of the texts in them."""
    lists = pc.split_pattern(text, "\n")
    # single spaces are passed over, as most of them are right already
    lines = pc.ascii_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(lists.flatten()), r"[\s\v]{2,}|[\t\r\f\v]", " "))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lines, offsets - offsets[0]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX[0]
    return values ^ (values >> np.uint64(29))


def shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all character shingles of the lines in turn, and their number in each line."""
    chars = np.frombuffer("".join(strings(lines)).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = pc.utf8_length(lines).to_numpy().astype(np.int64)
    count = np.maximum(length - SHINGLE_CHARS + 1, 0)
    rolled = np.zeros(max(len(chars) - SHINGLE_CHARS + 1, 0), np.uint64)
    for i, factor in enumerate(MIX):
        rolled += chars[i : i + len(rolled)] * factor
    return _mixed(rolled[spread(np.cumsum(length) - length, count)]), count


def _shingle_sets(lines: pa.Array) -> np.ndarray:
    """The different shingles of up to 65,536 lines, each as the line's number in 16 bits and the hash in 48, sorted."""
    found, count = shingles(lines)
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), count) << np.uint64(48)
    found = np.sort(line | (found >> np.uint64(16)))  # many times faster than np.unique
    return found[np.append(True, found[1:] != found[:-1])[: len(found)]]


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarity of the shingle sets of up to 65,536 pairs of lines; each line has a shingle."""
    found = np.sort(np.concatenate([_shingle_sets(left), _shingle_sets(right)]))
    sizes, both = (np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=len(left)) for x in (found, found[1:][found[1:] == found[:-1]]))
    return both / np.maximum(sizes - both, 1)


def shingle_maps(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A map of MAP_WORDS numbers for each of up to 65,536 lines, and the size of its shingle set.

    Every shingle of the set flips one bit. Those that two lines share flip the same
    bits, so the maps differ in no more bits than the sets differ in shingles.
    """
    found, bits = _shingle_sets(lines), 64 * MAP_WORDS
    line = (found >> np.uint64(48)).astype(np.int64)
    flips = np.bincount(line * bits + (found % np.uint64(bits)).astype(np.int64), minlength=len(lines) * bits)
    maps = np.packbits((flips & 1).astype(np.uint8)).view(np.uint64).reshape(-1, MAP_WORDS)
    return maps, np.bincount(line, minlength=len(lines))


def may_be_alike(similarity: float) -> str:
    """A condition on the columns ``map_0, map_1, ..., size`` of two lines ``_a`` and ``_b`` that all lines at ``similarity`` meet.

    Sets of x and y shingles at similarity s differ in (1 - s) / (1 + s) * (x + y) shingles.
    """
    apart = " + ".join(f"bit_count(map_{i}_a ^ map_{i}_b)" for i in range(MAP_WORDS))
    return f"{apart} <= {(1 - similarity) / (1 + similarity) + 1e-9:.12f}D * (size_a + size_b)"


def band_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of each line's bands and its sketch (a row for each line that has shingles), and the number of shingles of all lines.

    The sketch holds one bit of every MinHash value, in two numbers.
    """
    count = np.maximum(pc.utf8_length(lines).to_numpy().astype(np.int64) - SHINGLE_CHARS + 1, 0)
    lines, some = lines.filter(pa.array(count > 0)), count[count > 0]
    ends, draw = np.cumsum(some), np.random.default_rng(1)
    least = np.empty((BANDS, BAND_VALUES, len(some)), np.uint32)
    drawn = draw.integers(0, 2**32, (BANDS, BAND_VALUES), np.uint32) | np.uint32(1)
    first = 0
    while first < len(some):  # in parts that fit the processor's cache
        start = ends[first] - some[first]
        last = max(int(np.searchsorted(ends, start + CACHED)), first + 1)
        part = (shingles(lines.slice(first, last - first))[0] >> np.uint64(32)).astype(np.uint32)
        starts, turned = ends[first:last] - some[first:last] - start, np.empty_like(part)
        for place in np.ndindex(drawn.shape):
            np.minimum.reduceat(np.multiply(part, drawn[place], out=turned), starts, out=least[place][first:last])
        first = last
    keys, sketches = np.zeros((BANDS, len(some)), np.uint64), np.zeros((2, len(some)), np.uint64)
    for band, value in np.ndindex(drawn.shape):
        found = least[band, value].astype(np.uint64)
        keys[band] = _mixed(keys[band] + MIX[1] * found + np.uint64(band + 1))
        sketches[band % 2] |= (_mixed(found) >> np.uint64(40) & np.uint64(1)) << np.uint64(band // 2 * BAND_VALUES + value)
    return np.ascontiguousarray(keys.T), np.ascontiguousarray(sketches.T), count


def most_apart(similarity: float) -> int:
    """Sketch bits in which lines at ``similarity`` differ at most, up to five standard deviations."""
    values, chance = BANDS * BAND_VALUES, (1 - similarity) / 2
    return int(values * chance + 5 * (values * chance * (1 - chance)) ** 0.5)


def _shared_bands(lines: DataFrame) -> DataFrame:
    """``band, node, n`` for the bands that n > 1 different lines have, from the packed ``bands`` of ``line_key``.

    The keys are dealt by their upper bits into buckets of about BUCKET_KEYS, at 12 bytes each.
    """
    buckets = lines.count() * BANDS // BUCKET_KEYS + 1

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("bands").to_pylist()), np.uint64)
            nodes = np.repeat(batch.column("line_key").to_numpy(), BANDS)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            ends = np.append(first, len(keys))
            yield pa.RecordBatch.from_arrays([
                pa.array(found), binary_array(nodes[order], ends), binary_array(keys[order].astype(np.uint32), ends)], ["bucket", "nodes", "keys"])

    def repeated(group: pa.Table) -> pa.Table:
        nodes, keys = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("nodes", np.int64), ("keys", np.uint32)))
        order = np.lexsort((nodes, keys))
        nodes, keys = nodes[order], keys[order]
        new = np.append(True, (nodes[1:] != nodes[:-1]) | (keys[1:] != keys[:-1]))
        nodes, keys = nodes[new], keys[new]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(starts, len(keys)))
        n = np.repeat(n, n)
        band = (group.column("bucket")[0].as_py() << 32) + keys.astype(np.int64)
        return pa.table({"band": band[n > 1], "node": nodes[n > 1], "n": n[n > 1]})

    dealt = lines.select("line_key", "bands").mapInArrow(deal, "bucket long, nodes binary, keys binary")
    return stored(dealt.groupBy("bucket").applyInArrow(repeated, "band long, node long, n long"), "shared-bands")


def _line_keys(lines: pa.Array) -> pa.Array:
    import xxhash

    return pa.array(np.fromiter(map(xxhash.xxh3_64_intdigest, strings(lines)), np.uint64, len(lines)).view(np.int64))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to drop from every document.

    Returns ``id_column, n_lines, n_dropped`` (long) and ``dropped``, the sorted
    numbers of the lines to drop, from 0. Lines are split at line feeds. Of
    lines linked by a similarity of at least ``similarity``, directly or through
    others, the one in the document with the smallest id stays, there the first.
    Blank lines stay, as they only set others apart. A null text has no lines.
    Rows that repeat an id are one document. Equal lines are always found, pairs
    of lines at a similarity of 0.8 with a chance of 99 %.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each line that isn't blank; the bands of equal lines are given once in a slice."""
        for rows, text in text_slices(batches, "text", SLICE):
            lines, offsets = normal_lines(text)
            coded = lines.dictionary_encode()
            codes, distinct = coded.indices.to_numpy(), coded.dictionary
            keys, sketches, count = band_keys(distinct)
            place = np.flatnonzero(pc.not_equal(lines, "").to_numpy(zero_copy_only=False))
            row = np.repeat(np.arange(len(text)), np.diff(offsets))[place]
            code = codes[place]
            _, first = np.unique(code, return_index=True)
            shown = np.zeros(len(place), bool)
            shown[first] = count[code[first]] > 0
            at = np.cumsum(count > 0) - 1
            bands = binary_array(keys[at[code[shown]]].reshape(-1), np.append(0, np.cumsum(shown)) * BANDS)
            bits = np.zeros((len(place), 2), np.int64)
            bits[shown] = sketches[at[code[shown]]].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                rows.column("doc").take(pa.array(row)), pa.array((place - offsets[row]).astype(np.int32)), _line_keys(distinct).take(pa.array(code)), bands, *(pa.array(x) for x in bits.T)],
                schema.names)

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in text_slices(batches, "text", SLICE):
            lines = normal_lines(text)[0].unique()
            lines = lines.filter(pc.greater_equal(pc.utf8_length(lines), SHINGLE_CHARS))
            yield pa.RecordBatch.from_arrays([_line_keys(lines), lines], ["line_key", "line"])

    schema = T.StructType([docs.schema["doc"], T.StructField("line_no", T.IntegerType()), T.StructField("line_key", T.LongType()), T.StructField("bands", T.BinaryType()),
                           T.StructField("even", T.LongType()), T.StructField("odd", T.LongType())])
    lines = stored(docs.mapInArrow(describe, schema), "lines")
    banded = lines.filter("length(bands) > 0")
    shared = _shared_bands(banded)
    # the line that others were edited from shares most bands with them
    near = shared.groupBy("node").agg(F.sum("n").alias("others")).withColumnRenamed("node", "line_key")
    near = stored(near.join(banded.select("line_key", "even", "odd"), "line_key").distinct(), "near-lines")
    shared = stored(shared.drop("n").join(near.withColumnRenamed("line_key", "node"), "node"), "shared-bands")
    written = stored(match_ids(docs.mapInArrow(texts, "line_key long, line string"), near.select("line_key"), "line_key", "left_semi").dropDuplicates(["line_key"]), "line-texts")

    def verify(pairs: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(written.select(F.col("line_key").alias(x), F.col("line").alias(f"line_{x}")), x)

        def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = np.cumsum(sum(pc.binary_length(batch.column(f"line_{x}")).to_numpy().astype(np.int64) for x in "ab"))
                first = 0
                while first < len(batch):
                    last = min(max(int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE)), first + 1), first + 2**16)
                    part = batch.slice(first, last - first)
                    yield part.select(["a", "b"]).filter(pa.array(similarities(part.column("line_a"), part.column("line_b")) >= similarity))
                    first = last

        return pairs.mapInArrow(alike, "a long, b long")

    def mapped(nodes: DataFrame) -> DataFrame:
        def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, text in text_slices([batch.slice(i, MAP_LINES) for i in range(0, len(batch), MAP_LINES)], "line", SLICE):
                    maps, sizes = shingle_maps(text)
                    yield pa.RecordBatch.from_arrays([rows.column("line_key"), pa.array(sizes), *(pa.array(x) for x in maps.view(np.int64).T)], names)

        names = ["node", "size", *(f"map_{i}" for i in range(MAP_WORDS))]
        texts = written.join(nodes.withColumnRenamed("node", "line_key"), "line_key", "left_semi")
        return texts.mapInArrow(draw, ", ".join(f"{name} long" for name in names))

    possible = f"bit_count(even_a ^ even_b) + bit_count(odd_a ^ odd_b) <= {most_apart(similarity)}"
    groups = linked_groups(shared, ["band"], verify, ["others", "even", "odd"], possible, "others", mapped, may_be_alike(similarity)).withColumnRenamed("node", "line_key")
    first = lines.groupBy("line_key").agg(F.count("*").alias("n"), F.min(F.struct("doc", "line_no")).alias("first")).join(groups, "line_key", "left")
    first = stored(first.filter("n > 1 or component is not null").withColumn("group", F.coalesce("component", "line_key")), "first-lines")
    kept = first.groupBy("group").agg(F.sum("n").alias("n"), F.min("first").alias("kept")).filter("n > 1")
    kept = stored(first.select("line_key", "group").join(kept, "group").select("line_key", "kept"), "kept-lines")
    dropped = lines.join(kept, "line_key").filter(~F.struct("doc", "line_no").eqNullSafe(F.col("kept"))).select("doc", "line_no")
    counted = docs.select("doc", F.greatest(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    gone = dropped.groupBy("doc").agg(F.array_sort(F.collect_set("line_no")).alias("dropped")).withColumnRenamed("doc", "of")
    rows = counted.join(gone, F.col("doc").eqNullSafe(F.col("of")), "left")
    return rows.select(F.col("doc").alias(id_column), "n_lines", F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                       F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
