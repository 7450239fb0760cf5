"""Exact ranked search: the documents that score highest for each of many items.

A document is a vector of impacts, one for each term. Vectors are ordered by length and
taken in buckets. By the Cauchy-Schwarz inequality the longest vector of a bucket
bounds every score in it, so most buckets are passed over once an item has good
matches. Inside a bucket an item's weightiest terms are added first; what the
other coordinates can still bring is bounded by the rest of the vector's length. Only
what may reach the item's best documents is scored in full, in integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.common import binary_array, spread, stored, strings, text_slices, word_table

#: Characters of item texts that are searched for at a time; each block of items reads the documents again.
BLOCK_CHARS = 8 << 20
#: Vectors of a bucket inside a task.
BUCKET = 2048
#: Documents scored first, to know what a good score is.
FIRST = 20_000
#: Weightiest terms of an item, added before the bound on the others is used.
LEADING = 6
#: What each byte becomes: A-Z in lower case, other ASCII characters than letters and digits a space.
FOLDED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in (ord(chr(b).lower()) if b < 128 else b for b in range(256))], np.uint8)


def terms(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, the term number at every place of all texts in turn, and the offsets of the texts there."""
    _, places, data = text.buffers()
    places = np.frombuffer(places, np.int32)[text.offset : text.offset + len(text) + 1]
    data = FOLDED[np.frombuffer(data or b"", np.uint8)[places[0] : places[-1]]]
    return word_table(pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(places - places[0]), pa.py_buffer(data)]))


def _vectors(docs: DataFrame, vocabulary: pa.Array, id_column: str, text_column: str) -> DataFrame:
    """``id, n`` (terms with repeats), and the vocabulary's ``terms`` in a text with how ``often`` each occurs."""
    kind = docs.schema[id_column].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("n", T.LongType()), T.StructField("terms", T.BinaryType()), T.StructField("often", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_slices(batches, text_column):
            words, codes, offsets = terms(text)
            number = pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)[codes]
            row = np.repeat(np.arange(len(text)), np.diff(offsets))[number >= 0]
            found, often = np.unique(row * len(vocabulary) + number[number >= 0], return_counts=True)
            ends = np.searchsorted(found, np.arange(len(text) + 1) * len(vocabulary))
            yield pa.RecordBatch.from_arrays([
                rows.column(id_column), pa.array(np.diff(offsets)), binary_array((found % max(len(vocabulary), 1)).astype(np.int32), ends),
                binary_array(often.astype(np.int32), ends)], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def _holding(vectors: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each term of a vocabulary of ``size`` terms."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "held"])

    found = np.zeros(size, np.int64)
    for row in vectors.select("terms").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held")).collect():
        found[row[0]] = row[1]
    return found


def _impacts(vectors: DataFrame, weights: np.ndarray, documents: int, occurrences: int) -> DataFrame:
    """``id, length, terms, impacts`` of the documents that hold any term."""
    kind = vectors.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("length", T.DoubleType()), T.StructField("terms", T.BinaryType()), T.StructField("impacts", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, often = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int32).astype(np.int64) for c in ("terms", "often"))
            sizes = pc.binary_length(batch.column("terms")).to_numpy() // 4
            row = np.repeat(np.arange(len(batch)), sizes)
            norm = 10 + 90 * batch.column("n").to_numpy() * documents // max(occurrences, 1)
            impact = weights[held] * (1_000_000_000 * often // (1000 * often + 8 * norm[row]))
            length = np.sqrt(np.bincount(row, impact.astype(float) ** 2, len(batch)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(length), batch.column("terms"), binary_array(impact, np.append(0, np.cumsum(sizes)))], schema.names)

    return vectors.where("length(terms) > 0").mapInArrow(run, schema)


def _best(vectors: DataFrame, items: dict[int, np.ndarray], weights: np.ndarray, top: int, least: dict[int, int]) -> DataFrame:
    """``item, id, score`` of documents that may be among an item's ``top``; ``least`` is the score to reach."""
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("id", vectors.schema["id"].dataType), T.StructField("score", T.LongType())])
    asked = {i: found[np.argsort(-weights[found], kind="stable")] for i, found in items.items()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, tuple]]] = {i: [] for i in asked}
        floor = {i: least.get(i, 1) for i in asked}
        ids = []
        for batch in batches:
            ids.append(batch.column("id"))
            held, impact = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind) for c, kind in (("terms", np.int32), ("impacts", np.int64)))
            sizes = pc.binary_length(batch.column("terms")).to_numpy().astype(np.int64) // 4
            starts, length = np.cumsum(sizes) - sizes, batch.column("length").to_numpy()
            by_length = np.argsort(-length, kind="stable")
            for first in range(0, len(batch), BUCKET):
                bucket = by_length[first : first + BUCKET]
                longest = length[bucket[0]] * (1 + 1e-9)
                open_items = [i for i, found in asked.items() if np.sqrt(len(found)) * longest >= floor[i]]
                if not open_items:
                    break
                places = spread(starts[bucket], sizes[bucket])
                order = np.argsort(held[places], kind="stable")
                row, value = np.repeat(np.arange(len(bucket)), sizes[bucket])[order], impact[places][order]
                edges = np.searchsorted(held[places][order], np.arange(len(weights) + 1))
                for i in open_items:
                    score, used = np.zeros(len(bucket), np.int64), np.zeros(len(bucket))
                    for place, term in enumerate(asked[i]):
                        if place == LEADING:
                            rest = np.sqrt(np.maximum(length[bucket] ** 2 * (1 + 1e-9) - used, 0) * (len(asked[i]) - LEADING))
                            if not (score + rest * (1 + 1e-9) >= floor[i]).any():
                                break
                        at = slice(edges[term], edges[term + 1])
                        score[row[at]] += value[at]
                        if place < LEADING:
                            used[row[at]] += value[at].astype(float) ** 2
                    else:
                        good = np.flatnonzero(score >= floor[i])
                        if len(good) > top:
                            good = good[score[good] >= np.partition(score[good], -top)[-top]]
                        new = zip(score[good].tolist(), batch.column("id").take(pa.array(bucket[good])).to_pylist())
                        found = sorted([*best[i], *((-s, (x is not None, x), x) for s, x in new)], key=lambda r: r[:2])[:top]
                        best[i] = found
                        if len(found) == top:
                            floor[i] = max(floor[i], -found[-1][0])
        if ids:
            rows = [(i, r[2], -r[0]) for i, found in best.items() for r in found]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), ids[0].type, pa.int64()))], schema.names)

    return vectors.mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
           item_text_column: str = "text") -> DataFrame:
    """The ``top`` documents of each item by BM25 in integers, with a score above 0.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    Returns ``item_column, rank`` (int, from 1), ``id_column, score``; of equal
    scores the smaller id comes first, a null id before others. Null texts have no
    terms. Rows that repeat an item are one item with the terms of all; a document
    given twice is two documents. Other columns are ignored. Items are handled in
    blocks of bounded size, documents in any number.
    """
    kinds = [docs.schema[id_column].dataType, items.schema[item_column].dataType]
    items = stored(items.select(F.col(item_column).alias("item"), F.coalesce(item_text_column, F.lit("")).alias("text")), "items")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    out = None
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        words, codes, offsets = terms(pa.array([r.text for r in mine], pa.string()))
        vocabulary = pa.array(strings(words), pa.string())
        place = {x: i for i, x in enumerate(dict.fromkeys(r.item for r in mine))}
        asked = {i: np.zeros(0, np.int64) for i in place.values()}
        for r, start, end in zip(mine, offsets[:-1], offsets[1:], strict=True):
            asked[place[r.item]] = np.union1d(asked[place[r.item]], codes[start:end]).astype(np.int64)
        vectors = stored(_vectors(docs, vocabulary, id_column, text_column), "term-counts")
        documents, occurrences = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = _holding(vectors, len(vocabulary))
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
        impacts = stored(_impacts(vectors, weights, documents, occurrences), "impacts")
        # the longest vectors first: what they score is the least that others must reach
        tenth = impacts.agg(F.percentile_approx("length", F.lit(max(0.0, 1 - FIRST / max(documents, 1))), F.lit(1000))).first()[0] or 0.0
        ranked = lambda found: found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("id")))).where(F.col("rank") <= top)
        start = stored(ranked(_best(impacts.where(F.col("length") >= tenth), asked, weights, top, {})), "first-matches")
        least = {r.item: r.score for r in start.where(F.col("rank") == top).collect()}
        rest = _best(impacts.where(F.col("length") < tenth), asked, weights, top, least)
        found = ranked(start.drop("rank").unionByName(rest))
        keys = docs.sparkSession.createDataFrame([(i, x) for x, i in place.items()], T.StructType([T.StructField("item", T.LongType()), T.StructField("name", kinds[1])]))
        found = found.join(F.broadcast(keys), "item").select(F.col("name").alias(item_column), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
        out = found if out is None else out.unionByName(found)
    return out
