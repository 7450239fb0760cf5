"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.session import run_dir

#: Bytes of text that one step inside a task handles at a time; a longer text is a step of its own.
SLICE_BYTES = 4 << 20
#: Bytes of ids that may be broadcast; larger id lists are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor repeats tasks of one step only.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(rows: DataFrame, column: str, id_column: str = "doc_id") -> DataFrame:
    """The rows with a key for each, a struct of the id, the file and the place in it.

    Keys order rows by id first, and are the same whenever the files are read.
    Rows that don't come straight from files are stored first.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn(column, F.struct(F.col(id_column).alias("id"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))

    try:
        return keyed(rows)
    except AnalysisException:
        return keyed(stored(rows, "rows"))


def match_ids(rows: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Semi or anti join of wide ``rows`` with a stored table of distinct ids.

    The ids are broadcast when their counted size is within BROADCAST_BYTES, so
    that the wide rows stay where they are; beyond that both sides are shuffled.
    """
    small = 64 * ids.count() <= BROADCAST_BYTES
    return rows.join(F.broadcast(ids) if small else ids, column, how)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut Arrow batches into slices of about ``size`` bytes of text.

    Yields each slice with its text column, nulls replaced by empty texts. Memory
    that a slice no longer needs goes back to the system, as Spark keeps idle workers.
    """
    for batch in batches:
        text = batch.column(column).cast(pa.string()).fill_null("")
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start), text.slice(start, stop - start)
            start = stop
        del batch, text
        pa.default_memory_pool().release_unused()


def strings(values: pa.Array) -> list[str]:
    """Python strings of an Arrow array, much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def word_table(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space into a table of distinct words.

    Returns the distinct words, the word number at every position of all texts
    in turn, and the offsets of the texts in those positions.
    """
    lists = pc.ascii_split_whitespace(text)
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    real = np.append(pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False), False)[codes]
    return words, codes[real], np.append(0, np.cumsum(real))[offsets]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the ranges ``[start, start + length)``, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total + int(starts.max(initial=0)) < 2**31 else np.int64
    return np.arange(total, dtype=kind) + np.repeat((starts - (ends - lengths)).astype(kind), lengths)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each range ``offsets[i]:offsets[i + 1]`` of a number array."""
    places = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, places, pa.py_buffer(np.ascontiguousarray(values))])
