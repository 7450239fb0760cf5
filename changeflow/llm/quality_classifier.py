"""Quality scores from compression with learned dictionaries.

Two zstandard dictionaries are trained, on good and on bad labelled texts. A text
is compressed with each; the difference of the sizes, relative to their sum,
tells which texts it resembles. A logistic curve fitted on other labelled texts
turns that difference and the compression ratio into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.common import stored, strings, text_slices

#: Labelled texts of each class that the model learns from at most, and their longest length.
SAMPLE_TEXTS, SAMPLE_CHARS = 1500, 20_000
DICTIONARY_BYTES = 48 << 10
#: Bytes compressed at a time, so that the dictionary counts in every part of a long text.
PART = 2048
LEVEL = 3


@dataclass
class Model:
    """Dictionaries of good and bad texts and the weights of the logistic curve."""

    good: bytes
    bad: bytes
    weights: list[float]


class _Sizes:
    """Compression measures of a text: a constant, size difference, and logarithm of the ratio."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str) -> tuple[float, float, float]:
        raw = text.encode()
        good, bad = (sum(len(c.compress(raw[i : i + PART])) - 8 for i in range(0, len(raw), PART)) for c in self.compressors)
        good, bad = max(good, 1), max(bad, 1)
        return 1.0, 20 * (good - bad) / (good + bad), float(np.log((good + bad) / (2 * len(raw) + 20)))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Model:
    """Learn from labelled texts, 1 being good and 0 bad.

    At most SAMPLE_TEXTS of each class are used, those with the smallest hash of
    their id, leaving out texts over SAMPLE_CHARS. Half of them train the
    dictionaries, half the curve, weighted to the classes' shares among all
    labels. Without texts of both classes every text gets the share of good ones.
    """
    marks = labels.filter(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    samples: dict[int, list[str]] = {}
    for label in (0, 1):
        # twice the number wanted, as some have no text or a long one
        chosen = stored(marks.filter(F.col("label") == label).orderBy(F.xxhash64(id_column), id_column).limit(2 * SAMPLE_TEXTS), "sample")
        texts = docs.join(F.broadcast(chosen), id_column).filter(F.length(text_column).between(1, SAMPLE_CHARS))
        rows = texts.orderBy(F.xxhash64(id_column), id_column).select(text_column).limit(SAMPLE_TEXTS).collect()
        samples[label] = [r[0] for r in rows]
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    if min(map(len, samples.values())) < 4:
        return Model(b"", b"", [float(np.log(share / (1 - share))), 0.0, 0.0])
    bad, good = (_dictionary(samples[label][::2]) for label in (0, 1))
    sizes = _Sizes(good, bad)
    x = np.array([sizes(t) for label in (0, 1) for t in samples[label][1::2]])
    y = np.repeat([0.0, 1.0], [len(samples[label][1::2]) for label in (0, 1)])
    weight = np.where(y == 1, share / y.sum(), (1 - share) / (1 - y).sum()) * len(y)
    return Model(good, bad, _logistic(x, y, weight).tolist())


def _dictionary(texts: list[str]) -> bytes:
    """Parts of the texts, taken evenly from all of them, as the content of a dictionary."""
    parts = [raw[i : i + 256] for raw in (t.encode() for t in texts) for i in range(0, len(raw), 256)]
    step = max(1, len(parts) * 256 // DICTIONARY_BYTES)
    return b"".join(parts[::step])[:DICTIONARY_BYTES]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge, which keeps separable classes finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.1 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, score`` of every document: the probability that it is good.

    The whole text counts. A null text counts as empty; an empty text gets the
    curve's value for a text that neither dictionary shortens.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("score", T.DoubleType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, weights = _Sizes(model.good, model.bad), np.array(model.weights)
        for rows, text in text_slices(batches, text_column):
            found = np.array([sizes(t) for t in strings(text)]) @ weights
            yield pa.RecordBatch.from_arrays([rows.column(id_column), pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))))], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the given part of its id's hash, kept apart for evaluation."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part
