"""Language identification with bit-sliced Bloom filters.

All languages share one table of slots, and every slot holds a bit for each
language. The slots that an n-gram hashes to, combined by AND, are the set of
languages that contain it. A text's n-grams are looked up at once; the hits of
each language, less the share that its filter reports falsely, decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from changeflow.llm.common import stored, text_slices

#: Texts that are learned from for each language at most, and their longest length.
SAMPLE_TEXTS, SAMPLE_CHARS = 600, 20_000
SLOTS = 1 << 21
HASHES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
UNKNOWN = "und"


@dataclass
class Model:
    """Languages, one table of slots for every eight of them, and each filter's false positive rate."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 4-byte n-grams at every place of the texts in lower case, a space around each, and the texts' offsets."""
    text = pc.binary_join_element_wise("", pc.utf8_lower(text), " ", " ")
    lengths = pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer("".join(text.to_numpy(zero_copy_only=False)).encode(), np.uint8)
    grams = np.zeros(len(raw), np.uint32)
    for i in range(4):
        grams[: len(raw) - i] |= raw[i:].astype(np.uint32) << np.uint32(8 * i)
    return grams, np.append(0, np.cumsum(lengths))


def _places(grams: np.ndarray) -> Iterator[np.ndarray]:
    for factor in HASHES:
        mixed = (grams ^ (grams >> np.uint32(15))) * factor
        yield (mixed ^ (mixed >> np.uint32(13))) & np.uint32(SLOTS - 1)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> Model:
    """Learn from texts with a known language; rows with a null language or text don't count.

    Of each language at most SAMPLE_TEXTS texts are used, those with the smallest
    hash of their id, leaving out texts over SAMPLE_CHARS. An n-gram belongs to the
    languages that use it at least a third as often as the one that uses it most.
    """
    known = docs.filter(F.col(lang_column).isNotNull() & F.length(text_column).between(1, SAMPLE_CHARS))
    first = Window.partitionBy(lang_column).orderBy(F.xxhash64(id_column), id_column)
    chosen = known.select(id_column, lang_column).withColumn("place", F.row_number().over(first)).filter(F.col("place") <= SAMPLE_TEXTS)
    chosen = stored(chosen.select(id_column).distinct(), "sample")
    rows = known.join(F.broadcast(chosen), id_column, "left_semi").select(lang_column, text_column).toPandas()
    languages = sorted(rows[lang_column].unique())
    slots = np.zeros((len(languages) // 8 + 1, SLOTS), np.uint8)
    counts = [np.unique(_grams(pa.array(rows[text_column][rows[lang_column] == x]))[0], return_counts=True) for x in languages]
    every = np.unique(np.concatenate([np.zeros(0, np.uint32), *(grams for grams, _ in counts)]))
    rates = np.zeros((len(languages), len(every)))
    for rate, (grams, n) in zip(rates, counts, strict=True):
        rate[np.searchsorted(every, grams)] = np.where(n > 2, n, 0) / n.sum()
    for i, rate in enumerate(rates):
        for places in _places(every[(rate > 0) & (3 * rate >= rates.max(0))]):
            slots[i // 8][places] |= np.uint8(1 << i % 8)
    full = [np.mean(slots[i // 8] >> np.uint8(i % 8) & np.uint8(1)) for i in range(len(languages))]
    return Model(languages, slots, np.array(full) ** len(HASHES))


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column, lang_pred, score`` of every document.

    ``score`` is the chosen language's share of all languages' corrected hits. A
    text that is null or has no letter gets ``und`` and 0.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for rows, text in text_slices(batches, text_column):
            grams, offsets = _grams(text)
            hits = np.zeros((len(model.languages), len(text)))
            places = list(_places(grams))
            for group, slots in enumerate(model.slots):
                found = slots[places[0]] & slots[places[1]] & slots[places[2]]
                for i in range(8 * group, min(8 * group + 8, len(hits))):
                    total = np.append(0, np.cumsum(found >> np.uint8(i % 8) & np.uint8(1), dtype=np.int64))
                    hits[i] = total[np.maximum(offsets[1:] - 3, offsets[:-1])] - total[offsets[:-1]]
            rate = hits / np.maximum(np.diff(offsets) - 3, 1)
            false = model.false_rate[:, None]
            rate = np.maximum((rate - false) / (1 - false), 1e-9)
            letters = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False) & (len(rate) > 0)
            best = np.where(letters, rate.argmax(0), len(rate)) if len(rate) else np.zeros(len(text), np.int64)
            sure = np.where(letters, rate.max(0, initial=0) / np.maximum(rate.sum(0), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([rows.column(id_column), names.take(pa.array(best)), pa.array(sure)], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)
