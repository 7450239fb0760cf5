"""Encode and decode texts with a word-level BPE vocabulary.

A vocabulary that ends each word with a marker and drops white space never
merges across words, so a text's ids are those of its words in turn. Each task
therefore keeps a table of the distinct words it has met, encodes every one of
them once and joins ids and pieces back by word position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from changeflow.llm.common import binary_array, spread, strings, text_slices, word_table


#: Bytes of text handled at a time.
SLICE = 1 << 20
#: Distinct words that a task keeps encoded; beyond that it keeps the half of them that most slices held.
TABLE_WORDS = 200_000
#: Distinct words encoded at a time; the library's results take far more memory than the ids.
WORDS = 20_000


class WordTable:
    """Ids and spelled pieces of the words that a task has met, each encoded once."""

    def __init__(self, vocabulary: bytes, most: int = TABLE_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = pa.array([self.tokenizer.id_to_token(i) or "" for i in range(size)])
        self.most = most
        self.words = self.spelled = pa.array([], pa.string())
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int64)

    def _keep(self, most: int) -> None:
        """Keep the ``most`` words that most slices held."""
        kept = np.sort(np.argsort(-self.met, kind="stable")[:most])
        self.words, self.spelled = self.words.take(pa.array(kept)), self.spelled.take(pa.array(kept))
        self.ids = self.ids[spread(self.starts[kept], self.lengths[kept])]
        self.lengths, self.met = self.lengths[kept], self.met[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def places(self, words: pa.Array) -> np.ndarray:
        """Where distinct ``words`` stand in the table, after adding those that it lacks."""
        places = self._find(words)
        if len(self.words) and len(self.words) + (places < 0).sum() > self.most:
            self._keep(self.most // 2)
            places = self._find(words)
        lacking, known = places < 0, len(self.words)
        new = words.filter(pa.array(lacking))
        for first in range(0, len(new), WORDS):
            self._add(new.slice(first, WORDS))
        places[lacking] = known + np.arange(len(new))
        self.met[places] += 1
        return places

    def _find(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)

    def _add(self, words: pa.Array) -> None:
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(strings(words), add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        ids = np.fromiter((i for found in coded for i in found), np.uint32, lengths.sum())
        # the pieces of each distinct word are joined once
        spelled = pc.binary_join(_lists(self.pieces.take(pa.array(ids)), np.append(0, np.cumsum(lengths))), " ")
        self.words, self.spelled = pa.concat_arrays([self.words, words]), pa.concat_arrays([self.spelled, spelled])
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
        self.met = np.append(self.met, np.zeros(len(words), np.int64))


def encode_decode(docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids and decoded text of every document.

    ``vocabulary`` is the JSON of a ``tokenizers`` file whose pre-tokenizer
    splits at white space and drops it, and which has no decoder of its own.
    Returns ``id_column, ids, n_tokens, decoded``: ``ids`` holds little-endian
    unsigned 32-bit integers; ``decoded`` joins the pieces with spaces, as such
    a tokenizer's ``decode`` does with special tokens kept. A null text counts
    as empty: no ids, an empty decoded text. Further columns are ignored, and
    repeated rows give repeated results.
    """
    schema = T.StructType([
        docs.schema[id_column], T.StructField("ids", T.BinaryType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.StringType()),
    ])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(vocabulary)
        for rows, text in text_slices(batches, text_column, SLICE):
            words, codes, offsets = word_table(text)
            codes = table.places(words)[codes]
            lengths = table.lengths[codes]
            ids = table.ids[spread(table.starts[codes], lengths)]
            ends = np.append(0, np.cumsum(lengths))[offsets]
            some = lengths > 0  # words without ids leave no gap
            decoded = pc.binary_join(_lists(table.spelled.take(pa.array(codes[some])), np.append(0, np.cumsum(some))[offsets]), " ")
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_column), binary_array(ids, ends), pa.array(np.diff(ends)), decoded], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def _lists(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
