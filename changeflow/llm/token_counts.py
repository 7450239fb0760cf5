"""Count greedy word pieces with a linear longest-match automaton.

The vocabulary is a trie. Each node has a failure link to the node that reads
the same remaining text after the longest matches before it are taken off, and
the number of pieces taken off on the way. A word is then read once from left
to right, never backing up, and only its number of pieces is kept.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from changeflow.llm.common import text_slices, word_table


class PieceCounter:
    """Number of greedy longest-match pieces of a word.

    ``starts`` are the pieces that may begin a word, ``inner`` those that may
    follow another piece. Words and pieces are all texts or all bytes. A word
    that the pieces can't spell counts as one unknown token.
    """

    def __init__(self, starts: Iterable[str | bytes], inner: Iterable[str | bytes]):
        self.next: list[dict[str | int, int]] = [{}, {}]  # node 0 begins a word, node 1 goes on with it
        whole = {self._add(0, p) for p in starts if p} | {self._add(1, p) for p in inner if p}
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if child in whole:
                    self.link[child], self.popped[child] = 1, 1
                    continue
                back, taken = self.link[node], self.popped[node]
                while back >= 0 and char not in self.next[back]:
                    taken += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[child], self.popped[child] = self.next[back][char], taken

    def _add(self, node: int, piece: str | bytes) -> int:
        for char in piece:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
            node = self.next[node][char]
        return node

    def count(self, word: str | bytes) -> int:
        """Pieces of ``word``; 0 for an empty word."""
        if not word:
            return 0
        step, link, popped = self.next, self.link, self.popped
        node = total = 0
        for char in word:
            while char not in step[node]:
                if link[node] < 0:
                    return 1
                total += popped[node]
                node = link[node]
            node = step[node][char]
        while node != 1:  # take off what is still being read
            if link[node] < 0:
                return 1
            total += popped[node]
            node = link[node]
        return total


def count_pieces(docs: DataFrame, pieces: Sequence[bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words and greedy word pieces of every document.

    Words are split at ASCII white space and spelled in UTF-8 bytes with a space
    before them, so a vocabulary that has every single byte can spell any word.
    Returns ``id_column, n_words, n_tokens`` (long). A null or blank text has no words and no tokens; further
    columns are ignored and repeated rows give repeated results. The vocabulary
    travels with the tasks and the automaton is built once in each.
    """
    schema = T.StructType([docs.schema[id_column], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter([p for p in pieces if p[:1] == b" "], [p for p in pieces if p[:1] != b" "])
        for rows, text in text_slices(batches, text_column):
            words, codes, offsets = word_table(text)
            spelled = pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b"").to_numpy(zero_copy_only=False)
            each = np.fromiter(map(counter.count, spelled), np.int64, len(words))
            totals = np.append(0, np.cumsum(each[codes]))[offsets]
            yield pa.RecordBatch.from_arrays([rows.column(id_column), pa.array(np.diff(offsets)), pa.array(np.diff(totals))], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)
