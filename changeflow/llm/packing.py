"""Pack tokenised documents into training sequences of a fixed length.

``cut_documents`` turns texts into pieces of at most one sequence each.
``pack`` places them by vector bin packing: every piece asks for an amount of
each limited quantity (tokens, segments, loss-bearing tokens), and an open
sequence takes the piece whose request has the largest dot product with the
room left in it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.common import binary_array, spread, strings, text_slices

#: Bytes of text encoded at a time.
SLICE = 3 << 20
#: Pieces that one packing group holds on average: enough for full sequences, small enough for any executor.
GROUP_PIECES = 16_000
#: White space on both sides of a space, or before a last one: there a cut at the space could change the ids.
UNSAFE_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] ([\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
#: A word that can't stand in a row of words: empty, white space at an end, or perhaps a special token.
EDGE_SPACE = r"^$|^[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]$|<\|"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 500


def byte_pieces(vocabulary: bytes) -> dict[bytes, int]:
    """Pieces and ids of a byte-level vocabulary file, without its special tokens.

    Printable bytes stand for themselves in the file, the others for code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    file = json.loads(vocabulary)
    special = {x["content"] for x in file["added_tokens"]}
    return {bytes(byte_of[c] for c in piece): i for piece, i in file["model"]["vocab"].items() if piece not in special}


class ByteEncoder:
    """Byte-level BPE ids of many texts, encoding each distinct word of a slice once.

    Merges never cross the start of a word that follows one space, so texts are
    cut there. Very long words go to the ``tokenizers`` library, whose time
    grows in proportion to their length.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.long = Tokenizer.from_str(vocabulary.decode())
        self.long.no_truncation()
        self.long.no_padding()
        special = {x["content"]: x["id"] for x in json.loads(vocabulary)["added_tokens"]}
        ranks = byte_pieces(vocabulary)
        self.short = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))

    def _one(self, word: str) -> np.ndarray:
        if len(word) > LONG_WORD:
            return np.array(self.long.encode(word, add_special_tokens=False).ids, np.uint32)
        return self.short.encode_to_numpy(word, allowed_special="all")

    def _spaced(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words with a space before each, and the number of ids of each word."""
        odd = pc.or_(pc.match_substring_regex(words, EDGE_SPACE), pc.greater(pc.utf8_length(words), LONG_WORD))
        alone = [self._one(" " + w) for w in strings(words.filter(odd))]
        # the other words go through the encoder as one text; the bytes behind each id tell where a word ends
        plain = words.filter(pc.invert(odd))
        ids = self.short.encode_to_numpy("".join(" " + w for w in strings(plain)), disallowed_special=())
        last = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(pc.binary_length(plain).to_numpy().astype(np.int64) + 1)) + 1
        odd = odd.to_numpy(zero_copy_only=False)
        lengths = np.zeros(len(words), np.int64)
        lengths[~odd] = np.diff(last, prepend=0)
        lengths[odd] = [len(x) for x in alone]
        table = np.zeros(lengths.sum(), np.uint32)
        starts = np.cumsum(lengths) - lengths
        table[spread(starts[~odd], lengths[~odd])] = ids
        table[spread(starts[odd], lengths[odd])] = np.concatenate([np.zeros(0, np.uint32), *alone])
        return table, lengths

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of the texts in them."""
        whole = pc.match_substring_regex(text, UNSAFE_SPACE)
        lists = pc.split_pattern(pc.if_else(whole, "", text), " ")
        offsets = lists.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        flat = lists.flatten()
        coded = flat.dictionary_encode()
        table, lengths = self._spaced(coded.dictionary)
        # the first word of a text has no space before it
        first = [self._one(w) for w in strings(pc.if_else(whole, text, flat.take(pa.array(offsets[:-1]))))]
        codes = coded.indices.to_numpy().astype(np.int64)
        codes[offsets[:-1]] = len(lengths) + np.arange(len(first))
        table = np.concatenate([table, *first])
        lengths = np.append(lengths, np.fromiter(map(len, first), np.int64, len(first)))
        each = lengths[codes]
        return table[spread((np.cumsum(lengths) - lengths)[codes], each)], np.append(0, np.cumsum(each))[offsets]


def cut_documents(docs: DataFrame, vocabulary: bytes, length: int = 2048, end_id: int = 1, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Ids of every document, followed by ``end_id``, in pieces of at most ``length``.

    Returns ``id_column, start, length, doc_tokens`` (long) and ``ids`` (binary,
    little-endian, in 16 bits each if the vocabulary allows it, else 32; see
    :func:`wide_ids`). A null or empty text gives one piece that
    holds ``end_id`` alone. Further columns are ignored.
    """
    names = ["start", "length", "doc_tokens"]
    schema = T.StructType([docs.schema[id_column], *(T.StructField(n, T.LongType()) for n in names), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)
        kind = np.uint16 if max(len(encoder.widths) - 1, end_id) < 2**16 else np.uint32
        for rows, text in text_slices(batches, text_column, SLICE):
            ids, offsets = encoder.encode(text)
            ids = np.insert(ids, offsets[1:], end_id).astype(kind)
            offsets = offsets + np.arange(len(offsets))
            tokens = np.diff(offsets)
            pieces = -(-tokens // length)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = spread(np.zeros_like(pieces), pieces) * length
            ends = np.append(offsets[row] + start, offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column(id_column).take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, np.diff(ends), tokens[row])), binary_array(ids, ends)],
                schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def wide_ids(pieces: DataFrame) -> DataFrame:
    """The pieces with their ``ids`` in 32 bits each; ``length`` says how many there are."""
    names = pieces.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("length").to_numpy().astype(np.int64)
            raw = b"".join(batch.column("ids").to_pylist())
            wide = np.frombuffer(raw, np.uint16 if len(raw) == 2 * size.sum() else np.uint32).astype(np.uint32)
            ids = binary_array(wide, np.append(0, np.cumsum(size)))
            yield pa.RecordBatch.from_arrays([ids if n == "ids" else batch.column(n) for n in names], names)

    return pieces.mapInArrow(run, pieces.schema)


def place(requests: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each request and its rank in the bin.

    ``requests`` has a row for each item and a column for each limit. An item
    over a limit gets a bin of its own.
    """
    kinds, kind_of, left = np.unique(requests, axis=0, return_inverse=True, return_counts=True)
    kind_of = kind_of.reshape(-1)
    order = np.argsort(kind_of, kind="stable")
    taken = np.cumsum(left) - left  # the next item of each kind, as a position in order
    shares = kinds / np.maximum(limits, 1)
    bins, ranks = np.zeros(len(requests), np.int64), np.zeros(len(requests), np.int64)
    number = placed = 0
    while placed < len(requests):
        room, rank = limits.astype(np.int64), 0
        while True:
            fits = np.flatnonzero((left > 0) & (kinds <= room).all(1))
            if not len(fits):
                if rank:
                    break
                fits = np.flatnonzero(left > 0)
            best = fits[np.argmax(shares[fits] @ (np.maximum(room, 0) / np.maximum(limits, 1)))]
            item = order[taken[best]]
            taken[best] += 1
            left[best] -= 1
            bins[item], ranks[item] = number, rank
            room, rank, placed = room - kinds[best], rank + 1, placed + 1
        number += 1
    return bins, ranks


def pack(pieces: DataFrame, keys: list[str], requests: dict[str, tuple[Column, int]], size: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    ``keys`` identify a piece; ``requests`` maps a name to the amount that a
    piece asks for (null: none) and the limit of a sequence. ``size`` is the
    column whose sum gives the offsets. Pieces are dealt by a hash of their keys
    into groups of about GROUP_PIECES, however many there are, and each group is
    packed alone; the same pieces always get the same places.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    limits = np.array([limit for _, limit in requests.values()])
    asks = [f"_ask_{i}" for i in range(len(requests))]
    dealt = pieces.select(*pieces.columns, F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("_group"), *(
        F.coalesce(amount.cast("long"), F.lit(0)).alias(name) for name, (amount, _) in zip(asks, requests.values(), strict=True)))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(keys, kind="stable", ignore_index=True)
        bins, ranks = place(group[asks].to_numpy(), limits)
        group["sequence_id"] = bins * groups + int(group["_group"].iloc[0])
        group = group.iloc[np.lexsort((ranks, bins))]
        sizes = group[size].fillna(0)
        group["offset"] = sizes.groupby(group["sequence_id"]).cumsum() - sizes
        return group[schema.names]

    return dealt.groupBy("_group").applyInPandas(run, schema)
