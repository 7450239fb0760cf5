"""Find credentials in texts, and tell live ones from examples that everybody copies.

Some forms are always reported: assigned passwords and keys, access keys and long
hexadecimal strings. Other long random-looking words are candidates. Over the whole
corpus, a digest of each candidate is counted by distinct repositories and owners.
A value that many owners have is an example from a manual or a test; one that only a
single owner has is reported.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.common import stored, strings, text_slices

KINDS = ("assign", "access", "hex", "random")
RANDOM = KINDS.index("random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
WORD = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Texts without any of this hold no candidate.
ANY = r"(?i)passw|secret|token|api_?key|[A-Z0-9+/_=-]{16}"
#: Bits of entropy a character that a random-looking word has at least.
ENTROPY = 3.5
#: Tasks that may share the work on one value that occurs everywhere.
SHARES = 64


def _looks_random(word: str) -> bool:
    """Whether a word mixes upper case, lower case and digits as keys do."""
    if not (re.search("[a-z]", word) and re.search("[A-Z]", word) and re.search("[0-9]", word)):
        return False
    return -sum(n / len(word) * log2(n / len(word)) for n in Counter(word).values()) >= ENTROPY


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind's place in KINDS, end, secret`` of all candidates, by start and kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), kind, m.end(), m[0]) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    i = 0
    for m in WORD.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if not (i < len(taken) and taken[i][0] < m.end()) and _looks_random(m[0]):
            found.append((m.start(), RANDOM, m.end(), m[0]))
    return sorted(found)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repository_column: str = "doc_id", owner_column: str = "source",
         owners: int = 1) -> DataFrame:
    """Credentials of every document.

    Returns ``id_column``; ``n_assign, n_access, n_hex``; ``plain`` and ``spans``:
    the spans of these kinds and all reported ones, as ``kind:start:end`` joined by
    commas, in code points with the end exclusive; ``n_live``, how many reported ones
    at most ``owners`` distinct owners have, and ``n_copied``, how many more have.
    Random-looking words are reported only if live. Their number of distinct
    repositories is in ``most_repositories``, the highest of a document's secrets.

    A null text counts as empty, a null owner or repository as one like others; a
    repeated row gives a repeated result and other columns are ignored. Secrets leave
    their texts only as digests.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(repository_column).cast("string").alias("repository"), F.col(owner_column).cast("string").alias("owner"), F.col(text_column).alias("text"))
    schema = T.StructType([*(named.schema[c] for c in ("id", "repository", "owner")), T.StructField("found", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("secret", T.BinaryType())])))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.binary())]))
        for rows, text in text_slices(batches, "text"):
            some = pc.match_substring_regex(text, ANY).to_numpy(zero_copy_only=False)
            found = [[(s, k, e, hashlib.sha256(x.encode()).digest()[:16]) for s, k, e, x in candidates(value)] if may else []
                     for value, may in zip(strings(text), some, strict=True)]
            found = [[dict(zip(("start", "kind", "end", "secret"), x)) for x in spans_] for spans_ in found]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("id", "repository", "owner")), pa.array(found, spans)], schema.names)

    scanned = stored(named.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    share = F.pmod(F.xxhash64("row"), F.lit(SHARES)).alias("share")
    each = scanned.where("size(found) > 0").select("row", share, "repository", "owner", F.inline("found"))
    by_owner = each.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    # a value found everywhere is looked up under many keys, each with a share of its rows
    spread = stored(each.select("secret", "share").distinct().join(spread, "secret"), "secret-owners")
    told = each.join(spread, ["secret", "share"]).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", (F.col("owners") <= owners).alias("live"), "repositories"))).alias("told"))
    rows = scanned.where("size(found) > 0").select("row", "id").join(told, "row").select("id", "told").unionByName(
        scanned.where("size(found) = 0").select("id", F.array().cast(told.schema["told"].dataType).alias("told")))
    told = F.filter("told", lambda s: (s["kind"] < RANDOM) | s["live"])
    rows = rows.withColumn("told", told)

    def written(spans) -> F.Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    count = lambda test: F.size(F.filter("told", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    return rows.select(
        F.col("id").alias(id_column), *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(RANDOM)),
        written(F.filter("told", lambda s: s["kind"] < RANDOM)).alias("plain"), written(F.col("told")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"),
        F.coalesce(F.array_max("told.repositories"), F.lit(0)).alias("most_repositories"))
