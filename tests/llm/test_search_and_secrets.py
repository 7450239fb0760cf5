"""Ranked search and the secret scan against plain row-by-row versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from changeflow.llm import lexical_search, secret_scan

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top=10):
    words = [(i, Counter(split(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in words), sum(sum(c.values()) for _, c in words)
    held = Counter(t for _, c in words for t in c)
    asked = defaultdict(set)
    for i, text in items:
        asked[i] |= set(split(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc, c in words:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in wanted if c[t])
            scores += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("bucket, first, block", [(2048, 20_000, 8 << 20), (5, 12, 300)])
def test_search_finds_the_best_documents(spark, monkeypatch, bucket, first, block):
    """Made-up texts: ties, nulls, signs between words, other scripts, an item given twice and one that nothing matches."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Übung", "日本", "A1", "don't", "x\x00y", "É"]
    text = lambda most: rng.choice(" -.\n").join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(1, most)))
    docs = [(i, text(60)) for i in range(120)]
    docs += [(200 + i, docs[i][1]) for i in range(30)] + [(300, None), (301, ""), (302, "?! ..."), (303, text(9000))]
    items = [(i, text(12)) for i in range(14)] + [(3, text(4)), (50, "nothing else"), (51, None), (None, "w1 w5")]
    for name, value in (("BUCKET", bucket), ("FIRST", first), ("BLOCK_CHARS", block)):
        monkeypatch.setattr(lexical_search, name, value)
    frame = spark.createDataFrame([(i, t, i, "s") for i, t in docs], "doc_id long, text string, item long, score string").repartition(4)
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == brute(docs, items)
    assert lexical_search.search(frame.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def plain(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_plain_secrets_match_the_patterns():
    rng = random.Random(1)
    parts = ["password", "Token", "api_key", "ſecret", "AKIA", "AKIAIOSF", "0123456789abcdef", "ab", "X", "=", ": ", '"', " ", "Zz9", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [s[:3] for s in secret_scan.candidates(text) if s[1] < secret_scan.RANDOM] == plain(text)


def test_owners_tell_live_secrets_from_examples(spark):
    """Made-up credentials: one that many owners copy, one in two texts of a single owner, and a password."""
    copied, own = "xK9mQ2vL8pR4tW7zB3nC", "Hq7Lw2Zx9Kd4Vb8Nm3Rt"
    rows = [(i, f"é use {copied} here", f"owner{i % 5}") for i in range(200)]
    rows += [(500, f"key {own}.", "me"), (501, f"{own} and password = 'correct-horse-9'", "me"), (502, None, None), (503, "plain words", "me"), (504, f"{copied} {own}", None)]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, source string, row long, secret string").repartition(3)
    got = {r.doc_id: r for r in secret_scan.scan(frame).collect()}
    assert len(got) == len(rows) and all(got[i].spans == "" for i in [*range(200), 502, 503])
    assert (got[500].spans, got[500].n_live, got[504].spans) == ("", 0, "")  # a second owner, although unknown
    got = {r.doc_id: r for r in secret_scan.scan(frame.where("doc_id <> 504")).collect()}
    assert (got[500].spans, got[500].n_live, got[500].most_repositories) == ("random:4:24", 1, 2)
    assert got[501].spans == "random:0:20,assign:25:52" and got[501].plain == "assign:25:52" and got[501].n_assign == 1
    assert secret_scan.scan(frame.limit(0)).count() == 0
