"""The prefix tree of conversations against one built turn by turn."""

import hashlib
import random

import numpy as np

from changeflow.llm import jobs, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, n long, part string, key string"


def brute(rows, ids):
    """Node -> result row, from made-up turns."""
    talks = {i: [] for i in ids}
    for i, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        talks.setdefault(i, []).append((role or "", text or ""))
    members = {}
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(tuple(talk[:d]), []).append(i)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = sum(not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in members) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(map(str, sorted(i for i in convs if len(talks[i]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_tree_over_many_ranges(spark, monkeypatch):
    """Made-up conversations: many equal ones, shared beginnings, null turns, roles and texts, ids without turns."""
    rng = random.Random(7)
    rows = []
    for i in range(160):
        size = 3 if i % 3 == 0 else rng.randint(1, 6)
        for t in range(size):
            text = "same words here" if i % 3 == 0 else rng.choice(["a b c", "a  b", "", None, "één zin"])
            rows.append((i, None if t == 0 else t, rng.choice(["user", None]) if i % 3 else "user", text, t, "x", "y"))
    frame, ids = spark.createDataFrame(rows, SCHEMA), [*range(160), 900, 901]
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    want = brute(rows, ids)
    for size in (10**6, 40, 7):
        monkeypatch.setattr(prefix_tree, "RANGE_TURNS", size)
        assert sorted((tuple(r) for r in jobs.prefix_summary(frame, named).collect()), key=str) == want
    assert jobs.prefix_summary(frame.limit(0)).count() == 0


def test_extents_and_least_values():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 6, 50)
    table = prefix_tree.RangeMinimum(values)
    for at in range(50):
        for bound in range(7):
            left, right = at, at + 1
            while left > 0 and values[left] >= bound:
                left -= 1
            while right < 50 and values[right] >= bound:
                right += 1
            got = table.extent(np.array([at]), np.array([bound]))
            assert (got[0][0], got[1][0]) == (left, right)
            assert table.least(np.array([left]), np.array([right]))[0] == values[left:right].min()
