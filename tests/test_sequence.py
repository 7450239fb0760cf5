"""The bucketed sequence operators agree with a brute-force computation, hot keys included."""

import random
from changeflow.operators.topk import top_k
from pyspark.sql import functions as F


def sample_rows(n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 0 if rnd.random() < 0.4 else rnd.randint(1, 20)  # key 0 is hot
        rows.append((key, rnd.randint(0, 5000), i, rnd.choice([None, rnd.randint(-50, 50)])))
    return rows


def brute_previous(rows, reverse=False):
    out = {}
    by_key = {}
    for k, o, i, v in rows:
        by_key.setdefault(k, []).append((o, i, v))
    for k, items in by_key.items():
        items.sort(reverse=reverse)
        prev = None
        for o, i, v in items:
            out[i] = prev
            prev = v
    return out


def test_top_k_is_exact(spark):
    rows = [(g, f"key{j:03d}", (j * 37) % 11) for g in range(3) for j in range(200)]
    df = spark.createDataFrame(rows, "g int, key string, n int")
    got = top_k(df, ["g"], [F.col("n").desc(), F.col("key").asc()], 10, salt=F.xxhash64("key"), slices=8)
    got = sorted((r.g, r.rank, r.key) for r in got.collect())
    want = []
    for g in range(3):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
