"""Tables kept current by repeated merges, and the join of overlapping intervals."""

import random

import pytest

from changeflow.operators.intervals import overlapping
from changeflow.plans import replicas
from changeflow.plans.common import CUSTOMERS_TOPIC
from changeflow.schemas import RECORD_SCHEMA
from helpers import normalised, record


def change(op, before, after, lsn, topic=CUSTOMERS_TOPIC):
    return record({"payload": {"before": before, "after": after, "source": {"lsn": lsn, "ts_ms": lsn}, "op": op, "ts_ms": lsn}}, topic, offset=lsn)


def store(spark, folder, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{folder}/change_records.parquet")
    return folder


def made_up_changes():
    """Invented customers that are added, renamed, moved to other ids and deleted."""
    rng, rows = random.Random(3), []
    for lsn in range(1, 400):
        old, new = ({"id": rng.randint(1, 40), "email": f"e{lsn}"} for _ in range(2))
        op = rng.choice("ccuud")
        rows.append(change(op, None if op == "c" else old, None if op == "d" else new, lsn))
    return rows


@pytest.mark.parametrize("newer_first", [False, True])
def test_a_replica_built_from_parts_of_the_log_is_whole(spark, workdir, newer_first):
    rows = made_up_changes()
    want = normalised(replicas.current_state_replica(spark, store(spark, f"{workdir}/all", rows)).collect())
    halves = [rows[:200], rows[200:]][:: -1 if newer_first else 1]
    for i, half in enumerate(halves):
        got = replicas.current_state_replica(spark, store(spark, f"{workdir}/{i}", half), f"{workdir}/replica")
    assert normalised(got.collect()) == want


def test_a_merge_that_breaks_off_leaves_the_replica_readable(spark, workdir):
    path, rows = f"{workdir}/replica", made_up_changes()
    before = normalised(replicas.current_state_replica(spark, store(spark, f"{workdir}/a", rows[:200]), path).collect())
    spark.range(3).write.parquet(f"{path}/rows/epoch=1/slot=1")  # rows without the list that makes them visible
    stored = replicas.present_rows(replicas.stored_replica(spark, path).read(spark))
    assert normalised(stored.collect()) == before
    got = replicas.current_state_replica(spark, store(spark, f"{workdir}/b", rows[200:]), path)
    assert normalised(got.collect()) == normalised(replicas.current_state_replica(spark, store(spark, f"{workdir}/c", rows)).collect())


@pytest.mark.parametrize(("levels", "few"), [(0, 0), (3, 0), (8, 0), (8, 50), (8, 1000)])
def test_overlapping_intervals_meet_once(spark, levels, few):
    """One hot key, open, empty and equal intervals, and starts beyond what a double holds exactly."""
    rng = random.Random(levels)

    def rows(n):
        out = []
        for i in range(n):
            start = (1 << 60) + rng.randint(0, 60)
            out.append((rng.choice([1, 1, 1, 2, None]), i, start, rng.choice([None, start, start + rng.randint(1, 50)])))
        return [*out, (1, n, None, None)]

    left, right = rows(80), rows(70)
    want = sorted((a[1], b[1]) for a in left for b in right
                  if None not in (a[0], a[2], b[2]) and a[0] == b[0] and max(a[2], b[2]) < min(a[3] or 1 << 62, b[3] or 1 << 62))
    table = lambda data: spark.createDataFrame(data, "k int, n int, since bigint, until bigint")
    got = overlapping(table(left), table(right), ["k"], "since", "until", levels, few).selectExpr("left.n a", "right.n b").collect()
    assert sorted(map(tuple, got)) == want


def test_no_intervals_give_no_pairs(spark):
    empty = spark.createDataFrame([], "k int, since bigint, until bigint")
    assert overlapping(empty, empty, ["k"], "since", "until").count() == 0


def test_only_crowded_keys_multiply_their_intervals(spark):
    """Made-up intervals: one key has many, the others have a few each, which are shuffled as they are."""
    rows = spark.range(3000).selectExpr("if(id < 2000, 0, id % 100) k", "id since", "id + 5 until")
    quiet = rows.where("k > 0")
    plan = lambda table: overlapping(table, table, ["k"], "since", "until")._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan(quiet) and plan(rows).count("Generate explode") == 4
    assert overlapping(rows, rows, ["k"], "since", "until").count() == 3000 + 2 * sum(2001 - i for i in range(1, 5))
