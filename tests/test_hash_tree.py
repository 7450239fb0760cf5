"""Copies compared by hash trees give the same changes as a full join, from the rows of differing ranges only."""

import pytest

from changeflow.operators.hashtree import depth_for, differing_ranges, hash_tree, range_of, rows_in
from changeflow.plans.snapshots import capture_changes, copy_diff_by_hash_tree
from helpers import normalised

SCHEMA = "id long, name string, email string"


def ranges(old, new, depth=2):
    trees = [hash_tree(rows, ["id"], ["name", "email"], depth) for rows in (old, new)]
    return differing_ranges(*trees, depth)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table, old, new", [("customers", 1, 2), ("customers", 3, 2), ("stock", 2, 3), ("stock", 1, 1)])
def test_equals_the_full_join(spark, data_root, folder, table, old, new):
    base = f"{data_root}/{folder}"
    found = copy_diff_by_hash_tree(spark, base, table, old, new)
    expected = capture_changes(spark, base, table, old, new)
    assert found.columns == expected.columns
    assert normalised(found.collect()) == normalised(expected.collect())


def test_only_rows_of_differing_ranges_are_left(spark):
    rows = [(i, f"n{i}", None) for i in range(3000)]
    changed = [(i, "new" if i == 7 else name, email) for i, name, email in rows if i != 11] + [(5000, "n", "e")]
    old, new = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(changed, SCHEMA)
    found = ranges(old, new)
    touched = spark.createDataFrame([(i,) for i in (7, 11, 5000)], "id long").select(range_of(["id"], 2).alias("range"))
    assert {r[0] for r in found.collect()} == {r[0] for r in touched.collect()}
    assert {7, 11} <= {r.id for r in rows_in(old, ["id"], found, 2).collect()}
    assert rows_in(old, ["id"], found, 2).count() < 20


def test_order_and_repeated_rows_make_no_difference(spark):
    rows = [(i, f"n{i}", "e") for i in range(50)] + [(None, None, None)]
    assert ranges(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows[::-1] + rows[:9], SCHEMA)).count() == 0


def test_a_value_that_moves_to_a_null_column_is_a_change(spark):
    old, new = spark.createDataFrame([(1, "x", None)], SCHEMA), spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert ranges(old, new).count() == 1


def test_empty_copies(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "x", None)], SCHEMA)
    assert ranges(none, none).count() == 0
    assert ranges(none, one).count() == ranges(one, none).count() == 1


def test_depth_grows_with_the_copy():
    assert [depth_for(n) for n in (0, 256_000, 256_001, 10**12)] == [1, 1, 2, 4]
