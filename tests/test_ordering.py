"""The sliced scans agree with plain windows over whole keys."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from markovwatch.operators.ordering import ScanAgg, prefix_scan, time_bucket, with_positions


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, id string, v long, f int")


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds most rows, as a busy card does.
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}"
        rows.append((k, rnd.randint(0, 50), f"id{i:05d}", rnd.randint(-5, 20), rnd.randint(0, 1)))
    return rows


def test_positions_match_row_number_with_many_buckets(spark):
    df = _frame(spark, _random_rows(1, 400))
    got = with_positions(df, ["k"], ["t", "id"], time_bucket(F.col("t"), 3), "seq", "n")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.withColumn("seq", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    a = sorted((r.id, r.seq, r.n) for r in got.collect())
    b = sorted((r.id, r.seq, r.n) for r in want.collect())
    assert a == b


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=7))
def test_running_aggregates_match_windows(spark, seed, width):
    df = _frame(spark, _random_rows(seed, 120))
    got = prefix_scan(
        df, ["k"], ["t", "id"], time_bucket(F.col("t"), width),
        [
            ScanAgg("s", F.col("v"), "sum"),
            ScanAgg("m", F.when(F.col("f") == 1, F.col("v")), "max"),
            ScanAgg("l", F.when(F.col("f") == 1, F.col("id")), "last"),
        ],
    )
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "id",
        F.sum("v").over(w).alias("s"),
        F.max(F.when(F.col("f") == 1, F.col("v"))).over(w).alias("m"),
        F.last(F.when(F.col("f") == 1, F.col("id")), ignorenulls=True).over(w).alias("l"),
    )
    assert sorted(tuple(r) for r in got.select("id", "s", "m", "l").collect()) == sorted(
        tuple(r) for r in want.collect()
    )


def test_exclusive_scan_leaves_out_current_row(spark):
    df = _frame(spark, _random_rows(7, 150))
    got = prefix_scan(df, ["k"], ["t", "id"], time_bucket(F.col("t"), 2), [ScanAgg("mx", F.col("v"), "max", before=True)])
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.max("v").over(w).alias("mx"))
    assert sorted(tuple(r) for r in got.select("id", "mx").collect()) == sorted(tuple(r) for r in want.collect())


def test_global_scan_without_keys(spark):
    df = _frame(spark, _random_rows(3, 200))
    got = prefix_scan(df, [], ["t", "id"], time_bucket(F.col("t"), 5), [ScanAgg("s", F.lit(1).cast("long"), "sum")])
    assert sorted(r.s for r in got.collect()) == list(range(1, 201))


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=60))
def test_previous_row_and_last_rows_cross_slices(spark, seed, width):
    df = _frame(spark, _random_rows(seed, 150))
    got = prefix_scan(
        df, ["k"], ["t", "id"], time_bucket(F.col("t"), width),
        [
            ScanAgg("previous", F.struct("id"), "last", before=True),
            ScanAgg("last_five", F.col("id"), "tail", size=5),
            ScanAgg("two_before", F.col("id"), "tail", before=True, size=2),
        ],
    )
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select(
        "id", F.lag("id").over(w), F.collect_list("id").over(w.rowsBetween(-4, 0)),
        F.collect_list("id").over(w.rowsBetween(-2, -1)),
    )
    got = got.select("id", "previous.id", "last_five", "two_before")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_rows_without_an_order_value_come_first(spark):
    df = _frame(spark, [("a", 9, "x", 1, 0), ("a", None, "y", 1, 0), ("a", 1, "z", 1, 0)])
    got = with_positions(df, ["k"], ["t", "id"], time_bucket(F.col("t"), 2))
    assert {r.id: r.seq for r in got.collect()} == {"y": 1, "z": 2, "x": 3}
