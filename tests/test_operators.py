"""Generic operators against brute-force versions, on hand-made rows with
ties, NULLs and heavily repeated keys."""

from __future__ import annotations

import datetime as dt
import random
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkfolio.operators.dedup import copies, identical_within, keep_latest, require_unique
from sparkfolio.operators.joins import as_of, broadcast_if_small, groups_covering, role_join
from sparkfolio.operators.ranking import dense_rank_of, extreme_rows, global_positions, head_per_group, top_k
from sparkfolio.operators.rates import rate_by
from sparkfolio.operators.sampling import sample_rows
from sparkfolio.session import materialize


def _skewed_rows(n=400, seed=7):
    rnd = random.Random(seed)
    # A third of the rows share one value, so one key dominates the order.
    return [(i, 5.0 if i % 3 == 0 else float(rnd.randint(0, 50)) if i % 17 else None,
             "g" + str(i % 4)) for i in range(n)]


def test_global_positions_match_single_task_row_number(spark):
    df = spark.createDataFrame(_skewed_rows(), "id long, v double, g string")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.position for r in global_positions(df, order, ranges=7).collect()}
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_global_positions_per_group_with_running_sum(spark):
    df = spark.createDataFrame(_skewed_rows(), "id long, v double, g string").fillna(0.0)
    order = [F.col("id").asc()]
    out = global_positions(df, order, partition_by=["g"], running_sum="v", running_name="cum", ranges=5)
    w = Window.partitionBy("g").orderBy("id")
    want = {r.id: (r.p, r.c) for r in df.select(
        "id", F.row_number().over(w).alias("p"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c")).collect()}
    got = {r.id: (r.position, r.cum) for r in out.collect()}
    assert got == want


def test_dense_rank_of(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30), (5, None)], "id long, r long")
    got = {r.id: r.nb for r in dense_rank_of(df, "r", "nb").collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3, 5: None}


def test_top_k_and_head_per_group(spark):
    df = spark.createDataFrame([(i, i % 3, float(i % 5)) for i in range(30)], "id long, g long, v double")
    top = top_k(df, [F.col("v").desc(), F.col("id").asc()], 4).collect()
    assert [(r.position, r.id) for r in top] == [(1, 4), (2, 9), (3, 14), (4, 19)]
    heads = head_per_group(df, ["g"], [F.col("id").asc()], 2).collect()
    assert sorted(r.id for r in heads) == [0, 1, 2, 3, 4, 5]


def test_extreme_rows_keep_ties(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 5), (3, "a", 6), (4, "b", 9), (5, "b", None)],
                               "id long, g string, v long")
    assert sorted(r.id for r in extreme_rows(df, "v", "max").collect()) == [4]
    assert sorted(r.id for r in extreme_rows(df, "v", "min", by=["g"]).collect()) == [1, 2, 4]


def test_keep_latest_prefers_greatest_known_order(spark):
    df = spark.createDataFrame([("t", 1998, 1), ("t", 2001, 2), ("t", None, 3), ("u", None, 4)],
                               "k string, year long, id long")
    got = {r.k: r.id for r in keep_latest(df, ["k"], ["year", "id"]).collect()}
    assert got == {"t": 2, "u": 4}


def test_copies_treat_null_and_nan_as_equal(spark):
    rows = [(1, None, float("nan"), "x"), (2, None, float("nan"), "x"), (3, 1, 2.0, "x"),
            (4, 1, 2.0, "y"), (5, None, float("nan"), "x")]
    df = spark.createDataFrame(rows, "id long, a long, b double, c string")
    assert sorted(tuple(r) for r in copies(df).collect()) == [(2, 1), (5, 1)]


def test_identical_within(spark):
    rows = [(1, "s", "d1", 1.0, None), (2, "s", "d1", 1.0, None), (3, "s", "d2", 1.0, 2.0),
            (4, "s", "d2", 1.0, None), (5, "s", "d3", 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, station string, date string, a double, b double")
    got = {r.date: (r.rows, r.identical) for r in identical_within(df, ["station", "date"]).collect()}
    assert got == {"d1": (2, True), "d2": (2, False)}


def test_require_unique_raises(spark):
    df = spark.createDataFrame([(1,), (1,)], "k long")
    try:
        require_unique(df, ["k"])
    except ValueError:
        return
    raise AssertionError("expected a repeated key to be rejected")


def test_as_of_keeps_ties_and_skips_ended_rows(spark):
    d = dt.date
    hist = spark.createDataFrame([
        (1, 100, d(2000, 1, 1)), (1, 110, d(2000, 6, 1)), (1, 120, d(9999, 1, 1)),
        (2, 200, d(2000, 6, 1)), (2, 210, d(2000, 6, 1)), (3, 300, d(1999, 1, 1))],
        "emp long, salary long, to_date date")
    got = sorted(tuple(r) for r in as_of(hist, ["emp"], "to_date", F.lit(d(2000, 1, 1))).collect())
    assert got == [(1, 110, d(2000, 6, 1)), (2, 200, d(2000, 6, 1)), (2, 210, d(2000, 6, 1))]


def test_groups_covering_and_role_join(spark):
    df = spark.createDataFrame([("x", "a"), ("x", "b"), ("x", "b"), ("y", "a"), ("y", "c")],
                               "city string, role string")
    assert [r.city for r in groups_covering(df, ["city"], "role", ["a", "b"]).collect()] == ["x"]
    fact = spark.createDataFrame([(1, 10, 20), (2, 10, 30)], "id long, o long, d long")
    dim = spark.createDataFrame([(10, "A"), (20, "B")], "k long, name string")
    out = {r.id: (r.o_n, r.d_n) for r in role_join(fact, dim, "k", {"o": "o", "d": "d"}, {"name": "n"}).collect()}
    assert out == {1: ("A", "B"), 2: ("A", None)}


def test_rate_by_counts_null_flags_in_denominator(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (1, None), (2, 1)], "k long, f int")
    got = {r.k: (r.flights, r.delayed, r.delay_rate) for r in rate_by(df, ["k"], "f").collect()}
    assert got == {1: (3, 1, 0.33), 2: (1, 1, 1.0)}


def test_sample_rows_is_reproducible_and_exact(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "key")
    a = sorted(r.key for r in sample_rows(df, 50, "key", seed=3).collect())
    b = sorted(r.key for r in sample_rows(df.repartition(7), 50, "key", seed=3).collect())
    c = sorted(r.key for r in sample_rows(df, 50, "key", seed=4).collect())
    assert a == b and len(a) == 50 and len(set(a)) == 50 and a != c
    assert sample_rows(df, 5000, "key").count() == 1000


def test_broadcast_only_below_the_checked_size(spark):
    small = spark.range(10)
    assert broadcast_if_small(small, max_rows=0) is small
    hinted = broadcast_if_small(small, max_rows=10)
    fact = spark.range(1000).withColumnRenamed("id", "k")
    plan = fact.join(hinted, fact["k"] == hinted["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan.lower()
    assert broadcast_if_small(small, rows=5, max_rows=4) is small


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id")).where("id % 3 = 0")
    done = materialize(df)
    assert sorted(tuple(r) for r in done.collect()) == sorted(tuple(r) for r in df.collect())
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan


def test_materialize_leaves_no_shuffled_rows_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        blocks = disk.getAllBlocks()
        return {name for name in (blocks.apply(at).name() for at in range(blocks.size())) if name.startswith("shuffle_")}

    before = shuffles()
    done = materialize(spark.range(100).repartition(3, "id"))
    for _ in range(50):
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before
    assert done.groupBy("id").count().count() == 100


def test_copies_shuffle_ids_and_digests_only(spark):
    rows = [(1, "x", None, 0.0), (2, None, "x", 0.0), (3, "x", None, -0.0), (4, "", None, 0.0), (5, None, None, 0.0)]
    found = copies(spark.createDataFrame(rows, "id long, one string, other string, size double"))
    assert [tuple(row) for row in found.collect()] == [(3, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "other" in line]
