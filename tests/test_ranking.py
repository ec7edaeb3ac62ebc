"""Distributed ranks and running totals equal the single-window results."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from apothecary.functions.ranking import dense_rank_desc, ordered_prefix, rank_desc


def test_rank_desc_matches_window(spark):
    rnd = random.Random(3)
    data = [(f"k{i}", rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8])) for i in range(400)]
    df = spark.createDataFrame(data, "k string, v int").repartition(7)
    got = {r["k"]: r["r"] for r in rank_desc(df, "v", "r", partitions=5).collect()}
    expected = {
        r["k"]: r["r"]
        for r in df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert got == expected


def test_dense_rank_desc_matches_window(spark):
    data = [(f"k{i}", i % 7 if i % 11 else None) for i in range(200)]
    df = spark.createDataFrame(data, "k string, v int")
    got = {r["k"]: r["r"] for r in dense_rank_desc(df, "v", "r", partitions=3).collect()}
    expected = {
        r["k"]: r["r"]
        for r in df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()
    }
    assert got == expected


def test_prefix_sums_and_positions(spark):
    data = [(i, float(i % 13), (i * 7) % 5) for i in range(500)]
    df = spark.createDataFrame(data, "id int, v double, w int").repartition(9)
    out = ordered_prefix(df, [F.col("v").desc(), F.col("id")], F.col("w"), partitions=6).collect()
    ordered = sorted(data, key=lambda r: (-r[1], r[0]))
    running, expected = 0, {}
    for pos, (i, _, w) in enumerate(ordered):
        expected[i] = (running, running + w, pos)
        running += w
    assert {r["id"]: (r["_before"], r["_upto"], r["_position"]) for r in out} == expected
    assert {r["_grand"] for r in out} == {running}
