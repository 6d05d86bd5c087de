"""Means equal the correctly rounded sum over the count, however rows are spread."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from salesmart.functions.relational import grouped_avg


def test_means_are_exact_under_any_partitioning(spark):
    rng = random.Random(5)
    groups = {
        "percent": [rng.uniform(0, 200) for _ in range(3000)],
        "cancelling": [1e16, 1.0, -1e16, 1e-9, 0.1, 0.2, -0.3] * 50,
        "wide": [rng.choice([-1, 1]) * 2.0 ** rng.randint(-1000, 1000) * rng.random() for _ in range(2000)],
        "tiny": [5e-324, 1e-310, -5e-324, 0.0, -0.0],
        "edges": [2.0**e for e in range(-64, 65)] + [-math.nextafter(2.0**e, 0) for e in range(-64, 65)],
    }
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [(k, None) for k in groups] + [("empty", None)]
    rng.shuffle(rows)
    want = {k: math.fsum(vs) / len(vs) for k, vs in groups.items()} | {"empty": None}
    for partitions in (1, 7):
        df = spark.createDataFrame(rows, "k string, v double").repartition(partitions)
        assert {r.k: r.m for r in grouped_avg(df, "k", "v", "m").collect()} == want


def test_infinite_and_undefined_values_act_as_in_a_plain_mean(spark):
    rows = [("a", math.inf), ("a", 1.0), ("b", math.nan), ("b", 2.0), ("c", math.inf), ("c", -math.inf)]
    df = spark.createDataFrame(rows, "k string, v double")
    plain = df.groupBy("k").agg(F.avg("v").alias("m"))
    text = F.col("m").cast("string")
    assert set(grouped_avg(df, "k", "v", "m").select("k", text).collect()) == set(plain.select("k", text).collect())
