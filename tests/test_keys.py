"""Gap-free ordered numbering and incremental surrogate keys."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qrmart.operators.keys import extend_surrogate_keys, new_members, number_rows


def test_numbering_is_gap_free_and_ordered(spark):
    values = [f"k{random.Random(3).randint(0, 10**6):07d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(13)
    rows = number_rows(df, ["k"], "id").collect()
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(1, len(values) + 1))
    by_id = [r["k"] for r in sorted(rows, key=lambda r: r["id"])]
    assert by_id == sorted(values)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=3)), min_size=0, max_size=40, unique=True),
       st.integers(min_value=1, max_value=9))
def test_numbering_independent_of_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = [r["k"] for r in number_rows(df, ["k"], "id").orderBy("id").collect()]
    expected = sorted(keys, key=lambda k: (k is not None, (k or "").encode("utf-8")))
    assert got == expected


def test_new_keys_follow_the_highest_id(spark):
    existing = spark.createDataFrame([(7, "x")], "id long, k string")
    fresh = spark.createDataFrame([("b",), ("a",), ("x",)], "k string")
    added = extend_surrogate_keys(fresh, existing, ["k"], "id")
    assert sorted((r["k"], r["id"]) for r in added.collect()) == [("a", 8), ("b", 9)]


def test_null_matches_null_in_new_members(spark):
    existing = spark.createDataFrame([(None, "a"), ("p", None)], "x string, y string")
    candidates = spark.createDataFrame([(None, "a"), ("p", None), (None, None)], "x string, y string")
    got = new_members(candidates, existing, ["x", "y"]).collect()
    assert [tuple(r) for r in got] == [(None, None)]


def test_offsets_use_partition_counts(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(4)
    rows = number_rows(df, ["v"], "id").collect()
    assert all(r["id"] == r["v"] + 1 for r in rows)


def test_copies_are_spread_over_sorted_partitions(spark):
    """A third of the rows are copies of one line (made up for the test)."""
    import glob
    import os

    rows = [("hot", 1)] * 3000 + [(f"k{i:05d}", i) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_rows(df, ["k", "v"], "id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sorted(r["id"] for r in out) == list(range(1, len(rows) + 1))
    by_id = [(r["k"], r["v"]) for r in sorted(out, key=lambda r: r["id"])]
    assert by_id == sorted(rows)

    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    stored = max(glob.glob(os.path.join(root, "qrmart-numbered-*")), key=os.path.getmtime)
    per_file = spark.read.parquet(stored).filter(F.col("k") == "hot").groupBy(F.input_file_name()).count().collect()
    assert len(per_file) >= 2
    assert max(r["count"] for r in per_file) < 3000
