"""Compaction into sized, sorted files per partition.

The rows are made up for the test: one month holds most of them, some rows
repeat and some lookup keys are NULL.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from qrmart.sources.tables import compact_and_cluster, read_with_schema

SCHEMA = "user_id bigint, merchant_id bigint, amount bigint, year int, month string"


def _rows():
    rows = []
    for i in range(1000):
        rows.append((i % 97 if i % 11 else None, i % 13, i, 2024, "03"))
    for i in range(30):
        rows.append((i % 5, None if i % 4 == 0 else i, i, 2024, "04"))
    rows += [(1, 1, 1, 2023, "12")] * 3
    return rows


def _files(root: str) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for folder, _, names in os.walk(root):
        parquet = [os.path.join(folder, n) for n in names if n.endswith(".parquet")]
        if parquet:
            out[os.path.relpath(folder, root)] = parquet
    return out


def test_files_follow_partition_size_and_are_sorted(spark):
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(7)
    path = os.path.join(tempfile.mkdtemp(prefix="compact-"), "out")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compact_and_cluster(df, path, ("user_id", "merchant_id"), ("year", "month"), rows_per_file=300)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    back = read_with_schema(spark, path, df.schema)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))

    files = _files(path)
    counts = {r["month"]: r["count"] for r in df.groupBy("month").count().collect()}
    for part, names in files.items():
        month = part.split("month=")[1]
        assert 1 <= len(names) <= math.ceil(counts[month] / 300), part
        for name in names:
            t = pq.read_table(name).to_pandas()
            keys = [(u is None or u != u, u if u == u else -1, m if m == m else -1)
                    for u, m in zip(t["user_id"], t["merchant_id"])]
            assert keys == sorted(keys, key=lambda k: (not k[0], k[1], k[2])), name
    assert len(files["year=2024/month=03"]) > 1


def test_file_cap_is_respected(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="compact-"), "out")
    compact_and_cluster(df, path, rows_per_file=10, max_files_per_partition=2)
    assert all(len(v) <= 2 for v in _files(path).values())
    assert spark.read.parquet(path).agg(F.count(F.lit(1))).first()[0] == df.count()


def test_compacted_gold_equals_gold(spark, small_dir):
    from qrmart import jobs
    from qrmart.plans.gold import GOLD_COLUMNS

    gold = jobs.gold_fact(spark, small_dir).select(*GOLD_COLUMNS)
    compacted = jobs.compacted_gold(spark, small_dir)
    assert [(f.name, f.dataType) for f in compacted.schema] == [(f.name, f.dataType) for f in gold.schema]
    assert compacted.exceptAll(gold).count() == 0 and gold.exceptAll(compacted).count() == 0
