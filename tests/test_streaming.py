"""First occurrence per key from a file stream, against a brute-force pick.

The export lines are made up for the test: one transaction id repeated on
most lines (spread over many Arrow batches), lines without an id, and ids that
reappear in the second wave of files.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from qrmart import schemas as S
from qrmart.session import DEFAULT_CONF
from qrmart.streaming.exports import _first_rows, export_line_stream, first_occurrence, read_batches, write_per_batch


def _lines(spark, wave: int, n: int):
    rows = []
    for i in range(n):
        rec = dict.fromkeys(S.LINE_COLUMNS)
        if i % 7 == 0:
            key = None
        elif i % 3:
            key = "100000000001"
        else:
            key = f"1000000{wave}{i:05d}" if i % 2 else f"100000000{i % 5:03d}"
        rec.update({"ma_gd": key, "stt": f"{wave}-{i}", "source_file": f"GD_QR_2024010{wave}_000.xlsx"})
        rows.append(tuple(rec[c] for c in S.LINE_COLUMNS))
    return spark.createDataFrame(rows, S.LINE_SCHEMA)


def _land(spark, watch: str, wave: int, stamp: int):
    staging = tempfile.mkdtemp(prefix="stage-")
    _lines(spark, wave, 600).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    target = os.path.join(watch, f"wave-{wave}.parquet")
    os.replace(os.path.join(staging, part), target)
    os.utime(target, (stamp, stamp))


def test_first_occurrence_keeps_earliest_line_per_key(spark):
    watch, out, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("watch-", "out-", "ckpt-"))
    store = "spark.sql.streaming.stateStore.providerClass"
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16", store: DEFAULT_CONF[store]}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        def run():
            stream = first_occurrence(export_line_stream(spark, watch), ["ma_gd"])
            write_per_batch(stream, out, checkpoint).awaitTermination()

        _land(spark, watch, 1, 1_700_000_000)
        run()
        _land(spark, watch, 2, 1_700_000_100)
        run()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

    got = read_batches(spark, out)
    every = spark.read.parquet(watch).withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_row", F.col("_metadata.row_index")
    )
    keyed = every.filter(F.col("ma_gd").isNotNull())
    want = keyed.groupBy("ma_gd").agg(F.min(F.struct("_file", "_row", "stt")).alias("_f")).select(
        "ma_gd", F.col("_f.stt").alias("stt")
    )
    got_keyed = {(r["ma_gd"], r["stt"]) for r in got.filter(F.col("ma_gd").isNotNull()).collect()}
    assert got.filter(F.col("ma_gd").isNotNull()).count() == len(got_keyed)
    assert got_keyed == {(r["ma_gd"], r["stt"]) for r in want.collect()}
    assert ("100000000001", "1-1") in got_keyed
    got_null = sorted(r["stt"] for r in got.filter(F.col("ma_gd").isNull()).collect())
    assert got_null == sorted(r["stt"] for r in every.filter(F.col("ma_gd").isNull()).collect())


def test_one_call_finds_the_first_rows_of_many_keys():
    """Later batches may hold earlier rows."""
    batches = [pa.RecordBatch.from_pydict({"key": keys, "at": at}) for keys, at in ((["a", "b", "a"], [5, 6, 4]), (["b", "c", "a"], [2, 3, 9]))]
    rows = pa.Table.from_batches(_first_rows(["key"], ["at"])(iter(batches))).to_pylist()
    assert sorted((r["key"], r["at"]) for r in rows) == [("a", 4), ("b", 2), ("c", 3)]
