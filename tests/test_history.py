"""Payer history features against a brute-force self-join.

The payments are made up for the test: a busy payer whose rows cross midnight,
sit exactly on window edges and share seconds, plus rows without a time,
without an amount, without a payer and before 1970.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qrmart.plans.models import DAY_SECONDS, payer_history

MIDNIGHT = 19723 * DAY_SECONDS


def rows(spark):
    data = []
    busy = [MIDNIGHT - 7200, MIDNIGHT - 600, MIDNIGHT - 1, MIDNIGHT, MIDNIGHT, MIDNIGHT + 1, MIDNIGHT + 599,
            MIDNIGHT + 600, MIDNIGHT + 601, MIDNIGHT + 3600, MIDNIGHT + DAY_SECONDS - 1, MIDNIGHT + DAY_SECONDS,
            MIDNIGHT + DAY_SECONDS + 1, MIDNIGHT + 5 * DAY_SECONDS, None, None]
    for i, s in enumerate(busy):
        data.append((i, "0900000001", s, None if i % 5 == 3 else float(100 * (i + 1))))
    for i, s in enumerate([MIDNIGHT + 10, MIDNIGHT + 20, MIDNIGHT + 20 + DAY_SECONDS]):
        data.append((100 + i, "0900000002", s, 50.0))
    for i, s in enumerate([MIDNIGHT + 30, MIDNIGHT + 40, None]):
        data.append((200 + i, None, s, 10.0))
    for i, s in enumerate([-DAY_SECONDS - 5, -DAY_SECONDS + 5, -3, 2]):
        data.append((300 + i, "0900000003", s, 7.0))
    return spark.createDataFrame(data, "txn_id bigint, _payer string, _s bigint, amount double")


def brute_force(df):
    a, b = df.alias("a"), df.alias("b")
    pairs = a.join(
        b,
        F.col("a._payer").eqNullSafe(F.col("b._payer")) & F.col("a._s").isNotNull() & F.col("b._s").isNotNull()
        & (F.col("b._s") < F.col("a._s")),
        "left",
    )
    gap = F.col("a._s") - F.col("b._s")
    return pairs.groupBy("a.txn_id").agg(
        F.count_if(gap <= 600).alias("prev_10m"),
        F.count_if(gap <= 3600).alias("prev_1h"),
        F.count_if(gap <= DAY_SECONDS).alias("prev_1d"),
        F.count("b.txn_id").alias("prev_all"),
        F.max("b._s").alias("_last"),
        F.avg("b.amount").alias("_avg_amount"),
    )


@pytest.mark.parametrize("partitions", [1, 4])
def test_history_matches_self_join(spark, partitions):
    df = rows(spark).repartition(partitions)
    got = payer_history(df).select("txn_id", "prev_10m", "prev_1h", "prev_1d", "prev_all", "_last", "_avg_amount")
    want = brute_force(df)
    got_rows = {r["txn_id"]: r.asDict() for r in got.collect()}
    want_rows = {r["txn_id"]: r.asDict() for r in want.collect()}
    assert got.count() == df.count()
    assert got_rows.keys() == want_rows.keys()
    for k, w in want_rows.items():
        g = got_rows[k]
        for c in ("prev_10m", "prev_1h", "prev_1d", "prev_all", "_last"):
            assert g[c] == w[c], (k, c, g[c], w[c])
        if w["_avg_amount"] is None:
            assert g["_avg_amount"] is None, k
        else:
            assert g["_avg_amount"] == pytest.approx(w["_avg_amount"]), k


def test_history_keeps_other_columns(spark):
    df = rows(spark).withColumn("note", F.concat(F.lit("n"), F.col("txn_id").cast("string")))
    out = payer_history(df)
    assert out.filter(F.col("note") != F.concat(F.lit("n"), F.col("txn_id").cast("string"))).count() == 0
    assert out.count() == df.count()
