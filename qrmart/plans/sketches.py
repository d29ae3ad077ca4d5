"""Approximate summaries with bounded memory: distinct users, ticket quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.operators.reports import count_rows


def approx_monthly_active_users(gold: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users per month from HyperLogLog sketches (about 0.8% error at lg_k 14).

    Sketches merge partially on each executor, so a month's memory is one
    sketch however many rows it holds.
    """
    rows = gold.filter(F.col("user_id").isNotNull())
    return rows.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("active_users_estimate")
    )


def approx_ticket_percentiles(gold: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of final_amount per domestic code (rank error 1/accuracy)."""
    rows = gold.filter(F.col("domestic_mcc").isNotNull() & F.col("final_amount").isNotNull())
    q = F.percentile_approx(F.col("final_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("domestic_mcc").agg(count_rows().alias("transaction_count"), q.alias("_q")).select(
        "domestic_mcc", "transaction_count",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_merchants(gold: DataFrame, share: float = 0.01, tracked: int = 8192) -> DataFrame:
    """Merchants holding at least `share` of the rows, from frequent-item sketches, in one pass.

    A sketch of `tracked` counters overestimates a merchant by at most about
    3.5 / `tracked` of all rows (0.04% by default) and never underestimates one
    this frequent, so every merchant at `share` or above is returned.  Only
    sketches are shuffled, one per task.
    """
    most = int(2 / share)  # more merchants than can hold half of `share` each
    sketched = gold.filter(F.col("merchant_id").isNotNull()).agg(
        count_rows().alias("total"), F.expr(f"approx_top_k(merchant_id, {most}, {max(tracked, most)})").alias("top")
    )
    return sketched.select("total", F.explode("top").alias("t")).filter(F.col("t.count") >= F.col("total") * share).select(
        F.col("t.item").alias("merchant_id"), F.col("t.count").cast("double").alias("estimated_count")
    )
