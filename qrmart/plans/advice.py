"""Recommendations to optimise transactions: routing, promotions and timing.

Each recommendation is one row per merchant and area with the evidence that
supports it, computed from the gold fact with plain aggregations:

* routing — the merchant's payment channel with the lowest failure rate, when
  its busiest channel fails much more often (both with enough rows);
* promotions — whether promoted payments carry a higher average ticket than
  unpromoted ones at the merchant;
* timing — the merchant's quietest and busiest hours, to place promotions and staff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.plans.kpi import FAILED_STATUS


def transaction_optimization(gold: DataFrame, min_rows: int = 30, min_promoted: int = 5, failure_ratio: float = 1.5) -> DataFrame:
    """(merchant_id, area, recommendation, evidence) for merchants with enough payments to judge.

    `min_rows` payments are needed per channel (routing) or per merchant
    (promotions, timing), and `min_promoted` promoted ones for advice on
    promotions.  Routing advice needs a channel that fails at least
    `failure_ratio` times as often as the best.
    """
    rows = gold.filter(F.col("merchant_id").isNotNull())
    failed = F.coalesce(F.trim(F.lower("payment_status"), F.lit(" ")) == FAILED_STATUS, F.lit(False))

    per_channel = rows.groupBy("merchant_id", "payment_method").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("f")
    ).filter(F.col("n") >= min_rows).withColumn("rate", F.col("f") / F.col("n"))
    channel = per_channel.groupBy("merchant_id").agg(
        F.max(F.struct("n", F.col("payment_method").alias("ch"), "rate")).alias("busiest"),
        F.min(F.struct("rate", F.col("payment_method").alias("ch"), "n")).alias("best"),
    ).filter((F.col("best.ch") != F.col("busiest.ch")) & (F.col("busiest.rate") >= F.col("best.rate") * failure_ratio)
             & (F.col("busiest.rate") > 0))
    routing = channel.select(
        "merchant_id", F.lit("routing").alias("area"),
        F.concat(F.lit("steer payments from "), F.col("busiest.ch"), F.lit(" to "), F.col("best.ch")).alias(
            "recommendation"),
        F.format_string("failure rate %.3f on %s vs %.3f on %s", F.col("busiest.rate"), F.col("busiest.ch"),
                        F.col("best.rate"), F.col("best.ch")).alias("evidence"),
    )

    promo = rows.groupBy("merchant_id").agg(
        F.avg(F.when(F.col("promotion_amount") > 0, F.col("final_amount"))).alias("with_promo"),
        F.avg(F.when(F.col("promotion_amount") <= 0, F.col("final_amount"))).alias("without_promo"),
        F.count_if(F.col("promotion_amount") > 0).alias("promoted"),
        F.count(F.lit(1)).alias("n"),
    ).filter((F.col("promoted") >= min_promoted) & (F.col("n") >= min_rows))
    promotions = promo.select(
        "merchant_id", F.lit("promotions").alias("area"),
        F.when(F.col("with_promo") > F.col("without_promo"), F.lit("extend promotions: they raise the ticket"))
        .otherwise(F.lit("review promotions: they do not raise the ticket")).alias("recommendation"),
        F.format_string("average ticket %.0f with promotion vs %.0f without (%d promoted of %d)",
                        F.col("with_promo"), F.col("without_promo"), F.col("promoted"), F.col("n")).alias("evidence"),
    )

    hourly = rows.filter(F.col("payment_time").isNotNull()).groupBy(
        "merchant_id", F.hour("payment_time").alias("h")
    ).agg(F.count(F.lit(1)).alias("n"))
    hours = hourly.groupBy("merchant_id").agg(
        F.max(F.struct("n", (-F.col("h")).alias("neg_h"))).alias("peak"),
        F.min(F.struct("n", "h")).alias("quiet"),
        F.sum("n").alias("total"),
    ).filter(F.col("total") >= min_rows)
    timing = hours.select(
        "merchant_id", F.lit("timing").alias("area"),
        F.format_string("run promotions around %02d:00; staff up around %02d:00", F.col("quiet.h"),
                        -F.col("peak.neg_h")).alias("recommendation"),
        F.format_string("%d payments in the busiest hour vs %d in the quietest active hour", F.col("peak.n"),
                        F.col("quiet.n")).alias("evidence"),
    )
    return routing.unionByName(promotions).unionByName(timing)
