"""Closeness of users and merchants to confirmed fraud in the network of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.sources.tables import materialize


def fraud_closeness(payments: DataFrame, fraud_ids: DataFrame, restart: float = 0.15, tolerance: float = 0.001) -> DataFrame:
    """Where a random walk that starts at confirmed fraud spends its time: node_type, node_id and score of every user and merchant.

    `payments` has ma_gd, user_id and merchant_id, one row for each payment;
    `fraud_ids` has the ma_gd of confirmed fraud.  The walk starts at a user in
    proportion to the user's fraudulent payments, follows payments at random,
    and starts anew with probability `restart` before each step.  Scores add up
    to 1, differ from the exact solution by at most `tolerance` of it, and are
    0 where no path leads to fraud.  Without fraud the result is empty.

    Each round walks to the merchants and back, joining the distinct pairs of
    user and merchant with one score a node; a busy merchant is summed up
    map-side.  Rounds are combined by the Chebyshev method, which leaves about
    a third of the error each time; what is left is bounded by how much another
    plain round would change, so their number depends on the tolerance, not on
    the size of the network.
    """
    follow = 1 - restart
    paid = payments.filter("user_id is not null and merchant_id is not null")
    pairs = materialize(paid.groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).cast("double").alias("weight")), "payment-pairs")
    users = pairs.groupBy("user_id").agg(F.sum("weight").alias("weight"))
    merchants = pairs.groupBy("merchant_id").agg(F.sum("weight").alias("total"))
    fraud = paid.join(fraud_ids.select("ma_gd").distinct(), "ma_gd", "left_semi").select("user_id", "ma_gd").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("fraud"))
    total = fraud.agg(F.sum("fraud")).first()[0]
    if not total:
        return pairs.select(F.lit("user").alias("node_type"), F.col("user_id").alias("node_id"), F.lit(0.0).alias("score")).limit(0)

    # Scores for each payment of a node ("density"): a step takes their mean, so errors never grow on the way.
    pairs = materialize(pairs.join(merchants, "merchant_id").select("user_id", "merchant_id", "weight", (F.col("weight") / F.col("total")).alias("share")), "payment-pairs")
    start = materialize(users.join(fraud, "user_id", "left").select(
        "user_id", "weight", (restart * F.coalesce("fraud", F.lit(0)) / total / F.col("weight")).alias("start")), "fraud-start")

    def at_merchants(density: DataFrame) -> DataFrame:
        return pairs.join(density.filter("density <> 0").select("user_id", "density"), "user_id").groupBy("merchant_id").agg(
            F.sum(F.col("density") * F.col("share")).alias("mean"))

    kept = follow * follow
    damping, radius, weight, reached = 2 / (2 - kept), kept / (2 - kept), 1.0, 0
    density = start.select("*", F.col("start").alias("density"), F.lit(0.0).alias("before"))
    while True:
        back = pairs.join(at_merchants(density), "merchant_id").groupBy("user_id").agg(F.sum(F.col("weight") * F.col("mean")).alias("sum"))
        walked = F.col("start") + kept * F.coalesce(F.col("sum") / F.col("weight"), F.lit(0.0))
        density = materialize(density.join(back, "user_id", "left").select("user_id", "weight", "start", "density", "before", walked.alias("walked")), "fraud-density")
        now, change, least = density.agg(
            F.count_if(F.col("walked") != 0), F.max(F.abs(F.col("walked") - F.col("density"))), F.min(F.when(F.col("walked") != 0, F.col("walked")))).first()
        if now == reached and change * kept / (1 - kept) <= tolerance / 2 * least:
            break
        reached = now
        damped = F.col("density") + damping * (F.col("walked") - F.col("density"))
        density = density.select("user_id", "weight", "start", (F.col("before") + weight * (damped - F.col("before"))).alias("density"), F.col("density").alias("before"))
        weight = 1 / (1 - radius**2 * (weight / 4 if weight != 1 else 1 / 2))

    density = density.select("user_id", "weight", F.col("walked").alias("density"))
    scores = density.select(F.lit("user").alias("node_type"), F.col("user_id").alias("node_id"), (F.col("density") * F.col("weight")).alias("score"))
    means = merchants.join(at_merchants(density), "merchant_id", "left").select(
        F.lit("merchant").alias("node_type"), F.col("merchant_id").alias("node_id"),
        (follow * F.coalesce("mean", F.lit(0.0)) * F.col("total")).alias("score"))
    both = materialize(scores.unionByName(means), "fraud-closeness")
    # What the last rounds would have added is shared out, so that scores add up to 1.
    return both.withColumn("score", F.col("score") / F.lit(both.agg(F.sum("score")).first()[0]))
