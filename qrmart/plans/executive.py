"""Headline figures of the executive dashboard page, for every month, quarter and year and for all time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrmart.operators.reports import count_rows

SUCCESS_STATUSES = ("thành công", "thanh cong")
# Kinds of period and their length in months.
PERIODS = {"month": 1, "quarter": 3, "year": 12}


def by_period(df: DataFrame, date: str) -> DataFrame:
    """Every row once for each period that holds its date and once for all time, where `period_start` is NULL."""
    starts = [F.struct(F.lit(kind).alias("period_type"), F.trunc(date, kind).alias("period_start")) for kind in PERIODS]
    always = F.struct(F.lit("all").alias("period_type"), F.lit(None).cast("date").alias("period_start"))
    return df.select("*", F.inline(F.array(*starts, always)))


def executive_summary(gold: DataFrame) -> DataFrame:
    """Payments, amounts, active and new users and growth of the amount, one row per period with payments.

    Rows and amounts are first added up by day.  Users and merchants are
    reduced to one row for each month in which they were active, and then
    counted afresh in each period, since one who pays in two months counts
    once in the year.  Growth compares with the calendar period just before;
    it is NULL where that one has no payments or no amount.
    """
    period = ["period_type", "period_start"]
    daily = gold.groupBy("payment_date").agg(
        count_rows().alias("transactions"),
        F.count_if(F.lower("payment_status").isin(*SUCCESS_STATUSES)).alias("successes"),
        F.sum("final_amount").alias("total_final_amount"),
        F.sum("promotion_amount").alias("total_promotion_amount"),
    )
    sums = [c for c in daily.columns if c != "payment_date"]
    figures = by_period(daily, "payment_date").groupBy(*period).agg(*[F.sum(c).alias(c) for c in sums])

    month = F.trunc("payment_date", "month").alias("active_month")
    users = gold.filter("user_id is not null").select("user_id", month).distinct()
    merchants = gold.filter("merchant_id is not null").select("merchant_id", month).distinct()
    first_months = users.groupBy("user_id").agg(F.min("active_month").alias("active_month"))
    counts = {"active_users": (users, "user_id"), "active_merchants": (merchants, "merchant_id"), "new_users": (first_months, "user_id")}
    for name, (members, member) in counts.items():
        counted = by_period(members, "active_month").groupBy(*period).agg(F.count_distinct(member).alias(name))
        figures = figures.unionByName(counted, allowMissingColumns=True)
    # One row of each period comes from the payments and one from each count.
    merged = figures.groupBy(*period).agg(*[F.sum(c).alias(c) for c in [*sums, *counts]])

    months = F.create_map(*[F.lit(v) for kind in PERIODS.items() for v in kind])[F.col("period_type")]
    earlier = Window.partitionBy("period_type").orderBy("period_start")
    is_previous = F.lag("period_start").over(earlier) == F.add_months("period_start", -months)
    previous = F.when(is_previous, F.lag("total_final_amount").over(earlier))
    whole = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    return merged.select(
        *period, "transactions", (F.col("successes") / F.col("transactions")).alias("success_rate"),
        "total_final_amount", "total_promotion_amount", *whole,
        (F.col("total_final_amount") / F.nullif(previous, F.lit(0)) - 1).alias("amount_growth"),
    )
