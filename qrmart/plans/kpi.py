"""KPI tables over the gold fact for the dashboard pages.

Every gold row counts (a re-exported transaction counts each time) and
statuses and channels compare exactly.  Aggregations group first and join
dimension attributes afterwards, so a dimension never meets raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrmart.operators.reports import count_rows, top_k

FAILED_STATUS = "thất bại"


def last_payment_date(gold: DataFrame):
    """The fact's highest payment date, a single scalar (None for an empty fact)."""
    return gold.agg(F.max("payment_date")).first()[0]


def daily_summary(gold: DataFrame) -> DataFrame:
    """Per payment date and status: transactions, amount totals, distinct users and merchants."""
    return gold.groupBy("payment_date", "payment_status").agg(
        count_rows().alias("transaction_count"),
        F.sum("org_amount").cast("bigint").alias("total_org_amount"),
        F.sum("final_amount").cast("bigint").alias("total_final_amount"),
        F.sum("promotion_amount").cast("bigint").alias("total_promotion_amount"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
    )


def merchant_performance(gold: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant and month: transactions, amount, average ticket, distinct users and terminals."""
    monthly = gold.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id", "year", "month").agg(
        count_rows().alias("transaction_count"),
        F.sum("final_amount").cast("bigint").alias("total_final_amount"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("terminal_id").alias("distinct_terminals"),
    )
    names = merchants.groupBy(F.col("merchant_id").alias("_id")).agg(
        F.min(F.struct("mid", "ten_merchant")).alias("_m")
    )
    return monthly.join(names, F.col("merchant_id") == F.col("_id"), "left").select(
        "merchant_id", "_m.mid", "_m.ten_merchant", "year", "month", "transaction_count", "total_final_amount",
        (F.col("total_final_amount").cast("double") / F.col("transaction_count")).alias("avg_ticket"),
        "distinct_users", "distinct_terminals",
    )


def user_performance(gold: DataFrame) -> DataFrame:
    """Per user: transactions, spend, first and last payment date, distinct merchants."""
    return gold.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        count_rows().alias("transaction_count"),
        F.sum("final_amount").cast("bigint").alias("total_spend"),
        F.min("payment_date").alias("first_payment_date"),
        F.max("payment_date").alias("last_payment_date"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
    )


def high_value_customers(users: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the highest spend, ranked 1..k (ties by user_id)."""
    top = top_k(users, [F.desc_nulls_last("total_spend"), F.asc("user_id")], k)
    ranked = top.withColumn(
        "spend_rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("total_spend"), F.asc("user_id"))).cast("bigint"),
    )
    names = customers.groupBy(F.col("user_id").alias("_uid")).agg(
        F.min(F.struct("ten_kh_thanh_toan", "so_dien_thoai_moi")).alias("_c")
    )
    return ranked.join(names, F.col("user_id") == F.col("_uid"), "left").select(
        "spend_rank", "user_id", F.col("_c.ten_kh_thanh_toan").alias("user_name"),
        F.col("_c.so_dien_thoai_moi").alias("phone"), "transaction_count", "total_spend",
    )


def _share(count_col: str, *month: str):
    return (F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*month))).cast("double")


def monthly_issuer_share(gold: DataFrame, issuers: DataFrame) -> DataFrame:
    """Each issuer's share of its month's transactions (a NULL issuer is its own group)."""
    counted = gold.groupBy("year", "month", "issuer_id").agg(count_rows().alias("transaction_count"))
    names = issuers.groupBy(F.col("issuer_id").alias("_iid")).agg(F.min("issuer_name").alias("issuer_name"))
    return counted.join(names, F.col("issuer_id") == F.col("_iid"), "left").select(
        "year", "month", "issuer_id", "issuer_name", "transaction_count",
        _share("transaction_count", "year", "month").alias("share"),
    )


def channel_mix_monthly(gold: DataFrame) -> DataFrame:
    counted = gold.groupBy("year", "month", "payment_method").agg(
        count_rows().alias("transaction_count"),
        F.sum("final_amount").cast("bigint").alias("total_final_amount"),
    )
    return counted.withColumn("share", _share("transaction_count", "year", "month"))


def merchant_failure_rates(gold: DataFrame, failed_status: str = FAILED_STATUS) -> DataFrame:
    """Share of failed payments per merchant (status lower-cased and trimmed)."""
    failed = F.trim(F.lower(F.col("payment_status")), F.lit(" ")) == F.lit(failed_status)
    counted = gold.filter(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        count_rows().alias("transaction_count"),
        F.count_if(F.coalesce(failed, F.lit(False))).alias("failed_count"),
    )
    return counted.withColumn("failure_rate", (F.col("failed_count") / F.col("transaction_count")).cast("double"))


def promotion_by_sponsor(silver: DataFrame) -> DataFrame:
    """Promotion spending per sponsor, over silver rows where the amount fell."""
    promo = F.col("so_tien_truoc_km") - F.col("so_tien_sau_km")
    return silver.filter(promo > 0).groupBy("to_chuc_tai_tro_km").agg(
        count_rows().alias("promoted_transactions"),
        F.sum(promo).cast("bigint").alias("total_promotion"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
    )


def hourly_activity_profile(gold: DataFrame) -> DataFrame:
    """Transactions by ISO weekday (1 = Monday) and hour of the wall-clock payment time."""
    t = F.col("payment_time")
    dow = ((F.dayofweek(t) + 5) % 7 + 1).cast("int")
    return gold.filter(t.isNotNull()).groupBy(dow.alias("day_of_week"), F.hour(t).cast("int").alias("hour_of_day")).agg(
        count_rows().alias("transaction_count"),
        F.sum("final_amount").cast("bigint").alias("total_final_amount"),
        F.count_distinct("payment_date").alias("active_days"),
    )


def peak_terminal_load(gold: DataFrame) -> DataFrame:
    """Each terminal's busiest hour (earliest on ties), its count, total rows and active hours."""
    hourly = gold.filter(F.col("terminal_id").isNotNull()).groupBy(
        "terminal_id", F.date_trunc("hour", F.col("payment_time")).cast("timestamp_ntz").alias("hour")
    ).agg(count_rows().alias("n"))
    return hourly.groupBy("terminal_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("hour"))).alias("_peak"),
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.count("hour").alias("active_hours"),
    ).select(
        "terminal_id", F.col("_peak.hour").alias("peak_hour_start"), (-F.col("_peak.neg")).alias("peak_count"),
        "total_transactions", "active_hours",
    )


def dormant_merchants(gold: DataFrame, days: int = 90) -> DataFrame:
    """Merchants whose last payment is more than `days` before the fact's last payment date."""
    rows = gold.filter(F.col("merchant_id").isNotNull())
    reference = last_payment_date(gold)
    per_merchant = rows.groupBy("merchant_id").agg(
        F.max("payment_date").alias("last_payment_date"), count_rows().alias("lifetime_transactions")
    )
    inactive = F.datediff(F.lit(reference), F.col("last_payment_date"))
    return per_merchant.filter(inactive > F.lit(days)).select(
        "merchant_id", "last_payment_date", inactive.cast("int").alias("days_inactive"), "lifetime_transactions"
    )


def issuer_monthly_pivot(gold: DataFrame, issuers: DataFrame, year: int = 2024) -> DataFrame:
    """One year's transactions per issuer in twelve month columns and a total."""
    months = [f"{m:02d}" for m in range(1, 13)]
    rows = gold.filter((F.col("year") == F.lit(year)) & F.col("issuer_id").isNotNull())
    pivoted = rows.groupBy("issuer_id").pivot("month", months).agg(count_rows())
    names = issuers.groupBy(F.col("issuer_id").alias("_iid")).agg(F.min("issuer_name").alias("issuer_name"))
    cells = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(f"m{m}") for m in months]
    out = pivoted.join(names, F.col("issuer_id") == F.col("_iid"), "left").select("issuer_id", "issuer_name", *cells)
    total = sum((F.col(f"m{m}") for m in months), F.lit(0)).cast("bigint")
    return out.withColumn("total", total)
