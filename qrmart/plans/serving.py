"""Queries that serve the BI tool and support staff from the gold star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.operators.reports import top_k

# Issuers the BI extract leaves out.
EXCLUDED_ISSUERS = (33, 37)

BI_COLUMNS = [
    "txn_id", "master_merchant_id", "merchant_id", "terminal_id", "user_id", "issuer_id", "user_name",
    "payment_method", "org_amount", "final_amount", "promotion_amount", "payment_time", "payment_date", "year",
    "month", "payment_status", "domestic_mcc", "int_mcc",
]

DETAIL_COLUMNS = [
    "txn_id", "master_merchant_id", "master_mc", "merchant_id", "ten_merchant", "merchant_name", "terminal_id",
    "user_id", "user_name", "phone", "issuer", "account_number", "issuer_id", "payment_method", "org_amount",
    "final_amount", "promotion_amount", "payment_time", "payment_date", "year", "month", "payment_status",
    "domestic_mcc", "int_mcc",
]


def bi_fact_extract(gold: DataFrame, excluded_issuers: Sequence[int] = EXCLUDED_ISSUERS, n: int = 100) -> DataFrame:
    """The first n gold rows by txn_id (ties by the other columns, NULLs first), two issuers left out.

    A NULL issuer is dropped as well.  `promotion_amount` is served as a 32-bit integer.
    """
    kept = gold.filter(F.col("issuer_id").isNotNull() & ~F.col("issuer_id").isin(list(excluded_issuers)))
    shaped = kept.select(
        *[F.col(c).try_cast("int").alias(c) if c == "promotion_amount" else F.col(c) for c in BI_COLUMNS]
    )
    return top_k(shaped, [F.col(c).asc_nulls_first() for c in BI_COLUMNS], n)


def user_transaction_detail(
    gold: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    masters: DataFrame,
    user_id: int,
    n: int = 100,
) -> DataFrame:
    """One user's transactions with customer, merchant and master details from the dimensions.

    Rows missing any of the three dimension rows drop out (inner joins).  The
    filter on `user_id` is applied to the fact before any join, and the three
    dimensions are cut to the referenced ids, so only the user's rows move.
    """
    fact = gold.filter(F.col("user_id") == F.lit(user_id))
    user = customers.filter(F.col("user_id") == F.lit(user_id)).groupBy(F.col("user_id").alias("_uid")).agg(
        F.min(F.struct(
            F.col("ten_kh_thanh_toan").alias("user_name"),
            F.col("so_dien_thoai_moi").alias("phone"),
            F.col("don_vi_tt").alias("issuer"),
            F.col("so_tai_khoan").alias("account_number"),
        )).alias("_u")
    )
    merchant = merchants.select(
        F.col("merchant_id").alias("_mid"), F.col("ten_merchant").alias("_tm"), F.col("merchant_name").alias("_mn")
    )
    master = masters.select(F.col("master_merchant_id").alias("_mmid"), F.col("master_mc").alias("_mc"))
    joined = (
        fact.drop("user_name", "phone", "issuer", "account_number")
        .join(user, F.col("user_id") == F.col("_uid"), "inner")
        .join(merchant, F.col("merchant_id") == F.col("_mid"), "inner")
        .join(master, F.col("master_merchant_id") == F.col("_mmid"), "inner")
    )
    shaped = joined.select(
        "txn_id", "master_merchant_id", F.col("_mc").alias("master_mc"), "merchant_id",
        F.col("_tm").alias("ten_merchant"), F.col("_mn").alias("merchant_name"), "terminal_id", "user_id",
        "_u.user_name", "_u.phone", "_u.issuer", "_u.account_number", "issuer_id", "payment_method",
        "org_amount", "final_amount", F.col("promotion_amount").try_cast("int").alias("promotion_amount"),
        "payment_time", "payment_date", "year", "month", "payment_status", "domestic_mcc", "int_mcc",
    )
    order = ["payment_time", "txn_id"] + [c for c in DETAIL_COLUMNS if c not in ("payment_time", "txn_id")]
    return top_k(shaped, [F.col(c).asc_nulls_first() for c in order], n)


def most_active_user(gold: DataFrame) -> int | None:
    """The user with the most gold rows (lowest id on ties), a single scalar."""
    row = (
        gold.filter(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id")).limit(1).first()
    )
    return None if row is None else int(row["user_id"])
