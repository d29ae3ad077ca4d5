"""The silver fact: cleaned bronze lines with five dimension keys.

Every bronze line stays (the row count is kept): each dimension is first
reduced to one row per lookup key, so the left joins cannot multiply rows.
The joins are left to AQE, which turns them into broadcast joins when the
dimension is small at run time and otherwise splits skewed fact partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart import schemas as S
from qrmart.functions.cells import month_of, nan_to_null, year_of
from qrmart.plans.dimensions import CUSTOMER_KEY

SILVER_COLUMNS = S.SILVER_DATA_COLUMNS + [
    "user_id", "ingestion_date", "terminal_id", "issuer_id", "merchant_id", "master_merchant_id", "year", "month",
]


def clean_fact_lines(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The 34 data columns: `nan` to NULL in text (not `ma_gd`), whole amounts, a 64-bit id."""
    cols = []
    for c in S.SILVER_DATA_COLUMNS:
        if c == "ma_gd":
            cols.append(F.col(c).try_cast("bigint").alias(c))
        elif c in S.SILVER_WHOLE_AMOUNTS:
            cols.append(F.col(c).try_cast("bigint").alias(c))
        elif S.KIND[c] == S.TEXT:
            cols.append(nan_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    stamp = F.lit(as_of or datetime.now()).cast("timestamp").alias("ingestion_date")
    return bronze.select(*cols, stamp)


def _blank(c: str):
    return F.coalesce(F.col(c), F.lit(""))


def user_lookup(customers: DataFrame) -> DataFrame:
    """Highest user_id per (phone, issuer, account)."""
    return customers.groupBy(*[F.col(k).alias(f"_u_{k}") for k in CUSTOMER_KEY]).agg(
        F.max("user_id").alias("user_id")
    )


def terminal_lookup(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Lowest terminal_id per (merchant, label, master) with NULL read as `''`, and its merchant.

    Terminals without a merchant name or label take no part.  The merchant is
    the lowest merchant_id whose mid equals the chosen terminal's mid.
    """
    usable = terminals.filter(F.col("ten_merchant").isNotNull() & F.col("ma_ten_terminal").isNotNull())
    chosen = usable.groupBy(
        _blank("ten_merchant").alias("_t_merchant"),
        _blank("ma_ten_terminal").alias("_t_label"),
        _blank("master_mc").alias("_t_master"),
    ).agg(F.min(F.struct("terminal_id", "mid")).alias("_t"))
    per_mid = merchants.groupBy(F.col("mid").alias("_m_mid")).agg(F.min("merchant_id").alias("merchant_id"))
    return chosen.join(per_mid, F.col("_t.mid") == F.col("_m_mid"), "left").select(
        "_t_merchant", "_t_label", "_t_master", F.col("_t.terminal_id").alias("terminal_id"), "merchant_id"
    )


def build_silver_fact(
    bronze: DataFrame,
    customers: DataFrame,
    terminals: DataFrame,
    issuers: DataFrame,
    merchants: DataFrame,
    masters: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Clean bronze lines and attach user, terminal, issuer, merchant and master keys."""
    fact = clean_fact_lines(bronze, as_of)

    users = user_lookup(customers)
    fact = fact.join(
        users,
        F.col("so_dien_thoai").eqNullSafe(F.col("_u_so_dien_thoai"))
        & F.col("don_vi_tt").eqNullSafe(F.col("_u_don_vi_tt"))
        & F.col("so_tai_khoan").eqNullSafe(F.col("_u_so_tai_khoan")),
        "left",
    )

    tlook = terminal_lookup(terminals, merchants)
    fact = fact.join(
        tlook,
        (_blank("ten_merchant") == F.col("_t_merchant"))
        & (_blank("ma_ten_terminal") == F.col("_t_label"))
        & (_blank("master_mc") == F.col("_t_master")),
        "left",
    )

    issuer_ids = issuers.groupBy(F.col("issuer_name").alias("_i_name")).agg(F.min("issuer_id").alias("issuer_id"))
    fact = fact.join(issuer_ids, F.col("don_vi_tt") == F.col("_i_name"), "left")

    master_ids = masters.groupBy(F.col("master_mc").alias("_mm_code")).agg(
        F.min("master_merchant_id").alias("master_merchant_id")
    )
    fact = fact.join(master_ids, F.col("master_mc") == F.col("_mm_code"), "left")

    t = F.col("thoi_gian_thanh_toan")
    return fact.select(
        *S.SILVER_DATA_COLUMNS,
        "user_id",
        "ingestion_date",
        "terminal_id",
        "issuer_id",
        "merchant_id",
        "master_merchant_id",
        year_of(t).alias("year"),
        month_of(t).alias("month"),
    )


def backfill_merchant_mcc(merchants: DataFrame, silver: DataFrame) -> DataFrame:
    """Each merchant's lowest domestic and international codes among its transactions."""
    codes = (
        silver.filter(F.col("merchant_id").isNotNull())
        .groupBy(F.col("merchant_id").alias("_mid"))
        .agg(F.min("mcc_noi_dia").alias("mcc_noi_dia"), F.min("mcc_quoc_te").alias("mcc_quoc_te"))
    )
    return merchants.join(codes, merchants["merchant_id"] == codes["_mid"], "left").select(
        "merchant_id", "mid", "ten_merchant", "merchant_name", "mcc_noi_dia", "mcc_quoc_te"
    )


def backfill_issuer_name(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact with missing issuer names taken from the customer record that each row's user id points to.

    Only rows without an issuer id change, and only where the customer has an
    issuer; the id stays NULL.  All other rows skip the join, so they are not
    shuffled.
    """
    named = customers.filter("don_vi_tt is not null").select(F.col("user_id").alias("_id"), F.col("don_vi_tt").alias("_issuer"))
    unnamed = silver.filter("issuer_id is null").join(named, F.col("user_id") == F.col("_id"), "left")
    filled = unnamed.withColumn("don_vi_tt", F.coalesce("_issuer", "don_vi_tt")).select(*silver.columns)
    return silver.filter("issuer_id is not null").unionByName(filled)
