"""The gold fact: the business view of silver with English names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart import schemas as S

# Years whose rows are clock faults rather than payments.
EXCLUDED_YEARS = (2006,)

GOLD_COLUMNS = [
    "txn_id", "merchant", "master_merchant", "terminal", "payment_method", "user_name", "phone", "issuer",
    "account_number", "account_type", "org_amount", "final_amount", "promotion_amount", "payment_time",
    "payment_date", "year", "month", "payment_status", "domestic_mcc", "int_mcc",
    "user_id", "terminal_id", "issuer_id", "merchant_id", "master_merchant_id",
]


def build_gold_fact(silver: DataFrame, excluded_years: Sequence[int] = EXCLUDED_YEARS) -> DataFrame:
    """Silver rows with a usable year, renamed, with promotion amount and payment date.

    The year filter is on the partition column, so a stored silver table is
    pruned to the wanted partitions at the scan.
    """
    kept = silver.filter(F.col("year").isNotNull() & ~F.col("year").isin(list(excluded_years)))
    renamed = [F.col(src).alias(dst) for dst, src in S.GOLD_RENAMES]
    return kept.select(
        *renamed[:12],
        (F.col("so_tien_truoc_km") - F.col("so_tien_sau_km")).alias("promotion_amount"),
        F.col("thoi_gian_thanh_toan").alias("payment_time"),
        F.to_date("thoi_gian_thanh_toan").alias("payment_date"),
        "year",
        "month",
        F.col("trang_thai").alias("payment_status"),
        F.col("mcc_noi_dia").alias("domestic_mcc"),
        F.col("mcc_quoc_te").alias("int_mcc"),
        *S.SILVER_KEYS,
    )
