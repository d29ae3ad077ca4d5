"""Data-quality reports over the built tables.

Each report is one aggregate pass (one row) or a small ordered sample; the
samples are ordered by key so that they are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.operators.reports import (
    count_children,
    count_distinct_with_null,
    count_rows,
    duplicate_keys,
    percentage,
    profile,
    top_k,
)
from qrmart.plans.categories import missing_codes
from qrmart.plans.dimensions import CUSTOMER_KEY, TERMINAL_KEY

NAN = "nan"


def customer_key_audit(customers: DataFrame) -> DataFrame:
    """Rows, non-NULL ids, distinct ids, distinct natural keys; all equal when correct."""
    return profile(customers, {
        "total_records": count_rows(),
        "non_null_user_ids": F.count("user_id"),
        "unique_user_ids": F.count_distinct("user_id"),
        "unique_combinations": count_distinct_with_null(*CUSTOMER_KEY),
    })


def terminal_key_audit(terminals: DataFrame) -> DataFrame:
    return profile(terminals, {
        "total_records": count_rows(),
        "non_null_terminal_ids": F.count("terminal_id"),
        "unique_terminal_ids": F.count_distinct("terminal_id"),
        "unique_combinations": count_distinct_with_null(*TERMINAL_KEY),
    })


def merchant_audit(merchants: DataFrame) -> DataFrame:
    return profile(merchants, {
        "total_merchants": count_rows(),
        "non_null_merchant_ids": F.count("merchant_id"),
        "unique_merchant_ids": F.count_distinct("merchant_id"),
        "unique_mids": F.count_distinct("mid"),
        "enriched_merchant_names": F.count("merchant_name"),
        "missing_merchant_names": count_rows() - F.count("merchant_name"),
    })


def master_merchant_audit(masters: DataFrame) -> DataFrame:
    return profile(masters, {
        "total_master_merchants": count_rows(),
        "unique_master_merchant_ids": F.count_distinct("master_merchant_id"),
        "unique_master_codes": F.count_distinct("master_mc"),
    })


def issuer_audit(issuers: DataFrame) -> DataFrame:
    return profile(issuers, {
        "total_issuers": count_rows(),
        "unique_issuer_ids": F.count_distinct("issuer_id"),
        "unique_issuer_names": F.count_distinct("issuer_name"),
    })


def merchant_list_audit(registry: DataFrame) -> DataFrame:
    """The registry as received: rows and distinct codes."""
    return profile(registry, {
        "total_bronze_merchants": count_rows(),
        "unique_merchant_codes": F.count_distinct("merchant_code"),
    })


def phone_coverage(customers: DataFrame) -> DataFrame:
    """Customers with a phone, and how many carry a phone in the new plan."""
    with_phone = customers.filter(F.col("so_dien_thoai").isNotNull())
    return profile(with_phone, {
        "total_phones": count_rows(),
        "converted_phones": F.count("so_dien_thoai_moi"),
        "unconverted_phones": count_rows() - F.count("so_dien_thoai_moi"),
    })


def terminal_parse_coverage(terminals: DataFrame) -> DataFrame:
    return profile(terminals, {
        "total_terminals": count_rows(),
        "parsed_mid_count": F.count("mid"),
        "parsed_tid_count": F.count("tid"),
        "parsed_name_count": F.count("terminal_name"),
        "unparsed_mid_count": count_rows() - F.count("mid"),
    })


def unnamed_merchants(merchants: DataFrame) -> DataFrame:
    unnamed = merchants.filter(F.col("merchant_name").isNull())
    return profile(unnamed, {
        "merchants_without_names": count_rows(),
        "unique_mids_without_names": F.count_distinct("mid"),
    })


def mcc_coverage(categories: DataFrame) -> DataFrame:
    named = F.count("mcc_name")
    return profile(categories, {
        "total_mcc_codes": count_rows(),
        "codes_with_names": named,
        "codes_without_names": count_rows() - named,
        "enrichment_percentage": percentage(named, count_rows()),
    })


def foreign_key_coverage(silver: DataFrame) -> DataFrame:
    return profile(silver, {
        "total_transactions": count_rows(),
        "transactions_with_user_id": F.count("user_id"),
        "transactions_with_terminal_id": F.count("terminal_id"),
        "transactions_with_issuer_id": F.count("issuer_id"),
        "transactions_with_merchant_id": F.count("merchant_id"),
        "transactions_with_master_merchant_id": F.count("master_merchant_id"),
    })


def orphan_terminals(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Terminals whose mid is NULL or names no merchant."""
    mids = merchants.select(F.col("mid").alias("_mid")).distinct()
    orphans = terminals.join(mids, F.col("mid") == F.col("_mid"), "left_anti")
    return profile(orphans, {"terminals_without_merchants": count_rows()})


def terminals_per_merchant(merchants: DataFrame, terminals: DataFrame, k: int = 10) -> DataFrame:
    """The k merchant rows with the most terminals (each row of a mid gets all its terminals)."""
    counted = count_children(merchants, terminals, "mid", "mid", "terminal_id", "terminal_count")
    return top_k(
        counted.select("merchant_id", "mid", "ten_merchant", "terminal_count"),
        [F.desc("terminal_count"), F.asc("merchant_id")],
        k,
    )


def terminals_per_master(masters: DataFrame, terminals: DataFrame, k: int = 5) -> DataFrame:
    counted = count_children(masters, terminals, "master_mc", "master_mc", "terminal_id", "terminal_count")
    return top_k(
        counted.select("master_merchant_id", "master_mc", "terminal_count"),
        [F.desc("terminal_count"), F.asc("master_merchant_id")],
        k,
    )


def transactions_per_issuer(issuers: DataFrame, silver: DataFrame, k: int = 5) -> DataFrame:
    """The k issuers with the most silver rows; an issuer with none counts 0.

    The fact is counted per issuer name before the join, so only one row per
    issuer crosses the join.
    """
    per_name = silver.groupBy(F.col("don_vi_tt").alias("_name")).agg(count_rows().alias("_n"))
    counted = issuers.join(per_name, F.col("issuer_name") == F.col("_name"), "left").select(
        "issuer_id", "issuer_name", F.coalesce("_n", F.lit(0)).cast("bigint").alias("transaction_count")
    )
    return top_k(counted, [F.desc("transaction_count"), F.asc("issuer_id")], k)


def transactions_per_mcc(categories: DataFrame, silver: DataFrame, k: int = 10) -> DataFrame:
    """The k (code, name) pairs with the most domestic transactions.

    A code listed twice under one name counts its rows twice, as an inner join would.
    """
    per_code = silver.filter(F.col("mcc_noi_dia").isNotNull()).groupBy(F.col("mcc_noi_dia").alias("_code")).agg(
        count_rows().alias("_n")
    )
    matched = categories.join(per_code, F.col("mcc") == F.col("_code"), "inner")
    counted = matched.groupBy("mcc", "mcc_name").agg(F.sum("_n").cast("bigint").alias("transaction_count"))
    return top_k(
        counted,
        [F.desc("transaction_count"), F.asc_nulls_first("mcc"), F.asc_nulls_first("mcc_name")],
        k,
    )


def merchant_summary(merchants: DataFrame, terminals: DataFrame) -> DataFrame:
    """Two labelled rows: the merchant dimension and its link to terminals.

    In the `Terminal Relationship` row the two counts sit under swapped labels:
    `total_count` holds distinct mids and `unique_mids` distinct terminal ids,
    the layout of the original report.
    """
    merchant_row = merchants.agg(
        F.lit("Merchant Summary").alias("metric_category"),
        count_rows().alias("total_count"),
        F.count_distinct("mid").alias("unique_mids"),
        F.min("merchant_id").alias("min_merchant_id"),
        F.max("merchant_id").alias("max_merchant_id"),
        percentage(F.count("merchant_name"), count_rows()).alias("enrichment_percentage"),
    )
    terminal_row = terminals.filter(F.col("mid").isNotNull()).agg(
        F.lit("Terminal Relationship").alias("metric_category"),
        F.count_distinct("mid").alias("total_count"),
        F.count_distinct("terminal_id").alias("unique_mids"),
        F.lit(None).cast("bigint").alias("min_merchant_id"),
        F.lit(None).cast("bigint").alias("max_merchant_id"),
        F.lit(None).cast("double").alias("enrichment_percentage"),
    )
    return merchant_row.unionByName(terminal_row)


def missing_mcc_codes(silver: DataFrame, reference: DataFrame) -> DataFrame:
    return missing_codes(silver, reference)


def data_freshness(silver: DataFrame) -> DataFrame:
    return profile(silver, {
        "latest_ingestion_date": F.max("ingestion_date"),
        "latest_payment_time": F.max("thoi_gian_thanh_toan"),
    })


def duplicate_key_report(df: DataFrame, key: str) -> DataFrame:
    return duplicate_keys(df, key)


def merchant_enrichment_status(merchants: DataFrame, n: int = 10) -> DataFrame:
    labelled = merchants.select(
        "merchant_id", "mid", "ten_merchant", "merchant_name",
        F.when(F.col("merchant_name").isNotNull(), "Enriched").otherwise("Not Enriched").alias("enrichment_status"),
    )
    return top_k(labelled, [F.asc("merchant_id")], n)


def merchant_name_comparison(merchants: DataFrame, n: int = 15) -> DataFrame:
    named = merchants.filter(F.col("merchant_name").isNotNull()).select(
        "merchant_id", "mid", "ten_merchant", "merchant_name",
        F.when(F.col("ten_merchant").isNull(), "Unknown")
        .when(F.col("ten_merchant") == F.col("merchant_name"), "Match")
        .otherwise("Different").alias("name_comparison"),
    )
    return top_k(named, [F.asc("merchant_id")], n)


def mcc_samples(categories: DataFrame, named: int = 10, unnamed: int = 5) -> DataFrame:
    with_name = top_k(
        categories.filter(F.col("mcc_name").isNotNull()),
        [F.asc_nulls_first("mcc"), F.asc_nulls_first("mcc_name")],
        named,
    ).withColumn("name_status", F.lit("named"))
    without = top_k(
        categories.filter(F.col("mcc_name").isNull()), [F.asc_nulls_first("mcc")], unnamed
    ).withColumn("name_status", F.lit("unnamed"))
    return with_name.unionByName(without)


def changed_phones(customers: DataFrame, n: int = 10) -> DataFrame:
    changed = customers.filter(
        F.col("so_dien_thoai").isNotNull() & F.col("so_dien_thoai_moi").isNotNull()
        & (F.col("so_dien_thoai") != F.col("so_dien_thoai_moi"))
    ).select("user_id", "so_dien_thoai", "so_dien_thoai_moi")
    return top_k(changed, [F.asc("user_id")], n)


def terminal_separator_check(terminals: DataFrame, n: int = 20) -> DataFrame:
    label = F.col("ma_ten_terminal")
    flagged = terminals.filter(label.isNotNull()).select(
        "terminal_id", "ma_ten_terminal",
        F.when(F.locate("_", label) > 0, "Has underscore").otherwise("No underscore").alias("underscore_check"),
        F.when(F.locate(" - ", label) > 0, "Has dash separator").otherwise("No dash separator").alias("dash_check"),
    )
    return top_k(flagged, [F.asc("terminal_id")], n)


def unparsed_terminals(terminals: DataFrame, n: int = 10) -> DataFrame:
    unparsed = terminals.filter(
        F.col("ma_ten_terminal").isNotNull() & (F.col("mid").isNull() | F.col("tid").isNull())
    ).select("terminal_id", "ma_ten_terminal", "mid", "tid", "terminal_name")
    return top_k(unparsed, [F.asc("terminal_id")], n)


FACT_PREVIEW_COLUMNS = [
    "ma_gd", "ten_merchant", "user_id", "terminal_id", "issuer_id", "merchant_id", "master_merchant_id",
    "so_tien_sau_km", "trang_thai",
]


def fact_preview(silver: DataFrame, n: int = 5, columns: Sequence[str] = FACT_PREVIEW_COLUMNS) -> DataFrame:
    """Any n silver rows, values unchanged, for a quick look."""
    return silver.select(*columns).limit(n)


def first_dimension_rows(dim: DataFrame, id_col: str, n: int = 10) -> DataFrame:
    return top_k(dim, [F.asc(id_col)], n)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.lit(name).alias("table_name"), count_rows().alias("row_count")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
