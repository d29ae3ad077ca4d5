"""The merchant category code (MCC) list.

Listed codes come from `CODE-Name` labels; codes that transactions use but the
list lacks are added without a name; a nameless code then takes the name of
the lowest named code sharing its first four characters, so the sub-code
`581201` is named after `5812`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.functions.cells import is_valid_key
from qrmart.functions.labels import is_mcc_label, mcc_code, mcc_name

# Domestic codes that are not category codes at all.
JUNK_MCC = ["", "3"]


def listed_codes(reference: DataFrame) -> DataFrame:
    """(mcc, mcc_name) of every usable reference label; repeats kept."""
    label = F.col("mcc_original")
    return reference.filter(is_mcc_label(label)).select(mcc_code(label).alias("mcc"), mcc_name(label).alias("mcc_name"))


def missing_codes(silver: DataFrame, reference: DataFrame) -> DataFrame:
    """Distinct domestic codes used by transactions but absent from the list."""
    used = silver.filter(is_valid_key("mcc_noi_dia", JUNK_MCC)).select(F.col("mcc_noi_dia").alias("mcc")).distinct()
    listed = listed_codes(reference).select(F.col("mcc").alias("_listed")).distinct()
    return used.join(listed, F.col("mcc") == F.col("_listed"), "left_anti")


def build_mcc_dim(reference: DataFrame, silver: DataFrame, prefix_length: int = 4) -> DataFrame:
    """Listed plus observed codes, nameless ones named by their prefix."""
    listed = listed_codes(reference)
    observed = missing_codes(silver, reference).select("mcc", F.lit(None).cast("string").alias("mcc_name"))
    codes = listed.unionByName(observed)
    prefix_names = (
        codes.filter(F.col("mcc_name").isNotNull())
        .groupBy(F.left("mcc", F.lit(prefix_length)).alias("_prefix"))
        .agg(F.min(F.struct("mcc", "mcc_name")).alias("_first"))
    )
    return codes.join(prefix_names, F.left("mcc", F.lit(prefix_length)) == F.col("_prefix"), "left").select(
        "mcc", F.coalesce("mcc_name", "_first.mcc_name").alias("mcc_name")
    )
