"""Merchants, master merchants and issuers in stored lists that only ever grow, so that ids handed out stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qrmart import schemas as S
from qrmart.functions.cells import is_valid_key, nan_to_null
from qrmart.functions.labels import terminal_mid
from qrmart.operators.keys import high_water_mark, new_members, number_rows
from qrmart.plans.lines import export_date
from qrmart.sources.versions import VersionedTable

MEMBER_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("code", T.StringType()), T.StructField("ten_merchant", T.StringType()),
    T.StructField("first_export_date", T.DateType()),
])
KEY = ["code", "ten_merchant"]
DIMENSIONS = ("merchant", "master_merchant", "issuer")
_UNDATED = "0001-01-01"  # before every export date


def members(lines: DataFrame, dimension: str) -> DataFrame:
    """code, ten_merchant and first export date of the members that typed lines name.

    Merchants are told apart by merchant id and display name, the others by
    their code alone.  Merchants and master merchants count only on lines with
    a terminal label.  A member met on an undated line has no date.
    """
    label, none = nan_to_null("ma_ten_terminal"), F.lit(None).cast("string")
    code, name = {
        "merchant": (terminal_mid(label), nan_to_null("ten_merchant")),
        "master_merchant": (F.when(label.isNotNull(), F.col("master_mc")), none),
        "issuer": (F.col("don_vi_tt"), none),
    }[dimension]
    date = F.coalesce(export_date(F.col(S.SOURCE_FILE)), F.lit(_UNDATED).cast("date"))
    named = lines.select(code.alias("code"), name.alias("ten_merchant"), date.alias("date")).filter(is_valid_key("code", ["", "nan"]))
    return named.groupBy(*KEY).agg(F.min("date").alias("date")).select(*KEY, F.nullif("date", F.lit(_UNDATED).cast("date")).alias("first_export_date"))


class LookupDimensions:
    """The three lists under `path`; each is created with its first members and then only added to."""

    def __init__(self, spark: SparkSession, path: str):
        self.lists = {name: VersionedTable(spark, f"{path.rstrip('/')}/{name}", MEMBER_SCHEMA) for name in DIMENSIONS}

    def grow(self, lines: DataFrame) -> int:
        """Add the members that the lists lack, numbered on by export date and key; returns how many.

        Lines of many export dates give the same ids as one batch for each date
        in turn.  Lines seen before add nothing.
        """
        added = 0
        for name, stored in self.lists.items():
            known = stored.read()
            fresh = new_members(members(lines, name), known, KEY)
            top = high_water_mark(known, "member_id")
            numbered = number_rows(fresh, ["first_export_date", *KEY], "member_id", start=top)
            count = numbered.count()
            if count or not stored.version():
                addition = f"from-{top + 1}"
                stored.replace(numbered, F.lit(addition), [addition])
            added += count
        return added

    def read(self) -> DataFrame:
        """dimension, member_id, code, ten_merchant, first_export_date of all members."""
        merchants, masters, issuers = (self.lists[n].read().select(F.lit(n).alias("dimension"), *MEMBER_SCHEMA.names) for n in DIMENSIONS)
        return merchants.unionByName(masters).unionByName(issuers)
