"""Customer, terminal, merchant, master merchant and issuer dimensions.

Customers and terminals grow: an existing dimension keeps its rows and ids,
and each natural key it lacks is appended with the next id in key order, so a
replayed batch adds nothing.  Merchants, master merchants and issuers are
rebuilt from scratch and numbered 1..n in key order.  Keys compare exactly
(case, spaces and Unicode as stored) and NULL equals NULL.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.functions.cells import is_valid_key, nan_to_null
from qrmart.functions.labels import terminal_mid, terminal_name, terminal_tid
from qrmart.functions.phones import migrate_phone
from qrmart.operators.keys import extend_surrogate_keys, number_rows

CUSTOMER_KEY = ["so_dien_thoai", "don_vi_tt", "so_tai_khoan"]
TERMINAL_KEY = ["ten_merchant", "master_mc", "ma_ten_terminal"]

CUSTOMER_COLUMNS = [
    "user_id", "ten_kh_thanh_toan", "so_dien_thoai", "so_dien_thoai_moi", "don_vi_tt",
    "so_tai_khoan", "loai_the_tai_khoan", "created_date", "updated_date",
]
TERMINAL_COLUMNS = [
    "terminal_id", "ten_merchant", "master_mc", "ma_ten_terminal", "mid", "tid",
    "terminal_name", "created_date", "updated_date",
]


def _stamp(as_of: datetime | None):
    return F.lit(as_of or datetime.now()).cast("timestamp")


def build_customer_dim(bronze: DataFrame, existing: DataFrame | None = None, as_of: datetime | None = None) -> DataFrame:
    """One customer per (phone, issuer, account) after `nan` became NULL.

    Attributes come from the key's line with the lowest raw payer name (NULL
    first, `nan` ranked as text), ties by account type NULL first; `nan` in the
    survivor then becomes NULL.  `so_dien_thoai_moi` carries the phone in the
    10-digit plan.  The old and new forms of one number are two customers.
    """
    keyed = bronze.select(
        *[nan_to_null(k).alias(k) for k in CUSTOMER_KEY],
        F.struct("ten_kh_thanh_toan", "loai_the_tai_khoan").alias("_attrs"),
    )
    # min over the struct is partial-aggregated, so a hot key (walk-in payers
    # share one key per issuer) is combined map-side before the shuffle.
    members = keyed.groupBy(*CUSTOMER_KEY).agg(F.min("_attrs").alias("_attrs"))
    fresh = extend_surrogate_keys(members, existing, CUSTOMER_KEY, "user_id")
    stamp = _stamp(as_of)
    added = fresh.select(
        "user_id",
        nan_to_null("_attrs.ten_kh_thanh_toan").alias("ten_kh_thanh_toan"),
        "so_dien_thoai",
        migrate_phone("so_dien_thoai").alias("so_dien_thoai_moi"),
        "don_vi_tt",
        "so_tai_khoan",
        nan_to_null("_attrs.loai_the_tai_khoan").alias("loai_the_tai_khoan"),
        stamp.alias("created_date"),
        stamp.alias("updated_date"),
    )
    if existing is None:
        return added
    return existing.select(*CUSTOMER_COLUMNS).unionByName(added)


def build_terminal_dim(bronze: DataFrame, existing: DataFrame | None = None, as_of: datetime | None = None) -> DataFrame:
    """One terminal per (merchant name, master code, label); lines without a label are skipped.

    The label `MID_TID - Name` is split into `mid`, `tid` and `terminal_name`.
    """
    keys = bronze.select(*[nan_to_null(k).alias(k) for k in TERMINAL_KEY]).filter(
        F.col("ma_ten_terminal").isNotNull()
    )
    members = keys.distinct()
    fresh = extend_surrogate_keys(members, existing, TERMINAL_KEY, "terminal_id")
    stamp = _stamp(as_of)
    label = F.col("ma_ten_terminal")
    added = fresh.select(
        "terminal_id",
        *TERMINAL_KEY,
        terminal_mid(label).alias("mid"),
        terminal_tid(label).alias("tid"),
        terminal_name(label).alias("terminal_name"),
        stamp.alias("created_date"),
        stamp.alias("updated_date"),
    )
    if existing is None:
        return added
    return existing.select(*TERMINAL_COLUMNS).unionByName(added)


def build_merchant_dim(terminals: DataFrame, registry: DataFrame) -> DataFrame:
    """One merchant per (mid, display name) among terminals with a usable mid.

    `merchant_name` is the lowest registry name listed under exactly that mid.
    A renamed merchant keeps one row per display name.
    """
    pairs = terminals.filter(is_valid_key("mid", ["nan", ""])).select("mid", "ten_merchant").distinct()
    numbered = number_rows(pairs, ["mid", "ten_merchant"], "merchant_id")
    names = (
        registry.filter(F.col("merchant_name").isNotNull())
        .groupBy(F.col("merchant_code").alias("_code"))
        .agg(F.min("merchant_name").alias("merchant_name"))
    )
    return numbered.join(names, numbered["mid"] == names["_code"], "left").select(
        "merchant_id", "mid", "ten_merchant", "merchant_name"
    )


def build_master_merchant_dim(terminals: DataFrame) -> DataFrame:
    """Master merchant codes carried by terminals, numbered in code order."""
    codes = terminals.filter(is_valid_key("master_mc", ["", "nan"])).select("master_mc").distinct()
    return number_rows(codes, ["master_mc"], "master_merchant_id")


def build_issuer_dim(bronze: DataFrame) -> DataFrame:
    """Issuers on bronze lines, numbered in name order; `X`, `x` and `X ` differ."""
    names = bronze.filter(is_valid_key("don_vi_tt", ["", "nan"])).select(F.col("don_vi_tt").alias("issuer_name")).distinct()
    return number_rows(names, ["issuer_name"], "issuer_id")
