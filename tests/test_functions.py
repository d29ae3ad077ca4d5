"""Cell cleaning, time parsing, phone migration and label parsing on hand-made values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from qrmart.functions.cells import clean_cell, nan_to_null, parse_day_first_time, strip_float_suffix, to_decimal, to_whole
from qrmart.functions.labels import mcc_code, mcc_name, is_mcc_label, terminal_mid, terminal_name, terminal_tid
from qrmart.functions.phones import OLD_TO_NEW_PREFIX, migrate_phone, normalise_phone
from qrmart.schemas import AMOUNT_TYPE


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_float_suffix(spark):
    assert one_column(spark, ["123.0", "1.00", "Shop 2.0", None, ".0", "x.0.0"], strip_float_suffix) == [
        "123", "1.00", "Shop 2", None, "", "x.0"]


def test_a_cell_is_emptied_before_its_suffix_goes(spark):
    cells = ["", "-", ".0", "7.0", "-.0", "nan", None]
    assert one_column(spark, cells, clean_cell) == [None, "-", "", "7", "-", "nan", None]
    assert one_column(spark, cells, lambda c: clean_cell(c, ["-", "nan"])) == ["", None, "", "7", "-", None, None]
    assert one_column(spark, cells, lambda c: clean_cell(c, [])) == ["", "-", "", "7", "-", "nan", None]


def test_nan_is_null_only_when_exact(spark):
    assert one_column(spark, ["nan", "NaN", "", "nan "], nan_to_null) == [None, "NaN", "", "nan "]


def test_day_first_times(spark):
    values = ["01/02/2023 03:04:05", "1/2/2023 3:04:05", "1/2/2023 3:4:5", "31/02/2023 03:04:05", "nan", None,
              "2023-03-05 09:04:05", "01/01/2006 00:00:00", "01/02/2023 24:00:00", "01/02/2023 03:04:60",
              "01/02/23 03:04:05", "01/02/2023  03:04:05"]
    got = one_column(spark, values, parse_day_first_time)
    feb1 = dt.datetime(2023, 2, 1, 3, 4, 5)
    assert got == [feb1, feb1, feb1, None, None, None, None, dt.datetime(2006, 1, 1), None, None, None, feb1]


def test_lenient_numbers(spark):
    amounts = one_column(spark, ["1e3", "1,000", "nan", None, "000125", "125000.0", "-12.5", " 7 "],
                         lambda c: to_decimal(c, AMOUNT_TYPE))
    assert amounts == [Decimal("1000.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("125.00"),
                       Decimal("125000.00"), Decimal("-12.50"), Decimal("7.00")]
    assert one_column(spark, ["17", "17.9", "x", None, "1e3"], to_whole) == [17, 17, 0, 0, 1000]


def test_every_old_prefix_migrates(spark):
    olds = list(OLD_TO_NEW_PREFIX)
    got = one_column(spark, [o + "0000001" for o in olds], migrate_phone)
    assert got == [OLD_TO_NEW_PREFIX[o] + "0000001" for o in olds]
    assert len(OLD_TO_NEW_PREFIX) == 21


def test_phone_cases(spark):
    got = one_column(spark, ["01200000001", "0120", "0900000001", "+841200000001", None], migrate_phone)
    assert got == ["0700000001", "070", "0900000001", "+841200000001", None]
    assert one_column(spark, ["+841200000001", "+84900000001", None], normalise_phone) == [
        "0700000001", "0900000001", None]


def test_terminal_labels(spark):
    cases = {
        "000000000001_TEST31 - Test Terminal": ("000000000001", "TEST31", "Test Terminal"),
        "M1_T1": ("M1", "T1", None),
        "M1_T_2 - A - B": ("M1", "T_2", "A - B"),
        "KIOSK - Lobby": (None, None, "Lobby"),
        "A - B_C": ("A - B", "", "B_C"),
        "_T1 - X": ("", "T1", "X"),
        "PLAIN": (None, None, None),
        "M9_T9 -   padded  ": ("M9", "T9", "padded"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", terminal_mid("v").alias("m"), terminal_tid("v").alias("t"), terminal_name("v").alias("n"))
    for r in df.collect():
        assert (r["m"], r["t"], r["n"]) == cases[r["v"]], r["v"]


def test_mcc_labels(spark):
    df = spark.createDataFrame([(v,) for v in ["5812-Food", "5803-Drive-in", "5804-", "5816", "nan", None]], "v string")
    rows = df.filter(is_mcc_label("v")).select(mcc_code("v"), mcc_name("v")).collect()
    assert [tuple(r) for r in rows] == [("5812", "Food"), ("5803", "Drive"), ("5804", "")]
