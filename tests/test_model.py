"""Dimensions, keys and the silver fact on small hand-made export lines.

The lines are made up for the test; phones, accounts and names are invented.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from qrmart import schemas as S
from qrmart.plans.model import PaymentModel

AS_OF = datetime(2024, 1, 1)


def lines(spark, rows):
    full = []
    for i, r in enumerate(rows):
        rec = dict.fromkeys(S.LINE_COLUMNS)
        rec.update({"stt": str(i + 1), "ma_gd": f"{100000000000 + i}", "source_file": "GD_QR_20240101_000.xlsx",
                    "thoi_gian_thanh_toan": "01/01/2024 10:00:00", "so_tien_truoc_km": "1000",
                    "so_tien_sau_km": "1000"})
        rec.update(r)
        full.append(tuple(rec[c] for c in S.LINE_COLUMNS))
    return spark.createDataFrame(full, S.LINE_SCHEMA)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def model(spark, rows, registry=None, mcc=None, **kw):
    reg = registry if registry is not None else empty(spark, "merchant_code string, merchant_name string")
    ref = mcc if mcc is not None else empty(spark, "mcc_original string")
    return PaymentModel(lines(spark, rows), reg, ref, as_of=AS_OF, **kw)


def test_customer_attributes_pick_lowest_raw_name(spark):
    m = model(spark, [
        {"so_dien_thoai": "0901", "don_vi_tt": "B1", "so_tai_khoan": "A1", "ten_kh_thanh_toan": "B"},
        {"so_dien_thoai": "0901", "don_vi_tt": "B1", "so_tai_khoan": "A1", "ten_kh_thanh_toan": "A"},
        {"so_dien_thoai": "0901", "don_vi_tt": "B1", "so_tai_khoan": "A1", "ten_kh_thanh_toan": None},
        {"so_dien_thoai": "0902", "don_vi_tt": "B1", "so_tai_khoan": "A1", "ten_kh_thanh_toan": "B"},
        {"so_dien_thoai": "0902", "don_vi_tt": "B1", "so_tai_khoan": "A1", "ten_kh_thanh_toan": "nan"},
    ])
    got = {r["so_dien_thoai"]: r["ten_kh_thanh_toan"] for r in m.customers.collect()}
    assert got == {"0901": None, "0902": "B"}


def test_keys_compare_column_by_column(spark):
    m = model(spark, [
        {"so_dien_thoai": "01", "don_vi_tt": "2A", "so_tai_khoan": "x"},
        {"so_dien_thoai": "012", "don_vi_tt": "A", "so_tai_khoan": "x"},
    ])
    assert m.customers.count() == 2
    assert m.silver.select("user_id").distinct().count() == 2


def test_customer_ids_follow_key_order_nulls_first(spark):
    m = model(spark, [
        {"so_dien_thoai": "0903", "don_vi_tt": "B", "so_tai_khoan": "nan"},
        {"so_dien_thoai": None, "don_vi_tt": "B", "so_tai_khoan": "A"},
        {"so_dien_thoai": "0903", "don_vi_tt": "B", "so_tai_khoan": "A"},
    ])
    rows = sorted(m.customers.collect(), key=lambda r: r["user_id"])
    assert [(r["so_dien_thoai"], r["so_tai_khoan"]) for r in rows] == [(None, "A"), ("0903", None), ("0903", "A")]


def test_replayed_batch_adds_no_customer_and_keeps_ids(spark):
    first = model(spark, [{"so_dien_thoai": "0905", "don_vi_tt": "B", "so_tai_khoan": "A"}])
    users = first.customers.checkpoint()
    again = model(spark, [{"so_dien_thoai": "0905", "don_vi_tt": "B", "so_tai_khoan": "A"},
                          {"so_dien_thoai": "0904", "don_vi_tt": "B", "so_tai_khoan": "A"}],
                  existing_customers=users)
    rows = {r["so_dien_thoai"]: r["user_id"] for r in again.customers.collect()}
    assert rows == {"0905": 1, "0904": 2}


def test_terminal_lookup_reads_null_as_empty(spark):
    m = model(spark, [
        {"ten_merchant": "S", "master_mc": None, "ma_ten_terminal": "M1_T1 - A"},
        {"ten_merchant": "S", "master_mc": "", "ma_ten_terminal": "M1_T1 - A"},
        {"ten_merchant": None, "master_mc": "X", "ma_ten_terminal": "M2_T1 - A"},
    ])
    silver = m.silver.orderBy("ma_gd").collect()
    assert silver[0]["terminal_id"] == silver[1]["terminal_id"] is not None
    assert silver[2]["terminal_id"] is None  # terminals without a merchant name take no part


def test_renamed_merchant_takes_lowest_id(spark):
    registry = spark.createDataFrame([("M1", "Official"), ("M1", None)], "merchant_code string, merchant_name string")
    m = model(spark, [
        {"ten_merchant": "OLD NAME", "ma_ten_terminal": "M1_T1 - A"},
        {"ten_merchant": "NEW NAME", "ma_ten_terminal": "M1_T2 - A"},
    ], registry=registry)
    merchants = m.merchants_base.orderBy("merchant_id").collect()
    assert [(r["ten_merchant"], r["merchant_name"]) for r in merchants] == [("NEW NAME", "Official"),
                                                                           ("OLD NAME", "Official")]
    assert {r["merchant_id"] for r in m.silver.collect()} == {1}


def test_silver_keeps_every_line_and_cleans(spark):
    rows = [{"so_dien_thoai": "nan", "don_vi_tt": "nan", "so_tien_truoc_km": "12.99",
             "so_tien_sau_km": "-12.99", "ma_gd": "x"}] * 3 + [{"ma_gd": "999999999999"}]
    m = model(spark, rows)
    silver = m.silver.orderBy(F.col("ma_gd").asc_nulls_first()).collect()
    assert len(silver) == 4
    assert silver[0]["ma_gd"] is None and silver[0]["so_tien_truoc_km"] == 12 and silver[0]["so_tien_sau_km"] == -12
    assert silver[0]["so_dien_thoai"] is None and silver[3]["ma_gd"] == 999999999999
    assert silver[0]["year"] == 2024 and silver[0]["month"] == "01"


def test_rejected_lines_leave_the_rest(spark):
    m = model(spark, [{"ma_gd": "1234567890123"}, {"ma_gd": "123456789012.0"}, {}])
    assert m.bronze_lines.count() == 2
    assert [r["reject_reasons"] for r in m.rejects.collect()] == [["too_long:ma_gd"]]


def test_issuer_names_compare_exactly(spark):
    m = model(spark, [{"don_vi_tt": "X"}, {"don_vi_tt": "x"}, {"don_vi_tt": "X "}, {"don_vi_tt": "nan"},
                      {"don_vi_tt": ""}])
    assert [r["issuer_name"] for r in m.issuers.orderBy("issuer_id").collect()] == ["X", "X ", "x"]


def test_category_names_by_prefix(spark):
    mcc = spark.createDataFrame([("5812-Food",), ("581209-B",)], "mcc_original string")
    m = model(spark, [{"mcc_noi_dia": "581201"}, {"mcc_noi_dia": "9999"}, {"mcc_noi_dia": "3"}], mcc=mcc)
    got = {r["mcc"]: r["mcc_name"] for r in m.categories.collect()}
    assert got == {"5812": "Food", "581209": "B", "581201": "Food", "9999": None}


def test_gold_drops_clock_faults(spark):
    m = model(spark, [{"thoi_gian_thanh_toan": "01/01/2006 00:00:00"}, {"thoi_gian_thanh_toan": None}, {}])
    gold = m.gold.collect()
    assert len(gold) == 1 and gold[0]["payment_date"].year == 2024 and gold[0]["promotion_amount"] == 0


def test_build_keeps_every_line_when_copies_and_one_phone_dominate(spark):
    copy = {"stt": "1", "ma_gd": "100000000001", "so_dien_thoai": "0901", "don_vi_tt": "B1", "so_tai_khoan": "A1"}
    rows = [dict(copy) for _ in range(300)]
    for i in range(600):
        rows.append({"stt": str(i + 2), "ma_gd": f"{200000000000 + i}",
                     "so_dien_thoai": "0902" if i % 2 else f"09{i:06d}", "don_vi_tt": "B1", "so_tai_khoan": "A2"})
    m = model(spark, rows)
    bronze = m.bronze.select("id", "stt", "ma_gd").collect()
    assert sorted(r["id"] for r in bronze) == list(range(1, 901))
    assert {r["id"] for r in bronze if r["stt"] == 1} == set(range(1, 301))
    silver = m.silver
    assert silver.count() == 900
    assert silver.filter(F.col("user_id").isNull()).count() == 0
    assert silver.filter(F.col("ma_gd") == 100000000001).select("user_id").distinct().count() == 1
    assert silver.filter(F.col("so_dien_thoai") == "0902").select("user_id").distinct().count() == 1


def test_some_columns_of_the_facts_need_no_stored_fact(spark):
    rows = [{"ten_merchant": "M1", "ma_ten_terminal": f"10000000000{i % 2}_T1 - Q", "don_vi_tt": "B1", "so_dien_thoai": f"090{i}"} for i in range(4)]
    rows += [{"thoi_gian_thanh_toan": "01/01/2006 10:00:00"}, {"thoi_gian_thanh_toan": None}]
    m = model(spark, rows)
    keys, days = m.silver_columns(*S.SILVER_KEYS), m.gold_columns("merchant_id", "payment_date")
    assert "silver" not in m.__dict__ and keys.columns == S.SILVER_KEYS
    for narrow, whole in ((keys, m.silver), (days, m.gold)):
        assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.select(*narrow.columns).collect()))
    assert keys.count() == 6 and days.count() == 4
    assert m.gold_columns("merchant_id").count() == 4
