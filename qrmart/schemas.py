"""Column layout of the export files, the landing table and bronze.

The export workbooks carry Vietnamese headers.  Each header maps to a
snake-case column name; the landing table gives every text column a maximum
length in characters and types the ordinal, the amounts, the exchange rate and
the payment time.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT = "text"
COUNT = "count"
AMOUNT = "amount"
RATE = "rate"
TIME = "time"

# Export header, column name, kind and landing length (characters) of every
# export column, in file order.  Headers and lengths are those of the export
# layout and its landing table.
EXPORT_LAYOUT: list[tuple[str, str, str, int | None]] = [
    ("STT", "stt", COUNT, None),
    ("Mã GD", "ma_gd", TEXT, 12),
    ("Mã thanh toán", "ma_thanh_toan", TEXT, 50),
    ("Mã đơn hàng", "ma_don_hang", TEXT, 16),
    ("Số hóa đơn", "so_hoa_don", TEXT, 50),
    ("Tên Merchant", "ten_merchant", TEXT, 150),
    ("Master MC", "master_mc", TEXT, 16),
    ("Mã - Tên Terminal", "ma_ten_terminal", TEXT, 70),
    ("Đơn vị TT", "don_vi_tt", TEXT, 20),
    ("Kênh thanh toán", "kenh_thanh_toan", TEXT, 16),
    ("Phương thức thanh toán", "phuong_thuc_thanh_toan", TEXT, 30),
    ("Tên KH thanh toán", "ten_kh_thanh_toan", TEXT, 100),
    ("Số điện thoại", "so_dien_thoai", TEXT, 16),
    ("Số tài khoản", "so_tai_khoan", TEXT, 30),
    ("Loại thẻ/tài khoản", "loai_the_tai_khoan", TEXT, 22),
    ("Số tiền trước km", "so_tien_truoc_km", AMOUNT, None),
    ("Số tiền sau km", "so_tien_sau_km", AMOUNT, None),
    ("Số tiền trước km (ngoại tệ)", "so_tien_truoc_km_ngoai_te", AMOUNT, None),
    ("Số tiền sau km (ngoại tệ)", "so_tien_sau_km_ngoai_te", AMOUNT, None),
    ("Tổ chức tài trợ km", "to_chuc_tai_tro_km", TEXT, 16),
    ("Tỷ giá", "ty_gia", RATE, None),
    ("Loại ngoại tệ", "loai_ngoai_te", TEXT, 5),
    ("Thời gian thanh toán", "thoi_gian_thanh_toan", TIME, None),
    ("Trạng thái", "trang_thai", TEXT, 16),
    ("Số trace phase 2", "so_trace_phase_2", TEXT, 35),
    ("Phase 2 code", "phase_2_code", TEXT, 12),
    ("Số trace phase 3", "so_trace_phase_3", TEXT, 12),
    ("Phase 3 code", "phase_3_code", TEXT, 5),
    ("Số trace phase 4", "so_trace_phase_4", TEXT, 30),
    ("Phase 4 code", "phase_4_code", TEXT, 5),
    ("Mã phê duyệt", "ma_phe_duyet", TEXT, 8),
    ("MCC nội địa", "mcc_noi_dia", TEXT, 8),
    ("MCC quốc tế", "mcc_quoc_te", TEXT, 8),
    ("Số tiền TIP", "so_tien_tip", AMOUNT, None),
    ("Hình thức thẻ", "hinh_thuc_the", TEXT, 10),
]

# The loader adds the workbook's base name; the landing table holds 55 characters.
SOURCE_FILE = "source_file"
SOURCE_FILE_LENGTH = 55

HEADER_TO_COLUMN: dict[str, str] = {h: c for h, c, _, _ in EXPORT_LAYOUT}
LINE_COLUMNS: list[str] = [c for _, c, _, _ in EXPORT_LAYOUT] + [SOURCE_FILE]
KIND: dict[str, str] = {c: k for _, c, k, _ in EXPORT_LAYOUT} | {SOURCE_FILE: TEXT}
TEXT_LENGTH: dict[str, int] = {c: n for _, c, k, n in EXPORT_LAYOUT if k == TEXT} | {
    SOURCE_FILE: SOURCE_FILE_LENGTH
}
TEXT_COLUMNS: list[str] = [c for c in LINE_COLUMNS if KIND[c] == TEXT]
AMOUNT_COLUMNS: list[str] = [c for c in LINE_COLUMNS if KIND[c] == AMOUNT]

AMOUNT_TYPE = T.DecimalType(18, 2)
RATE_TYPE = T.DecimalType(18, 4)

# All-text schema of one export line, used when reading export files.
LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LINE_COLUMNS])
EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h, _, _, _ in EXPORT_LAYOUT])


def bronze_type(column: str) -> T.DataType:
    kind = KIND[column]
    if kind == COUNT:
        return T.LongType()
    if kind == AMOUNT:
        return AMOUNT_TYPE
    if kind == RATE:
        return RATE_TYPE
    if kind == TIME:
        return T.TimestampNTZType()
    return T.StringType()


BRONZE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(c, bronze_type(c)) for c in LINE_COLUMNS]
)

# Silver keeps 34 data columns: the line without its ordinal and file name.
SILVER_DATA_COLUMNS: list[str] = [c for c in LINE_COLUMNS if c not in ("stt", SOURCE_FILE)]
# Amounts that silver truncates to whole numbers.
SILVER_WHOLE_AMOUNTS = [
    "so_tien_truoc_km",
    "so_tien_sau_km",
    "so_tien_truoc_km_ngoai_te",
    "so_tien_sau_km_ngoai_te",
]
SILVER_KEYS = ["user_id", "terminal_id", "issuer_id", "merchant_id", "master_merchant_id"]

# Gold column names and the silver column each one publishes.
GOLD_RENAMES: list[tuple[str, str]] = [
    ("txn_id", "ma_gd"),
    ("merchant", "ten_merchant"),
    ("master_merchant", "master_mc"),
    ("terminal", "ma_ten_terminal"),
    ("payment_method", "kenh_thanh_toan"),
    ("user_name", "ten_kh_thanh_toan"),
    ("phone", "so_dien_thoai"),
    ("issuer", "don_vi_tt"),
    ("account_number", "so_tai_khoan"),
    ("account_type", "loai_the_tai_khoan"),
    ("org_amount", "so_tien_truoc_km"),
    ("final_amount", "so_tien_sau_km"),
]
