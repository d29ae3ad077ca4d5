"""The star schema and its reports in plain SQL (DuckDB dialect).

These statements restate, independently of the DataFrame code, what each job
returns over the input tables registered as views under their own names
(`qr_txn_raw`, `merchant_registry`, `mcc_reference`, `fraud_reports`).  Tests
run them in DuckDB and compare the results with the Spark jobs.  Columns that
carry the run time (`created_date`, `updated_date`, `ingestion_date`) are left
out, since they depend on when a job ran.
"""

from __future__ import annotations

from qrmart import schemas as S
from qrmart.functions.phones import OLD_TO_NEW_PREFIX

_DAY_FIRST = (
    r"^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/(1[0-2]|0[1-9]|[1-9])/([0-9]{4})\s+"
    r"(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$"
)


def _clean(c: str) -> str:
    v = f"NULLIF({c}, '')"
    return f"CASE WHEN suffix({v}, '.0') THEN left({v}, length({v}) - 2) ELSE {v} END AS {c}"


def _number(c: str, dtype: str) -> str:
    return (f"COALESCE(TRY_CAST({c} AS {dtype}), TRY_CAST(TRY_CAST({c} AS DOUBLE) AS {dtype}), "
            f"CAST(0 AS {dtype}))")


def _typed(c: str) -> str:
    kind = S.KIND[c]
    if kind == S.COUNT:
        d = f"COALESCE(TRY_CAST({c} AS DECIMAL(38,6)), TRY_CAST(TRY_CAST({c} AS DOUBLE) AS DECIMAL(38,6)))"
        return f"COALESCE(TRY_CAST(trunc({d}) AS BIGINT), 0) AS {c}"
    if kind == S.AMOUNT:
        return f"{_number(c, 'DECIMAL(18,2)')} AS {c}"
    if kind == S.RATE:
        return f"{_number(c, 'DECIMAL(18,4)')} AS {c}"
    if kind == S.TIME:
        p = _DAY_FIRST
        parts = [f"CAST(trim(regexp_extract({c}, '{p}', {i})) AS INTEGER)" for i in (3, 2, 1, 4, 5, 6)]
        ts = f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {', '.join(parts)}) AS TIMESTAMP)"
        return f"CASE WHEN regexp_full_match(coalesce({c}, ''), '{p}') AND {parts[0]} >= 1 THEN {ts} END AS {c}"
    return c


def _migrate(c: str) -> str:
    arms = " ".join(f"WHEN '{old}' THEN '{new}' || substr({c}, 5)" for old, new in OLD_TO_NEW_PREFIX.items())
    return f"CASE left({c}, 4) {arms} ELSE {c} END"


# Every line column but the ordinal and the file: what repeated lines of one transaction must agree on.
_COMPARED = ", ".join(c for c in S.LINE_COLUMNS if c not in ("stt", S.SOURCE_FILE))
_FITS = " AND ".join(f"(length({c}) <= {n} OR {c} IS NULL)" for c, n in S.TEXT_LENGTH.items())
_ORDER_REST = ", ".join(f"{c} NULLS FIRST" for c in S.LINE_COLUMNS if c not in ("stt", S.SOURCE_FILE))
_SILVER_TEXT = ", ".join(
    "TRY_CAST(ma_gd AS BIGINT) AS ma_gd" if c == "ma_gd"
    else f"TRY_CAST(trunc({c}) AS BIGINT) AS {c}" if c in S.SILVER_WHOLE_AMOUNTS
    else f"NULLIF({c}, 'nan') AS {c}" if S.KIND[c] == S.TEXT
    else c
    for c in S.SILVER_DATA_COLUMNS
)
_L = "ma_ten_terminal"

# Bronze, the six dimensions, silver and gold as a chain of named subqueries.
STAR_SCHEMA_CTES = f"""
WITH cells AS (
  SELECT {', '.join(_clean(c) for c in S.LINE_COLUMNS)} FROM qr_txn_raw
),
rejects AS (SELECT * FROM cells WHERE NOT ({_FITS})),
bronze_lines AS (
  SELECT {', '.join(_typed(c) for c in S.LINE_COLUMNS)} FROM cells WHERE {_FITS}
),
bronze AS (
  SELECT row_number() OVER (ORDER BY source_file NULLS FIRST, stt NULLS FIRST, {_ORDER_REST}) AS id, *
  FROM bronze_lines
),
ckeys AS (
  SELECT NULLIF(so_dien_thoai, 'nan') AS p, NULLIF(don_vi_tt, 'nan') AS i, NULLIF(so_tai_khoan, 'nan') AS a,
         ten_kh_thanh_toan AS n, loai_the_tai_khoan AS t
  FROM bronze_lines
),
cpick AS (
  SELECT *, row_number() OVER (PARTITION BY p, i, a ORDER BY n NULLS FIRST, t NULLS FIRST) AS rk FROM ckeys
),
customers AS (
  SELECT row_number() OVER (ORDER BY p NULLS FIRST, i NULLS FIRST, a NULLS FIRST) AS user_id,
         NULLIF(n, 'nan') AS ten_kh_thanh_toan, p AS so_dien_thoai, {_migrate('p')} AS so_dien_thoai_moi,
         i AS don_vi_tt, a AS so_tai_khoan, NULLIF(t, 'nan') AS loai_the_tai_khoan
  FROM cpick WHERE rk = 1
),
tkeys AS (
  SELECT DISTINCT NULLIF(ten_merchant, 'nan') AS ten_merchant, NULLIF(master_mc, 'nan') AS master_mc,
         NULLIF({_L}, 'nan') AS {_L}
  FROM bronze_lines WHERE NULLIF({_L}, 'nan') IS NOT NULL
),
terminals AS (
  SELECT row_number() OVER (ORDER BY ten_merchant NULLS FIRST, master_mc NULLS FIRST, {_L} NULLS FIRST)
           AS terminal_id,
         ten_merchant, master_mc, {_L},
         CASE WHEN strpos({_L}, '_') > 0 THEN substr({_L}, 1, strpos({_L}, '_') - 1) END AS mid,
         CASE WHEN strpos({_L}, '_') = 0 THEN NULL
              WHEN strpos({_L}, ' - ') = 0 THEN substr({_L}, strpos({_L}, '_') + 1)
              WHEN strpos({_L}, ' - ') < strpos({_L}, '_') THEN ''
              ELSE substr({_L}, strpos({_L}, '_') + 1, strpos({_L}, ' - ') - strpos({_L}, '_') - 1) END AS tid,
         CASE WHEN strpos({_L}, ' - ') > 0 THEN trim(substr({_L}, strpos({_L}, ' - ') + 3), ' ') END
           AS terminal_name
  FROM tkeys
),
issuers AS (
  SELECT row_number() OVER (ORDER BY issuer_name) AS issuer_id, issuer_name
  FROM (SELECT DISTINCT don_vi_tt AS issuer_name FROM bronze_lines
        WHERE don_vi_tt IS NOT NULL AND don_vi_tt NOT IN ('', 'nan'))
),
masters AS (
  SELECT row_number() OVER (ORDER BY master_mc) AS master_merchant_id, master_mc
  FROM (SELECT DISTINCT master_mc FROM terminals WHERE master_mc IS NOT NULL AND master_mc NOT IN ('', 'nan'))
),
merchant_pairs AS (
  SELECT DISTINCT mid, ten_merchant FROM terminals WHERE mid IS NOT NULL AND mid NOT IN ('nan', '')
),
registry_names AS (
  SELECT merchant_code, min(merchant_name) AS merchant_name FROM merchant_registry
  WHERE merchant_name IS NOT NULL GROUP BY merchant_code
),
merchants_base AS (
  SELECT row_number() OVER (ORDER BY mp.mid NULLS FIRST, mp.ten_merchant NULLS FIRST) AS merchant_id,
         mp.mid, mp.ten_merchant, r.merchant_name
  FROM merchant_pairs mp LEFT JOIN registry_names r ON r.merchant_code = mp.mid
),
user_ids AS (
  SELECT so_dien_thoai AS k1, don_vi_tt AS k2, so_tai_khoan AS k3, max(user_id) AS user_id
  FROM customers GROUP BY 1, 2, 3
),
terminal_ids AS (
  SELECT coalesce(ten_merchant, '') AS k1, coalesce({_L}, '') AS k2, coalesce(master_mc, '') AS k3,
         arg_min(terminal_id, terminal_id) AS terminal_id, arg_min(mid, terminal_id) AS mid
  FROM terminals WHERE ten_merchant IS NOT NULL AND {_L} IS NOT NULL GROUP BY 1, 2, 3
),
mid_merchants AS (SELECT mid, min(merchant_id) AS merchant_id FROM merchants_base GROUP BY mid),
fact_clean AS (SELECT {_SILVER_TEXT} FROM bronze_lines),
silver AS (
  SELECT f.*, u.user_id, t.terminal_id, i.issuer_id, mm.merchant_id, m.master_merchant_id,
         CAST(year(f.thoi_gian_thanh_toan) AS INTEGER) AS year, strftime(f.thoi_gian_thanh_toan, '%m') AS month
  FROM fact_clean f
  LEFT JOIN user_ids u ON u.k1 IS NOT DISTINCT FROM f.so_dien_thoai AND u.k2 IS NOT DISTINCT FROM f.don_vi_tt
                      AND u.k3 IS NOT DISTINCT FROM f.so_tai_khoan
  LEFT JOIN terminal_ids t ON t.k1 = coalesce(f.ten_merchant, '') AND t.k2 = coalesce(f.{_L}, '')
                          AND t.k3 = coalesce(f.master_mc, '')
  LEFT JOIN mid_merchants mm ON mm.mid = t.mid
  LEFT JOIN issuers i ON i.issuer_name = f.don_vi_tt
  LEFT JOIN masters m ON m.master_mc = f.master_mc
),
merchant_codes AS (
  SELECT merchant_id, min(mcc_noi_dia) AS mcc_noi_dia, min(mcc_quoc_te) AS mcc_quoc_te
  FROM silver WHERE merchant_id IS NOT NULL GROUP BY merchant_id
),
merchants AS (
  SELECT b.merchant_id, b.mid, b.ten_merchant, b.merchant_name, c.mcc_noi_dia, c.mcc_quoc_te
  FROM merchants_base b LEFT JOIN merchant_codes c ON c.merchant_id = b.merchant_id
),
listed AS (
  SELECT split_part(mcc_original, '-', 1) AS mcc, split_part(mcc_original, '-', 2) AS mcc_name
  FROM mcc_reference WHERE mcc_original IS NOT NULL AND mcc_original <> 'nan' AND strpos(mcc_original, '-') > 0
),
missing AS (
  SELECT DISTINCT mcc_noi_dia AS mcc FROM silver
  WHERE mcc_noi_dia IS NOT NULL AND mcc_noi_dia NOT IN ('', '3')
    AND mcc_noi_dia NOT IN (SELECT mcc FROM listed)
),
codes AS (SELECT mcc, mcc_name FROM listed UNION ALL SELECT mcc, NULL FROM missing),
prefix_names AS (
  SELECT left(mcc, 4) AS prefix, arg_min(mcc_name, (mcc, mcc_name)) AS mcc_name
  FROM codes WHERE mcc_name IS NOT NULL GROUP BY 1
),
categories AS (
  SELECT c.mcc, coalesce(c.mcc_name, p.mcc_name) AS mcc_name FROM codes c LEFT JOIN prefix_names p
  ON p.prefix = left(c.mcc, 4)
),
gold AS (
  SELECT ma_gd AS txn_id, ten_merchant AS merchant, master_mc AS master_merchant, {_L} AS terminal,
         kenh_thanh_toan AS payment_method, ten_kh_thanh_toan AS user_name, so_dien_thoai AS phone,
         don_vi_tt AS issuer, so_tai_khoan AS account_number, loai_the_tai_khoan AS account_type,
         so_tien_truoc_km AS org_amount, so_tien_sau_km AS final_amount,
         so_tien_truoc_km - so_tien_sau_km AS promotion_amount, thoi_gian_thanh_toan AS payment_time,
         CAST(thoi_gian_thanh_toan AS DATE) AS payment_date, year, month, trang_thai AS payment_status,
         mcc_noi_dia AS domestic_mcc, mcc_quoc_te AS int_mcc,
         user_id, terminal_id, issuer_id, merchant_id, master_merchant_id
  FROM silver WHERE year IS NOT NULL AND year <> 2006
)
"""

_SILVER_OUT = ", ".join(S.SILVER_DATA_COLUMNS) + (
    ", user_id, terminal_id, issuer_id, merchant_id, master_merchant_id, year, month"
)

# Final statements per job, each reading the chain above.
REPORTS: dict[str, str] = {
    "bronze": "SELECT * FROM bronze",
    "customers": "SELECT * FROM customers",
    "terminals": "SELECT * FROM terminals",
    "merchants_base": "SELECT * FROM merchants_base",
    "masters": "SELECT * FROM masters",
    "issuers": "SELECT * FROM issuers",
    "silver": f"SELECT {_SILVER_OUT} FROM silver",
    "merchants": "SELECT * FROM merchants",
    "categories": "SELECT * FROM categories",
    "gold": "SELECT * FROM gold",
    "transactions_per_issuer": """
        SELECT i.issuer_id, i.issuer_name, CAST(count(s.don_vi_tt) AS BIGINT) AS transaction_count
        FROM issuers i LEFT JOIN silver s ON s.don_vi_tt = i.issuer_name
        GROUP BY 1, 2 ORDER BY transaction_count DESC, issuer_id LIMIT 5""",
    "unnamed_merchants": """
        SELECT count(*) AS merchants_without_names, count(DISTINCT mid) AS unique_mids_without_names
        FROM merchants_base WHERE merchant_name IS NULL""",
    "mcc_coverage": """
        SELECT count(*) AS total_mcc_codes, count(mcc_name) AS codes_with_names,
               count(*) - count(mcc_name) AS codes_without_names,
               CAST(count(mcc_name) AS DOUBLE) * 100.0 / NULLIF(count(*), 0) AS enrichment_percentage
        FROM categories""",
    "foreign_key_coverage": """
        SELECT count(*) AS total_transactions, count(user_id) AS transactions_with_user_id,
               count(terminal_id) AS transactions_with_terminal_id, count(issuer_id) AS transactions_with_issuer_id,
               count(merchant_id) AS transactions_with_merchant_id,
               count(master_merchant_id) AS transactions_with_master_merchant_id
        FROM silver""",
    "orphan_terminals": """
        SELECT count(*) AS terminals_without_merchants FROM terminals t
        WHERE t.mid IS NULL OR NOT EXISTS (SELECT 1 FROM merchants_base m WHERE m.mid = t.mid)""",
    "terminals_per_merchant": """
        SELECT m.merchant_id, m.mid, m.ten_merchant, count(t.terminal_id) AS terminal_count
        FROM merchants_base m LEFT JOIN terminals t ON t.mid = m.mid
        GROUP BY 1, 2, 3 ORDER BY terminal_count DESC, merchant_id LIMIT 10""",
    "terminals_per_master": """
        SELECT m.master_merchant_id, m.master_mc, count(t.terminal_id) AS terminal_count
        FROM masters m LEFT JOIN terminals t ON t.master_mc = m.master_mc
        GROUP BY 1, 2 ORDER BY terminal_count DESC, master_merchant_id LIMIT 5""",
    "transactions_per_mcc": """
        SELECT c.mcc, c.mcc_name, count(*) AS transaction_count
        FROM categories c JOIN silver s ON s.mcc_noi_dia = c.mcc
        GROUP BY 1, 2 ORDER BY transaction_count DESC, mcc NULLS FIRST, mcc_name NULLS FIRST LIMIT 10""",
    "merchant_summary": """
        SELECT 'Merchant Summary' AS metric_category, count(*) AS total_count, count(DISTINCT mid) AS unique_mids,
               min(merchant_id) AS min_merchant_id, max(merchant_id) AS max_merchant_id,
               CAST(count(merchant_name) AS DOUBLE) * 100.0 / NULLIF(count(*), 0) AS enrichment_percentage
        FROM merchants_base
        UNION ALL
        SELECT 'Terminal Relationship', count(DISTINCT mid), count(DISTINCT terminal_id), NULL, NULL, NULL
        FROM terminals WHERE mid IS NOT NULL""",
    "missing_mcc_codes": "SELECT mcc FROM missing",
    "customer_key_audit": """
        SELECT count(*) AS total_records, count(user_id) AS non_null_user_ids,
               count(DISTINCT user_id) AS unique_user_ids,
               count(DISTINCT (so_dien_thoai, don_vi_tt, so_tai_khoan)) AS unique_combinations
        FROM customers""",
    "terminal_key_audit": """
        SELECT count(*) AS total_records, count(terminal_id) AS non_null_terminal_ids,
               count(DISTINCT terminal_id) AS unique_terminal_ids,
               count(DISTINCT (ten_merchant, master_mc, ma_ten_terminal)) AS unique_combinations
        FROM terminals""",
    "merchant_audit": """
        SELECT count(*) AS total_merchants, count(merchant_id) AS non_null_merchant_ids,
               count(DISTINCT merchant_id) AS unique_merchant_ids, count(DISTINCT mid) AS unique_mids,
               count(merchant_name) AS enriched_merchant_names,
               count(*) - count(merchant_name) AS missing_merchant_names
        FROM merchants_base""",
    "master_merchant_audit": """
        SELECT count(*) AS total_master_merchants, count(DISTINCT master_merchant_id) AS unique_master_merchant_ids,
               count(DISTINCT master_mc) AS unique_master_codes FROM masters""",
    "issuer_audit": """
        SELECT count(*) AS total_issuers, count(DISTINCT issuer_id) AS unique_issuer_ids,
               count(DISTINCT issuer_name) AS unique_issuer_names FROM issuers""",
    "merchant_list_audit": """
        SELECT count(*) AS total_bronze_merchants, count(DISTINCT merchant_code) AS unique_merchant_codes
        FROM merchant_registry""",
    "duplicate_keys": """
        SELECT mid, count(*) AS duplicate_count FROM merchants_base WHERE mid IS NOT NULL
        GROUP BY mid HAVING count(*) > 1""",
    "phone_coverage": """
        SELECT count(*) AS total_phones, count(so_dien_thoai_moi) AS converted_phones,
               count(*) - count(so_dien_thoai_moi) AS unconverted_phones
        FROM customers WHERE so_dien_thoai IS NOT NULL""",
    "terminal_parse_coverage": """
        SELECT count(*) AS total_terminals, count(mid) AS parsed_mid_count, count(tid) AS parsed_tid_count,
               count(terminal_name) AS parsed_name_count, count(*) - count(mid) AS unparsed_mid_count
        FROM terminals""",
    "merchant_enrichment_status": """
        SELECT merchant_id, mid, ten_merchant, merchant_name,
               CASE WHEN merchant_name IS NOT NULL THEN 'Enriched' ELSE 'Not Enriched' END AS enrichment_status
        FROM merchants_base ORDER BY merchant_id LIMIT 10""",
    "merchant_name_comparison": """
        SELECT merchant_id, mid, ten_merchant, merchant_name,
               CASE WHEN ten_merchant IS NULL THEN 'Unknown' WHEN ten_merchant = merchant_name THEN 'Match'
                    ELSE 'Different' END AS name_comparison
        FROM merchants_base WHERE merchant_name IS NOT NULL ORDER BY merchant_id LIMIT 15""",
    "mcc_samples": """
        (SELECT mcc, mcc_name, 'named' AS name_status FROM categories WHERE mcc_name IS NOT NULL
         ORDER BY mcc NULLS FIRST, mcc_name NULLS FIRST LIMIT 10)
        UNION ALL
        (SELECT mcc, mcc_name, 'unnamed' FROM categories WHERE mcc_name IS NULL ORDER BY mcc NULLS FIRST LIMIT 5)""",
    "changed_phones": """
        SELECT user_id, so_dien_thoai, so_dien_thoai_moi FROM customers
        WHERE so_dien_thoai <> so_dien_thoai_moi ORDER BY user_id LIMIT 10""",
    "terminal_separator_check": """
        SELECT terminal_id, ma_ten_terminal,
               CASE WHEN strpos(ma_ten_terminal, '_') > 0 THEN 'Has underscore' ELSE 'No underscore' END
                 AS underscore_check,
               CASE WHEN strpos(ma_ten_terminal, ' - ') > 0 THEN 'Has dash separator' ELSE 'No dash separator' END
                 AS dash_check
        FROM terminals WHERE ma_ten_terminal IS NOT NULL ORDER BY terminal_id LIMIT 20""",
    "unparsed_terminals": """
        SELECT terminal_id, ma_ten_terminal, mid, tid, terminal_name FROM terminals
        WHERE ma_ten_terminal IS NOT NULL AND (mid IS NULL OR tid IS NULL) ORDER BY terminal_id LIMIT 10""",
    "first_dimension_rows": "SELECT * FROM masters ORDER BY master_merchant_id LIMIT 10",
    "reject_reason_summary": " UNION ALL ".join(
        f"SELECT source_file, 'too_long:{c}' AS reason, count(*) AS rejected_lines FROM rejects "
        f"WHERE length({c}) > {n} GROUP BY source_file" for c, n in S.TEXT_LENGTH.items()
    ),
    "daily_summary": """
        SELECT payment_date, payment_status, count(*) AS transaction_count,
               CAST(sum(org_amount) AS BIGINT) AS total_org_amount,
               CAST(sum(final_amount) AS BIGINT) AS total_final_amount,
               CAST(sum(promotion_amount) AS BIGINT) AS total_promotion_amount,
               count(DISTINCT user_id) AS distinct_users, count(DISTINCT merchant_id) AS distinct_merchants
        FROM gold GROUP BY 1, 2""",
    "user_performance": """
        SELECT user_id, count(*) AS transaction_count, CAST(sum(final_amount) AS BIGINT) AS total_spend,
               min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date,
               count(DISTINCT merchant_id) AS distinct_merchants
        FROM gold WHERE user_id IS NOT NULL GROUP BY 1""",
    "merchant_failure_rates": """
        SELECT merchant_id, count(*) AS transaction_count,
               count(*) FILTER (WHERE trim(lower(payment_status), ' ') = 'thất bại') AS failed_count,
               CAST(count(*) FILTER (WHERE trim(lower(payment_status), ' ') = 'thất bại') AS DOUBLE) / count(*)
                 AS failure_rate
        FROM gold WHERE merchant_id IS NOT NULL GROUP BY 1""",
    "channel_mix_monthly": """
        SELECT year, month, payment_method, count(*) AS transaction_count,
               CAST(sum(final_amount) AS BIGINT) AS total_final_amount,
               CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY year, month) AS share
        FROM gold GROUP BY 1, 2, 3""",
    "promotion_by_sponsor": """
        SELECT to_chuc_tai_tro_km, count(*) AS promoted_transactions,
               CAST(sum(so_tien_truoc_km - so_tien_sau_km) AS BIGINT) AS total_promotion,
               count(DISTINCT user_id) AS distinct_users, count(DISTINCT merchant_id) AS distinct_merchants
        FROM silver WHERE so_tien_truoc_km - so_tien_sau_km > 0 GROUP BY 1""",
    "hourly_activity_profile": """
        SELECT CAST(isodow(payment_time) AS INTEGER) AS day_of_week, CAST(hour(payment_time) AS INTEGER)
                 AS hour_of_day,
               count(*) AS transaction_count, CAST(sum(final_amount) AS BIGINT) AS total_final_amount,
               count(DISTINCT payment_date) AS active_days
        FROM gold WHERE payment_time IS NOT NULL GROUP BY 1, 2""",
    "duplicate_transactions_counts": """
        SELECT ma_gd, count(*) AS line_count, count(DISTINCT source_file) AS file_count,
               min(source_file) AS first_source_file, max(source_file) AS last_source_file
        FROM bronze_lines GROUP BY ma_gd HAVING count(*) > 1""",
    "foreign_currency_summary": """
        SELECT loai_ngoai_te, CAST(year(thoi_gian_thanh_toan) AS INTEGER) AS year,
               strftime(thoi_gian_thanh_toan, '%m') AS month, count(*) AS transaction_count,
               CAST(sum(so_tien_sau_km_ngoai_te) AS DECIMAL(38,2)) AS total_foreign_amount,
               CAST(sum(so_tien_sau_km) AS DECIMAL(38,2)) AS total_local_amount,
               avg(CAST(ty_gia AS DOUBLE)) AS avg_rate
        FROM bronze_lines
        WHERE ty_gia > 0 AND loai_ngoai_te IS NOT NULL AND loai_ngoai_te NOT IN ('nan', 'VND')
        GROUP BY 1, 2, 3""",
    "merchant_performance": """
        SELECT g.merchant_id, m.mid, m.ten_merchant, g.year, g.month, count(*) AS transaction_count,
               CAST(sum(g.final_amount) AS BIGINT) AS total_final_amount,
               CAST(sum(g.final_amount) AS DOUBLE) / count(*) AS avg_ticket,
               count(DISTINCT g.user_id) AS distinct_users, count(DISTINCT g.terminal_id) AS distinct_terminals
        FROM gold g LEFT JOIN merchants m ON m.merchant_id = g.merchant_id
        WHERE g.merchant_id IS NOT NULL
        GROUP BY g.merchant_id, m.mid, m.ten_merchant, g.year, g.month""",
    "monthly_issuer_share": """
        SELECT g.year, g.month, g.issuer_id, i.issuer_name, count(*) AS transaction_count,
               CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY g.year, g.month) AS share
        FROM gold g LEFT JOIN issuers i ON i.issuer_id = g.issuer_id
        GROUP BY g.year, g.month, g.issuer_id, i.issuer_name""",
    "high_value_customers": """
        SELECT row_number() OVER (ORDER BY u.total_spend DESC NULLS LAST, u.user_id) AS spend_rank, u.user_id,
               c.ten_kh_thanh_toan AS user_name, c.so_dien_thoai_moi AS phone, u.transaction_count, u.total_spend
        FROM (SELECT user_id, count(*) AS transaction_count, CAST(sum(final_amount) AS BIGINT) AS total_spend
              FROM gold WHERE user_id IS NOT NULL GROUP BY 1) u
        LEFT JOIN customers c ON c.user_id = u.user_id
        ORDER BY spend_rank LIMIT 100""",
    "peak_terminal_load": """
        SELECT terminal_id, hour_start AS peak_hour_start, n AS peak_count, total_transactions, active_hours
        FROM (
          SELECT terminal_id, hour_start, n, sum(n) OVER (PARTITION BY terminal_id) AS total_transactions,
                 count(*) OVER (PARTITION BY terminal_id) AS active_hours,
                 row_number() OVER (PARTITION BY terminal_id ORDER BY n DESC, hour_start) AS rk
          FROM (SELECT terminal_id, date_trunc('hour', payment_time) AS hour_start, count(*) AS n
                FROM gold WHERE terminal_id IS NOT NULL GROUP BY 1, 2)
        ) WHERE rk = 1""",
    "new_customers_per_month": """
        SELECT a.year, a.month, a.active_users, coalesce(n.new_users, 0) AS new_users
        FROM (SELECT year, month, count(DISTINCT user_id) AS active_users
              FROM gold WHERE user_id IS NOT NULL GROUP BY 1, 2) a
        LEFT JOIN (SELECT first_year, first_month, count(*) AS new_users
                   FROM (SELECT user_id, CAST(year(min(payment_time)) AS INTEGER) AS first_year,
                                strftime(min(payment_time), '%m') AS first_month
                         FROM gold WHERE user_id IS NOT NULL GROUP BY 1)
                   GROUP BY 1, 2) n
        ON n.first_year = a.year AND n.first_month = a.month""",
    "customer_retention_cohorts": """
        SELECT cohort_year, cohort_month, months_since, cohort_size, count(*) AS retained_users,
               CAST(count(*) AS DOUBLE) / cohort_size AS retention
        FROM (
          SELECT f.cohort_year, f.cohort_month, f.cohort_size,
                 CAST(a.year * 12 + CAST(a.month AS INTEGER)
                      - (f.cohort_year * 12 + CAST(f.cohort_month AS INTEGER)) AS INTEGER) AS months_since
          FROM (SELECT user_id, cohort_year, cohort_month,
                       count(*) OVER (PARTITION BY cohort_year, cohort_month) AS cohort_size
                FROM (SELECT user_id, CAST(year(min(payment_time)) AS INTEGER) AS cohort_year,
                             strftime(min(payment_time), '%m') AS cohort_month
                      FROM gold WHERE user_id IS NOT NULL GROUP BY 1)) f
          JOIN (SELECT DISTINCT user_id, year, month FROM gold WHERE user_id IS NOT NULL) a
          ON a.user_id = f.user_id
        ) GROUP BY 1, 2, 3, 4""",
    "merchant_mcc_conflicts": """
        SELECT merchant_id, count(DISTINCT mcc_noi_dia) AS code_count,
               list_sort(list_distinct(list(mcc_noi_dia))) AS codes, min(mcc_noi_dia) AS chosen_code
        FROM silver WHERE merchant_id IS NOT NULL AND mcc_noi_dia IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT mcc_noi_dia) > 1""",
    "issuer_monthly_pivot": """
        SELECT g.issuer_id, i.issuer_name,
               count(*) FILTER (WHERE g.month = '01') AS m01,
               count(*) FILTER (WHERE g.month = '02') AS m02,
               count(*) FILTER (WHERE g.month = '03') AS m03,
               count(*) FILTER (WHERE g.month = '04') AS m04,
               count(*) FILTER (WHERE g.month = '05') AS m05,
               count(*) FILTER (WHERE g.month = '06') AS m06,
               count(*) FILTER (WHERE g.month = '07') AS m07,
               count(*) FILTER (WHERE g.month = '08') AS m08,
               count(*) FILTER (WHERE g.month = '09') AS m09,
               count(*) FILTER (WHERE g.month = '10') AS m10,
               count(*) FILTER (WHERE g.month = '11') AS m11,
               count(*) FILTER (WHERE g.month = '12') AS m12,
               count(*) AS total
        FROM gold g LEFT JOIN issuers i ON i.issuer_id = g.issuer_id
        WHERE g.year = 2024 AND g.issuer_id IS NOT NULL
        GROUP BY g.issuer_id, i.issuer_name""",
    "customers_across_issuers": f"""
        SELECT phone, count(DISTINCT don_vi_tt) AS issuer_count,
               list_sort(list_distinct(list(don_vi_tt))) AS issuers, count(*) AS user_count
        FROM (SELECT {_migrate("local_phone")} AS phone, don_vi_tt
              FROM (SELECT CASE WHEN starts_with(so_dien_thoai, '+84') THEN '0' || substr(so_dien_thoai, 4)
                                ELSE so_dien_thoai END AS local_phone, don_vi_tt FROM customers))
        WHERE phone IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT don_vi_tt) > 1""",
    "dormant_merchants": """
        SELECT merchant_id, max(payment_date) AS last_payment_date,
               CAST((SELECT max(payment_date) FROM gold) - max(payment_date) AS INTEGER) AS days_inactive,
               count(*) AS lifetime_transactions
        FROM gold WHERE merchant_id IS NOT NULL GROUP BY 1
        HAVING (SELECT max(payment_date) FROM gold) - max(payment_date) > 90""",
    "amount_anomalies": """
        SELECT id, 'final_above_original' AS rule, ma_gd, source_file FROM bronze
        WHERE so_tien_sau_km > so_tien_truoc_km
        UNION ALL SELECT id, 'non_positive_amount', ma_gd, source_file FROM bronze WHERE so_tien_truoc_km <= 0
        UNION ALL SELECT id, 'foreign_without_rate', ma_gd, source_file FROM bronze
        WHERE so_tien_truoc_km_ngoai_te > 0 AND ty_gia = 0
        UNION ALL SELECT id, 'negative_tip', ma_gd, source_file FROM bronze WHERE so_tien_tip < 0""",
    "fraud_label_coverage": """
        SELECT r.report_type, count(*) AS reports, count(DISTINCT r.ma_gd) AS reported_transactions,
               count(DISTINCT CASE WHEN b.ma_gd IS NOT NULL THEN r.ma_gd END) AS matched_transactions,
               count(*) FILTER (WHERE r.is_fraud) AS confirmed_fraud,
               count(*) FILTER (WHERE NOT r.is_fraud) AS cleared,
               count(*) FILTER (WHERE r.is_fraud IS NULL) AS open_reports
        FROM fraud_reports r LEFT JOIN (SELECT DISTINCT ma_gd FROM bronze_lines) b ON b.ma_gd = r.ma_gd
        GROUP BY 1""",
    "late_arrivals": """
        SELECT export_date, count(*) AS lines, count(*) FILTER (WHERE paid < export_date) AS late_lines,
               CAST(max(CASE WHEN paid < export_date THEN export_date - paid END) AS INTEGER) AS max_lag_days
        FROM (SELECT CASE WHEN found = '' THEN NULL
                          WHEN contains(found, '-') THEN CAST(try_strptime(found, '%d-%m-%Y') AS DATE)
                          ELSE CAST(try_strptime(found, '%Y%m%d') AS DATE) END AS export_date,
                     CAST(thoi_gian_thanh_toan AS DATE) AS paid
              FROM (SELECT regexp_extract(source_file, '([0-9]{8}|[0-9]{2}-[0-9]{2}-[0-9]{4})', 1) AS found,
                           thoi_gian_thanh_toan FROM bronze_lines))
        WHERE export_date IS NOT NULL GROUP BY 1""",
    "duplicate_transactions": f"""
        SELECT ma_gd, count(*) AS line_count, count(DISTINCT source_file) AS file_count,
               min(source_file) AS first_source_file, max(source_file) AS last_source_file,
               count(DISTINCT ({_COMPARED},)) = 1 AS identical
        FROM bronze_lines GROUP BY ma_gd HAVING count(*) > 1""",
    "executive_summary": """
        SELECT p.* EXCLUDE (months), p.total_final_amount / nullif(CAST(q.total_final_amount AS DOUBLE), 0) - 1 AS amount_growth
        FROM periods p LEFT JOIN periods q
          ON q.period_type = p.period_type AND q.period_start = p.period_start - to_months(p.months)""",
}

# Steps that one report adds to the chain.
REPORT_CTES = {
    "executive_summary": """, periods AS (
        SELECT period_type, months, CASE WHEN months > 0 THEN CAST(date_trunc(unit, payment_date) AS DATE) END AS period_start,
               count(*) AS transactions,
               count(*) FILTER (WHERE lower(payment_status) IN ('thành công', 'thanh cong')) / count(*) AS success_rate,
               sum(final_amount) AS total_final_amount, sum(promotion_amount) AS total_promotion_amount,
               count(DISTINCT user_id) AS active_users, count(DISTINCT merchant_id) AS active_merchants,
               count(DISTINCT user_id) FILTER (WHERE months = 0 OR date_trunc(unit, first_date) = date_trunc(unit, payment_date)) AS new_users
        FROM (SELECT *, min(payment_date) OVER (PARTITION BY user_id) AS first_date FROM gold),
             (VALUES ('month', 1, 'month'), ('quarter', 3, 'quarter'), ('year', 12, 'year'), ('all', 0, 'year')) AS kinds (period_type, months, unit)
        GROUP BY 1, 2, 3)""",
}


def statement(name: str) -> str:
    """The full SQL text of one report: the chain plus its final statement."""
    return STAR_SCHEMA_CTES + REPORT_CTES.get(name, "") + REPORTS[name]
