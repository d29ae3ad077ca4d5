"""Executive figures, data dictionary, load history, issuer names and removal of personal data, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from qrmart import jobs
from qrmart import schemas as S
from qrmart.plans.dictionary import declare_tables, profile_tables
from qrmart.plans.executive import executive_summary
from qrmart.plans.fact import backfill_issuer_name
from qrmart.plans.star_schema_sql import statement

from .compare import assert_same
from .conftest import duck

GOLD = "payment_date date, payment_status string, final_amount bigint, promotion_amount bigint, user_id bigint, merchant_id bigint"


def test_headline_figures_of_periods(spark):
    day = dt.date
    rows = [
        (day(2023, 12, 31), "Thành công", 100, 10, 1, 1), (day(2023, 12, 31), "Thành công", 100, 10, 1, 1),
        (day(2024, 1, 5), "THANH CONG", 300, None, 1, 2), (day(2024, 1, 6), None, None, None, 2, None),
        (day(2024, 3, 1), "Thất bại", 0, None, 2, 1), (day(2024, 4, 1), "Thành công", 60, 5, None, 1),
    ]
    found = {(r[0], r[1] and r[1].isoformat()): tuple(r)[2:] for r in executive_summary(spark.createDataFrame(rows, GOLD)).collect()}
    assert found == {
        ("month", "2023-12-01"): (2, 1.0, 200, 20, 1, 1, 1, None),
        ("month", "2024-01-01"): (2, 0.5, 300, None, 2, 1, 1, 0.5),
        ("month", "2024-03-01"): (1, 0.0, 0, None, 1, 1, 0, None),
        ("month", "2024-04-01"): (1, 1.0, 60, 5, 0, 1, 0, None),
        ("quarter", "2023-10-01"): (2, 1.0, 200, 20, 1, 1, 1, None),
        ("quarter", "2024-01-01"): (3, 1 / 3, 300, None, 2, 2, 1, 0.5),
        ("quarter", "2024-04-01"): (1, 1.0, 60, 5, 0, 1, 0, -0.8),
        ("year", "2023-01-01"): (2, 1.0, 200, 20, 1, 1, 1, None),
        ("year", "2024-01-01"): (4, 0.5, 360, 5, 2, 2, 1, pytest.approx(0.8)),
        ("all", None): (6, pytest.approx(4 / 6), 560, 25, 2, 2, 2, None),
    }
    assert executive_summary(spark.createDataFrame([], GOLD)).isEmpty()


def test_headline_figures_match_sql(spark, medium_dir):
    assert_same(executive_summary(jobs.model(spark, medium_dir).gold), duck(medium_dir), statement("executive_summary"))


def test_profile_of_declared_tables(spark, tmp_path):
    rows = [("a", 1, None), ("A", 1, 2.5), ("", 2, 2.5), ("nan", None, 2.5), (None, 1, 2.5), ("a ", 1, 0.5), ("a", 1, 2.5)]
    spark.createDataFrame(rows, "word string, `n.o` int, amount double").write.parquet(f"{tmp_path}/words")
    spark.createDataFrame([], "word string").write.parquet(f"{tmp_path}/none")
    paths = {"words": f"{tmp_path}/words", "none": f"{tmp_path}/none"}
    want = [("none", "word", 1, 0, 0, 0), ("words", "amount", 3, 7, 1, 2), ("words", "n.o", 2, 7, 1, 2), ("words", "word", 1, 7, 3, 3)]
    for _ in range(2):
        tables = declare_tables(spark, paths, "profiled")
        assert sorted(map(tuple, profile_tables(tables).collect())) == want
    assert spark.table("profiled.words").count() == 7


def test_profile_reads_each_column_by_itself(spark, tmp_path):
    """A task that read whole rows would hold the distinct values of all columns at once."""
    spark.createDataFrame([("a", 1, 2.5)], "word string, number int, amount double").write.parquet(f"{tmp_path}/rows")
    profile = profile_tables({"rows": spark.read.parquet(f"{tmp_path}/rows")})
    scans = re.findall(r"ReadSchema: struct<(.*?)>", profile._jdf.queryExecution().executedPlan().toString())
    assert sorted(set(scans)) == ["amount:double", "number:int", "word:string"]


def test_issuer_names_from_customers(spark):
    silver = spark.createDataFrame(
        [(1, "OLD", 7, 1), (2, None, None, 1), (3, None, None, 2), (4, None, None, None), (5, "kept", None, 2), (2, None, None, 1)],
        "ma_gd bigint, don_vi_tt string, issuer_id bigint, user_id bigint")
    customers = spark.createDataFrame([(1, "BANK"), (2, None)], "user_id bigint, don_vi_tt string")
    found = sorted(map(tuple, backfill_issuer_name(silver, customers).collect()))
    assert found[0] == (1, "OLD", 7, 1) and found[1:3] == [(2, "BANK", None, 1)] * 2
    assert [r[:2] for r in found[3:]] == [(3, None), (4, None), (5, "kept")]
