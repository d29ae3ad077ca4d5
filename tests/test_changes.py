"""Settlement, name history and fraud closeness on lines made up for these tests, and against plain versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from qrmart import jobs
from qrmart import schemas as S
from qrmart.plans.bronze import accepted_lines
from qrmart.plans.changes import merchant_history, merchant_settlement
from qrmart.plans.fraud_network import fraud_closeness


def lines(spark, rows, *names):
    return accepted_lines(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)))


def test_settlement_takes_back_corrected_payments(spark):
    one, two, three = (f"GD_QR_2023060{n}_001.xlsx" for n in (1, 2, 3))
    paid, a, b = "Thành công", "100_1 - A", "200_1 - B"
    rows = [
        (one, "1", "x", paid, "10", a), (one, "2", "y", "thanh cong", "20", a), (one, "3", "z", paid, "5", None), (one, "4", "n", "Thất bại", "9", a),
        (two, "1", "x", "Hoàn tiền", "10", a), (two, "2", "y", paid, "25", a), (two, "3", "w", paid, "5", a),
        (three, "1", "y", paid, "25", b), (three, "2", "z", paid, "5", None), ("undated.xlsx", "1", "q", paid, "99", a), (three, "3", None, paid, "99", a),
    ]
    found = merchant_settlement(lines(spark, rows, S.SOURCE_FILE, "stt", "ma_gd", "trang_thai", "so_tien_sau_km", "ma_ten_terminal")).collect()
    day = lambda n: dt.date(2023, 6, n)
    # On the second day 10 is taken back, 5 more came for y and 5 for w: no change for merchant 100.
    assert sorted(map(tuple, found), key=str) == sorted([
        (day(1), "100", Decimal(30), Decimal(30)), (day(1), None, Decimal(5), Decimal(5)),
        (day(3), "100", Decimal(-25), Decimal(5)), (day(3), "200", Decimal(25), Decimal(25))], key=str)


def test_names_with_periods(spark):
    shop = "100_1 - A"
    rows = [
        (shop, "Cafe", "01/06/2023 10:00:00"), (shop, " CAFE ", "01/06/2023 11:00:00"), (shop, "cafe", "05/06/2023 09:00:00"),
        (shop, "Tea", "05/06/2023 09:00:01"), (shop, "Tea", "05/06/2023 09:00:01"), (shop, "Cafe", "07/06/2023 00:00:00"),
        (shop, "nan", "08/06/2023 00:00:00"), (shop, "Old", "01/01/2006 00:00:00"), (shop, "None", None), ("no mid", "Tea", "07/06/2023 00:00:00"),
        ("200_1 - B", "B", "07/06/2023 00:00:00"), ("200_1 - B", "A", "07/06/2023 00:00:00"),
    ]
    found = merchant_history(lines(spark, rows, "ma_ten_terminal", "ten_merchant", "thoi_gian_thanh_toan")).orderBy("mid", "version").collect()
    at = lambda *t: dt.datetime(2023, 6, *t)
    assert [tuple(r) for r in found] == [
        ("100", 1, "CAFE", at(1, 10), at(5, 9, 0, 1), 3), ("100", 2, "Tea", at(5, 9, 0, 1), at(7), 2), ("100", 3, "Cafe", at(7), None, 1),
        ("200", 1, "A", at(7), at(7), 1), ("200", 2, "B", at(7), None, 1)]


def test_history_of_all_merchants_as_found_plainly(spark, small_dir):
    wanted: dict[str, list] = {}
    rows = jobs.model(spark, small_dir).bronze_lines.select("ma_ten_terminal", "ten_merchant", "thoi_gian_thanh_toan").collect()
    kept = [((r[0].split("_")[0]), r[2], r[1].strip(" ").lower(), r[1].strip(" ")) for r in rows
            if r[0] and "_" in r[0] and r[1] and r[1].strip(" ") and r[1] != "nan" and r[2] and r[2].year != 2006]
    for mid, at, name, spelling in sorted(k for k in kept if k[0] not in ("", "nan")):
        periods = wanted.setdefault(mid, [])
        if not periods or periods[-1][0] != name:
            periods.append([name, at, 0, spelling])
        periods[-1][2] += 1
        periods[-1][3] = min(periods[-1][3], spelling)
    found = {(r["mid"], r["version"]): (r["valid_from"], r["line_count"], r["ten_merchant"]) for r in jobs.merchant_history(spark, small_dir).collect()}
    assert found == {(mid, n): (p[1], p[2], p[3]) for mid, periods in wanted.items() for n, p in enumerate(periods, 1)}


@pytest.mark.parametrize("shape", ["random", "chain"])
def test_fraud_scores_as_solved_exactly(spark, shape):
    """A network with a merchant that has a tenth of all payments and a part without fraud; and one long chain."""
    rng = np.random.default_rng(4)
    if shape == "random":
        pairs = [(u, m) for u, m in zip(rng.integers(0, 80, 400), np.where(rng.random(400) < 0.1, 0, rng.integers(0, 30, 400)))]
        pairs += [(90, 50), (91, 50)]
    else:
        pairs = [(n, n) for n in range(12)] + [(n + 1, n) for n in range(12)]
    rows = [(n, int(u), int(m)) for n, (u, m) in enumerate(pairs)] + [(1000, None, 1), (1001, 1, None)]
    fraud = [(0,), (0,), (5,), (1000,), (7777,)]
    payments = spark.createDataFrame(rows, "ma_gd long, user_id long, merchant_id long")
    found = {(r["node_type"], r["node_id"]): r["score"] for r in fraud_closeness(payments, spark.createDataFrame(fraud, "ma_gd long")).collect()}

    nodes = sorted({("user", int(u)) for u, _ in pairs} | {("merchant", int(m)) for _, m in pairs})
    place = {node: n for n, node in enumerate(nodes)}
    weight, start = np.zeros((len(nodes), len(nodes))), np.zeros(len(nodes))
    for u, m in pairs:
        a, b = place["user", int(u)], place["merchant", int(m)]
        weight[a, b] += 1
        weight[b, a] += 1
    for n in (0, 5):
        start[place["user", int(pairs[n][0])]] += 0.5
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weight / weight.sum(axis=0), 0.15 * start)
    assert set(found) == set(nodes) and abs(sum(found.values()) - 1) < 1e-9
    for node, score in zip(nodes, exact):
        assert abs(found[node] - score) <= 0.001 * score + 1e-15, node
    assert fraud_closeness(payments, spark.createDataFrame([(7777,)], "ma_gd long")).collect() == []
