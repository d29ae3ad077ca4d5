"""Analytics jobs checked against brute-force pandas versions over the sf0.01 build."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from qrmart.functions.phones import OLD_TO_NEW_PREFIX
from qrmart.plans import behaviour, kpi, sketches
from qrmart.plans.model import PaymentModel


@pytest.fixture(scope="module")
def built(spark, medium_dir):
    m = PaymentModel.from_folder(spark, medium_dir)
    gold = m.gold.toPandas()
    return m, gold


def test_monthly_active_users_within_five_percent(built):
    m, gold = built
    exact = gold.dropna(subset=["user_id"]).groupby(["year", "month"]).user_id.nunique()
    for r in sketches.approx_monthly_active_users(m.gold).collect():
        truth = exact[(r["year"], r["month"])]
        assert abs(r["active_users_estimate"] - truth) <= 0.05 * truth


def test_ticket_percentiles_within_rank_error(built):
    m, gold = built
    rows = gold.dropna(subset=["domestic_mcc", "final_amount"])
    groups = {k: sorted(v.final_amount.astype(float)) for k, v in rows.groupby("domestic_mcc")}
    for r in sketches.approx_ticket_percentiles(m.gold).collect():
        values = groups[r["domestic_mcc"]]
        assert r["transaction_count"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            le = sum(x <= v for x in values) / len(values)
            lt = sum(x < v for x in values) / len(values)
            assert le >= q - 0.01 and lt <= q + 0.01


def test_heavy_hitters(built):
    m, gold = built
    rows = gold.dropna(subset=["merchant_id"])
    n = len(rows)
    exact = rows.merchant_id.value_counts()
    got = {r["merchant_id"]: r["estimated_count"] for r in sketches.approx_top_merchants(m.gold).collect()}
    for mid, c in exact.items():
        if c >= 0.01 * n:
            assert mid in got
    for mid, est in got.items():
        assert exact[mid] >= 0.005 * n
        assert abs(est - exact[mid]) <= 0.005 * n


def _normalise(p):
    if p is None:
        return None
    if p.startswith("+84"):
        p = "0" + p[3:]
    return OLD_TO_NEW_PREFIX[p[:4]] + p[4:] if p[:4] in OLD_TO_NEW_PREFIX else p


def test_rfm_scores(built):
    m, gold = built
    users = kpi.user_performance(m.gold)
    got = {r["user_id"]: r for r in behaviour.rfm_segments(users, gold=m.gold).collect()}
    up = users.toPandas()
    ref = gold.payment_date.max()
    up["recency"] = [(ref - d).days for d in up.last_payment_date]
    n = len(up)
    for col, score, worst_first in (("recency", "r_score", False), ("transaction_count", "f_score", True),
                                    ("total_spend", "m_score", True)):
        key = up[col] if worst_first else -up[col]
        order = up.assign(_k=key).sort_values(["_k", "user_id"]).user_id.tolist()
        for r, uid in enumerate(order, start=1):
            assert got[uid][score] == 1 + math.floor(5 * (r - 1) / n)


def test_segments_are_a_fixed_point(built):
    m, _ = built
    rfm = behaviour.rfm_segments(kpi.user_performance(m.gold), gold=m.gold)
    feats = behaviour.rfm_features(rfm).toPandas().set_index("user_id")
    seg = behaviour.customer_segments(rfm).toPandas().set_index("user_id")
    joined = feats.join(seg)
    centres = joined.groupby("segment")[["f0", "f1", "f2"]].mean()
    assert len(centres) == 5
    for uid, row in joined.iterrows():
        d = ((centres - row[["f0", "f1", "f2"]].astype(float)) ** 2).sum(axis=1) ** 0.5
        assert abs(d.min() - d[row.segment]) < 1e-9


def test_daily_anomalies_match_brute_force(built):
    m, gold = built
    rows = gold.dropna(subset=["merchant_id", "payment_date"])
    last = rows.payment_date.max()
    daily = rows.groupby(["merchant_id", "payment_date"]).size()
    expected = set()
    for mid, series in daily.groupby(level=0):
        counts = {d: c for (_, d), c in series.items()}
        first = min(counts)
        day = first + timedelta(days=28)
        while day <= last:
            base = [counts.get(day - timedelta(days=k), 0) for k in range(1, 29)]
            mean = sum(base) / 28
            std = (sum((b - mean) ** 2 for b in base) / 28) ** 0.5
            c = counts.get(day, 0)
            if (std > 1e-12 and abs((c - mean) / std) > 3) or (std <= 1e-12 and c != mean):
                expected.add((mid, day))
            day += timedelta(days=1)
    got = {(r["merchant_id"], r["payment_date"]) for r in behaviour.merchant_daily_anomalies(m.gold).collect()}
    assert got == expected


def test_retention_matches_brute_force(built):
    m, gold = built
    rows = gold.dropna(subset=["user_id"])
    first = rows.sort_values("payment_time").groupby("user_id").first()
    cohort = {u: (int(r.year), r.month) for u, r in first.iterrows()}
    active = defaultdict(set)
    for r in rows.itertuples():
        cy, cm = cohort[r.user_id]
        k = (int(r.year) - cy) * 12 + int(r.month) - int(cm)
        active[(cy, cm, k)].add(r.user_id)
    got = {(r["cohort_year"], r["cohort_month"], r["months_since"]): r["retained_users"]
           for r in behaviour.customer_retention_cohorts(m.gold).collect()}
    assert got == {k: len(v) for k, v in active.items()}
