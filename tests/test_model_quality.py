"""Held-out quality of the fraud and churn models at scale 0.1.

Fraud: trained only on payments before the cutoff, scored on later decided
transactions.  Churn: fitted one horizon before the cutoff and judged against
the labels built at the cutoff.
"""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from qrmart import jobs
from qrmart.plans.models import churn_frame, first_lines, fraud_labels, roc_auc

from .conftest import data_root

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def large_dir() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_fraud_scores_rank_later_transactions(spark, large_dir):
    scores = jobs.fraud_scoring(spark, large_dir)
    m = jobs.model(spark, large_dir)
    firsts = first_lines(m).select(F.col("txn_id").alias("ma_gd"), "thoi_gian_thanh_toan")
    labels = fraud_labels(spark.read.parquet(os.path.join(large_dir, "fraud_reports.parquet")))
    later = (
        scores.join(firsts, "ma_gd")
        .join(labels, F.col("ma_gd") == F.col("_rid"), "left")
        .withColumn("label", F.when(F.col("_rid").isNull(), F.lit(0.0)).otherwise(F.col("_label").cast("double")))
        .filter(F.col("label").isNotNull() & (F.col("thoi_gian_thanh_toan") >= F.lit(CUTOFF).cast("timestamp")))
    )
    assert scores.count() == firsts.count()
    assert scores.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert roc_auc(later, "fraud_score", "label") >= 0.70


def test_churn_probabilities_rank_labels_at_cutoff(spark, large_dir):
    gold = jobs.model(spark, large_dir).gold
    predicted = jobs.churn_prediction(spark, large_dir)
    truth = churn_frame(gold, CUTOFF).select(F.col("user_id").alias("_u"), "churned")
    judged = predicted.join(truth, F.col("user_id") == F.col("_u"))
    assert judged.count() == predicted.count() == truth.count()
    assert roc_auc(judged, "churn_probability", "churned") >= 0.65
