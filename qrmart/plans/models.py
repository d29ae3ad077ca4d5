"""Supervised models on the payment history: fraud scores and churn probabilities.

Features are Spark SQL expressions and range windows; the models are Spark ML
estimators trained and applied on the executors.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qrmart.plans.model import PaymentModel
from qrmart.sources.tables import materialize

FRAUD_FEATURES = [
    "log_amount", "hour", "night", "dow", "walk_in", "promo", "foreign", "prev_10m", "prev_1h", "prev_1d",
    "prev_all", "gap_minutes", "amount_vs_history", "status_failed", "channel_idx", "card_idx", "account_idx",
]


def first_lines(m: PaymentModel) -> DataFrame:
    """One line per transaction id: the first in bronze order, with its silver keys."""
    order = F.struct("source_file", "stt", *[c for c in m.bronze_lines.columns if c not in ("source_file", "stt")])
    numbered = m.bronze_lines.withColumn("txn_id", F.col("ma_gd").try_cast("bigint")).filter("txn_id is not null")
    return numbered.groupBy("txn_id").agg(F.min(order).alias("_l")).select("_l.*", "txn_id")


def _epoch(ts: Column) -> Column:
    return F.unix_timestamp(ts.cast("timestamp"))


DAY_SECONDS = 86400
HISTORY_COUNTS = ["prev_10m", "prev_1h", "prev_1d", "prev_all"]


def payer_history(rows: DataFrame) -> DataFrame:
    """Every row of `rows` with its payer's history strictly before it.

    `rows` has a payer `_payer`, an epoch second `_s` and an `amount`.  Added:
    prev_10m / prev_1h / prev_1d / prev_all count the payer's rows in the 600,
    3600 and 86400 seconds before `_s` and at any earlier time; `_last` is the
    latest earlier `_s` and `_avg_amount` the mean earlier amount.  Only rows
    with a time have a history or count in one.

    No window over payments is partitioned by the payer alone, so one phone
    holding a third of all payments is still spread over many tasks: those
    windows run per payer and day, where each day also sees a copy of the day
    before (for the trailing day).  The all-time figures add to the within-day
    prefix running totals from a per-payer window over per-day pre-aggregates,
    which hold at most one row per payer and day.
    """
    extra = [c for c in rows.columns if c not in ("_payer", "_s", "amount")]
    timed = rows.filter(F.col("_s").isNotNull()).withColumn("_d", F.floor(F.col("_s") / DAY_SECONDS))
    own = timed.withColumn("_own", F.lit(True))
    context = timed.select(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in extra],
        "_payer", "_s", (F.col("_d") + 1).alias("_d"), F.lit(None).cast("double").alias("amount"),
        F.lit(False).alias("_own"),
    )
    w = Window.partitionBy("_payer", "_d").orderBy("_s")
    earlier_today = w.rangeBetween(Window.unboundedPreceding, -1)
    own_s = F.when(F.col("_own"), F.col("_s"))
    recent = own.unionByName(context).select(
        "*",
        F.count(F.lit(1)).over(w.rangeBetween(-600, -1)).alias("prev_10m"),
        F.count(F.lit(1)).over(w.rangeBetween(-3600, -1)).alias("prev_1h"),
        F.count(F.lit(1)).over(w.rangeBetween(-DAY_SECONDS, -1)).alias("prev_1d"),
        F.count(own_s).over(earlier_today).alias("_n_today"),
        F.max(own_s).over(earlier_today).alias("_last_today"),
        F.sum("amount").over(earlier_today).alias("_amt_today"),
        F.count("amount").over(earlier_today).alias("_amt_n_today"),
    ).filter(F.col("_own"))

    before_day = Window.partitionBy("_p").orderBy("_pd").rowsBetween(Window.unboundedPreceding, -1)
    days = timed.groupBy(F.col("_payer").alias("_p"), F.col("_d").alias("_pd")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_s").alias("_l"), F.sum("amount").alias("_a"),
        F.count("amount").alias("_an"),
    )
    earlier_days = days.select(
        "_p", "_pd",
        F.coalesce(F.sum("_n").over(before_day), F.lit(0)).alias("_n_before"),
        F.max("_l").over(before_day).alias("_l_before"),
        F.sum("_a").over(before_day).alias("_a_before"),
        F.coalesce(F.sum("_an").over(before_day), F.lit(0)).alias("_an_before"),
    )
    joined = recent.join(earlier_days, F.col("_payer").eqNullSafe(F.col("_p")) & (F.col("_d") == F.col("_pd")))
    amount_n = F.col("_amt_n_today") + F.col("_an_before")
    amount_sum = F.coalesce(F.col("_amt_today"), F.lit(0.0)) + F.coalesce(F.col("_a_before"), F.lit(0.0))
    with_history = joined.select(
        *extra, "_payer", "_s", "amount", "prev_10m", "prev_1h", "prev_1d",
        (F.col("_n_today") + F.col("_n_before")).alias("prev_all"),
        F.greatest("_last_today", "_l_before").alias("_last"),
        F.when(amount_n > 0, amount_sum / amount_n).alias("_avg_amount"),
    )
    untimed = rows.filter(F.col("_s").isNull()).select(
        "*", *[F.lit(0).cast("bigint").alias(c) for c in HISTORY_COUNTS],
        F.lit(None).cast("bigint").alias("_last"), F.lit(None).cast("double").alias("_avg_amount"),
    )
    return with_history.unionByName(untimed)


def fraud_features(lines: DataFrame) -> DataFrame:
    """Per transaction (one line per txn_id): amount, time of day, payer history strictly before the payment.

    The payer is the phone; a payment without a phone is its own payer, so
    walk-in payments share no history.
    """
    t = F.col("thoi_gian_thanh_toan")
    phone = F.nullif(F.col("so_dien_thoai"), F.lit("nan"))
    payer = F.coalesce(phone, F.concat(F.lit("txn:"), F.col("ma_gd")))
    base = lines.select(
        "txn_id", "thoi_gian_thanh_toan", payer.alias("_payer"), _epoch(t).alias("_s"),
        F.col("so_tien_sau_km").cast("double").alias("amount"),
        (F.col("so_tien_truoc_km") > F.col("so_tien_sau_km")).cast("double").alias("promo"),
        (F.col("ty_gia") > 0).cast("double").alias("foreign"),
        phone.isNull().cast("double").alias("walk_in"),
        F.lower(F.trim(F.coalesce("trang_thai", F.lit("")))).alias("_status"),
        F.coalesce("kenh_thanh_toan", F.lit("?")).alias("_channel"),
        F.coalesce("hinh_thuc_the", F.lit("?")).alias("_card"),
        F.coalesce("loai_the_tai_khoan", F.lit("?")).alias("_account"),
    )
    out = payer_history(base).withColumns({c: F.col(c).cast("double") for c in HISTORY_COUNTS})
    return out.select(
        "txn_id", "thoi_gian_thanh_toan", "amount", "promo", "foreign", "walk_in", "prev_10m", "prev_1h", "prev_1d",
        "prev_all",
        F.log1p(F.greatest(F.col("amount"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.hour("thoi_gian_thanh_toan").cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce((F.hour("thoi_gian_thanh_toan") < 5).cast("double"), F.lit(0.0)).alias("night"),
        F.coalesce(F.dayofweek("thoi_gian_thanh_toan").cast("double"), F.lit(0.0)).alias("dow"),
        F.coalesce((F.col("_s") - F.col("_last")) / 60.0, F.lit(1e7)).alias("gap_minutes"),
        F.coalesce(F.try_divide(F.col("amount"), F.col("_avg_amount")), F.lit(1.0)).alias("amount_vs_history"),
        F.col("_status").contains("bại").cast("double").alias("status_failed"),
        "_channel", "_card", "_account",
    ).fillna(0.0, subset=["promo", "foreign"])


def _indexers():
    from pyspark.ml.feature import StringIndexer

    return [
        StringIndexer(inputCol="_channel", outputCol="channel_idx", handleInvalid="keep"),
        StringIndexer(inputCol="_card", outputCol="card_idx", handleInvalid="keep"),
        StringIndexer(inputCol="_account", outputCol="account_idx", handleInvalid="keep"),
    ]


def fraud_labels(reports: DataFrame) -> DataFrame:
    """1 when some report confirms fraud, 0 when all decided reports clear it, NULL while all are open."""
    return reports.groupBy(F.col("ma_gd").try_cast("bigint").alias("_rid")).agg(
        F.max(F.col("is_fraud").cast("int")).alias("_label")
    )


def fraud_scoring(m: PaymentModel, reports: DataFrame, train_before: date = date(2024, 7, 1), seed: int = 11) -> DataFrame:
    """Fraud score in [0, 1] for every transaction, from gradient-boosted trees.

    Trained on transactions paid before `train_before` whose reports are
    decided (unreported ones count as genuine); every transaction is scored.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = fraud_features(first_lines(m))
    labelled = feats.join(fraud_labels(reports), F.col("txn_id") == F.col("_rid"), "left").withColumn(
        "label", F.when(F.col("_rid").isNull(), F.lit(0.0)).otherwise(F.col("_label").cast("double"))
    )
    labelled = materialize(labelled, "fraud-features")
    train = labelled.filter(F.col("label").isNotNull() & (F.col("thoi_gian_thanh_toan") < F.lit(train_before)))
    pipeline = Pipeline(stages=[
        *_indexers(),
        VectorAssembler(inputCols=FRAUD_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ])
    fitted = pipeline.fit(train)
    scored = fitted.transform(labelled)
    return scored.select(
        F.col("txn_id").alias("ma_gd"), vector_to_array("probability")[1].cast("double").alias("fraud_score")
    )


# ------------------------------------------------------------------ churn

CHURN_FEATURES = ["recency", "n_14", "n_30", "n_90", "n_180", "n_all", "spend_90", "spend_all", "merchants_90",
                  "tenure", "active_months", "mean_gap", "trend", "recency_vs_gap"]


def churn_frame(gold: DataFrame, cutoff: date, horizon: int = 90) -> DataFrame:
    """Users active in the `horizon` days before `cutoff`, their features from rows before it,
    and whether they paid in the `horizon` days from it (label `churned`)."""
    c = F.lit(cutoff)
    rows = gold.filter(F.col("user_id").isNotNull() & F.col("payment_date").isNotNull())
    past = rows.filter(F.col("payment_date") < c)
    age = F.datediff(c, F.col("payment_date"))
    feats = past.groupBy("user_id").agg(
        F.min(age).cast("double").alias("recency"),
        F.count_if(age <= 14).cast("double").alias("n_14"),
        F.count_if(age <= 30).cast("double").alias("n_30"),
        F.count_if(age <= horizon).cast("double").alias("n_90"),
        F.count_if(age <= 180).cast("double").alias("n_180"),
        F.count(F.lit(1)).cast("double").alias("n_all"),
        F.sum(F.when(age <= horizon, F.col("final_amount")).otherwise(0)).cast("double").alias("spend_90"),
        F.sum("final_amount").cast("double").alias("spend_all"),
        F.count_distinct(F.when(age <= horizon, F.col("merchant_id"))).cast("double").alias("merchants_90"),
        F.max(age).cast("double").alias("tenure"),
        F.count_distinct("year", "month").cast("double").alias("active_months"),
    ).filter(F.col("n_90") > 0).withColumns({
        "mean_gap": F.col("tenure") / F.col("n_all"),
        "trend": F.col("n_30") * 3.0 / F.col("n_90"),
    }).withColumn("recency_vs_gap", F.col("recency") / (F.col("mean_gap") + 1.0))
    future = rows.filter((F.col("payment_date") >= c) & (F.col("payment_date") < F.date_add(c, horizon))).select(
        F.col("user_id").alias("_fu")
    ).distinct()
    return feats.join(future, F.col("user_id") == F.col("_fu"), "left").withColumn(
        "churned", F.col("_fu").isNull().cast("double")
    ).drop("_fu")


def churn_prediction(gold: DataFrame, cutoff: date = date(2024, 7, 1), horizon: int = 90) -> DataFrame:
    """Probability that each user active before `cutoff` makes no payment in the next `horizon` days.

    A logistic regression on log-scaled, standardised activity features is
    fitted on the same construction one horizon earlier (whose labels are
    known by `cutoff`) and applied at `cutoff`.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    earlier = cutoff - timedelta(days=horizon)
    train = churn_frame(gold, earlier, horizon)
    apply = churn_frame(gold, cutoff, horizon)
    logs = "SELECT *, " + ", ".join(f"log1p(greatest({f}, 0)) AS log_{f}" for f in CHURN_FEATURES) + " FROM __THIS__"
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=logs),
        VectorAssembler(inputCols=[f"log_{f}" for f in CHURN_FEATURES], outputCol="raw_features",
                        handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="churned", featuresCol="features", maxIter=100, regParam=0.01),
    ])
    fitted = pipeline.fit(train)
    return fitted.transform(apply).select(
        "user_id", vector_to_array("probability")[1].cast("double").alias("churn_probability")
    )


def roc_auc(scored: DataFrame, score_col: str, label_col: str) -> float:
    """Area under the ROC curve of a score against 0/1 labels (Spark ML evaluator)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                         metricName="areaUnderROC").evaluate(
        scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))
    )

