"""Customer and merchant behaviour over the gold fact: cohorts, RFM scores,
spending segments and daily anomalies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrmart.operators.keys import number_rows
from qrmart.operators.reports import count_rows
from qrmart.plans.kpi import last_payment_date
from qrmart.sources.tables import materialize


def _month_index(year_col, month_col):
    return F.col(year_col).cast("int") * 12 + F.col(month_col).cast("int") - 1


def new_customers_per_month(gold: DataFrame) -> DataFrame:
    """Active and first-time users per month (a user's first month holds their lowest payment time)."""
    rows = gold.filter(F.col("user_id").isNotNull())
    active = rows.groupBy("year", "month").agg(F.count_distinct("user_id").alias("active_users"))
    first = rows.groupBy("user_id").agg(F.min(F.struct("payment_time", "year", "month")).alias("_f"))
    new = first.groupBy(F.col("_f.year").alias("_y"), F.col("_f.month").alias("_m")).agg(
        count_rows().alias("new_users")
    )
    return active.join(new, (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m")), "left").select(
        "year", "month", "active_users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")
    )


def customer_retention_cohorts(gold: DataFrame) -> DataFrame:
    """Share of each first-payment cohort active k calendar months later."""
    rows = gold.filter(F.col("user_id").isNotNull())
    activity = rows.select("user_id", _month_index("year", "month").alias("m")).distinct()
    cohort = rows.groupBy("user_id").agg(F.min(F.struct("payment_time", "year", "month")).alias("_f")).select(
        F.col("user_id").alias("_uid"),
        F.col("_f.year").alias("cohort_year"),
        F.col("_f.month").alias("cohort_month"),
        _month_index("_f.year", "_f.month").alias("_cm"),
    )
    sizes = cohort.groupBy("cohort_year", "cohort_month").agg(count_rows().alias("cohort_size"))
    retained = (
        activity.join(cohort, F.col("user_id") == F.col("_uid"), "inner")
        .select("cohort_year", "cohort_month", (F.col("m") - F.col("_cm")).cast("int").alias("months_since"))
        .groupBy("cohort_year", "cohort_month", "months_since")
        .agg(count_rows().alias("retained_users"))
    )
    return retained.join(sizes, ["cohort_year", "cohort_month"], "inner").select(
        "cohort_year", "cohort_month", "months_since", "cohort_size", "retained_users",
        (F.col("retained_users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def _quintile(users: DataFrame, order, name: str, n_users: int) -> DataFrame:
    ranked = number_rows(users.select("user_id"), order, "_r")
    return ranked.select(
        F.col("user_id").alias(f"_{name}_uid"),
        (F.lit(1) + F.floor(F.lit(5) * (F.col("_r") - 1) / F.lit(max(n_users, 1)))).cast("int").alias(name),
    )


def rfm_segments(users: DataFrame, reference_date: date | None = None, gold: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and spend of every user scored 1..5 by quintile of rank.

    Users are ranked from worst to best (most days since the last payment,
    fewest payments, lowest spend), ties by user_id; rank r of N scores
    1 + floor(5 (r - 1) / N).  Ranks are gap-free row numbers computed in
    parallel, not a single-partition window.
    """
    if reference_date is None:
        reference_date = last_payment_date(gold)
    base = users.select(
        "user_id",
        F.datediff(F.lit(reference_date), F.col("last_payment_date")).cast("int").alias("recency_days"),
        F.col("transaction_count").alias("frequency"),
        F.col("total_spend").alias("monetary"),
    )
    base = materialize(base, "rfm-base")
    n_users = base.count()
    r = _quintile(base, [F.desc_nulls_first("recency_days"), F.asc("user_id")], "r_score", n_users)
    f = _quintile(base, [F.asc_nulls_first("frequency"), F.asc("user_id")], "f_score", n_users)
    m = _quintile(base, [F.asc_nulls_first("monetary"), F.asc("user_id")], "m_score", n_users)
    scored = (
        base.join(r, F.col("user_id") == F.col("_r_score_uid"))
        .join(f, F.col("user_id") == F.col("_f_score_uid"))
        .join(m, F.col("user_id") == F.col("_m_score_uid"))
    )
    return scored.select(
        "user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
        .alias("rfm_code"),
    )


def merchant_daily_anomalies(gold: DataFrame, threshold: float = 3.0, window_days: int = 28) -> DataFrame:
    """Merchant-days whose count departs from the previous four weeks by more than `threshold` sigmas.

    Days without payments count 0.  Only days that can be flagged are built:
    days with payments and the `window_days` days after each of them; later
    empty days have an all-zero baseline and cannot be anomalous.  Sums over
    the previous days use a range window per merchant on the day number, and
    the variance is computed exactly in integers before the square root.
    """
    rows = gold.filter(F.col("merchant_id").isNotNull() & F.col("payment_date").isNotNull())
    last_day = last_payment_date(gold)
    if last_day is None:
        return gold.sparkSession.createDataFrame(
            [], "merchant_id bigint, payment_date date, transaction_count bigint, baseline_mean double, "
            "baseline_std double, z_score double"
        )
    daily = rows.groupBy("merchant_id", "payment_date").agg(count_rows().alias("c"))
    first = daily.groupBy(F.col("merchant_id").alias("_fm")).agg(F.min("payment_date").alias("_first"))
    followers = daily.select(
        "merchant_id",
        F.explode(F.sequence(F.col("payment_date"), F.date_add("payment_date", window_days))).alias("payment_date"),
    ).filter(F.col("payment_date") <= F.lit(last_day)).distinct()
    days = followers.join(daily, ["merchant_id", "payment_date"], "left").select(
        "merchant_id", "payment_date", F.coalesce("c", F.lit(0)).cast("bigint").alias("c"),
        F.datediff("payment_date", F.lit(date(1970, 1, 1))).alias("_day"),
    )
    before = Window.partitionBy("merchant_id").orderBy("_day").rangeBetween(-window_days, -1)
    stats = days.select(
        "merchant_id", "payment_date", "c", "_day",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("_s"),
        F.coalesce(F.sum(F.col("c") * F.col("c")).over(before), F.lit(0)).alias("_q"),
    )
    w = F.lit(window_days)
    var_num = (w * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")  # = window_days^2 * variance
    mean = F.col("_s").cast("double") / w
    std = F.sqrt(F.greatest(var_num, F.lit(0.0))) / w
    z = F.try_divide(F.col("c") - mean, std)
    candidates = stats.join(first, F.col("merchant_id") == F.col("_fm")).filter(
        F.datediff("payment_date", "_first") >= window_days
    )
    flagged = candidates.filter(
        ((var_num > 0) & (F.abs(z) > F.lit(threshold)))
        | ((var_num <= 0) & (F.col("c").cast("double") != mean))
    )
    return flagged.select(
        "merchant_id", "payment_date", F.col("c").alias("transaction_count"),
        mean.alias("baseline_mean"), std.alias("baseline_std"), F.when(var_num > 0, z).alias("z_score"),
    )


def rfm_features(rfm: DataFrame) -> DataFrame:
    """log(1 + x) of recency, frequency and spend, standardised over all users; a negative total spend counts as 0."""
    logs = rfm.select(
        "user_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f0"),
        F.log1p(F.col("frequency").cast("double")).alias("f1"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f2"),
    )
    stats = logs.agg(*[F.avg(c).alias(f"m{c}") for c in ("f0", "f1", "f2")],
                     *[F.stddev_pop(c).alias(f"s{c}") for c in ("f0", "f1", "f2")]).first()
    cols = []
    for c in ("f0", "f1", "f2"):
        sd = stats[f"s{c}"] or 0.0
        centred = F.col(c) - F.lit(stats[f"m{c}"] or 0.0)
        cols.append((centred / F.lit(sd) if sd > 0 else centred * F.lit(0.0)).alias(c))
    return logs.select("user_id", *cols)


def _assign(features: DataFrame, centres: list[list[float]], *kept: str) -> DataFrame:
    """Nearest centre per row (lowest segment on ties) and the distance to it."""
    dists = [
        F.sqrt(sum(((F.col(f"f{j}") - F.lit(c[j])) ** 2 for j in range(3)), F.lit(0.0)))
        for c in centres
    ]
    best = F.least(*[F.struct(d.alias("d"), F.lit(i).alias("s")) for i, d in enumerate(dists)])
    return features.withColumn("_best", best).select(
        "user_id", "f0", "f1", "f2", F.col("_best.s").cast("int").alias("segment"), F.col("_best.d").alias("distance"), *kept
    )


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """k spending segments on standardised log RFM features, iterated to a fixed point.

    Initial centres come from Spark ML's k-means (k-means||), then Lloyd
    rounds run as Spark aggregations (k x 3 sums per round, collected as a
    bounded k-row result) until no user changes segment, so every user sits at
    its nearest centre and each centre is the mean of its users.  An emptied
    segment is re-seeded at the user farthest from its centre.  There are fewer
    segments than k if users have fewer distinct features.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = materialize(rfm_features(rfm), "rfm-features")
    n = features.count()
    if n == 0:
        return features.select("user_id", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    k = min(k, features.select("f0", "f1", "f2").distinct().limit(k).count())
    vectors = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    k = len(centres)
    assigned = _assign(features, centres)
    while True:
        means = assigned.groupBy("segment").agg(
            count_rows().alias("n"), *[F.avg(f"f{j}").alias(f"c{j}") for j in range(3)]
        ).collect()
        new = [list(c) for c in centres]
        present = {r["segment"] for r in means}
        for r in means:
            new[r["segment"]] = [r["c0"], r["c1"], r["c2"]]
        for s in range(k):
            if s not in present:
                far = assigned.orderBy(F.desc("distance"), F.asc("user_id")).first()
                new[s] = [far["f0"], far["f1"], far["f2"]]
        before = assigned.select("f0", "f1", "f2", "user_id", F.col("segment").alias("_before"))
        changed = not _assign(before, new, "_before").filter("segment <> _before").isEmpty()
        assigned = _assign(features, new)
        if not changed and len(present) == k:
            break
        centres = new
    return assigned.select("user_id", "segment", "distance")
