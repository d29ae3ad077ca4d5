"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (`qr_txn_raw`, `merchant_registry`, `mcc_reference`, `fraud_reports`
as `<folder>/<name>.parquet`) and returns the job's result as a DataFrame.

Jobs that publish tables write them under a new folder inside the shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrmart import schemas as S
from qrmart.plans import advice, behaviour, changes, executive, fraud_network, identity, kpi, lines, models, privacy, publish, quality, serving, sketches
from qrmart.plans.bronze import reject_reason_summary, rejected_lines
from qrmart.plans.model import FRAUD_TABLE, LINES_TABLE, MCC_TABLE, REGISTRY_TABLE, PaymentModel, read_table
from qrmart.sources import tables as TB
from qrmart.sources.versions import VersionedTable


_BUILDS: dict[tuple, PaymentModel] = {}


def _input_signature(spark: SparkSession, folder: str) -> tuple:
    """Path, size and modification time of each input table (file-system metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in (LINES_TABLE, REGISTRY_TABLE, MCC_TABLE):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        status = fs.getContentSummary(path)
        sig.append((name, int(status.getLength()), int(status.getFileCount()),
                    int(fs.getFileStatus(path).getModificationTime())))
    return tuple(sig)


def model(spark: SparkSession, folder: str) -> PaymentModel:
    """The star schema built over `folder`, shared by the jobs of one session.

    Bronze, the dimensions and silver are materialised in the checkpoint
    folder as they are built, so later jobs over the same, unchanged inputs
    read them instead of rebuilding; changed inputs (size or modification
    time) give a new build.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), _input_signature(spark, folder))
    built = _BUILDS.get(key)
    if built is None:
        built = PaymentModel.from_folder(spark, folder)
        _BUILDS[key] = built
    return built


# ---------------------------------------------------------------- dimensions and facts

def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, one per phone, issuer and account, numbered in key order."""
    return model(spark, folder).customers


def terminal_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals, one per merchant, master code and label, with the label split."""
    return model(spark, folder).terminals


def merchant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants per (mid, display name), named from the registry."""
    return model(spark, folder).merchants_base


def master_merchant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Master merchant codes carried by terminals."""
    return model(spark, folder).masters


def issuer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Issuers seen on bronze lines."""
    return model(spark, folder).issuers


def silver_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned fact with five keys, written partitioned by year and month and read back."""
    m = model(spark, folder)
    path = TB.work_folder(spark, "silver")
    df = m.silver
    TB.write_partitioned(df, path)
    return TB.read_with_schema(spark, path, df.schema)


def merchant_dimension_with_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants with their lowest domestic and international category codes."""
    return model(spark, folder).merchants


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Listed plus observed category codes, nameless ones named by prefix."""
    return model(spark, folder).categories


def gold_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The business fact, written partitioned by year and month, registered as
    `gold.alltransaction_fact` and read back with month as text."""
    m = model(spark, folder)
    path = TB.work_folder(spark, "gold")
    df = m.gold
    TB.write_partitioned(df, path)
    TB.register_table(spark, "gold", "alltransaction_fact", path, df.schema, ("year", "month"),
                      comment="QR payment transactions, one row per export line")
    return TB.read_with_schema(spark, path, df.schema)


# ---------------------------------------------------------------- quality reports

def unnamed_merchants(spark, folder):
    return quality.unnamed_merchants(model(spark, folder).merchants_base)


def mcc_coverage(spark, folder):
    return quality.mcc_coverage(model(spark, folder).categories)


def foreign_key_coverage(spark, folder):
    return quality.foreign_key_coverage(model(spark, folder).silver_columns(*S.SILVER_KEYS))


def orphan_terminals(spark, folder):
    m = model(spark, folder)
    return quality.orphan_terminals(m.terminals, m.merchants_base)


def terminals_per_merchant(spark, folder):
    m = model(spark, folder)
    return quality.terminals_per_merchant(m.merchants_base, m.terminals)


def terminals_per_master(spark, folder):
    m = model(spark, folder)
    return quality.terminals_per_master(m.masters, m.terminals)


def transactions_per_issuer(spark, folder):
    m = model(spark, folder)
    return quality.transactions_per_issuer(m.issuers, m.silver)


def transactions_per_mcc(spark, folder):
    m = model(spark, folder)
    return quality.transactions_per_mcc(m.categories, m.silver)


def merchant_summary(spark, folder):
    m = model(spark, folder)
    return quality.merchant_summary(m.merchants_base, m.terminals)


def missing_mcc_codes(spark, folder):
    m = model(spark, folder)
    return quality.missing_mcc_codes(m.silver, m.mcc_reference)


def data_freshness(spark, folder):
    return quality.data_freshness(model(spark, folder).silver)


def customer_key_audit(spark, folder):
    return quality.customer_key_audit(model(spark, folder).customers)


def terminal_key_audit(spark, folder):
    return quality.terminal_key_audit(model(spark, folder).terminals)


def merchant_audit(spark, folder):
    return quality.merchant_audit(model(spark, folder).merchants_base)


def master_merchant_audit(spark, folder):
    return quality.master_merchant_audit(model(spark, folder).masters)


def issuer_audit(spark, folder):
    return quality.issuer_audit(model(spark, folder).issuers)


def merchant_list_audit(spark, folder):
    return quality.merchant_list_audit(read_table(spark, folder, REGISTRY_TABLE))


def duplicate_mids(spark, folder):
    """Merchant ids listed under more than one display name."""
    return quality.duplicate_key_report(model(spark, folder).merchants_base, "mid")


def phone_coverage(spark, folder):
    return quality.phone_coverage(model(spark, folder).customers)


def terminal_parse_coverage(spark, folder):
    return quality.terminal_parse_coverage(model(spark, folder).terminals)


def merchant_enrichment_status(spark, folder):
    return quality.merchant_enrichment_status(model(spark, folder).merchants_base)


def merchant_name_comparison(spark, folder):
    return quality.merchant_name_comparison(model(spark, folder).merchants_base)


def mcc_samples(spark, folder):
    return quality.mcc_samples(model(spark, folder).categories)


def changed_phones(spark, folder):
    return quality.changed_phones(model(spark, folder).customers)


def terminal_separator_check(spark, folder):
    return quality.terminal_separator_check(model(spark, folder).terminals)


def unparsed_terminals(spark, folder):
    return quality.unparsed_terminals(model(spark, folder).terminals)


def fact_preview(spark, folder):
    return quality.fact_preview(model(spark, folder).silver)


def first_master_merchants(spark, folder):
    """The first master merchants in id order."""
    return quality.first_dimension_rows(model(spark, folder).masters, "master_merchant_id")


def reject_reasons(spark, folder):
    """Rejected export lines per file and reason."""
    return reject_reason_summary(rejected_lines(read_table(spark, folder, LINES_TABLE)))


def table_row_counts(spark, folder):
    """Rows of every input and every built table."""
    m = model(spark, folder)
    return quality.table_row_counts({
        LINES_TABLE: m.lines,
        REGISTRY_TABLE: m.registry,
        MCC_TABLE: m.mcc_reference,
        "bronze": m.bronze_lines,
        "rejects": m.rejects,
        "user_lookup": m.customers,
        "terminal_lookup": m.terminals,
        "merchant_lookup": m.merchants,
        "master_merchant_lookup": m.masters,
        "issuer_lookup": m.issuers,
        "mcc_lookup": m.categories,
        "silver_fact": m.silver,
        "gold_fact": m.gold,
    })


# ---------------------------------------------------------------- serving

def bi_fact_extract(spark, folder):
    return serving.bi_fact_extract(model(spark, folder).gold)


def user_transaction_detail(spark, folder, user_id: int | None = None):
    """One user's transactions with dimension details; by default the most active user."""
    m = model(spark, folder)
    gold = m.gold
    if user_id is None:
        user_id = serving.most_active_user(gold)
    return serving.user_transaction_detail(gold, m.customers, m.merchants, m.masters, user_id if user_id else 0)


# ---------------------------------------------------------------- KPIs

def daily_summary(spark, folder):
    return kpi.daily_summary(model(spark, folder).gold)


def merchant_performance(spark, folder):
    m = model(spark, folder)
    return kpi.merchant_performance(m.gold, m.merchants)


def user_performance(spark, folder):
    return kpi.user_performance(model(spark, folder).gold)


def high_value_customers(spark, folder):
    m = model(spark, folder)
    return kpi.high_value_customers(kpi.user_performance(m.gold), m.customers)


def monthly_issuer_share(spark, folder):
    m = model(spark, folder)
    return kpi.monthly_issuer_share(m.gold, m.issuers)


def channel_mix_monthly(spark, folder):
    return kpi.channel_mix_monthly(model(spark, folder).gold)


def merchant_failure_rates(spark, folder):
    return kpi.merchant_failure_rates(model(spark, folder).gold)


def promotion_by_sponsor(spark, folder):
    return kpi.promotion_by_sponsor(model(spark, folder).silver)


def hourly_activity_profile(spark, folder):
    return kpi.hourly_activity_profile(model(spark, folder).gold)


def peak_terminal_load(spark, folder):
    return kpi.peak_terminal_load(model(spark, folder).gold)


def dormant_merchants(spark, folder):
    return kpi.dormant_merchants(model(spark, folder).gold_columns("merchant_id", "payment_date"))


def issuer_monthly_pivot(spark, folder):
    m = model(spark, folder)
    return kpi.issuer_monthly_pivot(m.gold, m.issuers)


# ---------------------------------------------------------------- behaviour

def new_customers_per_month(spark, folder):
    return behaviour.new_customers_per_month(model(spark, folder).gold)


def customer_retention_cohorts(spark, folder):
    return behaviour.customer_retention_cohorts(model(spark, folder).gold)


def rfm_segments(spark, folder):
    gold = model(spark, folder).gold
    return behaviour.rfm_segments(kpi.user_performance(gold), gold=gold)


def customer_segments(spark, folder):
    gold = model(spark, folder).gold
    rfm = behaviour.rfm_segments(kpi.user_performance(gold), gold=gold)
    return behaviour.customer_segments(rfm)


def merchant_daily_anomalies(spark, folder):
    return behaviour.merchant_daily_anomalies(model(spark, folder).gold_columns("merchant_id", "payment_date"))


# ---------------------------------------------------------------- line checks

def duplicate_transactions(spark, folder):
    return lines.duplicate_transactions(model(spark, folder).bronze_lines)


def late_arrivals(spark, folder):
    return lines.late_arrivals(model(spark, folder).bronze_lines)


def amount_anomalies(spark, folder):
    return lines.amount_anomalies(model(spark, folder).bronze)


def foreign_currency_summary(spark, folder):
    return lines.foreign_currency_summary(model(spark, folder).bronze_lines)


def merchant_mcc_conflicts(spark, folder):
    return lines.merchant_mcc_conflicts(model(spark, folder).silver)


def customers_across_issuers(spark, folder):
    return lines.customers_across_issuers(model(spark, folder).customers)


def fraud_label_coverage(spark, folder):
    m = model(spark, folder)
    return lines.fraud_label_coverage(read_table(spark, folder, FRAUD_TABLE), m.bronze_lines)



# ---------------------------------------------------------------- publication

def star_schema(spark, folder):
    """Build and store every table of the star schema; row counts of the stored tables."""
    m = model(spark, folder)
    root = TB.work_folder(spark, "star")
    paths = publish.build_star_schema(m, root)
    inputs = {LINES_TABLE: m.lines, REGISTRY_TABLE: m.registry, MCC_TABLE: m.mcc_reference, "rejects": m.rejects}
    return publish.stored_counts(spark, paths, inputs)


def dimension_copies(spark, folder):
    """Publish the six dimensions to the gold layer; row counts of the registered copies."""
    return publish.publish_dimension_copies(spark, model(spark, folder), TB.work_folder(spark, "gold-dims"))


def compacted_gold(spark, folder):
    """The gold fact rewritten as one sorted file per partition, read back."""
    return publish.compact_gold(spark, model(spark, folder).gold, TB.work_folder(spark, "gold-compact"))


# ---------------------------------------------------------------- sketches, links and models

def approx_monthly_active_users(spark, folder):
    return sketches.approx_monthly_active_users(model(spark, folder).gold)


def approx_ticket_percentiles(spark, folder):
    return sketches.approx_ticket_percentiles(model(spark, folder).gold)


def approx_top_merchants(spark, folder):
    return sketches.approx_top_merchants(model(spark, folder).gold)


def customer_identity_links(spark, folder):
    return identity.customer_identity_links(model(spark, folder).customers)


def fraud_scoring(spark, folder):
    return models.fraud_scoring(model(spark, folder), read_table(spark, folder, FRAUD_TABLE))


def churn_prediction(spark, folder):
    gold = model(spark, folder).gold_columns("user_id", "merchant_id", "payment_date", "final_amount", "year", "month")
    return models.churn_prediction(gold)


def transaction_optimization(spark, folder):
    return advice.transaction_optimization(model(spark, folder).gold)


# ---------------------------------------------------------------- merchants over time, fraud network

def merchant_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Change in the money collected for every merchant on each export day, with later corrections."""
    return changes.merchant_settlement(model(spark, folder).bronze_lines)


def merchant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Display names of every merchant with the time each was in use, replacing the stored history."""
    history = changes.merchant_history(model(spark, folder).bronze_lines)
    stored = VersionedTable(spark, TB.work_folder(spark, "merchant-history"), history.schema)
    stored.replace(history, F.lit("all"))
    return stored.read()


def fraud_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Closeness of users and merchants to confirmed fraud; walk-in payments name nobody and are left out."""
    payments = model(spark, folder).silver.filter("so_dien_thoai is not null or so_tai_khoan is not null")
    confirmed = read_table(spark, folder, FRAUD_TABLE).filter("is_fraud").select(F.col("ma_gd").try_cast("bigint").alias("ma_gd"))
    return fraud_network.fraud_closeness(payments.select("ma_gd", "user_id", "merchant_id"), confirmed)


# ---------------------------------------------------------------- management, privacy

def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per month, quarter, year and for all time."""
    return executive.executive_summary(model(spark, folder).gold)


def customers_without_inactive(spark: SparkSession, folder: str) -> DataFrame:
    """Store customers, bronze, silver and gold, and remove from all the personal data of people inactive for a year; the customers."""
    m = model(spark, folder)
    layers = {"customers": m.customers, "bronze": m.bronze, "silver": m.silver, "gold": m.gold}
    stored = privacy.StoredPayments(spark, TB.work_folder(spark, "payments"), {name: df.schema for name, df in layers.items()})
    stored.store(**layers)
    stored.anonymise()
    return stored.read("customers").drop("created_date", "updated_date")
