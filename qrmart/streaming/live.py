"""Live payments against what is stored: gold rows with their keys as lines arrive, and fraud reports with the payments they name.

Both jobs write each micro-batch to folders named after it, so a batch that is
repeated after a stop replaces its own output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qrmart import schemas as S
from qrmart.plans import bronze as B
from qrmart.plans.fact import build_silver_fact
from qrmart.plans.gold import build_gold_fact
from qrmart.sources.tables import write_partitioned
from qrmart.streaming.exports import export_line_stream

REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()), T.StructField("ma_gd", T.StringType()), T.StructField("report_type", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()), T.StructField("reported_at", T.TimestampNTZType()),
])
_PAYMENT_COLUMNS = ["ma_gd", "thoi_gian_thanh_toan", "so_tien_sau_km", "ma_ten_terminal", "don_vi_tt", S.SOURCE_FILE]
PAYMENT_SCHEMA = T.StructType([S.BRONZE_SCHEMA[c] for c in _PAYMENT_COLUMNS])


def _run(stream: DataFrame, sink, checkpoint: str) -> StreamingQuery:
    return stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_enrichment(spark: SparkSession, watch: str, gold: str, checkpoint: str, dimensions: dict[str, DataFrame],
                     as_of: datetime | None = None) -> StreamingQuery:
    """Publish export lines as gold rows as they land in `watch`, with keys from the stored dimensions.

    `dimensions` holds customers, terminals, issuers, merchants and masters; a
    key is NULL where they lack the member.  Late payments are kept however
    old.  Rows go to `<gold>/batch=<n>/year=<y>/month=<m>/`.
    """

    def sink(batch: DataFrame, number: int) -> None:
        silver = build_silver_fact(B.accepted_lines(batch), as_of=as_of, **dimensions)
        write_partitioned(build_gold_fact(silver), f"{gold.rstrip('/')}/batch={number}")

    return _run(export_line_stream(spark, watch), sink, checkpoint)


def matched(reports: DataFrame, payments: DataFrame, days: int) -> DataFrame:
    """Each report with each line of its transaction that was paid at most `days` days before, both ends included."""
    paid, reported = F.col("thoi_gian_thanh_toan"), F.col("reported_at")
    pairs = reports.join(payments, "ma_gd").filter((reported >= paid) & (reported <= paid + F.make_dt_interval(F.lit(days))))
    return pairs.select(
        "report_id", "ma_gd", "report_type", "is_fraud", "reported_at", "thoi_gian_thanh_toan",
        F.expr("timestampdiff(HOUR, thoi_gian_thanh_toan, reported_at)").alias("hours_to_report"),
        F.col("so_tien_sau_km").alias("amount"), "ma_ten_terminal", "don_vi_tt", S.SOURCE_FILE,
    )


class _Arrived:
    """Rows of one stream as they arrived, stored by micro-batch and month of their time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, time: str):
        self.spark, self.path, self.schema, self.time = spark, path, schema, time

    def store(self, rows: DataFrame, number: int) -> DataFrame:
        month = F.date_format(self.time, "yyyy-MM")
        write_partitioned(rows.select(*self.schema.names).withColumn("month", month), f"{self.path}/batch={number}", ("month",))
        return self.read(F.col("batch") == number)

    def read(self, chosen) -> DataFrame:
        keys = [T.StructField("batch", T.LongType()), T.StructField("month", T.StringType())]
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, *keys])).parquet(self.path)
        return stored.filter(chosen).select(*self.schema.names)

    def earlier(self, number: int, times: tuple, before: int, after: int) -> DataFrame:
        """Rows of earlier batches in the months from `before` days ahead of the first time to `after` days past the last."""
        first, last = (F.date_format(F.date_add(F.lit(t).cast("date"), n), "yyyy-MM") for t, n in zip(times, (-before, after)))
        return self.read((F.col("batch") < number) & F.col("month").between(first, last))


def start_fraud_matching(spark: SparkSession, lines: str, reports: str, out: str, checkpoint: str, days: int = 60) -> StreamingQuery:
    """Match two streams: reports that land in `reports` with payments on export lines that land in `lines`.

    Either may be ahead: a row waits for its partners in storage, not in
    memory, and a batch reads only the months that its own rows can reach.  So
    the matches are those of the whole tables however the streams are cut.
    Matches go to `<out>/matches/batch=<n>/`.
    """
    root = out.rstrip("/")
    paid = _Arrived(spark, f"{root}/payments", PAYMENT_SCHEMA, "thoi_gian_thanh_toan")
    reported = _Arrived(spark, f"{root}/reports", REPORT_SCHEMA, "reported_at")

    def sink(batch: DataFrame, number: int) -> None:
        accepted = B.accepted_lines(batch.filter("line is not null").select("line.*"))
        new_payments = paid.store(accepted.filter("ma_gd is not null and thoi_gian_thanh_toan is not null"), number)
        new_reports = reported.store(batch.filter("report is not null").select("report.*").filter("reported_at is not null"), number)
        found = matched(new_reports, new_payments, days)
        times = new_reports.agg(F.min("reported_at"), F.max("reported_at")).first()
        if number and times[0]:
            found = found.unionByName(matched(new_reports, paid.earlier(number, times, days, 0), days))
        times = new_payments.agg(F.min("thoi_gian_thanh_toan"), F.max("thoi_gian_thanh_toan")).first()
        if number and times[0]:
            found = found.unionByName(matched(reported.earlier(number, times, 0, days), new_payments, days))
        found.write.mode("overwrite").parquet(f"{root}/matches/batch={number}")

    line = export_line_stream(spark, lines).select(F.struct(*S.LINE_COLUMNS).alias("line"))
    report = spark.readStream.schema(REPORT_SCHEMA).parquet(reports).select(F.struct(*REPORT_SCHEMA.names).alias("report"))
    return _run(line.unionByName(report, allowMissingColumns=True), sink, checkpoint)
