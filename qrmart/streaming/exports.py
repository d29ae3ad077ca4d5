"""Structured Streaming jobs over export lines landing in a folder.

Stream order is the order lines arrive: by file modification time, then file
path, then row position inside the file.  Every job checkpoints its progress,
so a restart resumes where it stopped and a file already processed is not
read again.

Sinks are exactly-once: each micro-batch writes only into a folder named after
its batch id, replacing it, so a batch re-executed after a failure overwrites
its own output.  Aggregating jobs append per-batch partial aggregates (counts
and sums); readers add the partials up, so late lines are counted however late
they arrive and no window state has to be kept open forever.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from qrmart import schemas as S
from qrmart.functions.labels import terminal_mid
from qrmart.plans import bronze as B
from qrmart.session import DEFAULT_CONF, ship_package

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ORDER = "_order"
ORDER_FIELDS = ["_arrival", "_file", "_row"]


def export_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines (all text, Parquet files) as a stream, tagged with their stream order."""
    reader = spark.readStream.schema(S.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    return raw.select(
        *S.LINE_COLUMNS,
        F.col("_metadata.file_modification_time").alias("_arrival"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


# Parts that a micro-batch is divided into by key; a task holds the keys of one part at a time.
_KEY_PARTS = 512


def _first_rows(key_cols: Sequence[str], order_cols: Sequence[str]):
    """The first row of every key among one part's rows, which come in Arrow batches."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = (rows if best is None else pa.concat_tables([best, rows])).sort_by([(c, "ascending") for c in order_cols])
            numbered = rows.select(list(key_cols)).append_column("_at", pa.array(range(rows.num_rows), pa.int64()))
            best = rows.take(numbered.group_by(list(key_cols), use_threads=False).aggregate([("_at", "min")])["_at_min"])
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return first


def first_of_keyed(lines: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """The first line of each key in stream order, for lines whose key has no NULL part; keys seen before emit nothing.

    Each micro-batch is first reduced to one line per key, many keys at a
    time; then the keys seen before, kept in the query's checkpointed state
    store, are dropped.  A part's lines come in Arrow batches and only the
    earliest line of each key so far is kept, so a key repeated on a third of
    the lines needs no more memory than one batch.
    """
    ship_package(lines.sparkSession)
    part = F.pmod(F.xxhash64(*key_cols), F.lit(_KEY_PARTS))
    firsts = lines.groupBy(part.alias("_part")).applyInArrow(_first_rows(key_cols, order_cols), lines.schema)
    return firsts.dropDuplicates(list(key_cols))


def first_occurrence(lines: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """As `first_of_keyed`, for any lines: those with a NULL key part need no state and pass through unchanged, each occurrence."""
    has_key = F.lit(True)
    for c in key_cols:
        has_key = has_key & F.col(c).isNotNull()
    return first_of_keyed(lines.filter(has_key), key_cols, order_cols).unionByName(lines.filter(~has_key))


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def write_per_batch(stream: DataFrame, out_path: str, checkpoint: str, transform=None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Each micro-batch (optionally transformed) replaces `out_path/batch=<id>`; returns the started query."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").format(fmt).save(_batch_folder(out_path, batch_id))

    # A query takes this setting when it starts, and keeps it.  Seen keys grow with the stream: on disk, not on the heap.
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, DEFAULT_CONF[_STATE_STORE])
    try:
        return stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start()
    finally:
        conf.set(_STATE_STORE, before)


# ------------------------------------------------------------------ typed lines

def _typed_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """Accepted lines of one micro-batch, typed, with ids unique across batches."""
    typed = B.accepted_lines(batch).withColumn(
        "id", F.lit(batch_id).cast("long") * F.lit(1 << 40) + F.monotonically_increasing_id()
    )
    return typed.select("id", *S.LINE_COLUMNS)


def start_bronze_stream(spark: SparkSession, watch: str, bronze: str, rejects: str, checkpoint: str) -> StreamingQuery:
    """Type export files as they land: bronze rows and dead-letter rejects, once per file.

    Ids are unique (batch id in the high bits, a position in the low bits),
    not gap-free: a stream has no global order to number against.
    """
    lines = export_line_stream(spark, watch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        text = batch.select(*S.LINE_COLUMNS).persist()
        _typed_batch(text, batch_id).write.mode("overwrite").parquet(_batch_folder(bronze, batch_id))
        bad = B.rejected_lines(text).withColumn(B.REASONS, F.concat_ws(";", B.REASONS))
        bad.write.mode("overwrite").option("header", True).csv(_batch_folder(rejects, batch_id))
        text.unpersist()

    return lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def typed_stream_lines(lines: DataFrame) -> DataFrame:
    """Streaming lines typed as bronze (rejected lines dropped), keeping their order columns."""
    keep = ORDER_FIELDS
    cleaned = B.clean_cells(lines, keep=keep)
    return cleaned.filter(B.fits_landing()).select(*[B._typed(c) for c in S.LINE_COLUMNS], *keep)


# ------------------------------------------------------------------ aggregates from partials

def merchant_hourly_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    t = F.col("thoi_gian_thanh_toan")
    return batch.filter(t.isNotNull()).groupBy(
        terminal_mid("ma_ten_terminal").alias("mid"), F.date_trunc("hour", t).cast("timestamp_ntz").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("transaction_count"),
          F.sum("so_tien_sau_km").cast("decimal(38,2)").alias("total_final_amount"))


def merchant_hourly_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("mid", "window_start").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("total_final_amount").cast("decimal(38,2)").alias("total_final_amount"),
    )


def velocity_lines(typed: DataFrame, minutes: int = 10) -> DataFrame:
    """Lines with a phone and a time, with their fixed ten-minute window."""
    t = F.col("thoi_gian_thanh_toan")
    w = F.window(t, f"{minutes} minutes")
    return typed.filter(
        t.isNotNull() & F.col("so_dien_thoai").isNotNull() & (F.col("so_dien_thoai") != "nan")
    ).withColumn("window_start", w.start.cast("timestamp_ntz")).withColumn("window_end", w.end.cast("timestamp_ntz"))


def velocity_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("so_dien_thoai", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("so_tien_sau_km").cast("decimal(38,2)").alias("total_final_amount"),
    )


def velocity_alerts(partials: DataFrame, threshold: int = 5) -> DataFrame:
    return partials.groupBy("so_dien_thoai", "window_start", "window_end").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("total_final_amount").cast("decimal(38,2)").alias("total_final_amount"),
    ).filter(F.col("transaction_count") >= threshold)


def daily_status_partials(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy(F.to_date("thoi_gian_thanh_toan").alias("payment_date"), "trang_thai").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("so_tien_sau_km").cast("decimal(38,2)").alias("total_final_amount"),
    )


def daily_status_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("payment_date", "trang_thai").agg(
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.sum("total_final_amount").cast("decimal(38,2)").alias("total_final_amount"),
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Everything the per-batch sink has written (the batch folder column removed)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df


# ------------------------------------------------------------------ job starters

def start_dedupe(spark: SparkSession, watch: str, out: str, checkpoint: str) -> StreamingQuery:
    """First line per ma_gd (exact text) in stream order; NULL ids pass through."""
    first = first_occurrence(export_line_stream(spark, watch), ["ma_gd"])
    return write_per_batch(first, out, checkpoint, lambda b, i: b.select(*S.LINE_COLUMNS))


def start_merchant_hourly(spark: SparkSession, watch: str, out: str, checkpoint: str) -> StreamingQuery:
    typed = typed_stream_lines(export_line_stream(spark, watch))
    return write_per_batch(typed, out, checkpoint, merchant_hourly_partials)


def start_velocity(spark: SparkSession, watch: str, out: str, checkpoint: str) -> StreamingQuery:
    """Distinct ma_gd per (phone, window): the first line of each in stream order is kept."""
    lines = velocity_lines(typed_stream_lines(export_line_stream(spark, watch))).filter("ma_gd is not null")
    lines = lines.select("so_dien_thoai", "window_start", "window_end", "ma_gd", "so_tien_sau_km", *ORDER_FIELDS)
    first = first_of_keyed(lines, ["so_dien_thoai", "window_start", "ma_gd"])
    return write_per_batch(first, out, checkpoint, velocity_partials)


def start_daily_status(spark: SparkSession, watch: str, out: str, checkpoint: str) -> StreamingQuery:
    """Each ma_gd counted once (its first usable line in stream order) per date and status."""
    typed = typed_stream_lines(export_line_stream(spark, watch)).filter(F.col("thoi_gian_thanh_toan").isNotNull() & F.col("ma_gd").isNotNull())
    typed = typed.select("ma_gd", "thoi_gian_thanh_toan", "trang_thai", "so_tien_sau_km", *ORDER_FIELDS)
    first = first_of_keyed(typed, ["ma_gd"])
    return write_per_batch(first, out, checkpoint, daily_status_partials)
