"""Stored tables: partitioned writes, schema-true read-back, catalog registration.

Parquet tables cannot be updated in place, so every build writes a table
once.  A path is never overwritten by a plan that reads it: Spark would delete
the input before reading it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qrmart.session import ensure_checkpoint_dir


# Stored tables take about a third less room than with Spark's default, at the same speed.
_STORED = {"parquet": {"compression": "zstd"}}


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this run under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/qrmart-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store `df` once as Parquet in a new folder under the shared checkpoint folder; read it back.

    This cuts the lineage as a reliable checkpoint does, with three gains: the
    plan runs once (an uncached RDD checkpoint computes it a second time to save
    it), the stored copy is columnar and compressed, and later readers prune
    columns and push filters down into it.  The files live on shared storage,
    so a lost executor costs nothing.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.mode("errorifexists").options(**_STORED["parquet"]).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = ("year", "month"),
                      fmt: str = "parquet", mode: str = "overwrite", grouped: bool = False) -> None:
    """Write `df` partitioned by the given columns.

    Rows are first rebalanced on the partition columns, so each output
    partition is written by a few tasks as a few large files instead of every
    task writing a small file into every partition.  `grouped` rows, read from
    a table with the same partitions, lie together already and stay where they are.
    """
    (
        (df if grouped else df.hint("rebalance", *partition_cols))
        .write.mode(mode)
        .format(fmt)
        .options(**_STORED.get(fmt, {}))
        .partitionBy(*partition_cols)
        .save(path)
    )


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a (partitioned) table back with its declared schema.

    An explicit schema keeps a partition value such as month `01` as text;
    inference would turn it into the integer 1.  Columns come back in the
    schema's order (a reader would put partition columns last).
    """
    return spark.read.format(fmt).schema(schema).load(path).select(*[f"`{n}`" for n in schema.fieldNames()])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    df.write.mode(mode).format(fmt).options(**_STORED.get(fmt, {})).save(path)


def create_if_absent(df: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Write the table only when nothing is stored at `path` yet; True when written."""
    before = _exists(df.sparkSession, path)
    if not before:
        df.write.mode("errorifexists").format(fmt).save(path)
    return not before


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def register_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType,
                   partition_cols: Sequence[str] = (), comment: str | None = None, fmt: str = "parquet") -> str:
    """Expose stored data as a catalog table in `database`, creating the database if needed.

    The table is external: dropping an older definition keeps the files.
    Partitioned tables have their partitions recovered so they do not read as empty.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    full = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)})" if partition_cols else ""
    note = f" COMMENT '{comment.replace(chr(39), '')}'" if comment else ""
    spark.sql(f"CREATE TABLE {_quote(full)} ({cols}) USING {fmt}{parts}{note} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(full)
    return full


def promote_table(spark: SparkSession, df: DataFrame, path: str, database: str, name: str,
                  comment: str | None = None) -> DataFrame:
    """Copy a table unchanged to `path`, register it and return the registered table."""
    write_table(df, path)
    full = register_table(spark, database, name, path, df.schema, comment=comment)
    return spark.table(full)


def compact_and_cluster(df: DataFrame, path: str, sort_cols: Sequence[str] = ("user_id", "merchant_id"),
                        partition_cols: Sequence[str] = ("year", "month"), rows_per_file: int = 4_000_000,
                        max_files_per_partition: int | None = None) -> None:
    """Rewrite a partitioned table as few files per partition, each sorted on lookup columns.

    Each partition gets ceil(rows / rows_per_file) files (at least one, at
    most `max_files_per_partition` when given), so a month holding a third
    of all rows is written by many tasks instead of one.  Rows are
    hash-distributed on the partition columns plus a file number, so each
    (partition, file) lands whole in one task; a task writes one file per
    partition it holds, so a partition never has more files than its file
    numbers.  Each task sorts its rows on `sort_cols` within the partition,
    so every file is sorted, which lets Parquet min/max statistics skip row
    groups on lookups.  The per-partition row counts are one row per
    partition.
    """
    sizes = df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("_rows"))
    files = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
    if max_files_per_partition:
        files = F.least(files, F.lit(max_files_per_partition))
    sizes = sizes.select(*[F.col(c).alias(f"_p_{c}") for c in partition_cols], files.cast("long").alias("_files"))
    on = None
    for c in partition_cols:
        cond = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
        on = cond if on is None else on & cond
    sized = df.join(sizes, on, "left").drop(*[f"_p_{c}" for c in partition_cols])
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in sort_cols]), F.coalesce(F.col("_files"), F.lit(1)))
    shaped = (
        sized.withColumn("_file", bucket)
        .repartition(*[F.col(c) for c in partition_cols], F.col("_file"))
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .drop("_file", "_files")
    )
    shaped.write.mode("errorifexists").format("parquet").partitionBy(*partition_cols).save(path)


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    """Data files under a local or distributed path (a listing, not a data scan)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n


def base_name(path_col) -> F.Column:
    """File base name of a path column, percent-decoded."""
    return F.element_at(F.split(F.url_decode(path_col), "/"), -1)


__all__ = [
    "work_folder", "materialize", "write_partitioned", "read_with_schema", "write_table", "create_if_absent", "register_table",
    "promote_table", "compact_and_cluster", "count_files", "base_name",
]
