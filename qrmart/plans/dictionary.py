"""The bronze tables declared over their files, and a data dictionary with figures on every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qrmart.sources.tables import register_table

MISSING_TEXTS = ("", "nan")


def declare_tables(spark: SparkSession, paths: dict[str, str], database: str = "bronze") -> dict[str, DataFrame]:
    """Declare each Parquet file or folder as a table, in place of an earlier declaration; the files stay as they are."""
    return {name: spark.table(register_table(spark, database, name, path, spark.read.parquet(path).schema)) for name, path in paths.items()}


def _present(field: T.StructField) -> Column:
    """The cell as text, NULL where it is missing."""
    cell = F.col(f"`{field.name}`")
    text = cell.cast("string")
    return F.when(~text.isin(*MISSING_TEXTS), text) if isinstance(field.dataType, T.StringType) else text


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing cells and distinct values of every column; a table without rows has zeros.

    Each column is read once, by tasks of its own, so that no task holds the
    values of more than one.  Its cells are counted by value, with partial
    counts where they are read, so a value that fills a column is one row by
    the time it is shuffled; the second step counts the values.  In text
    columns, empty cells and `nan` are missing.
    """
    cells, columns = [], []
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields, 1):
            cells.append(df.select(F.lit(name).alias("table_name"), F.lit(i).alias("column_position"), _present(f).alias("value")))
            columns.append((name, f.name, i))
    place = ["table_name", "column_position"]
    values = reduce(DataFrame.unionByName, cells).groupBy(*place, "value").agg(F.count(F.lit(1)).alias("cells"))
    figures = values.groupBy(*place).agg(
        F.sum("cells").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("cells"))).alias("missing_count"),
        F.count("value").alias("distinct_count"),
    )
    listed = figures.sparkSession.createDataFrame(columns, "table_name string, column_name string, column_position int")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "missing_count", "distinct_count")]
    return listed.join(figures, place, "left").select("table_name", "column_name", "column_position", *counts)
