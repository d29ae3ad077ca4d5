"""Generic report operators: one-row profiles, repeated keys, top-k and ordered samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows() -> Column:
    return F.count(F.lit(1))


def count_distinct_with_null(*cols: str) -> Column:
    """Distinct tuples, NULL counted as a value of its own.

    Each column is wrapped in a struct so a NULL field still yields a non-NULL
    value; `count(DISTINCT ...)` would otherwise skip tuples holding a NULL.
    """
    return F.count_distinct(F.struct(*[F.struct(F.col(c).alias("v")) for c in cols]))


def profile(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row of named aggregate measures (partial, then final aggregation)."""
    return df.agg(*[m.alias(name) for name, m in measures.items()])


def percentage(part: Column, whole: Column) -> Column:
    """100 × part / whole as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values found on more than one row, with their counts; NULL is ignored."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(count_rows().alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given total order (planned as a distributed top-k)."""
    return df.orderBy(*order).limit(k)


def count_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, id_col: str,
                   count_name: str) -> DataFrame:
    """Child rows per parent row matched on one key, 0 when none.

    Children are counted per key first, so the join never multiplies child rows.
    """
    per_key = children.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.col(id_col)).alias("_n"))
    return parents.join(per_key, F.col(parent_key) == F.col("_ck"), "left").withColumn(
        count_name, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    ).drop("_ck", "_n")
