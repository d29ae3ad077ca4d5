"""Gap-free ordered numbering of rows, the basis of every surrogate key.

A window `row_number()` without a partition would move every row to one task.
Instead the rows are range-partitioned and sorted once, written to the reliable
checkpoint folder together with each row's position (range bounds are sampled,
so recomputing the sort could cut the partitions differently; the stored
position cannot change), numbered inside each partition, and shifted by the
running total of the earlier partitions' counts.  The offsets table has one row
per partition, a size bounded by the partition count, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qrmart.sources.tables import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _ordering(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def number_rows(df: DataFrame, order: Sequence[str | Column], id_col: str, start: int = 0) -> DataFrame:
    """Add `id_col` = start + 1..n in the given order (strings ascend, NULLs first).

    Rows that tie on the whole order get distinct numbers in an unspecified
    order, so give a total order when that matters.  The id column comes first.

    The sort ends on each row's input position, so rows that tie on the
    whole order (copies of one line, even a third of all rows) are spread
    over many range partitions instead of landing in one task.
    """
    ordered = df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(
        *[_ordering(c) for c in order], F.col("_tie")
    ).drop("_tie")
    located = materialize(ordered.withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    counts = located.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = located.join(F.broadcast(offsets), part == F.col("_part"), "left").withColumn(
        id_col, (F.lit(start) + F.col("_offset") + row_in_part + 1).cast("bigint")
    )
    return numbered.select(id_col, *df.columns)


def high_water_mark(dim: DataFrame | None, id_col: str) -> int:
    """Highest id so far, 0 for a missing or empty table (a single scalar)."""
    if dim is None:
        return 0
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        term = left[lc].eqNullSafe(right[rc])
        cond = term if cond is None else cond & term
    return cond


def new_members(candidates: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of `candidates` whose key is not in `existing` yet; NULL matches NULL."""
    if existing is None:
        return candidates
    right = existing.select(*keys).distinct()
    renamed = right.select(*[F.col(k).alias(f"_existing_{k}") for k in keys])
    cond = null_safe_condition(candidates, renamed, [(k, f"_existing_{k}") for k in keys])
    return candidates.join(renamed, cond, "left_anti")


def extend_surrogate_keys(
    candidates: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Number the keys `existing` lacks after its highest id; old ids never change.

    `candidates` must hold one row per key.  Returns only the new members.
    """
    fresh = new_members(candidates, existing, keys)
    return number_rows(fresh, keys, id_col, start=high_water_mark(existing, id_col))
