"""Parsers for the two composite labels in the data: terminals and category codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qrmart.functions.cells import NAN_TEXT, col

DASH = " - "


def terminal_mid(label: str | Column) -> Column:
    """Text before the first `_`; NULL without `_`."""
    L = col(label)
    u = F.locate("_", L)
    return F.when(u > 0, F.substring(L, F.lit(1), u - 1))


def terminal_tid(label: str | Column) -> Column:
    """Text after the first `_` up to the first ` - ` (or the end).

    `''` when ` - ` comes before the `_`; NULL without `_`.
    """
    L = col(label)
    u = F.locate("_", L)
    d = F.locate(DASH, L)
    return (
        F.when(u == 0, F.lit(None).cast("string"))
        .when(d == 0, F.substring(L, u + 1, F.lit(1 << 30)))
        .when(d < u, F.lit(""))
        .otherwise(F.substring(L, u + 1, d - u - 1))
    )


def terminal_name(label: str | Column) -> Column:
    """Text after the first ` - `, spaces trimmed at both ends; NULL without ` - `."""
    L = col(label)
    d = F.locate(DASH, L)
    return F.when(d > 0, F.trim(F.substring(L, d + 3, F.lit(1 << 30)), F.lit(" ")))


def is_mcc_label(label: str | Column) -> Column:
    """A usable category label: not NULL, not `nan`, containing a hyphen."""
    L = col(label)
    return L.isNotNull() & (L != NAN_TEXT) & L.contains("-")


def mcc_code(label: str | Column) -> Column:
    """Text before the first hyphen."""
    return F.substring_index(col(label), "-", 1)


def mcc_name(label: str | Column) -> Column:
    """Text between the first and second hyphen, or to the end; never trimmed."""
    return F.substring_index(F.substring_index(col(label), "-", 2), "-", -1)
