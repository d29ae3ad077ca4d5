"""Column expressions that clean single export cells.

All are built from Spark built-ins so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text exports write for an empty cell once a column is stringified.
NAN_TEXT = "nan"

# Day-first payment time `d/M/yyyy H:m:s`: one or two digit day, month, hour,
# minute and second, a four digit year from 0001, and any run of whitespace
# between date and time.  Seconds 60 and 61 are not a valid time.  The end takes
# in a line break after the time.
_DAY_FIRST = (
    r"^(?: (?=[1-9]/))?(3[01]|[12][0-9]|0[1-9]|[1-9])/(1[0-2]|0[1-9]|[1-9])/(?!0000)([0-9]{4})\s+"
    r"(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$(?s:.*)"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column, tokens: Iterable[str] = ("",)) -> Column:
    """An empty cell (or any of the given missing-value tokens) becomes NULL."""
    c = col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def strip_float_suffix(c: str | Column) -> Column:
    """Remove one trailing `.0`, which spreadsheet exports add to whole numbers."""
    c = col(c)
    return F.when(c.endswith(".0"), F.substring(c, F.lit(1), F.char_length(c) - 2)).otherwise(c)


def clean_cell(c: str | Column, tokens: Iterable[str] = ("",)) -> Column:
    """A missing-value token becomes NULL, then one trailing `.0` goes."""
    return strip_float_suffix(empty_to_null(c, tokens))


def nan_to_null(c: str | Column) -> Column:
    """The exact, case-sensitive text `nan` becomes NULL; `''` and `NaN` stay."""
    return F.nullif(col(c), F.lit(NAN_TEXT))


def to_decimal(c: str | Column, dtype: T.DecimalType) -> Column:
    """Lenient number: text that is not a number, `nan` or NULL gives 0.

    `nan` fills most of these cells and is not tried as a number, since a failed attempt is slow.
    """
    c = col(c)
    return F.coalesce(F.when(c != NAN_TEXT, c.try_cast(dtype)), F.lit(0).cast(dtype))


def to_whole(c: str | Column) -> Column:
    """Lenient whole number (64 bits), fractions truncated; anything else gives 0."""
    as_decimal = col(c).try_cast(T.DecimalType(38, 6))
    return F.coalesce(as_decimal.try_cast(T.LongType()), F.lit(0).cast(T.LongType()))


def parse_day_first_time(c: str | Column) -> Column:
    """Parse `d/M/yyyy H:m:s`, padded or not, into TIMESTAMP_NTZ; else NULL.

    Impossible dates (31 February) and text in any other layout give NULL.  One
    replacement puts the parts in year-first order, which a cast without a time
    zone reads, so the wall-clock time is kept exactly whatever the session zone
    is.  Only text with a slash after its day gets there: the cast would also
    accept year-first text.
    """
    c = col(c)
    day_first = c.like("_/%") | c.like("__/%")
    return F.when(day_first, F.regexp_replace(c, _DAY_FIRST, "$3-$2-$1 $4:$5:$6")).try_cast("timestamp_ntz")


def is_valid_key(c: str | Column, junk: Iterable[str]) -> Column:
    """True for a non-NULL key that is none of the junk values."""
    c = col(c)
    junk = list(junk)
    return c.isNotNull() & ~c.isin(junk) if junk else c.isNotNull()


def year_of(ts: str | Column) -> Column:
    return F.year(col(ts)).cast("int")


def month_of(ts: str | Column) -> Column:
    """Two-character month `01`..`12`."""
    return F.date_format(col(ts), "MM")
