"""Export lines to typed bronze rows, with rejects set aside.

Input is a DataFrame of export lines with every cell as text under the
snake-case column names (see `qrmart.schemas`).  Each cell first becomes NULL
when empty and loses one trailing `.0`.  The ordinal and the amounts become
numbers (anything unparseable gives 0), the payment time is parsed day first,
and a line is rejected when any text is longer than its landing column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrmart import schemas as S
from qrmart.functions.cells import clean_cell, parse_day_first_time, to_decimal, to_whole
from qrmart.operators.keys import number_rows

REASONS = "reject_reasons"
TOO_LONG = "too_long:"


def conform_lines(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Put lines in the export layout: absent columns become NULL text, extras are dropped
    (except the `keep` columns, carried along unchanged)."""
    present = set(raw.columns)
    return raw.select(
        *[(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c) for c in S.LINE_COLUMNS],
        *keep,
    )


def clean_cells(raw: DataFrame, null_tokens: Iterable[str] = ("",), keep: Iterable[str] = ()) -> DataFrame:
    """Every cell: missing-value tokens become NULL, then one trailing `.0` goes."""
    tokens = list(null_tokens)
    keep = list(keep)
    lines = conform_lines(raw, keep)
    return lines.select(*[clean_cell(c, tokens).alias(c) for c in S.LINE_COLUMNS], *keep)


def reject_reasons() -> Column:
    """Array of `too_long:<column>` for every text longer than its landing length."""
    checks = [
        F.when(F.char_length(F.col(c)) > F.lit(n), F.lit(TOO_LONG + c)) for c, n in S.TEXT_LENGTH.items()
    ]
    return F.array_compact(F.array(*checks))


def fits_landing() -> Column:
    """True when every text fits its landing column."""
    ok = F.lit(True)
    for c, n in S.TEXT_LENGTH.items():
        ok = ok & F.coalesce(F.char_length(F.col(c)) <= F.lit(n), F.lit(True))
    return ok


def _typed(c: str) -> Column:
    kind = S.KIND[c]
    if kind == S.COUNT:
        return to_whole(c).alias(c)
    if kind == S.AMOUNT:
        return to_decimal(c, S.AMOUNT_TYPE).alias(c)
    if kind == S.RATE:
        return to_decimal(c, S.RATE_TYPE).alias(c)
    if kind == S.TIME:
        return parse_day_first_time(c).alias(c)
    return F.col(c)


def checked_lines(raw: DataFrame, null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """Cleaned text lines with their reject reasons (an empty array when the line fits)."""
    return clean_cells(raw, null_tokens).withColumn(REASONS, reject_reasons())


def type_lines(checked: DataFrame) -> DataFrame:
    """Typed bronze columns from cleaned text lines (no id yet)."""
    return checked.select(*[_typed(c) for c in S.LINE_COLUMNS])


def accepted_lines(raw: DataFrame, null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """Typed bronze rows of the lines that fit the landing layout, without ids.

    This is what every downstream table reads; the id is needed only where a
    report names lines.
    """
    return type_lines(clean_cells(raw, null_tokens).filter(fits_landing()))


def rejected_lines(raw: DataFrame, null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """Cleaned text of the lines that do not fit, with a `reject_reasons` array."""
    return clean_cells(raw, null_tokens).filter(~fits_landing()).withColumn(REASONS, reject_reasons())


FITS = "_fits"


def _text_copy(c: str) -> str:
    return f"_text_{c}"


def checked_typed_lines(raw: DataFrame, null_tokens: Iterable[str] = ("",)) -> DataFrame:
    """Both outcomes of the landing check from one pass over the export lines.

    Every line carries its typed columns, its reject reasons and a `_fits` flag;
    lines that do not fit also the cleaned text of the columns that typing
    changes (numbers and times).
    Stored once, it yields bronze (`accepted_from_checked`) and the dead letter
    (`rejected_from_checked`) without reading and cleaning the input twice; the
    flag is a plain column, so each side's filter reaches the Parquet scan.
    """
    checked = checked_lines(raw, null_tokens)
    fits = F.size(REASONS) == 0
    texts = [F.when(~fits, F.col(c)).alias(_text_copy(c)) for c in S.LINE_COLUMNS if S.KIND[c] != S.TEXT]
    return checked.select(*[_typed(c) for c in S.LINE_COLUMNS], *texts, REASONS, fits.alias(FITS))


def accepted_from_checked(checked: DataFrame) -> DataFrame:
    """Typed bronze rows (as `accepted_lines`) from `checked_typed_lines`."""
    return checked.filter(F.col(FITS)).select(*S.LINE_COLUMNS)


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    """Cleaned text of rejected lines with reasons (as `rejected_lines`) from `checked_typed_lines`."""
    cols = [F.col(_text_copy(c)).alias(c) if S.KIND[c] != S.TEXT else F.col(c) for c in S.LINE_COLUMNS]
    return checked.filter(~F.col(FITS)).select(*cols, REASONS)


def bronze_order() -> list[Column]:
    """Bronze id order: file, ordinal, then every other column, NULLs first."""
    rest = [c for c in S.LINE_COLUMNS if c not in (S.SOURCE_FILE, "stt")]
    return [F.col(c).asc_nulls_first() for c in [S.SOURCE_FILE, "stt", *rest]]


def number_bronze(typed: DataFrame, start: int = 0) -> DataFrame:
    """Number typed lines 1..n without gaps in bronze order (after `start`)."""
    return number_rows(typed, bronze_order(), "id", start=start)


def build_bronze(raw: DataFrame, null_tokens: Iterable[str] = ("",)) -> tuple[DataFrame, DataFrame]:
    """(bronze with ids, rejected lines) from raw export lines."""
    return number_bronze(accepted_lines(raw, null_tokens)), rejected_lines(raw, null_tokens)


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines per file and reason; a line with two reasons counts under both."""
    return (
        rejects.select(S.SOURCE_FILE, F.explode(REASONS).alias("reason"))
        .groupBy(S.SOURCE_FILE, "reason")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )
