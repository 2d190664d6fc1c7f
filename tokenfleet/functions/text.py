"""Column expressions for cleaning and parsing text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space, plus the ASCII file, group, record and unit separators that Python's str.strip removes too.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_WS_RUN = rf"{_WS}+"
# The same set as plain characters, derived from Python's rule for white space, for btrim.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Strip white space and turn a value that becomes empty into NULL."""
    return F.nullif(strip_ws(col), F.lit(""))


def is_blank(col: Column) -> Column:
    """True when the value is NULL or only white space."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def int32_or_null(col: Column) -> Column:
    """Parse an optional sign followed by ASCII digits into an int when it fits 32 bits, else NULL."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("int"))


def split_ws_fields(col: Column) -> Column:
    """Strip a payload and split it on runs of white space; an empty payload gives an empty array."""
    stripped = strip_ws(col)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, _WS_RUN))


def parse_payload_columns(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Add ``token_name``, ``token_number``, ``creator_did`` and ``accepted`` parsed from ``NAME NUMBER
    CREATOR`` in ``column``; ``accepted`` is false unless there are exactly three white-space separated
    fields and the middle one is a 32-bit integer.

    The split fields and the number are computed once, as their own columns, so the final projection stays
    small enough for whole-stage code generation.
    """
    parts, number = f"{prefix}__parts", f"{prefix}__number"
    staged = df.withColumn(parts, split_ws_fields(F.col(column)))
    staged = staged.withColumn(number, int32_or_null(F.try_element_at(F.col(parts), F.lit(2))))
    ok = F.coalesce((F.size(parts) == 3) & F.col(number).isNotNull(), F.lit(False))
    staged = staged.withColumn(f"{prefix}accepted", ok)
    accepted = F.col(f"{prefix}accepted")
    return staged.withColumns({
        f"{prefix}token_name": F.when(accepted, F.try_element_at(F.col(parts), F.lit(1))),
        f"{prefix}token_number": F.when(accepted, F.col(number)),
        f"{prefix}creator_did": F.when(accepted, F.try_element_at(F.col(parts), F.lit(3))),
    }).drop(parts, number)


def contains_any(col: Column, phrases) -> Column:
    """True when the lower-cased text contains any of the phrases; NULL text gives false."""
    hit = F.lit(False)
    lowered = F.lower(col)
    for phrase in phrases:
        hit = hit | F.coalesce(F.contains(lowered, F.lit(phrase.lower())), F.lit(False))
    return hit


def first_match_label(col: Column, rules, default: str) -> Column:
    """Label text by the first rule whose phrases occur in it; rules are ``(label, phrases)`` pairs."""
    expr = None
    for label, phrases in rules:
        cond = F.lit(False)
        for phrase in phrases:
            cond = cond | F.coalesce(F.contains(col, F.lit(phrase)), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
