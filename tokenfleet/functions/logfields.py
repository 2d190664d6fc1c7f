"""Column expressions that pull fields out of the sync tool's log lines.

A line reads ``YYYY-MM-DD HH:MM:SS - LEVEL - COMPONENT:OPERATION [correlation id] - message``.  Each field is
found on its own, so a line may carry some fields and not others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
# Operation names are upper-case letters and '_' only; a name with digits gives no component match.
DEFAULT_OPERATION_PATTERN = r"[A-Z_]+"

_TS = r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
_LEVEL = r"- (" + "|".join(LEVELS) + r") -"
_MESSAGE_MARK = "] - "

MAIN_LOG_SUFFIX = "sync_audit.log"
ERROR_LOG_SUFFIX = "sync_errors.log"


def first_timestamp(line: Column) -> Column:
    """The first ``dddd-dd-dd dd:dd:dd`` in the line as a ``timestamp_ntz``; NULL when absent or invalid."""
    part = [F.regexp_extract(line, _TS, i) for i in range(1, 7)]
    return F.when(
        line.rlike(_TS),
        F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                                 part[3].cast("int"), part[4].cast("int"), part[5].cast("decimal(8,6)")),
    )


def level(line: Column) -> Column:
    return F.nullif(F.regexp_extract(line, _LEVEL, 1), F.lit(""))


def _component_pattern(operation_pattern: str) -> str:
    return r"- ([A-Z]+):(" + operation_pattern + r") \[([^\]]*)\]"


def component_fields(line: Column, operation_pattern: str = DEFAULT_OPERATION_PATTERN):
    """(component, operation, correlation_id) of the first ``- X:Y [Z]``, all NULL without a match."""
    pattern = _component_pattern(operation_pattern)
    hit = line.rlike(pattern)
    return tuple(F.when(hit, F.regexp_extract(line, pattern, i)) for i in (1, 2, 3))


def message(line: Column) -> Column:
    """Text after the first ``'] - '``, stripped; NULL when the line has no such mark."""
    pos = F.instr(line, _MESSAGE_MARK)
    return F.when(pos > 0, strip_ws(F.substr(line, pos + F.lit(len(_MESSAGE_MARK)))))


def is_main_log(path: Column) -> Column:
    return path.endswith(MAIN_LOG_SUFFIX)


def is_error_log(path: Column) -> Column:
    return path.endswith(ERROR_LOG_SUFFIX)


def parsed_fields(line: Column, operation_pattern: str = DEFAULT_OPERATION_PATTERN):
    """All fields of a line as named columns, in report order."""
    comp, op, cid = component_fields(line, operation_pattern)
    return [first_timestamp(line).alias("timestamp"), level(line).alias("level"), comp.alias("component"),
            op.alias("operation"), cid.alias("correlation_id"), message(line).alias("message")]
