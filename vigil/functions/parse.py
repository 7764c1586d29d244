"""Strict parsers for positional `::` messages and JSON crash reports.

All parsers are built-in Column expressions, so they run inside whole-stage codegen.
Each returns NULL for a value that does not parse; callers turn NULLs into reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"

# Characters up to U+0020 (blank, tab, line breaks and other control characters),
# the set the JVM's String.trim removes from both ends.
JVM_BLANKS = "".join(chr(i) for i in range(0x21))

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# 'yyyy-MM-dd HH:mm:ss', optional '.SSS', then a '+hhmm' or '-hhmm' offset.
_OFFSET_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?[+-][0-9]{4}$"
OFFSET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]Z"


def jvm_trim(c: Column) -> Column:
    """Trim every character up to U+0020 from both ends, as the JVM's trim does.

    A character-set trim, not a regex: it runs once per field on every message.
    """
    return F.btrim(c, F.lit(JVM_BLANKS))


def split_fields(value: Column) -> Column:
    """Split a message value on `::`, keeping empty trailing fields."""
    return F.split(value, FIELD_SEPARATOR, -1)


def field(parts: Column, i: int) -> Column:
    """The trimmed i-th (0-based) field, NULL when the message is too short."""
    return jvm_trim(F.get(parts, i))


def parse_int(text: Column) -> Column:
    """Decimal 32-bit integer with optional sign; NULL on anything else or overflow."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_long(text: Column) -> Column:
    """Decimal 64-bit integer with optional sign; NULL on anything else or overflow."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("bigint"))


def parse_bool(text: Column) -> Column:
    """'true' or 'false' in any case; NULL for 'yes', '1' and everything else."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_decimal_float(text: Column) -> Column:
    """A plain decimal number such as '4', '3.5' or '4.0', as float."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double").cast("float"))


def parse_offset_time(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.SSS]+hhmm' to the UTC instant; NULL otherwise."""
    return F.when(text.rlike(_OFFSET_TIME_TEXT), F.try_to_timestamp(text, F.lit(OFFSET_TIME_FORMAT)))
