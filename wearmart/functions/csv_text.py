"""Strict parsing and formatting of individual CSV records.

Spark's CSV reader is too lenient for imports: it accepts ``1e3``, ``NaN`` or a date without a
time, and tolerates stray quotes. These expressions accept only the formats defined here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType

from wearmart.functions.time import CLOCK_PATTERN, DATE_PATTERN
from wearmart.schemas import DOUBLE, INT, LONG, TEXT, TIME

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

_INTEGER_PATTERN = r"[+-]?\d+"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?(?:\d++\.?\d*|\.\d+)",
    TIME: rf"{DATE_PATTERN} {CLOCK_PATTERN}(?:\.\d{{1,6}})?",
}


def split_record(line: Column, field_count: int) -> Column:
    """Split a record into fields, keeping quotes; null if malformed or the field count differs."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{field_count - 1}}}\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field; null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``; null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    return when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )


def quote_if_needed(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only if it contains a comma, quote or line break."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
