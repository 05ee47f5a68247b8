"""Parse RFC 4180 CSV text in a column into records, fields and strictly validated numbers.

``from_csv`` needs one schema for all rows and cannot distinguish missing fields from empty ones, and
``cast`` accepts values such as `` 7``, ``1d`` and ``NaN``. Loading dirty exports requires detecting these cases.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_FIELD_PATTERN = r'\G((?:"[^"]*+")*+[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_records(text: Column) -> Column:
    """Split a file's contents into non-empty records, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. An empty record yields one empty field."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def is_decimal(text: Column) -> Column:
    """Check that the text consists of ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Return null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal number to the nearest float or double. Return null on invalid input or overflow."""
    value = text.try_cast(data_type)
    return when(is_decimal(text) & (F.abs(value) < float("inf")), value)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as a string, int, bigint, float or double. Return null if it is empty or invalid."""
    if data_type == "string":
        return when(text != "", text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type in ("float", "double"):
        return parse_decimal(text, data_type)
    raise ValueError(f"cannot parse CSV text as {data_type}")


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
