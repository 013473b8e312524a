"""Parse CSV text stored in a column into records, fields and values.

Spark's CSV reader only accepts files, and neither it nor ``from_csv`` reports a record's field
count. Quoted fields may contain commas, line breaks and doubled quotes; backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "NA"

# Every repeated group is possessive: Java would otherwise use stack space for each repetition.
_QUOTED_BODY = r'[^"]*(?:""[^"]*)*+'
_FIELD_IN_FILE = rf'(?:[ \t]*"{_QUOTED_BODY}")?+[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+'
_RECORD = rf"(?!\r?\n|\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)"
_FIELD_AFTER_COMMA = rf',[ \t]*"?((?<="){_QUOTED_BODY}|[^,]*)[^,]*'

_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_NUMBER_SYNTAX = {
    "int": _WHOLE_NUMBER,
    "bigint": _WHOLE_NUMBER,
    "double": _DECIMAL_NUMBER,
}


def records(content: Column | str) -> Column:
    """Split file content into records, header first, dropping line endings and empty lines."""
    return F.regexp_extract_all(_strip_bom(content), F.lit(_RECORD))


def header(content: Column | str) -> Column:
    """Return the column names from a file's first record."""
    first_record = F.regexp_extract(_strip_bom(content), _RECORD, 1)
    return F.transform(fields(first_record), field_value)


def fields(record: Column | str) -> Column:
    """Split a record into fields, stripping their enclosing quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA))


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in an element of :func:`fields`, then apply :func:`clean_value`."""
    return clean_value(F.replace(field, F.lit('""'), F.lit('"')))


def clean_value(text: Column | str) -> Column:
    """Trim spaces and tabs, returning null if the result is empty or exactly NA."""
    return F.nullif(
        F.nullif(F.btrim(text, F.lit(" \t")), F.lit("")), F.lit(NULL_MARKER)
    )


def cast_value(value: Column, data_type: str) -> Column:
    """Cast a value to a Spark type. Malformed or overflowing numbers become null."""
    if data_type in _NUMBER_SYNTAX:
        value = F.when(value.rlike(_NUMBER_SYNTAX[data_type]), value)
    return value.try_cast(data_type)


def _strip_bom(content: Column | str) -> Column:
    return F.ltrim(content, F.lit("\ufeff"))
