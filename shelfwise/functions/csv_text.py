"""Expressions for parsing entire CSV files stored in a string column.

Spark's `from_csv` parses a single record with a fixed column order, but uploaded files have
quoted line breaks and their own headers. The regexes use possessive quantifiers, so they never
backtrack and can handle fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PART = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PART = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED_PART})?+{_UNQUOTED_PART}"
_RECORD = rf"(?:\r?\n)*+({_FIELD}(?:,{_FIELD})*+)"


def split_records(file_text: Column) -> Column:
    """Split a file into records, header first, dropping line terminators and empty lines."""
    return F.array_remove(F.regexp_extract_all(file_text, F.lit(_RECORD), 1), "")


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    value = F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
    return F.when(~field.isin("", '""'), value)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values. Empty fields become null."""
    terminated = F.concat(record, F.lit(","))
    return F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"), 1), _unquote
    )


def parse_header(file_text: Column) -> Column:
    """Return the column names from the first record, or null if the file has no records."""
    first_record = F.regexp_extract(file_text, _RECORD, 1)
    return fields(F.nullif(first_record, F.lit("")))
