"""RFC 4180 CSV parsing, where line breaks and commas are delimiters only outside quotes.

A record begins at the start of a line. If its quoting is valid, it ends at the first unquoted line
break. Otherwise it is limited to that line, so a malformed record can't consume later ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching time linear and stack depth constant for any field length.
# A carriage return without a line feed is treated as literal text.
_VALID_FIELD = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_RECORD = rf"{_VALID_FIELD}(?:,{_VALID_FIELD})*+"
_LINE_END = r"(?:\r?\n|\z)"
_RECORD = rf"(?<![^\n])(?!{_LINE_END})(?:{_VALID_RECORD}(?={_LINE_END})|(?:[^\r\n]++|\r(?!\n))++)"
_FIELD = r'((?:[^",]++|"[^"]*+"|")*+),'


def strip_byte_order_mark(content: Column) -> Column:
    return regexp_replace(content, r"\A\x{FEFF}", "")


def split_records(content: Column) -> Column:
    """Split file content into records, including the header and skipping empty lines."""
    return regexp_extract_all(strip_byte_order_mark(content), lit(_RECORD), 0)


def is_well_quoted(record: Column) -> Column:
    """Return whether a record's quoting conforms to RFC 4180. A trailing line break is allowed."""
    return ~record.contains('"') | record.rlike(rf"\A{_VALID_RECORD}{_LINE_END}\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them. An unclosed quote is literal text."""
    quoted = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)
    return when(record.contains('"'), quoted).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)
