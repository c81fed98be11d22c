"""Split a column of CSV text into records and fields.

``from_csv`` requires a fixed column order and does not expose a record's field count, whereas each input
file has its own header. All quantifiers are possessive, so matching never backtracks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines and preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_record_batches(text: Column, batch_size: int) -> Column:
    """Split CSV text into batches of up to ``batch_size`` records."""
    return F.regexp_extract_all(
        text, F.lit(rf"[\r\n]*+(?:{_RECORD}[\r\n]*+){{1,{batch_size}}}+|[\r\n]++"), 0
    )


def ends_inside_quotes(text: Column) -> Column:
    """Return whether ``text``, parsed from the start of a record, ends in an unterminated quoted field."""
    closed_field = r'(?<![^,\r\n])"(?:[^"]++|"")*+"'
    literal_quote = r'(?<=[^,\r\n])"'
    return ~text.rlike(rf'\A(?:[^"]++|{closed_field}|{literal_quote})*+\z')


def first_record(text: Column) -> Column:
    """Return the first record (see ``split_records``) without splitting the rest, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes so callers only ``unquote`` the fields they need."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.regexp_replace(field, r'\A"|"("?+)', "$1")
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_count(record: Column) -> Column:
    """Count the fields that ``split_fields`` would return, skipping the split for records without quotes."""
    return F.when(record.contains('"'), F.size(split_fields(record))).otherwise(
        _count_commas(record) + 1
    )


def _count_commas(record: Column) -> Column:
    return F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))


def has_more_fields(record: Column, max_fields: Column) -> Column:
    """Return whether ``record`` has more than ``max_fields`` fields."""
    extra_fields_pattern = F.concat(
        F.lit(rf"\A(?:{_FIELD},){{"), max_fields.cast("string"), F.lit("}+")
    )
    return (_count_commas(record) >= max_fields) & F.regexp_like(
        record, extra_fields_pattern
    )
