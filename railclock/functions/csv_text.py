"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one header to all files and reads both empty and missing fields
as null. Timetables need per-file headers and must distinguish empty fields from missing ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# A quote opens a quoted value only at the start of a field; embedded quotes are escaped by
# doubling. All quantifiers are possessive, so matching is linear and needs no backtracking stack.
QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_BODY_PATTERN}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
CLOSED_FIELD_PATTERN = rf'(?:"{QUOTED_BODY_PATTERN}"|(?!"))[^,\r\n]*+'
HEADER_PATTERN = rf"\A\x{{FEFF}}?+[\r\n]*+({RECORD_PATTERN})"

# Text larger than MAX_UNSPLIT_BYTES is split into blocks of up to RECORDS_PER_BLOCK records.
MAX_UNSPLIT_BYTES = 1 << 20
RECORDS_PER_BLOCK = 10_000


def parse_header_names(text: Column) -> Column:
    """Parse the column names from the header, skipping any byte-order mark."""
    return transform(split_fields(extract_header_record(text)), unquote)


def extract_header_record(text: Column) -> Column:
    """Return the raw header record."""
    return regexp_extract(text, HEADER_PATTERN, 1)


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text starting at a record boundary ends inside a quoted value."""
    return text.contains('"') & ~text.rlike(
        rf"\A{CLOSED_FIELD_PATTERN}(?:[,\r\n]{CLOSED_FIELD_PATTERN})*+\z"
    )


def split_body_into_blocks(text: Column) -> Column:
    """Split the text after the header into an array of blocks on record boundaries."""
    body = substr(text, length(regexp_extract(text, HEADER_PATTERN, 0)) + 1)
    block_pattern = rf"(?:{RECORD_PATTERN}[\r\n]*+){{1,{RECORDS_PER_BLOCK}}}+"
    return when(octet_length(text) <= MAX_UNSPLIT_BYTES, array(body)).otherwise(
        regexp_extract_all(body, lit(block_pattern), 0)
    )


def split_records(text: Column) -> Column:
    """Split text into records, preserving quoted line breaks and skipping empty lines."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    pattern = rf'(?s)\A"({QUOTED_BODY_PATTERN})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    value = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), value).otherwise(field)
