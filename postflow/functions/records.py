"""Outgoing record formats: delimited lines, flat records and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV options under which text keeps separators, quotes, line breaks and
# outer spaces. NULL is written as an empty unquoted field and the empty string
# as a quoted "", so on reading the two stay apart: unquoted empty fields map
# to NULL (through a NUL-character null marker that text never holds), quoted
# empty fields to "".
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
}
DELIMITED_WRITE_OPTIONS = {**CSV_WRITE_OPTIONS, "sep": ";"}
DELIMITED_READ_OPTIONS = {**CSV_READ_OPTIONS, "sep": ";"}

# ISO-8601 text with microseconds and zone, used for timestamps in JSON.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def none_text(c: Column) -> Column:
    """The value as text, with NULL written as ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def terminated_record(*cols: Column) -> Column:
    """Each field followed by ``;``, NULL as ``None``, nothing escaped."""
    return F.concat(*[F.concat(none_text(c), F.lit(";")) for c in cols])


def flat_record(*cols: Column) -> Column:
    """Fields concatenated with no separator, NULL as ``None``."""
    return F.concat(*[none_text(c) for c in cols])


def encode_delimited(*cols: Column) -> Column:
    """One ';'-separated, fully quoted line that parses back to the same fields."""
    return F.to_csv(F.struct(*cols), DELIMITED_WRITE_OPTIONS)


def decode_delimited(line: Column, ddl: str) -> Column:
    """Parse a line written by :func:`encode_delimited` into a struct."""
    return F.from_csv(line, F.lit(ddl), DELIMITED_READ_OPTIONS)


def to_json_keep_nulls(struct_col: Column) -> Column:
    """JSON text of a struct in which NULL fields appear as ``null``."""
    return F.to_json(struct_col, {"ignoreNullFields": "false",
                                  "timestampFormat": JSON_TIMESTAMP_FORMAT})


def from_json_posts(text: Column, ddl: str) -> Column:
    return F.from_json(text, ddl, {"timestampFormat": JSON_TIMESTAMP_FORMAT})
