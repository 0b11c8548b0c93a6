"""Column expressions for parsing raw CSV lines.

Fields are comma-delimited. A field may be enclosed in double quotes, allowing embedded commas, but may not contain
other double quotes. ``from_csv`` would parse malformed lines without reporting them, and needs one schema for all rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.text import ascii_upper

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")[^"]*+|[^",]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def header_names(line: Column) -> Column:
    """Parse a header line into uppercase column names. Return null if the quoting is malformed."""
    return split_fields(
        ascii_upper(F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", ""))
    )


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""
