"""Column expressions for normalising, splitting, formatting and hashing strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.when(
        text.rlike("[a-z]"),
        F.translate(text, string.ascii_lowercase, string.ascii_uppercase),
    ).otherwise(text)


def standard_spelling(text: Column) -> Column:
    """Normalise text by uppercasing ASCII letters, trimming and collapsing repeated spaces."""
    return F.regexp_replace(F.trim(ascii_upper(text)), " {2,}", " ")


def plain_number(text: Column) -> Column:
    """Trim an integer string and strip leading zeros and any zero fraction, so ``01`` and ``1.0`` become ``1``.

    Other strings are only trimmed.
    """
    return F.regexp_replace(F.trim(text), r"\A0*([0-9]+)(?:\.0*)?\z", "$1")


def strip_edges(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def words(text: Column) -> Column:
    """Extract words (maximal sequences of Unicode letters) in order."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def sentence(template: str, *values: Column | str) -> Column:
    """Substitute values into the template's ``%s`` placeholders. Nulls are rendered as ``null``."""
    return F.format_string(template, *values)


def row_digest(*columns: str) -> Column:
    """Compute a SHA-256 row hash over the columns, for use when storing their values would be too expensive.

    Each value is prefixed with its column name and length to make the encoding unambiguous. Nulls are skipped,
    so existing rows keep their hash when a column is added to the schema.
    """
    string_cols = {name: F.col(name).cast("string") for name in sorted(columns)}
    parts = (
        F.concat(F.lit(f"{name}="), F.octet_length(text), F.lit(":"), text)
        for name, text in string_cols.items()
    )
    return F.unhex(F.sha2(F.concat_ws("", *parts), 256))
