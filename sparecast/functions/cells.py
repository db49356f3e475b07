"""Strict parsing and safe escaping of text cells. Malformed values parse to null.

Spark's casts accept padding, `NaN` and partial dates, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"\A(?!0000)[0-9]{8}\z"
_PLAIN_NUMBER = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"
_SCIENTIFIC_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_PATH_SAFE = r"\A[0-9A-Z][0-9A-Z_-]{0,63}\z"
_MAX_QUANTITY = 1e15


def iso_date(cell: Column) -> Column:
    """Parse a valid date in `yyyy-MM-dd` format."""
    return F.when(cell.rlike(_ISO_DATE), cell.try_cast("date"))


def iso_or_compact_date(cell: Column) -> Column:
    """Parse a valid date in `yyyy-MM-dd` or `yyyyMMdd` format."""
    iso_text = F.concat_ws("-", cell.substr(1, 4), cell.substr(5, 2), cell.substr(7, 2))
    return F.when(F.octet_length(cell) != 8, iso_date(cell)).when(
        cell.rlike(_COMPACT_DATE), iso_text.try_cast("date")
    )


def plain_number(cell: Column) -> Column:
    """Parse up to 15 integer digits with an optional minus sign and fraction. Adding 0 normalizes `-0` to `0`."""
    return F.when(cell.rlike(_PLAIN_NUMBER), cell.try_cast("double") + 0.0)


def is_quantity(cell: Column) -> Column:
    """Check whether a cell is a number in decimal or scientific notation with an absolute value below 1e15."""
    return cell.rlike(_SCIENTIFIC_NUMBER) & (
        F.abs(cell.try_cast("double")) < _MAX_QUANTITY
    )


def truncated_units(cell: Column) -> Column:
    """Cast a cell that passes `is_quantity` to bigint, truncating toward zero."""
    return cell.try_cast("double").try_cast("bigint")


def csv_quote(text: Column) -> Column:
    """Escape text as a CSV field, quoting only where RFC 4180 requires it."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def csv_unquote(cell: Column) -> Column:
    """Unescape a CSV field. This is the inverse of `csv_quote`."""
    unquoted = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URI path. Text that is not validly encoded is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def path_key(identifier: Column) -> Column:
    """Map an ID to a unique path segment that is safe on any file system.

    Path-safe IDs stay readable. Empty, long, lowercase or otherwise unsafe IDs are hashed.
    """
    return (
        F.when(identifier.isNull(), "~null")
        .when(identifier.rlike(_PATH_SAFE), identifier)
        .otherwise(F.concat(F.lit("~"), F.sha2(identifier, 256)))
    )
