"""Column helpers for WARC header fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Custom header holding the id of the record's source page.
PAGE_ID_HEADER = "X-Page-ID"


def field_values(header: Column, name: str) -> Column:
    """Return all values of the header field ``name``, matched case-insensitively."""
    return F.regexp_extract_all(header, F.lit(rf"\n(?i:{name}):[ \t]*+([^\r\n]+)"))


def field(header: Column, name: str) -> Column:
    """Return the first value of the header field ``name``, or null if it is missing."""
    return F.get(field_values(header, name), 0)


def base32_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32. Ten hex digits map to eight characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    ]
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    rfc_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*groups), conv_alphabet, rfc_alphabet)
