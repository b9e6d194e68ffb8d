"""Irreversible masking for card number and address columns, passed by name."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, right, sha2

from cardlake.functions.parsing import read_plain


def mask(secret: str, salt: Column | None = None) -> Column:
    """Return the hex SHA-256 of the untrimmed text, prefixed with the optional salt. Null or empty input gives null."""
    text = read_plain(secret)
    return sha2(text if salt is None else concat(salt, text), 256)


def last_four(secret: str) -> Column:
    """Return the last four characters, or the whole string if shorter. Null or empty input gives null."""
    return right(read_plain(secret), lit(4))
