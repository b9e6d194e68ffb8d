"""Split CSV text into lines and fields without a schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Matches a comma, then captures either an opening quote with the text up to its closing quote, or unquoted text.
_FIELD = r',("(?:[^"]++|"")*+|[^,]*+)[^,]*+'


def split_lines(text: Column) -> Column:
    """Split text into non-blank lines. LF and CRLF end a line even inside quotes."""
    return F.filter(split(text, r"\r?\n"), lambda line: line.rlike(r"\S"))


def split_fields(line: Column) -> Column:
    """Split a line into fields. Quoted fields keep their opening quote, which `field_value` removes."""
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)


def field_value(field: Column) -> Column:
    """Unquote a field from `split_fields`, returning null if empty. Inside quotes, `""` is an escaped quote."""
    unquoted = replace(substr(field, lit(2)), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
