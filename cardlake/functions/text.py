"""String column expressions."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, when

UNKNOWN = "UNKNOWN"


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only. Unicode case mapping would merge distinct names and change their length."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def band(
    value: Column, labels_by_upper_bound: Mapping[int, str], default_label: str
) -> Column:
    """Return the label of the smallest bound greater than the value, else `default_label`. Null maps to UNKNOWN."""
    label = when(value.isNull(), UNKNOWN)
    for bound in sorted(labels_by_upper_bound):
        label = label.when(value < bound, labels_by_upper_bound[bound])
    return label.otherwise(default_label)
