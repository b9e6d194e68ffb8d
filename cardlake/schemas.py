"""Schemas are defined as DDL strings, which Spark accepts directly and which can be combined without a session."""

import re


def column_names(schema: str) -> list[str]:
    """Extract the column names from a flat DDL schema such as `id bigint, amount decimal(18,2)`."""
    return re.findall(r"(\w+) +[a-z]", schema)
