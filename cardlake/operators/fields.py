"""Parse raw string columns into typed columns from a list of field definitions."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from cardlake.functions.parsing import FALLIBLE_READERS


class Field(NamedTuple):
    """A typed output column, its raw source column and its parser."""

    name: str
    source: str
    read: Callable[[str], Column]

    @property
    def fallible(self) -> bool:
        return self.read in FALLIBLE_READERS

    def value(self) -> Column:
        return self.read(self.source)


def source_columns(fields: Sequence[Field]) -> tuple[str, ...]:
    """Return the distinct source columns that the fields require."""
    return tuple(dict.fromkeys(field.source for field in fields))


def parse_fields(
    raw_df: DataFrame,
    fields: Sequence[Field],
    passthrough_cols: Sequence[str] = (),
    checked: Sequence[str] = (),
) -> DataFrame:
    """Select the parsed fields, followed by the columns in `passthrough_cols`.

    The fields in `checked` go through a one-row generator to block predicate pushdown. Catalyst would
    otherwise push a filter on them below the projection and parse the same text twice.
    """
    output_cols = [*[field.name for field in fields], *passthrough_cols]
    parsed_df = raw_df.select(
        *[field.value() for field in fields], *passthrough_cols
    ).toDF(*output_cols)
    if not checked:
        return parsed_df
    unchecked_cols = [name for name in output_cols if name not in checked]
    return parsed_df.selectExpr(
        f"inline(array(struct({', '.join(checked)})))", *unchecked_cols
    ).selectExpr(*output_cols)
