"""Split raw rows into batches by delivery date to replay incremental loads."""

from datetime import date
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

# The date at which queries separate historical data (already loaded or used for training) from new data.
DEFAULT_CUTOFF = date(2023, 7, 1)


class Batch(NamedTuple):
    """A batch of raw rows. `identity` is a content hash shared only by batches with identical rows."""

    identity: str
    first_day: date
    last_day: date
    rows: DataFrame


def split_evenly(items: list, num_chunks: int) -> list[list]:
    """Split items into `num_chunks` contiguous chunks of nearly equal size. Some are empty if there are too few items."""
    bounds = [len(items) * index // num_chunks for index in range(num_chunks + 1)]
    return [items[start:end] for start, end in pairwise(bounds)]


def record_hash(raw_df: DataFrame) -> Column:
    """Hash all columns of a raw record, treating null and the empty string as equal."""
    return xxhash64(
        *[
            coalesce(raw_df[f"`{name}`"].cast("string"), lit(""))
            for name in sorted(raw_df.columns)
        ]
    )


def split_by_delivery_date(raw_df: DataFrame, max_batches: int) -> list[Batch]:
    """Split rows into up to `max_batches` batches of whole delivery dates, oldest first. Collects one checksum per date."""
    checksums = raw_df.groupBy("delivery_date").agg(
        count("*"), F.sum(record_hash(raw_df).cast("decimal(38,0)"))
    )
    batches = []
    for daily_checksums in filter(
        None, split_evenly(sorted(map(tuple, checksums.collect())), max_batches)
    ):
        content_hash = sha256(repr(daily_checksums).encode()).hexdigest()
        date_range = (daily_checksums[0][0], daily_checksums[-1][0])
        batches.append(
            Batch(
                content_hash,
                *date_range,
                raw_df.filter(col("delivery_date").between(*date_range)),
            )
        )
    return batches


def split_at_cutoff(raw_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those delivered before the cutoff and those delivered on or after it."""
    is_before_cutoff = col("delivery_date") < cutoff
    return raw_df.filter(is_before_cutoff), raw_df.filter(~is_before_cutoff)
