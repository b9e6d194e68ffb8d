"""Upsert a batch into a table, appending new keys and rewriting only the partitions with replaced rows."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright

from cardlake.operators.dedup import keep_least
from cardlake.operators.joins import BROADCAST_KEYS, broadcast_if_small
from cardlake.operators.placement import SPLIT_ID, partition_for_write, least_in_place
from cardlake.operators.sieve import filter_candidates, mark_candidates
from cardlake.sources.tables import Partition, Table
from cardlake.workspace import cached, materialised

_ID_BLOCK_BITS = 16
_ID_BLOCKS = 4096
_ID_RANGES = 32


class ReplacementCount(NamedTuple):
    """Number of rows in the `old` partition replaced by rows in the `new` partition, which may be the same."""

    old: Partition
    new: Partition
    rows: int


class BatchOverlap(NamedTuple):
    """A batch's row count, a range filter on its first key column, and the existing rows matching its keys."""

    size: int
    near: Column
    found: DataFrame


class _ExcludedKeys(NamedTuple):
    """Keys to exclude, and their count."""

    rows: DataFrame
    size: int


def merge(
    table: Table,
    batch: DataFrame,
    keys: list[str],
    precedence: Sequence[str],
    complete: Callable[[DataFrame, Column], DataFrame] | None = None,
    known: BatchOverlap | None = None,
) -> list[ReplacementCount]:
    """Upsert a batch, keeping the existing or incoming row that sorts first for each key.

    Rows are ordered by the SQL expressions in `precedence`, nulls first; ties keep the existing row.
    The result is therefore independent of batch order and grouping, and replaying a batch modifies no files.
    The first key column must be an integer.

    A cached batch tagged by `with_split_id` is compared and written using its current partitioning.

    With `complete`, the batch may omit columns that do not affect the merge outcome. The callback adds them
    to the accepted rows and partitions the result for writing. It may read those rows more than once, and
    also receives a range filter covering all values of their first key column.

    If the batch is already materialised with one row per key, pass its `overlap` as `known`, including the
    columns that `precedence` needs. This avoids materialising the batch and searching the table again.
    """
    table.prepare()
    with ExitStack() as stack:
        if has_split_id := SPLIT_ID in batch.columns:
            source_df = stack.enter_context(
                least_in_place(
                    table.placed(batch), keys, table.partition_by, precedence
                )
            )
        else:
            source_df = table.placed(
                batch if known else keep_least(batch, keys, precedence)
            )
        if complete:
            # Cached rows stay partitioned by key, so later joins on that key avoid a shuffle.
            stack.enter_context(cached(source_df))
        if not table.has_files():
            if complete:
                _, range_filter = _count_and_range_filter(source_df, keys[0])
                output_df = complete(source_df, range_filter)
            else:
                output_df = source_df if has_split_id else table.arranged(source_df)
            table.add(output_df, changed=output_df)
            return []
        if not (complete or has_split_id or known):
            source_df = stack.enter_context(materialised(source_df))
        # A cached batch has the same keys before and after deduplication, so deduplicate only once, on write.
        incoming_df = table.placed(batch) if has_split_id else source_df
        batch_size, range_filter, matched_df = known or stack.enter_context(
            overlap(table, incoming_df, keys)
        )
        existing_df = table.read()
        target_df = matched_df if known else existing_df.filter(range_filter)
        replacements, updated_keys, skipped_keys = _resolve_conflicts(
            table, target_df, incoming_df, matched_df, keys, precedence, stack
        )
        if batch_size == skipped_keys.size:
            return []
        affected_partitions = {replacement.old for replacement in replacements}
        affected_df = existing_df.filter(table.within(affected_partitions))
        if complete:
            output_df = upserts_df = complete(
                _exclude_keys(source_df, skipped_keys), range_filter
            )
        elif has_split_id:
            output_df = upserts_df = _exclude_keys_preserving_layout(
                table, source_df, skipped_keys
            )
        else:
            upserts_df = _exclude_keys(source_df, skipped_keys)
            output_df = table.arranged(
                _exclude_keys(affected_df, updated_keys).unionByName(upserts_df)
                if affected_partitions
                else upserts_df
            )
        write_separately = affected_partitions and (complete or has_split_id)
        unchanged_df = (
            _exclude_keys_preserving_layout(
                table,
                partition_for_write(affected_df, table.partition_by),
                updated_keys,
            )
            if write_separately
            else None
        )
        table.add(
            output_df,
            replacing=affected_partitions,
            changed=upserts_df,
            unchanged=unchanged_df,
        )
        return replacements


@contextmanager
def overlap(
    table: Table, batch: DataFrame, keys: list[str], columns: Sequence[str] = ()
) -> Iterator[BatchOverlap]:
    """Look up a batch's keys in a prepared table.

    The keys, partition columns and `columns` of matching rows stay materialised until the context exits.
    """
    batch_size, range_filter = _count_and_range_filter(batch, keys[0])
    # Unlike `distinct`, this reuses the join's sort and needs no additional hash table.
    keys_df = (
        keep_least(batch.select(*keys), keys, keys)
        if SPLIT_ID in batch.columns
        else batch.select(*keys)
    )
    target_df = (
        table.read()
        .filter(range_filter)
        .select(*dict.fromkeys([*keys, *table.partition_by, *columns]))
    )
    with materialised(
        target_df.join(broadcast_if_small(keys_df, batch_size), keys, "left_semi")
    ) as matched_df:
        yield BatchOverlap(batch_size, range_filter, matched_df)


def _count_and_range_filter(df: DataFrame, key: str) -> tuple[int, Column]:
    """Return the row count and a filter of a few ranges covering all keys, for row group skipping."""
    bucket = pmod(shiftright(key, _ID_BLOCK_BITS), lit(_ID_BLOCKS))
    bucket_stats = (
        df.groupBy(bucket).agg(F.min(key), F.max(key), F.count("*")).collect()
    )
    intervals = []
    for low, high in sorted(
        (low, high) for _, low, high, _ in bucket_stats if low is not None
    ):
        if intervals and low <= intervals[-1][1]:
            low, high = intervals[-1][0], max(high, intervals.pop()[1])
        intervals.append((low, high))
    gaps = sorted(
        ((high, low) for (_, high), (low, _) in pairwise(intervals)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = (
        sorted([intervals[0][0], intervals[-1][1], *sum(gaps[: _ID_RANGES - 1], ())])
        if intervals
        else []
    )
    predicates = [
        f"{key} BETWEEN {low}L AND {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return sum(count for *_, count in bucket_stats), expr(
        " OR ".join(predicates) or "false"
    )


def _find_key_conflicts(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: list[str],
    precedence: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Return the keys present on both sides, their `old` and `new` partitions, and whether the source row `wins`."""
    sort_key = f"struct({', '.join(precedence)})"
    partition = f"cast(array({', '.join(partition_by)}) AS array<int>)"
    return (
        source_df.selectExpr(*keys, f"{sort_key} AS standing", f"{partition} AS new")
        .join(
            target_df.selectExpr(
                *keys, f"{sort_key} AS rival", f"{partition} AS old"
            ).hint("merge"),
            keys,
        )
        .selectExpr(*keys, "old", "new", "standing < rival AS wins")
    )


def _resolve_conflicts(
    table: Table,
    target_df: DataFrame,
    source_df: DataFrame,
    matched_df: DataFrame,
    keys: list[str],
    precedence: Sequence[str],
    stack: ExitStack,
) -> tuple[list[ReplacementCount], _ExcludedKeys, _ExcludedKeys]:
    """Return the replacement counts, the matched keys to update, and the matched keys to skip.

    Source rows tagged by `with_split_id` may still have duplicate keys; the first by `precedence` is used.
    """
    # A key may be in any partition, but locating it needs only the key columns. Full rows are
    # then read only from matching partitions, and shuffled only for matching keys.
    matched_partitions = {
        tuple(row)
        for row in matched_df.select(*table.partition_by).distinct().collect()
    }
    if not matched_partitions:
        return [], _ExcludedKeys(matched_df, 0), _ExcludedKeys(matched_df, 0)
    existing_df, incoming_df = (
        filter_candidates(df, matched_df, keys)
        for df in (target_df.filter(table.within(matched_partitions)), source_df)
    )
    sides = existing_df, (
        keep_least(incoming_df, keys, precedence)
        if SPLIT_ID in source_df.columns
        else incoming_df
    )
    conflicts_df = stack.enter_context(
        materialised(_find_key_conflicts(*sides, keys, precedence, table.partition_by))
    )
    outcomes = conflicts_df.groupBy("wins", "old", "new").count().collect()
    replacements = [
        ReplacementCount(tuple(old), tuple(new), count)
        for wins, old, new, count in outcomes
        if wins
    ]
    updated_keys = _ExcludedKeys(
        conflicts_df.filter("wins").select(*keys),
        sum(replacement.rows for replacement in replacements),
    )
    skipped_keys = _ExcludedKeys(
        conflicts_df.filter("NOT wins").select(*keys),
        sum(count for wins, *_, count in outcomes if not wins),
    )
    return replacements, updated_keys, skipped_keys


def _exclude_keys(df: DataFrame, excluded: _ExcludedKeys) -> DataFrame:
    return (
        df.join(broadcast_if_small(*excluded), excluded.rows.columns, "left_anti")
        if excluded.size
        else df
    )


def _exclude_keys_preserving_layout(
    table: Table, df: DataFrame, excluded: _ExcludedKeys
) -> DataFrame:
    """Exclude keys from a DataFrame already partitioned for writing, with minimal shuffling."""
    if excluded.size <= BROADCAST_KEYS:
        return _exclude_keys(df, excluded)
    marked_df = mark_candidates(df, excluded.rows, excluded.rows.columns, "_suspect")
    false_positives_df = table.arranged(
        _exclude_keys(marked_df.filter("_suspect"), excluded)
    )
    return (
        marked_df.filter("NOT _suspect")
        .unionByName(false_positives_df)
        .drop("_suspect")
    )
