"""Order-dependent calculations that scale to groups of any size.

A window partitioned by a key sorts all rows for that key in one task. This module instead
range-partitions each group into consecutive blocks. Rows are processed per block, and only one summary
row per block is needed to combine results across the group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicewise.functions.columns import ColumnOrName
from slicewise.functions.numbers import null_to_zero
from slicewise.operators.joins import join_lookup, broadcast_if_small, group_key
from slicewise.operators.partitions import estimate_task_count
from slicewise.sources.storage import checkpoint

_GROUP = "_group"
_BLOCK = "_block"
_SERIAL = "_serial"


def _range_partition_and_sort(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n_partitions: int | None = None,
) -> DataFrame:
    """Range-partition and sort the rows, adding a group key, partition ID and increasing row ID.

    The input partition ID is the last range key, so even duplicate rows are spread across partitions. The
    range bounds are sampled, so the result is checkpointed before it is read twice.
    """
    # An explicit count stops Spark from coalescing partitions of duplicate rows, which look small when compressed.
    sorted_df = (
        frame.withColumn(_BLOCK, F.spark_partition_id())
        .repartitionByRange(
            n_partitions or estimate_task_count(frame), *by, *order, _BLOCK
        )
        .sortWithinPartitions(*by, *order)
    )
    index_columns = {
        _GROUP: group_key(by),
        _BLOCK: F.spark_partition_id(),
        _SERIAL: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(index_columns))


def _sum_preceding(
    amount: str, by: Sequence[str], order: Sequence[ColumnOrName]
) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum(amount).over(preceding_window))


def _window_totals(
    amounts: Sequence[str], by: Sequence[str], order: Sequence[ColumnOrName]
) -> dict[str, Column]:
    prefix_sums = {
        f"{amount}_before": _sum_preceding(amount, by, order) for amount in amounts
    }
    return prefix_sums | {
        f"{amount}_total": F.sum(amount).over(Window.partitionBy(*by))
        for amount in amounts
    }


def with_row_number(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "position",
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order``, and an optional row count named ``group_size``."""
    sorted_df = _range_partition_and_sort(frame, by, order)
    offsets = (
        sorted_df.groupBy(_GROUP, _BLOCK)
        .agg(F.count("*").alias("_rows"), F.min(_SERIAL).alias("_first"))
        .withColumns(_window_totals(["_rows"], [_GROUP], [_BLOCK]))
        .select(
            _GROUP,
            _BLOCK,
            (F.col("_rows_before") - F.col("_first") + 1).alias("_shift"),
            "_rows_total",
        )
    )
    size_columns = {group_size: F.col("_rows_total")} if group_size else {}
    return (
        sorted_df.join(broadcast_if_small(offsets), [_GROUP, _BLOCK])
        .withColumns({output_col: F.col(_SERIAL) + F.col("_shift"), **size_columns})
        .drop(_GROUP, _BLOCK, _SERIAL, "_shift", "_rows_total")
    )


def with_running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amounts: Sequence[str],
    n_tasks: int | None = None,
) -> DataFrame:
    """Add ``<amount>_before``, the sum of the group's preceding rows, and ``<amount>_total``, the group total.

    Rows are sorted and summed in ``n_tasks`` tasks. The default is capped at the session's shuffle partition
    count or core count, whichever is larger.
    """
    sorted_df = _range_partition_and_sort(frame, by, order, n_tasks)
    offsets = (
        sorted_df.groupBy(_GROUP, _BLOCK)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .withColumns(_window_totals(amounts, [_GROUP], [_BLOCK]))
        .drop(*amounts)
    )
    running_totals = {
        f"{amount}_before": F.col(f"{amount}_before")
        + _sum_preceding(amount, [_GROUP, _BLOCK], [_SERIAL])
        for amount in amounts
    }
    joined_df = sorted_df.join(offsets, [_GROUP, _BLOCK])
    partitioned_df = (
        joined_df.repartitionById(n_tasks, _BLOCK) if n_tasks else joined_df
    )
    return partitioned_df.withColumns(running_totals).drop(_GROUP, _BLOCK, _SERIAL)


def with_lag(
    numbered_df: DataFrame,
    by: Sequence[str],
    position_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add the previous row's values according to ``position_col``; ``columns`` maps output to source names.

    Implements ``lag`` as a self-join on group and position, which avoids skew regardless of group size.
    """
    lagged_df = numbered_df.select(
        *by,
        (F.col(position_col) + 1).alias(position_col),
        *(F.col(source).alias(name) for name, source in columns.items()),
    )
    return join_lookup(numbered_df, lagged_df, [*by, position_col], "left")


def forward_fill(
    frame: DataFrame, by: Sequence[str], block_col: str, order: str, column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value in the group.

    ``block_col`` must split each group into blocks that fit in one task and be non-decreasing along ``order``.
    Neither it nor the ``by`` columns may contain nulls.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_fill_values = (
        frame.groupBy(*by, block_col)
        .agg(
            F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias(
                "_last"
            )
        )
        .select(
            *by,
            block_col,
            F.last("_last", ignorenulls=True).over(preceding_window).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*by, block_col)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        frame.join(block_fill_values, [*by, block_col])
        .withColumn(
            column,
            F.coalesce(
                F.last(column, ignorenulls=True).over(running_window), "_carried"
            ),
        )
        .drop("_carried")
    )


def top_n_per_key(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key with a 1-based rank.

    Spark also applies a small rank limit before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    ranked_df = frame.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def top_n_overall(
    frame: DataFrame, sort_keys: Sequence[ColumnOrName], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order with a 1-based rank. Each task emits at most ``n`` rows."""
    entries = F.collect_list(
        F.struct(F.struct(*sort_keys).alias("order"), F.struct("*").alias("row"))
    )
    ranked_df = (
        frame.orderBy(*sort_keys).limit(n).select(F.posexplode(F.sort_array(entries)))
    )
    return ranked_df.select((F.col("pos") + 1).alias(rank_col), "col.row.*")


def first_per_key(
    frame: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key. Ascending order gives first-write-wins and descending order gives last-write-wins."""
    return top_n_per_key(frame, by, order, 1, "_rank").drop("_rank")
