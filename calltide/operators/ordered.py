"""Running totals, ranks and exact quantiles that never sort a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from calltide.functions.times import MIN_TIME_SENTINEL, floor_div
from calltide.operators.joins import null_safe_join

BLOCK_SIZE = 1 << 16
_QUANTILE_BLOCK_SIZE = 1 << 22

AggregateSpec = tuple[Callable[[str], Column], Column]


def block_id(position_col: str) -> Column:
    """Bucket an integer column into blocks of consecutive values, for ``with_preceding``."""
    return floor_div(F.col(position_col), BLOCK_SIZE)


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: str | list[str],
    block: Column,
    **totals: AggregateSpec
) -> DataFrame:
    """Add aggregates over all preceding rows in each group; they are null for the first row.

    Each of ``totals`` pairs ``F.sum``, ``F.min`` or ``F.max`` with its input column. To get the
    previous row, take the maximum of a struct that starts with the ``order`` columns. ``order`` is
    either a list of columns that defines a total order, or one integer column, in which case tied
    rows do not precede each other.

    ``block`` must be non-decreasing in ``order``. Each block of a group is sorted independently,
    starting with a carry row that holds the aggregates of all earlier blocks. A task therefore
    handles one block of a group, or one row per block, regardless of skew. A group that needs no
    splitting can use a null ``block`` for all its rows to skip that work.
    """
    inputs = {name: value for name, (_, value) in totals.items()}
    block_rows = rows.withColumns({**inputs, "_block": block, "_carry": F.lit(False)})

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}

    preceding = (Window.unboundedPreceding, -1)
    carry_rows = (
        block_rows.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
        .withColumns(
            aggregate_over(
                Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding)
            )
        )
        .withColumn("_carry", F.lit(True))
    )
    block_window = Window.partitionBy(*keys, "_block")
    if isinstance(order, str):
        carry_rows = carry_rows.withColumn(order, F.lit(MIN_TIME_SENTINEL))
        block_window = block_window.orderBy(order).rangeBetween(*preceding)
    else:
        block_window = block_window.orderBy(F.desc("_carry"), *order).rowsBetween(
            *preceding
        )
    return (
        block_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(block_window))
        .filter(~F.col("_carry"))
        .drop("_block", "_carry")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate selecting the value with the highest count, or the smallest on a tie."""
    return F.min(
        F.struct((-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value"))
    )["value"]


def _cumulative_weight(keys: Sequence[str], value_col: str, weight_col: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(value_col)
    return F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _quantile_rank(keys: Sequence[str], weight_col: str, percent: int) -> Column:
    return floor_div(
        F.sum(weight_col).over(Window.partitionBy(*keys)) * percent + 99, 100
    )


def quantile_candidate(
    keys: Sequence[str], value_col: str, weight_col: str, percent: int
) -> Column:
    """Return a histogram row's value if its cumulative weight reaches ``percent`` of its group.

    The smallest candidate is the quantile. This sorts one row per distinct value, so it suits
    low-cardinality values such as days; use ``exact_quantile`` for arbitrary integers.
    """
    is_candidate = _cumulative_weight(keys, value_col, weight_col) >= _quantile_rank(
        keys, weight_col, percent
    )
    return F.when(is_candidate, F.col(value_col))


def exact_quantile(
    rows: DataFrame, keys: Sequence[str], value_col: str, weight_col: str, percent: int
) -> DataFrame:
    """Return each group's smallest integer value whose cumulative weight reaches ``percent``.

    A coarse histogram finds the bin containing the quantile, and only that bin's values are sorted.
    """
    binned = rows.filter(F.col(value_col).isNotNull()).select(
        *keys,
        value_col,
        weight_col,
        floor_div(F.col(value_col), _QUANTILE_BLOCK_SIZE).alias("_bin")
    )

    def filter_to_rank(histogram: DataFrame, order_col: str) -> DataFrame:
        preceding_weight = _cumulative_weight(keys, order_col, weight_col) - F.col(
            weight_col
        )
        relative_ranks = histogram.withColumn(
            "_rank", F.col("_rank") - preceding_weight
        )
        return relative_ranks.filter(F.col("_rank").between(1, F.col(weight_col)))

    bins = binned.groupBy(*keys, "_bin").agg(F.sum(weight_col).alias(weight_col))
    target_bins = filter_to_rank(
        bins.withColumn("_rank", _quantile_rank(keys, weight_col, percent)), "_bin"
    )
    value_weights = (
        null_safe_join(binned, target_bins.drop(weight_col), [*keys, "_bin"])
        .groupBy(*keys, "_rank", value_col)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    return filter_to_rank(value_weights, value_col).select(*keys, value_col)
