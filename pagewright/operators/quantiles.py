"""Exact order statistics of groups of any size.

``percentile`` and ``median`` hold all values of a group in one task. Here values are counted, and
their ranks follow from a segmented running sum of the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pagewright.functions.times import floor_div
from pagewright.operators.ordered import Ordering, group_aggregate, running_sum


def rank_values(counted: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group ``(keys, value, n)`` rows for the aggregates below."""
    histogram = counted.groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    ascending, histogram = Ordering.by_sorting(histogram, keys, ["value"])
    ranked = ascending.scan(
        histogram, last_rank=running_sum("n"), size=group_aggregate(F.sum, "n")
    )
    return ranked.groupBy(*keys)


def _value_at_rank(rank: Column) -> Column:
    return F.min(F.when(F.col("last_rank") >= rank, F.col("value")))


def percentile(percent: int) -> Column:
    """The value at rank ``ceil(percent * size / 100)``. It is never interpolated."""
    return _value_at_rank(floor_div(F.col("size") * percent + 99, 100))


def median() -> Column:
    """The middle value, or the mean of the middle two."""
    size = F.col("size")
    return (
        _value_at_rank(floor_div(size + 1, 2)) + _value_at_rank(floor_div(size, 2) + 1)
    ) / 2
