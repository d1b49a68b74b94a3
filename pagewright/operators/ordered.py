"""Window functions for groups that are too large for one task.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a single dump, run or page can
hold a large share of a table. An :class:`Ordering` splits each group into consecutive segments.
Segments are windowed in parallel, and only a few rows per segment go through a second, group-wide
window. The results are the same as those of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pagewright import storage
from pagewright.operators.columns import add_optimizer_barrier

# A segment spans 2**16 consecutive positions, such as line numbers or intervals.
SEGMENT_BITS = 16

_SEGMENT = "_segment"
_MIN_LONG = -(2**63)


def segment_of(position: Column | str) -> Column:
    """Return the segment of an integer position. Segments are bounded if positions are unique."""
    return F.shiftright(position, SEGMENT_BITS)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SegmentedWindowFunction:
    """A window function split into a within-segment part and a cross-segment part."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> SegmentedWindowFunction:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return SegmentedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=lambda within, across: within + F.coalesce(across, F.lit(0)),
    )


def row_number() -> SegmentedWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def running_max(
    value: Column | str, *, include_row: bool = True
) -> SegmentedWindowFunction:
    """Return the cumulative maximum of ``value``, optionally excluding the current row."""
    frame = _cumulative_frame if include_row else _preceding_frame
    return SegmentedWindowFunction(
        within=lambda window: F.max(value).over(frame(window)),
        summary=F.max(value),
        across=lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def next_value(value: Column | str) -> SegmentedWindowFunction:
    """Return the next row's ``value``, which must be non-null and non-decreasing in sort order."""
    return SegmentedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=F.min(value),
        across=lambda first_values, window: F.lead(first_values).over(window),
        combine=F.coalesce,
    )


def group_aggregate(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> SegmentedWindowFunction:
    """Return the group-wide ``F.min``, ``F.max`` or ``F.sum`` of ``value`` for every row."""
    return SegmentedWindowFunction(
        within=lambda window: F.lit(None),
        summary=aggregate(value),
        across=lambda partials, window: aggregate(partials).over(
            _unbounded_frame(window)
        ),
        combine=lambda within, across: across,
    )


@dataclass(frozen=True)
class Ordering:
    """A segmented window spec, partitioned by non-null ``keys`` and sorted by ``order``.

    ``order`` must have no ties within a group. ``segment`` must be an integer that is
    non-decreasing in that order, with nulls first.
    """

    keys: Sequence[str]
    order: Sequence[str]
    segment: Column

    @classmethod
    def by_position(cls, key: str, position: str) -> "Ordering":
        """Order by a single integer column that is unique within each group."""
        return cls([key], [position], segment_of(position))

    @classmethod
    def by_sorting(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple["Ordering", DataFrame]:
        """Order by columns whose values may be skewed, such as timestamps or measurements.

        A distributed sort assigns each row a ``position``, which bounds the segment size. Positions
        are non-deterministic, so the rows are materialized and returned with the ordering.
        """
        sorted_df = df.orderBy(*keys, *order)
        indexed = sorted_df.withColumn("position", F.monotonically_increasing_id())
        return cls(keys, ["position"], segment_of("position")), storage.materialize(
            indexed
        )

    def _segmented(self, df: DataFrame) -> DataFrame:
        """Repartition the rows by group and segment.

        Two branches of the plan read the result. The optimizer barrier stops Spark from
        specializing the shuffle per branch, so the shuffle and all upstream parsing run only once.
        """
        segment = F.coalesce(self.segment, F.lit(_MIN_LONG))
        # Derive the segment column after repartitioning to keep it out of the shuffle data.
        segmented = df.repartition(*self.keys, segment).withColumn(_SEGMENT, segment)
        return add_optimizer_barrier(
            segmented, [name for name in df.columns if name not in self.keys]
        )

    def within_segment(self) -> WindowSpec:
        """Return an ordered window over the rows of one segment."""
        return Window.partitionBy(*self.keys, _SEGMENT).orderBy(*self.order)

    def scan(
        self,
        df: DataFrame,
        *,
        keep_segments: bool = False,
        **window_funcs: SegmentedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function, combining segments through one summary row each.

        With ``keep_segments``, a window over :meth:`within_segment` can follow without another
        shuffle or sort.
        """
        segmented = self._segmented(df)
        summaries = segmented.groupBy(*self.keys, _SEGMENT).agg(
            *(func.summary.alias(name) for name, func in window_funcs.items())
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        across_cols = {
            f"_across_{name}": func.across(F.col(name), group_window)
            for name, func in window_funcs.items()
        }
        across_df = summaries.withColumns(across_cols).select(
            *self.keys, _SEGMENT, *across_cols
        )

        segment_window = self.within_segment()
        within_df = segmented.withColumns(
            {
                f"_within_{name}": func.within(segment_window)
                for name, func in window_funcs.items()
            }
        )
        results = [
            func.combine(F.col(f"_within_{name}"), F.col(f"_across_{name}")).alias(name)
            for name, func in window_funcs.items()
        ]
        if keep_segments:
            # Spark knows a hash join preserves the order. The build side has one row per segment.
            joined = within_df.join(
                across_df.hint("shuffle_hash"), [*self.keys, _SEGMENT]
            )
            return joined.select(*df.columns, _SEGMENT, *results)
        # The window output is already sorted by segment, which is all a sort-merge join needs.
        joined = within_df.join(across_df.hint("merge"), [*self.keys, _SEGMENT])
        return joined.select(*df.columns, *results)

    def look_back(
        self,
        df: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns that look at most ``max_lag`` rows back, without a join.

        Only the first ``max_lag`` rows of a segment depend on earlier segments, and only on their
        last ``max_lag`` rows. Only these boundary rows go through the group-wide window.
        """
        segment_window = self.within_segment()
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        flagged = self._segmented(df).withColumns(
            {
                "_head": F.lag(_SEGMENT, max_lag).over(segment_window).isNull(),
                "_tail": F.lead(_SEGMENT, max_lag).over(segment_window).isNull(),
            }
        )
        is_head, is_tail = F.col("_head"), F.col("_tail")
        non_head_rows = flagged.withColumns(build_columns(segment_window)).where(
            ~is_head
        )
        head_rows = (
            flagged.where(is_head | is_tail)
            .withColumns(build_columns(group_window))
            .where(is_head)
        )
        return non_head_rows.unionByName(head_rows).drop(_SEGMENT, "_head", "_tail")
