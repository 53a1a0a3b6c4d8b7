"""Skew-tolerant window aggregates over the preceding rows of an ordered group.

A window function sends each group to a single task. Here, hot groups are split into consecutive slices
instead: the window runs within each slice, and the contribution of earlier slices is carried over from a
summary with one row per slice. All other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelflens import settings
from shelflens.operators.ranking import POSITION_IN_SLICE, SLICE, slice_in_order
from shelflens.operators.skew import build_hot_key_filter


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the non-null keys ``by`` and sorted ascending by ``order`` within each group.

    ``whole`` holds the groups that fit in one task, and ``sliced`` the output of ``slice_in_order`` for the rest.
    """

    by: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None
    backwards: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        counted_in: DataFrame | None = None,
    ) -> Self:
        """Build ordered groups from ``df``, splitting hot groups into slices.

        If ``df`` is expensive to compute, pass ``counted_in`` to detect hot keys in that table instead. It must
        consist of some or all of the key columns, with roughly the same value frequencies as ``df``.
        """
        is_hot = (
            build_hot_key_filter(df, by)
            if counted_in is None
            else build_hot_key_filter(counted_in, counted_in.columns)
        )
        if is_hot is None:
            return cls(by, order, whole=df)
        return cls(
            by,
            order,
            whole=df.filter(~is_hot),
            sliced=slice_in_order(df.filter(is_hot), [*by, *order]),
        )

    def reversed(self) -> Self:
        """Return the same groups in reverse order, so that the ``*_before`` methods aggregate following rows."""
        return replace(self, backwards=not self.backwards)

    def with_last_before(self, **values: Column) -> Self:
        """Add a column per named expression with its last non-null value in the group's preceding rows."""
        last_by = F.min_by if self.backwards else F.max_by
        return self._look_back(
            values,
            over=lambda name, window: F.last(name, ignorenulls=True).over(window),
            of_slice=lambda name: last_by(
                name, F.when(F.isnotnull(name), F.col(POSITION_IN_SLICE))
            ),
        )

    def with_total_before(self, **values: Column) -> Self:
        """Add a column per named expression with its sum over the group's preceding rows, or 0 if there are none."""
        return self._look_back(
            values,
            over=lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0)),
            of_slice=F.sum,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(SLICE, POSITION_IN_SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def _look_back(
        self,
        values: dict[str, Column],
        over: Callable[[str, WindowSpec], Column],
        of_slice: Callable[[str], Column],
    ) -> Self:
        def aggregate_preceding(
            df: DataFrame, by: Sequence[str], order: Sequence[Column]
        ) -> DataFrame:
            window = (
                Window.partitionBy(*by)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return df.withColumns({name: over(name, window) for name in values})

        direction, nulls_first = (
            (F.desc, F.desc_nulls_first) if self.backwards else (F.asc, F.asc)
        )
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            whole = aggregate_preceding(
                whole.withColumns(values),
                self.by,
                [direction(name) for name in self.order],
            )
        if sliced is not None:
            with_values = sliced.withColumns(values)
            slice_key = [*self.by, SLICE]
            summaries = with_values.groupBy(*slice_key).agg(
                *(of_slice(name).alias(name) for name in values)
            )
            # Each slice's carry-over is unioned in as a row with a null position, so it sorts first.
            carry_over = aggregate_preceding(summaries, self.by, [direction(SLICE)])
            combined = with_values.unionByName(
                carry_over, allowMissingColumns=True
            ).repartitionById(settings.shuffle_partitions(sliced.sparkSession), SLICE)
            sliced = aggregate_preceding(
                combined, slice_key, [nulls_first(POSITION_IN_SLICE)]
            ).filter(F.isnotnull(POSITION_IN_SLICE))
        return replace(self, whole=whole, sliced=sliced)
