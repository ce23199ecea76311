"""Point-in-time aggregates of a history table for each load.

Reports need totals as of every load date. Joining each version to every date it covers would multiply the
history by the number of loads. Instead, each version emits a positive delta at ``valid_from`` and a negative
delta at ``valid_to``. The deltas are aggregated, and running sums give the state at each load. The history is
scanned once and only aggregates are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import (
    explode_structs,
    alias_columns,
    make_struct,
    sum_or_zero,
)
from snapledger.functions.digests import sort_prefix_hash
from snapledger.operators.history import (
    superseded_hash,
    is_operation,
    valid_on,
    get_versions,
)
from snapledger.schema import COUNT, DAY, DELETE, UPDATE, table
from snapledger.sources.tables import local_table


class Timeline:
    """The load dates of a history table (its distinct ``valid_from`` values) and its state as of each date.

    Every lookup table, broadcast table and window partition used here has at most one row per calendar
    day, regardless of the size of the history.
    """

    def __init__(self, history: DataFrame) -> None:
        end_date = F.when(~is_operation(DELETE), F.col("valid_to"))
        boundaries_df = history.select(
            explode_structs(
                [
                    make_struct(day=F.col("valid_from"), loaded=True),
                    make_struct(day=end_date, loaded=False),
                ]
            )
        )
        date_rows = (
            boundaries_df.dropna()
            .groupBy("day")
            .agg(F.max("loaded").alias("loaded"))
            .collect()
        )

        self.history = history
        self.dates = sorted(row.day for row in date_rows if row.loaded)
        self.loads = local_table(
            history.sparkSession,
            (
                {
                    "load_no": load_no,
                    "load_date": load_date,
                    "previous_date": previous_date,
                }
                for load_no, (previous_date, load_date) in enumerate(
                    zip([None, *self.dates], self.dates), start=1
                )
            ),
            table(load_no=COUNT, load_date=DAY, previous_date=DAY),
        )
        # Map each date to the first load on or after it.
        self._effective_load = local_table(
            history.sparkSession,
            (
                {"day": row.day, "load_no": bisect_left(self.dates, row.day) + 1}
                for row in date_rows
            ),
            table(day=DAY, load_no=COUNT),
        ).filter(F.col("load_no") <= len(self.dates))

    def with_column(self, name: str, value: Column) -> Timeline:
        """Return a copy with the same loads and an extra history column to group by."""
        timeline = copy(self)
        timeline.history = self.history.withColumn(name, value)
        return timeline

    def later_rows(self) -> DataFrame:
        """Return the history rows with their ``load_date``, excluding the initial load that populates the store."""
        first_load_date = F.lit(self.dates[0] if self.dates else None)
        return self.history.filter(F.col("valid_from") > first_load_date).withColumn(
            "load_date", F.col("valid_from")
        )

    def steps(
        self, by: Sequence[str] = (), measures: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return one row per group and ``load_no`` at which one of the group's versions starts or ends.

        ``row_count`` and the sum of each measure apply from that load up to, but excluding, ``next_load_no``.
        ``<name>_before`` holds the value before the load. Nulls count as 0.
        """
        metrics = {"row_count": F.lit(1), **(measures or {})}
        was_ever_valid = F.col("valid_to").isNull() | (
            F.col("valid_to") > F.col("valid_from")
        )
        boundaries = [
            make_struct(day=F.col("valid_from"), opens=True),
            make_struct(day=F.col("valid_to"), opens=False),
        ]
        deltas_df = (
            get_versions(self.history)
            .filter(was_ever_valid)
            .select(*by, *alias_columns(**metrics), explode_structs(boundaries))
            .join(F.broadcast(self._effective_load), "day")
            .groupBy(*by, "load_no")
            .agg(*(sum_or_zero(_signed_delta(name)).alias(name) for name in metrics))
        )
        load_window = Window.partitionBy(
            *([sort_prefix_hash(by), *by] if by else [])
        ).orderBy("load_no")
        cumulative_window = load_window.rowsBetween(Window.unboundedPreceding, 0)
        preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
        return deltas_df.select(
            *by,
            "load_no",
            F.lead("load_no", 1, len(self.dates) + 1)
            .over(load_window)
            .alias("next_load_no"),
            *(F.sum(name).over(cumulative_window).alias(name) for name in metrics),
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_before"
                )
                for name in metrics
            ),
        )

    def states(
        self,
        by: Sequence[str] = (),
        measures: Mapping[str, Column] | None = None,
        min_rows: int = 1,
    ) -> DataFrame:
        """Return one row per ``load_date`` and group with at least ``min_rows`` rows at that or the previous load.

        Each row has ``row_count`` and the sum of each measure, with the previous load's values in ``<name>_before``.
        """
        metric_names = ["row_count", *(measures or {})]
        step_no = F.col("step_no")
        last_load_no = F.when(
            F.col("row_count") >= min_rows, F.col("next_load_no") - 1
        ).otherwise(step_no)
        before_cols = {
            f"{name}_before": F.when(
                F.col("load_no") == step_no, F.col(f"{name}_before")
            ).otherwise(F.col(name))
            for name in metric_names
        }
        return (
            self.steps(by, measures)
            .filter(F.greatest("row_count", "row_count_before") >= min_rows)
            .withColumnRenamed("load_no", "step_no")
            .withColumn("load_no", F.explode(F.sequence(step_no, last_load_no)))
            .join(F.broadcast(self.loads), "load_no")
            .select(
                "load_no",
                "load_date",
                *by,
                *metric_names,
                *alias_columns(**before_cols),
            )
        )

    def exposures(self, by: Sequence[str]) -> DataFrame:
        """Return the ``row_count`` of the versions valid on each ``load_date``, with ``ended_by_next_load``.

        Versions are pre-aggregated by group and validity interval, so only the counts are exploded per load.
        """
        open_end_load_no = len(self.dates) + 1
        start_lookup_df = self._effective_load.toDF("valid_from", "first_load_no")
        end_lookup_df = self._effective_load.toDF("valid_to", "end_load_no")
        last_valid_load_no = F.coalesce("end_load_no", F.lit(open_end_load_no)) - 1
        return (
            get_versions(self.history)
            .groupBy(*by, "valid_from", "valid_to")
            .agg(F.count("*").alias("row_count"))
            .join(F.broadcast(start_lookup_df), "valid_from")
            .join(F.broadcast(end_lookup_df), "valid_to", "left")
            .filter(F.col("first_load_no") <= last_valid_load_no)
            .withColumn(
                "load_no", F.explode(F.sequence("first_load_no", last_valid_load_no))
            )
            .withColumn(
                "ended_by_next_load",
                F.col("end_load_no").eqNullSafe(F.col("load_no") + 1),
            )
            .join(F.broadcast(self.loads), "load_no")
            .select(
                *by,
                "valid_from",
                "load_no",
                "load_date",
                "row_count",
                "ended_by_next_load",
            )
        )

    def ended_versions(self) -> DataFrame:
        """Return the versions that were valid at the previous load and closed on each ``load_date``.

        ``was_corrected`` is true if an UPDATE in that load superseded the version, and false if only a
        DELETE referenced it.
        """
        closed_hashes_df = (
            self.later_rows()
            .filter(F.col("operation").isin(UPDATE, DELETE))
            .groupBy("load_date", superseded_hash().alias("row_hash"))
            .agg(F.max(is_operation(UPDATE)).alias("was_corrected"))
            .join(F.broadcast(self.loads), "load_date")
        )
        return (
            get_versions(self.history)
            .join(closed_hashes_df, "row_hash")
            .filter(valid_on(F.col("previous_date")))
        )

    def per_load(self, *metric_dfs: DataFrame) -> DataFrame:
        """Left join the loads with DataFrames that have at most one row per ``load_no`` or ``load_date``."""
        joined_df = self.loads
        for df in metric_dfs:
            join_keys = [
                name for name in ("load_no", "load_date") if name in df.columns
            ]
            joined_df = joined_df.join(F.broadcast(df), join_keys, "left")
        return joined_df


def _signed_delta(name: str) -> Column:
    return F.when(F.col("opens"), F.col(name)).otherwise(-F.col(name))
