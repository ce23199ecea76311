"""Additive effects model for high-cardinality categorical columns, such as the client ID.

A prediction is the sum of one effect per column. Effects are stored as tables, fitted by aggregation and
applied by joins, so they need not fit in a single machine's memory. All rows have equal weight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import alias_columns
from snapledger.functions.digests import hash64
from snapledger.operators.frames import look_up
from snapledger.sources.scratch import checkpoint_frame


class ColumnEffects(NamedTuple):
    """A column's mean effect (``typical``) and a lookup table from ``level`` (a hashed value) to ``effect``."""

    typical: float
    levels: DataFrame


@dataclass(frozen=True)
class EffectsModel:
    """Additive model with an intercept (``base``) and per-column effects."""

    base: float
    effects: Mapping[str, ColumnEffects]

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, columns: Sequence[str], default: float
    ) -> EffectsModel:
        """Backfit each column to the residuals of the others, in two passes. Empty input predicts ``default``.

        List the most granular column last. It is also fitted first, so that the effect of a dominant value,
        such as a pooled account, is not attributed to the values it co-occurs with.
        """
        aggregations = alias_columns(
            weight=F.count("*"), mean=F.avg(target), spread=F.var_pop(target)
        )
        group_stats_df = checkpoint_frame(df.groupBy(*columns).agg(*aggregations))
        residual = F.col("mean") - F.col("prediction")
        variance = (
            _weighted_mean(F.col("spread") + residual**2)
            - _weighted_mean(residual) ** 2
        )
        effects: dict[str, ColumnEffects] = {}
        for column in [columns[-1], *columns, *columns]:
            effects.pop(column, None)
            by_level = (
                cls(default, effects)
                .predict(group_stats_df, hash64(columns))
                .groupBy(_hash_level(column))
            )
            level_stats_df = by_level.agg(
                *alias_columns(
                    weight=F.sum("weight"),
                    mean=_weighted_mean(residual),
                    spread=variance,
                )
            )
            effects[column] = _estimate_shrunken_effects(
                checkpoint_frame(level_stats_df)
            )
        return cls(default, effects)

    def predict(self, df: DataFrame, member: Column | str = "row_hash") -> DataFrame:
        """Add a ``prediction`` column. Null is its own level, and unseen levels get the column's mean effect."""
        predictions_df = df.withColumn("prediction", F.lit(self.base))
        for column, (mean_effect, levels_df) in self.effects.items():
            predictions_df = (
                look_up(
                    predictions_df.select("*", _hash_level(column)),
                    levels_df,
                    ["level"],
                    member,
                    "left",
                )
                .withColumn(
                    "prediction",
                    F.col("prediction") + F.coalesce("effect", F.lit(mean_effect)),
                )
                .drop("level", "effect")
            )
        return predictions_df


def _hash_level(column: str) -> Column:
    return hash64([column]).alias("level")


def _weighted_mean(value: Column, weight: Column | None = None) -> Column:
    weight = F.col("weight") if weight is None else weight
    return F.sum(weight * value) / F.sum(weight)


def _estimate_shrunken_effects(level_stats_df: DataFrame) -> ColumnEffects:
    """Shrink each level's mean toward the grand mean according to its sampling variance.

    Within-level and between-level variances are estimated as in a one-way random-effects ANOVA, so an
    uninformative column gets no per-level effects and there is no hyperparameter to tune.
    """
    row_count = F.col("weight").cast("double")
    level_mean = F.col("mean")
    num_levels, total_rows, ss_within = level_stats_df.agg(
        F.count("*"), F.sum(row_count), F.sum(row_count * F.col("spread"))
    ).first()
    if not 1 < num_levels < total_rows:
        grand_mean = level_stats_df.agg(_weighted_mean(level_mean)).first()[0] or 0.0
        return ColumnEffects(
            grand_mean,
            level_stats_df.select("level", F.lit(grand_mean).alias("effect")),
        )

    # The first pass weights levels by row count. The second weights them by inverse variance, which is
    # nearly the same for a thousand rows as for a billion (DerSimonian and Kacker, 2007).
    within_var, weight = max(ss_within, 0) / (total_rows - num_levels), row_count
    for _ in range(2):
        moments = [
            _weighted_mean(value, weight)
            for value in (
                level_mean,
                level_mean**2,
                within_var / row_count,
                weight * within_var / row_count,
                weight,
            )
        ]
        (
            total_weight,
            grand_mean,
            mean_square,
            sampling_var,
            weighted_sampling_var,
            mean_weight,
        ) = level_stats_df.agg(F.sum(weight), *moments).first()
        between_var = (
            mean_square
            - grand_mean**2
            - sampling_var
            + weighted_sampling_var / total_weight
        ) / (1 - mean_weight / total_weight)
        if between_var <= 0:
            weight = F.lit(0.0)
            break
        weight = row_count / (row_count + within_var / between_var)
    return ColumnEffects(
        grand_mean,
        level_stats_df.select(
            "level", (grand_mean + weight * (level_mean - grand_mean)).alias("effect")
        ),
    )
