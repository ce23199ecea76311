"""Data churn reports: change counts and rates per load. The initial load only populates the store and is excluded."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import any_of, alias_columns
from snapledger.functions.dates import days_between
from snapledger.functions.money import percent
from snapledger.operators.frames import union_and_sum
from snapledger.operators.history import is_operation, operation_counts
from snapledger.operators.timeline import Timeline
from snapledger.schema import BUSINESS_KEY, INSERT


def count_changes_by_date(timeline: Timeline) -> DataFrame:
    """Count deleted, corrected and inserted rows per load and movement date, showing how far back changes go."""
    counts_df = (
        timeline.later_rows().groupBy("load_date", "date").agg(*operation_counts())
    )
    return counts_df.select("load_date", "date", "deleted", "corrected", "inserted")


def count_late_arrivals(timeline: Timeline) -> DataFrame:
    """Count late-arriving movements (inserts dated before the load date) and changed clients per load."""
    arrivals_df = (
        timeline.later_rows()
        .groupBy("load_date")
        .agg(
            F.count_if(is_operation(INSERT)).alias("inserted"),
            F.count_if(
                is_operation(INSERT) & (F.col("date") < F.col("load_date"))
            ).alias("backdated"),
            F.count_distinct("client_id").alias("clients_changed"),
        )
    )
    client_delta = (F.col("row_count") > 0).cast("long") - (
        F.col("row_count_before") > 0
    ).cast("long")
    growth_df = (
        timeline.steps(["client_id"])
        .groupBy("load_no")
        .agg(F.sum(client_delta).alias("new_clients"))
    )
    prior_loads_window = Window.orderBy("load_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        timeline.per_load(arrivals_df, growth_df)
        .withColumn(
            "clients_before",
            F.coalesce(F.sum("new_clients").over(prior_loads_window), F.lit(0)),
        )
        .filter(F.col("load_no") > 1)
        .select(
            "load_date",
            "inserted",
            "backdated",
            percent(F.col("backdated"), F.col("inserted")).alias("pct_backdated"),
            "clients_changed",
            "clients_before",
        )
    )


def compute_change_rates(timeline: Timeline, group_col: str) -> DataFrame:
    """Compute the percentage of the previous snapshot's rows unchanged, corrected and deleted, per load and group."""
    previous_df = _previous_row_counts(timeline, [group_col])
    outcomes_df = union_and_sum(
        [previous_df, _flag_closed_versions(timeline, [group_col])],
        ["load_date", group_col],
    )
    previous_rows = F.col("previous_rows")
    return outcomes_df.select(
        "load_date",
        group_col,
        previous_rows,
        percent(_unchanged_count(), previous_rows).alias("pct_unchanged"),
        percent(F.col("corrected"), previous_rows).alias("pct_corrected"),
        percent(F.col("deleted"), previous_rows).alias("pct_deleted"),
    )


def compute_change_rates_by_age(timeline: Timeline) -> DataFrame:
    """Compute change rates by movement age at load time, across all loads, to show whether older data stabilizes."""
    age_days = days_between("date", "load_date")
    age_dfs = [
        df.withColumn("age_days", age_days).drop("load_date", "date")
        for df in (
            _previous_row_counts(timeline, ["date"]),
            count_changes_by_date(timeline),
        )
    ]
    exposed_rows = F.col("previous_rows")
    counts_df = union_and_sum(age_dfs, ["age_days"]).filter(
        F.greatest(exposed_rows, "corrected", "deleted", "inserted") > 0
    )
    return counts_df.select(
        "age_days",
        exposed_rows.alias("exposed_rows"),
        "corrected",
        "deleted",
        "inserted",
        percent(F.col("corrected"), exposed_rows, digits=20).alias("pct_corrected"),
        percent(F.col("deleted"), exposed_rows, digits=20).alias("pct_deleted"),
    )


def compute_churn_trend(
    timeline: Timeline, threshold: Decimal = Decimal("5.0")
) -> DataFrame:
    """Compute each load's change rates relative to the previous snapshot and flag large shifts between loads."""
    changes_df = timeline.later_rows().groupBy("load_date").agg(*operation_counts())
    counts_df = (
        timeline.per_load(changes_df, _previous_row_counts(timeline, []))
        .filter(F.col("load_no") > 1)
        .fillna(0)
    )
    return with_churn_rates(
        counts_df.select(
            "load_date", "previous_rows", "inserted", "corrected", "deleted"
        ),
        threshold,
    )


def with_churn_rates(
    counts_df: DataFrame, threshold: Decimal = Decimal("5.0")
) -> DataFrame:
    """Add churn percentages and an ``alert`` flag to a DataFrame with one row of counts per ``load_date``.

    The flag is set when the deleted or corrected rate differs from the previous load's by at least ``threshold``
    percentage points.
    """
    previous_rows = F.col("previous_rows")
    rates_df = counts_df.select(
        "*",
        percent(_unchanged_count(), previous_rows, digits=20).alias("pct_unchanged"),
        percent(F.col("corrected"), previous_rows, digits=20).alias("pct_corrected"),
        percent(F.col("deleted"), previous_rows, digits=20).alias("pct_deleted"),
    )
    deltas = (
        F.col(rate) - F.lag(rate).over(Window.orderBy("load_date"))
        for rate in ("pct_corrected", "pct_deleted")
    )
    return rates_df.withColumn(
        "alert", any_of(F.abs(delta) >= threshold for delta in deltas).eqNullSafe(True)
    )


def count_duplicate_key_outcomes(
    timeline: Timeline, key_cols: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Count the previous snapshot's duplicate keys per load and combination of change outcomes."""
    inserts_df = (
        timeline.later_rows()
        .filter(is_operation(INSERT))
        .select("load_date", *key_cols, F.lit(1).alias("inserted"))
    )
    duplicates_df = _previous_row_counts(timeline, key_cols, min_rows=2)
    per_key_df = union_and_sum(
        [duplicates_df, _flag_closed_versions(timeline, key_cols), inserts_df],
        ["load_date", *key_cols],
    )
    return (
        per_key_df.filter(F.col("previous_rows") > 0)
        .groupBy(
            "load_date",
            _unchanged_count().alias("unchanged"),
            "corrected",
            "deleted",
            "inserted",
        )
        .agg(F.count("*").alias("key_count"))
    )


def _previous_row_counts(
    timeline: Timeline, group_cols: Sequence[str], min_rows: int = 1
) -> DataFrame:
    states_df = timeline.states(group_cols, min_rows=min_rows).filter(
        F.col("row_count_before") >= min_rows
    )
    return states_df.select(
        "load_date", *group_cols, F.col("row_count_before").alias("previous_rows")
    )


def _flag_closed_versions(timeline: Timeline, group_cols: Sequence[str]) -> DataFrame:
    corrected = F.col("was_corrected").cast("int")
    return timeline.ended_versions().select(
        "load_date",
        *group_cols,
        *alias_columns(corrected=corrected, deleted=1 - corrected),
    )


def _unchanged_count() -> Column:
    return F.col("previous_rows") - F.col("corrected") - F.col("deleted")
