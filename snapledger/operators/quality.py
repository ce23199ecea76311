"""Data quality rules: count violations in one pass, report them, and decide whether a snapshot can be loaded."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import any_of, make_struct
from snapledger.functions.money import percent
from snapledger.operators.frames import labelled
from snapledger.operators.normalize import normalize
from snapledger.operators.series import is_snapshot_file, select_series_files
from snapledger.schema import DATA_COLUMNS, ERROR, WARNING
from snapledger.spec import MOVEMENTS, FeedSpec, Rule

INVALID_AMOUNT_REASON = "amount_unfit"


def find_missing_columns(
    columns: Iterable[str], spec: FeedSpec = MOVEMENTS
) -> list[str]:
    """Return the required columns missing from ``columns``. Case-sensitive; ignores order and extra columns."""
    present = set(columns)
    return [name for name in spec.required_columns if name not in present]


def check_columns(
    dfs_by_name: Mapping[str, DataFrame], spec: FeedSpec = MOVEMENTS
) -> DataFrame:
    """Report the missing required columns, extra columns and row count of each named input.

    Inputs must be read with their own schemas, because an explicit schema fills missing columns with nulls.
    """

    def summarize_schema(df: DataFrame) -> DataFrame:
        missing = find_missing_columns(df.columns, spec)
        extra = sorted(set(df.columns) - set(spec.required_columns))
        return df.select(
            F.lit(",".join(missing)).alias("missing_columns"),
            F.lit(",".join(extra)).alias("extra_columns"),
            F.lit(not missing).alias("accepted"),
            F.count("*").alias("row_count"),
        )

    return labelled({name: summarize_schema(df) for name, df in dfs_by_name.items()})


def aggregate_rule_counts(
    clean_df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics needed to validate a snapshot in a single batch or streaming aggregation.

    Returns one row per group, with ``row_count``, ``snapshot_date``, ``unfit_amounts`` and ``row_checks``, an
    array of each rule's name, severity, failed row count and total row count.
    """
    row_count = F.count("*")
    return clean_df.groupBy(*by).agg(
        row_count.alias("row_count"),
        F.max("date").alias("snapshot_date"),
        F.count_if("amount_unfit").alias("unfit_amounts"),
        build_row_checks(
            rules, (F.count_if(F.expr(rule.fails_when)) for rule in rules), row_count
        ).alias("row_checks"),
    )


def build_row_checks(
    rules: Sequence[Rule], failed_counts: Iterable[Column], total_rows: Column
) -> Column:
    """Build the ``row_checks`` array from the number of rows that fail each rule."""
    return F.array(
        *(
            _check_struct(rule.name, rule.severity, failed, total_rows)
            for rule, failed in zip(rules, failed_counts)
        )
    )


def build_load_checks(last_loaded_date: Column) -> Column:
    """Build the two file-level checks, plus the row checks of a non-empty file, over ``aggregate_rule_counts`` output."""
    is_empty = F.col("row_count") == 0
    is_later = F.coalesce(
        F.col("snapshot_date") > last_loaded_date, last_loaded_date.isNull()
    )
    one = F.lit(1).cast("long")
    file_checks = F.array(
        _check_struct("file_not_empty", ERROR, is_empty.cast("long"), one),
        _check_struct("snapshot_after_last_load", ERROR, (~is_later).cast("long"), one),
    )
    return F.when(is_empty, file_checks).otherwise(F.concat(file_checks, "row_checks"))


def with_check_outcomes(checks: Column) -> Column:
    """Add the ``failed_pct`` and ``passed`` fields to each check."""

    def add_outcome(check: Column) -> Column:
        failed_rows = check["failed_rows"]
        failed_pct = percent(failed_rows, check["total_rows"], places=2)
        return check.withField("failed_pct", failed_pct).withField(
            "passed", failed_rows == 0
        )

    return F.transform(checks, add_outcome)


def explode_rule_results(
    rule_counts_df: DataFrame, keep: Sequence[Column | str]
) -> DataFrame:
    """Explode ``row_checks`` into one row per rule, with its counts, failure rate and outcome."""
    return rule_counts_df.select(
        *keep, F.inline(with_check_outcomes(F.col("row_checks")))
    )


def failed_rule_names(checks: Column, severity: str) -> Column:
    """Return the sorted names of the failed checks with the given severity."""
    failed_checks = F.filter(
        checks,
        lambda check: (check["severity"] == severity) & (check["failed_rows"] > 0),
    )
    return F.sort_array(failed_checks["rule_name"])


def rejection_reasons(last_loaded_date: Column) -> Column:
    """Return a snapshot's comma-separated rejection reasons, or an empty string if it can be loaded.

    Evaluated over ``aggregate_rule_counts`` output. An invalid amount cannot be stored, so it rejects the
    file before any rule is considered.
    """
    errors = F.concat_ws(
        ",", failed_rule_names(build_load_checks(last_loaded_date), ERROR)
    )
    return F.when(F.col("unfit_amounts") > 0, INVALID_AMOUNT_REASON).otherwise(errors)


def dry_run_validation(
    listing_df: DataFrame,
    raw_df: DataFrame,
    last_loaded_date: Column,
    spec: FeedSpec = MOVEMENTS,
) -> DataFrame:
    """Run the load validation on each listed snapshot independently, without loading anything."""
    rule_counts_df = aggregate_rule_counts(
        normalize(raw_df, spec, ["file_name"]), spec.rules, ["file_name"]
    )
    warning_count = F.array_size(failed_rule_names(F.col("row_checks"), WARNING))
    return (
        listing_df.filter(is_snapshot_file(spec))
        .join(rule_counts_df, "file_name", "left")
        .fillna(0, ["row_count"])
        .select(
            "file_name",
            "snapshot_date",
            "row_count",
            rejection_reasons(last_loaded_date).alias("errors"),
            F.coalesce(warning_count, F.lit(0)).cast("long").alias("warning_rules"),
        )
        .withColumn("accepted", F.col("errors") == "")
    )


def flag_blocked_rows(
    raw_df: DataFrame, spec: FeedSpec = MOVEMENTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Normalize rows and flag those that would block a load.

    In addition to the ``normalize`` columns, a ``blocked`` row has ``reasons`` (a comma-separated list covering
    an invalid amount and any failed ERROR rules) and ``raw``, a struct of its original values.
    """
    conditions = {INVALID_AMOUNT_REASON: F.col("amount_unfit")}
    conditions.update(
        {
            rule.name: F.expr(rule.fails_when)
            for rule in spec.rules
            if rule.severity == ERROR
        }
    )
    is_blocked = any_of(conditions.values()).eqNullSafe(True)
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return normalize(
        raw_df, spec, [*keep, F.struct(*spec.required_columns).alias("raw")]
    ).select(
        *keep,
        *DATA_COLUMNS,
        "amount_unfit",
        is_blocked.alias("blocked"),
        F.when(is_blocked, reasons).alias("reasons"),
        F.when(is_blocked, F.col("raw")).alias("raw"),
    )


def drop_blocked_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows from ``flag_blocked_rows`` that can be loaded."""
    # Filter with explode: predicate pushdown would normalize every row twice, and Spark cannot push down a generator.
    valid_df = flagged_df.select(
        "*", F.explode(F.when(~F.col("blocked"), F.array("blocked"))).alias("kept")
    )
    return valid_df.drop("blocked", "reasons", "raw", "kept")


def detect_failure_rate_drift(
    results_df: DataFrame, threshold: Decimal = Decimal("2.00")
) -> DataFrame:
    """Compare each rule's ``failed_pct`` with that of the previous ``snapshot_date`` and flag drift.

    An alert is set when a WARNING rule's rate rises or falls by at least ``threshold`` percentage points.
    """
    previous_pct = F.lag("failed_pct").over(
        Window.partitionBy("rule_name").orderBy("snapshot_date")
    )
    change = (F.col("failed_pct") - previous_pct).cast("decimal(5,2)")
    return results_df.select(
        "snapshot_date",
        "file_name",
        "rule_name",
        "severity",
        "failed_pct",
        previous_pct.alias("previous_pct"),
        change.alias("change_points"),
        ((F.col("severity") == WARNING) & (F.abs(change) >= threshold))
        .eqNullSafe(True)
        .alias("alert"),
    )


def evaluate_series_rules(raw_df: DataFrame, spec: FeedSpec = MOVEMENTS) -> DataFrame:
    """Return the row-level rule results for the file selected for each snapshot date."""
    rule_counts_df = aggregate_rule_counts(
        normalize(raw_df, spec, ["file_name"]), spec.rules, ["file_name"]
    )
    return explode_rule_results(
        select_series_files(rule_counts_df), ["snapshot_date", "file_name"]
    )


def _check_struct(
    name: str, severity: str, failed_rows: Column, total_rows: Column
) -> Column:
    return make_struct(
        rule_name=name,
        severity=severity,
        failed_rows=failed_rows,
        total_rows=total_rows,
    )
