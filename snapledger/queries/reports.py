"""Reports on the stored history: cash flows, changes per load and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import history
from snapledger.plans.insights import build_insight_sections
from snapledger.plans.sections import unpivot_sections
from snapledger.queries.inputs import (
    read_stored_current,
    read_stored_history,
    read_stored_timeline,
)
from snapledger.reports import churn, corrections, flows, restatements
from snapledger.sources.store import StoreTables


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full reporting job and unpivot its fourteen sections to one row per cell."""
    return unpivot_sections(
        build_insight_sections(
            StoreTables.from_history(read_stored_history(spark, data_dir))
        )
    )


def current_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for the current table."""
    return flows.compute_overview(read_stored_current(spark, data_dir))


def flow_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inflow, outflow and net flow by product."""
    return flows.aggregate_flows_by(read_stored_current(spark, data_dir), "product")


def flow_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movement count and net flow by fund."""
    return flows.aggregate_net_flow_by(read_stored_current(spark, data_dir), "fund")


def volume_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and net flow by entity, including movements with a null entity."""
    return flows.volume_by_entity(read_stored_current(spark, data_dir))


def client_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients with a positive net flow and those with a negative net flow."""
    return flows.count_net_positions(read_stored_current(spark, data_dir))


def daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movement count and net flow by day."""
    return flows.daily_flow(read_stored_current(spark, data_dir))


def quality_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monetary impact of negative amounts, missing amounts and missing entities."""
    return flows.compute_quality_impact(read_stored_current(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of current amounts with a bin width of five million."""
    return flows.compute_amount_histogram(read_stored_current(spark, data_dir))


def negative_amount_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative amount to the earlier movements it could be reversing."""
    return flows.find_negative_amount_reversals(read_stored_current(spark, data_dir))


def changes_by_movement_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deleted, corrected and inserted rows per load and movement date."""
    return churn.count_changes_by_date(read_stored_timeline(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving movements and affected clients per load."""
    return churn.count_late_arrivals(read_stored_timeline(spark, data_dir))


def change_rates_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's unchanged, corrected and deleted rates by product, relative to the previous snapshot."""
    return churn.compute_change_rates(read_stored_timeline(spark, data_dir), "product")


def change_rates_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down corrections, deletes and late arrivals by movement age."""
    return churn.compute_change_rates_by_age(read_stored_timeline(spark, data_dir))


def load_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows deleted or corrected per load and flag spikes."""
    return churn.compute_churn_trend(read_stored_timeline(spark, data_dir))


def repeated_key_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's outcomes for movements with a duplicate business key."""
    return churn.count_duplicate_key_outcomes(read_stored_timeline(spark, data_dir))


def correction_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the magnitude and direction of amount corrections."""
    return corrections.compute_correction_sizes(
        history.corrections(read_stored_history(spark, data_dir))
    )


def corrected_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections by the fields they change."""
    return corrections.count_corrected_fields(
        history.corrections(read_stored_history(spark, data_dir))
    )


def snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and flow totals as of each loaded snapshot."""
    return restatements.compute_snapshot_totals(read_stored_timeline(spark, data_dir))


def restatement_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's restatement of row count and net flow for every past movement date."""
    return restatements.compute_restatement(
        read_stored_timeline(spark, data_dir), "date"
    )


def restatement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's restatement of the overall row count and net flow."""
    return restatements.compute_restatement(read_stored_timeline(spark, data_dir))


def net_flow_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each load's net flow change to inserted, corrected and deleted movements."""
    return restatements.compute_net_flow_bridge(read_stored_timeline(spark, data_dir))


def monthly_report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly report per product as of each load date."""
    return restatements.compute_monthly_vintages(read_stored_timeline(spark, data_dir))


def client_balance_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the volatility of each client's net position across snapshots."""
    return restatements.compute_client_volatility(read_stored_timeline(spark, data_dir))
