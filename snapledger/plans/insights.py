"""Reporting job: fourteen reports on changes, corrections, money flows and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.frames import union_by_name
from snapledger.operators.history import corrections
from snapledger.operators.timeline import Timeline
from snapledger.plans.sections import Section
from snapledger.reports import churn, flows, restatements
from snapledger.reports.corrections import (
    count_corrected_fields,
    compute_correction_sizes,
)
from snapledger.schema import DETAIL_COLUMNS
from snapledger.session import run_concurrently
from snapledger.sources.scratch import checkpoint_frame
from snapledger.sources.store import StoreTables


def build_insight_sections(tables: StoreTables) -> list[Section]:
    """Build all report sections from one view of a store, such as ``Store.open(spark, root).tables()``.

    The view is immutable, so every section reads the same loads even during a concurrent ingest.
    """
    detail_columns = [
        prefix + name for name in DETAIL_COLUMNS for prefix in ("", "old_")
    ]

    def build_correction_reports() -> tuple[DataFrame, DataFrame]:
        corrections_df = checkpoint_frame(
            corrections(tables.history).select(*detail_columns)
        )
        return compute_correction_sizes(corrections_df), count_corrected_fields(
            corrections_df
        )

    timeline, (correction_sizes, corrected_fields), aggregates = run_concurrently(
        tables.history.sparkSession,
        lambda: Timeline(tables.history),
        build_correction_reports,
        lambda: flows.preaggregate_for_reports(tables.current),
    )
    copies = F.col("copies")
    # The per-client rows supply the overview metrics; the per-date rows only supply its date range.
    overview_input = union_by_name(
        [aggregates["client_id"], aggregates["date"].select("date")]
    )
    return [
        Section(
            "changes_by_movement_date",
            churn.count_changes_by_date(timeline),
            ["load_date", "date"],
        ),
        Section("late_arrivals", churn.count_late_arrivals(timeline), ["load_date"]),
        Section(
            "change_rates_by_product",
            churn.compute_change_rates(timeline, "product"),
            ["load_date", "product"],
        ),
        Section(
            "snapshot_totals",
            restatements.compute_snapshot_totals(timeline),
            ["load_date"],
        ),
        Section("correction_sizes", correction_sizes),
        Section("corrected_fields", corrected_fields),
        Section("current_overview", flows.compute_overview(overview_input, copies)),
        Section(
            "flow_by_product",
            flows.aggregate_flows_by(aggregates["product"], "product", copies),
            ["product"],
            "net",
        ),
        Section(
            "flow_by_fund",
            flows.aggregate_net_flow_by(aggregates["fund"], "fund", copies),
            ["fund"],
            "net",
        ),
        Section(
            "volume_by_entity",
            flows.volume_by_entity(aggregates["commercial_name"], copies=copies),
            ["entity"],
            "volume",
        ),
        Section(
            "client_net_positions", flows.count_net_positions(aggregates["client_id"])
        ),
        Section("daily_flow", flows.daily_flow(aggregates["date"], copies), ["date"]),
        Section(
            "quality_impact",
            flows.compute_quality_impact(aggregates["commercial_name"], copies),
        ),
        Section(
            "amount_histogram",
            flows.compute_amount_histogram(aggregates["bin"], copies=copies),
            ["from_millions"],
        ),
    ]
