"""Money flow reports on the current table. Sums ignore null amounts and are null when there are no values to sum.

Reports with a ``copies`` argument also accept a table from ``preaggregate_for_reports``, where ``copies`` is the
number of movements each row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import weighted_count_if
from snapledger.functions.dates import days_between
from snapledger.functions.digests import sort_prefix_hash
from snapledger.functions.money import (
    amount_for_type,
    to_billions,
    scale_amount,
    money_sum,
    net_amount,
    percent,
)
from snapledger.operators.frames import (
    materialize_grouping_sets,
    group_by_sets,
    salted_join,
    grouping_set_label,
    union_by_name,
)
from snapledger.schema import INFLOW, OUTFLOW

# Report label for movements with a null entity.
MISSING_ENTITY_LABEL = "(no informado)"


def preaggregate_for_reports(
    current_df: DataFrame, width_millions: int = 5
) -> dict[str, DataFrame]:
    """Build one pre-aggregated table per report dimension in a single scan, with row counts in ``copies``.

    Amounts are summed by dimension value, type and sign. The ``bin`` table instead holds the minimum amount of each
    histogram bin as a representative value.
    """
    binned_df = current_df.withColumns(
        {"sign": F.signum("amount"), "bin": _bin_lower_bound(width_millions)}
    )
    grouping_sets = {
        name: [name, "type", "sign"]
        for name in ("product", "fund", "commercial_name", "client_id", "date")
    }
    amount = F.when(F.grouping("bin") == 0, F.min("amount")).otherwise(F.sum("amount"))
    return materialize_grouping_sets(
        binned_df, grouping_sets | {"bin": ["bin"]}, amount.alias("amount")
    )


def compute_overview(current_df: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Return a one-row summary: movement and client counts, date range, inflow percentage and net flow."""
    net = money_sum(net_amount())
    inflow_count = weighted_count_if(F.col("type") == INFLOW, copies)
    return current_df.agg(
        weighted_count_if(True, copies).alias("row_count"),
        F.count_distinct("client_id").alias("clients"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        percent(inflow_count, weighted_count_if(F.isnotnull("type"), copies)).alias(
            "pct_inflows"
        ),
        to_billions(net, 2).alias("net_bn"),
        net.alias("net"),
    )


def aggregate_flows_by(
    current_df: DataFrame, group_col: str, copies: Column | int = 1
) -> DataFrame:
    """Aggregate movement count, inflow, outflow and net flow by ``group_col``; nulls form their own group."""
    net = money_sum(net_amount())
    return current_df.groupBy(group_col).agg(
        weighted_count_if(True, copies).alias("row_count"),
        to_billions(F.sum(amount_for_type(INFLOW)), 1).alias("inflow_bn"),
        to_billions(F.sum(amount_for_type(OUTFLOW)), 1).alias("outflow_bn"),
        to_billions(net, 1).alias("net_bn"),
        net.alias("net"),
    )


def aggregate_net_flow_by(
    current_df: DataFrame, group_col: str, copies: Column | int = 1
) -> DataFrame:
    """Aggregate movement count and net flow by ``group_col``."""
    return aggregate_flows_by(current_df, group_col, copies).drop(
        "inflow_bn", "outflow_bn"
    )


def daily_flow(current_df: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Return the weekday, movement count and net flow for each date that has movements."""
    weekday = F.date_format("date", "EEEE").alias("weekday")
    return aggregate_net_flow_by(current_df, "date", copies).select(
        "date", weekday, "row_count", "net_bn", "net"
    )


def volume_by_entity(
    current_df: DataFrame,
    null_label: str = MISSING_ENTITY_LABEL,
    copies: Column | int = 1,
) -> DataFrame:
    """Aggregate absolute volume and net flow by entity, grouping null entities under ``null_label``."""
    volume = money_sum(F.abs("amount"))
    net = money_sum(net_amount())
    return current_df.groupBy(
        F.coalesce("commercial_name", F.lit(null_label)).alias("entity")
    ).agg(
        weighted_count_if(True, copies).alias("row_count"),
        to_billions(volume, 1).alias("volume_bn"),
        to_billions(net, 1).alias("net_bn"),
        volume.alias("volume"),
        net.alias("net"),
    )


def count_net_positions(current_df: DataFrame) -> DataFrame:
    """Count clients by net flow: positive, negative, or other (zero or null)."""
    net = F.coalesce("net", F.lit(0))
    return aggregate_net_flow_by(current_df, "client_id").agg(
        F.count_if(net > 0).alias("positive_clients"),
        F.count_if(net < 0).alias("negative_clients"),
        F.count_if(net == 0).alias("other_clients"),
    )


def compute_quality_impact(
    current_df: DataFrame, copies: Column | int = 1
) -> DataFrame:
    """Estimate the financial impact of negative amounts, null amounts and null entities.

    ``net_if_sign_error_bn`` assumes every negative amount is an inflow with the wrong sign, while
    ``net_if_unsigned`` is also valid when some are outflows. Null amounts are imputed with the mean absolute amount.
    """
    amount = F.col("amount")
    negative_sum = F.sum(F.when(amount < 0, amount))
    net = F.sum(net_amount())
    null_count = weighted_count_if(amount.isNull(), copies)
    non_null_count = weighted_count_if(amount.isNotNull(), copies)
    # Truncate to whole millions with integer division, which cannot move the value across a rounding boundary.
    divisor = F.nullif(non_null_count, F.lit(0)).cast("decimal(19,0)") * 1_000_000
    imputed_millions = F.call_function(
        "div", F.sum(F.abs(amount)) * null_count, divisor
    )
    return current_df.agg(
        weighted_count_if(amount < 0, copies).alias("negative_rows"),
        to_billions(negative_sum, 2).alias("negative_bn"),
        to_billions(net, 2).alias("net_bn"),
        to_billions(net - 2 * negative_sum, 2).alias("net_if_sign_error_bn"),
        money_sum(net_amount(F.abs(amount))).alias("net_if_unsigned"),
        null_count.alias("missing_amounts"),
        scale_amount(imputed_millions.cast("decimal(19,0)"), 3, 1).alias(
            "missing_volume_bn"
        ),
        percent(
            weighted_count_if(F.isnull("commercial_name"), copies),
            weighted_count_if(True, copies),
        ).alias("pct_no_entity"),
    )


def compute_amount_histogram(
    current_df: DataFrame, width_millions: int = 5, copies: Column | int = 1
) -> DataFrame:
    """Count rows per amount bin, labelled by the bin's lower bound in millions. Empty bins are omitted."""
    return (
        current_df.filter(F.col("amount").isNotNull())
        .groupBy(_bin_lower_bound(width_millions).alias("from_millions"))
        .agg(weighted_count_if(True, copies).alias("row_count"))
    )


def find_negative_amount_reversals(current_df: DataFrame) -> DataFrame:
    """Match each negative movement to the same-day or earlier movements of the opposite amount that it may reverse.

    Candidate originals are counted with a running total of daily counts, which avoids a pairwise self-join.
    """
    key_cols = ["client_id", "product", "fund", "type", "size"]
    abs_amount_df = current_df.withColumn("size", F.abs("amount"))
    negative_df = abs_amount_df.filter(F.col("amount") < 0)
    cumulative_window = Window.partitionBy(
        sort_prefix_hash(key_cols), *key_cols
    ).orderBy("date")
    originals_df = (
        abs_amount_df.filter(F.col("date").isNotNull() & (F.col("amount") != 0))
        .groupBy(*key_cols, "date")
        .agg(
            F.count_if(F.col("amount") > 0).alias("positives"),
            F.bool_or(F.col("amount") < 0).alias("asked"),
        )
        .select(
            "*",
            F.sum("positives").over(cumulative_window).alias("originals"),
            F.max(F.when(F.col("positives") > 0, F.col("date")))
            .over(cumulative_window)
            .alias("original_date"),
        )
        .filter(F.col("asked") & (F.col("originals") > 0))
    )
    return salted_join(
        negative_df, originals_df, [*key_cols, "date"], "row_hash", "left"
    ).select(
        "row_hash",
        "valid_from",
        "client_id",
        "date",
        "type",
        "amount",
        F.coalesce("originals", F.lit(0)).alias("originals"),
        "original_date",
        days_between("original_date", "date").alias("days_between"),
        F.col("original_date").isNotNull().alias("likely_reversal"),
    )


def compute_closing_figures(
    current_df: DataFrame,
    dimensions: Sequence[str] = ("product", "fund", "commercial_name"),
) -> DataFrame:
    """Compute exact flow totals and null amount counts, overall and per value of each dimension."""
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("amount")).alias("missing_amounts"),
        money_sum(amount_for_type(INFLOW)).alias("inflow"),
        money_sum(amount_for_type(OUTFLOW)).alias("outflow"),
        money_sum(net_amount()).alias("net"),
    ]
    total_df = current_df.select(
        F.lit("total").alias("dimension"),
        F.lit(None).cast("string").alias("value"),
        *agg_exprs,
    )
    breakdown_df = group_by_sets(
        current_df, [[name] for name in dimensions], *agg_exprs
    ).withColumns(
        {"dimension": grouping_set_label(dimensions), "value": F.coalesce(*dimensions)}
    )
    return union_by_name([total_df, breakdown_df.select(*total_df.columns)])


def _bin_lower_bound(width_millions: int) -> Column:
    return (
        F.floor(F.col("amount") / (width_millions * 1_000_000)) * width_millions
    ).cast("long")
