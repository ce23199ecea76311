"""Restatement reports: changes in reported figures between consecutive snapshots, overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.columns import alias_columns, make_struct
from snapledger.functions.money import amount_for_type, to_billions, net_amount
from snapledger.operators.frames import union_by_name
from snapledger.operators.history import corrections, is_operation
from snapledger.operators.timeline import Timeline
from snapledger.schema import DELETE, INFLOW, INSERT, MONEY_TOTAL, OUTFLOW, UPDATE


def compute_snapshot_totals(timeline: Timeline) -> DataFrame:
    """Compute row count, inflow, outflow and net flow as of each snapshot. Sums over no values are null."""
    measures = {
        "inflow": amount_for_type(INFLOW),
        "outflow": amount_for_type(OUTFLOW),
        "net": net_amount(),
    }
    non_null_flags = {
        f"{name}_terms": value.isNotNull().cast("int")
        for name, value in measures.items()
    }
    totals = {
        name: F.when(F.col(f"{name}_terms") > 0, F.col(name)) for name in measures
    }
    return timeline.per_load(
        timeline.states(measures={**measures, **non_null_flags})
    ).select(
        "load_date",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        *(to_billions(value, 2).alias(f"{name}_bn") for name, value in totals.items()),
        totals["net"].cast(MONEY_TOTAL).alias("net"),
    )


def compute_restatement(timeline: Timeline, *group_cols: str) -> DataFrame:
    """Compare row count and net flow before and after each load except the first, overall or per group."""
    states_df = timeline.states(group_cols, {"net": net_amount()}).filter(
        F.col("load_no") > 1
    )
    rows_after = F.col("row_count")
    net_after = F.col("net")
    rows_before = F.col("row_count_before")
    net_before = F.col("net_before")
    return states_df.select(
        "load_date",
        *group_cols,
        *alias_columns(
            rows_before=rows_before,
            rows_after=rows_after,
            rows_change=rows_after - rows_before,
        ),
        *_cast_money_totals(
            net_before=net_before,
            net_after=net_after,
            net_change=net_after - net_before,
        ),
    )


def compute_net_flow_bridge(timeline: Timeline) -> DataFrame:
    """Reconcile each load's opening and closing net flow through its inserts, corrections and deletes.

    Opening and closing values are derived from validity periods and the deltas from operations, so
    ``unexplained`` is 0 only when the two are consistent.
    """
    history_df = timeline.history
    retractions_df = corrections(history_df).select(
        "valid_from",
        "operation",
        F.col("old_type").alias("type"),
        (-F.col("old_amount")).alias("amount"),
    )

    def sum_net(operation: str) -> Column:
        return F.sum(F.when(is_operation(operation), net_amount()))

    deltas_df = (
        union_by_name([history_df.select(*retractions_df.columns), retractions_df])
        .groupBy(F.col("valid_from").alias("load_date"))
        .agg(
            *alias_columns(
                inserted=sum_net(INSERT),
                corrected=sum_net(UPDATE),
                deleted=-sum_net(DELETE),
            )
        )
    )
    opening, inserted, corrected, deleted, closing = (
        F.coalesce(name, F.lit(0))
        for name in ("net_before", "inserted", "corrected", "deleted", "net")
    )
    return timeline.per_load(
        timeline.states(measures={"net": net_amount()}), deltas_df
    ).select(
        "load_date",
        *_cast_money_totals(
            opening_net=opening,
            inserted_net=inserted,
            corrected_net=corrected,
            deleted_net=deleted,
            closing_net=closing,
            unexplained=closing - opening - inserted - corrected - deleted,
        ),
    )


def compute_monthly_vintages(
    timeline: Timeline, group_col: str = "product"
) -> DataFrame:
    """Compute monthly totals per group as of each load date, with their drift from the first published value."""
    monthly_timeline = timeline.with_column("month", F.trunc("date", "month"))
    states_df = monthly_timeline.states(["month", group_col], {"net": net_amount()})
    net = F.col("net")
    first_net = F.first(net).over(
        Window.partitionBy("month", group_col).orderBy("load_no")
    )
    return states_df.filter(F.isnotnull("month") & (F.col("row_count") > 0)).select(
        "load_date",
        "month",
        group_col,
        "row_count",
        *_cast_money_totals(net=net, first_net=first_net, drift=net - first_net),
        (F.trunc("load_date", "month") > F.col("month")).alias("month_closed"),
    )


def compute_client_volatility(timeline: Timeline) -> DataFrame:
    """Compute the range of each client's net position across all loads and summarize its load-to-load changes.

    Only loads that change a client's rows are evaluated, since its position is constant between them.
    """
    # A client's position is 0 before its first row. Include that value only if there was an earlier load.
    net = F.col("net")
    net_before = F.when(F.col("load_no") > 1, F.col("net_before"))
    delta = net - net_before
    delta_sort_key = F.when(
        delta != 0,
        make_struct(size=-F.abs(delta), load_no=F.col("load_no"), move=delta),
    )
    client_stats_df = (
        timeline.steps(["client_id"], {"net": net_amount()})
        .groupBy("client_id")
        .agg(
            F.max_by(net, "load_no").alias("last_net"),
            F.min(F.least(net, net_before)).alias("min_net"),
            F.max(F.greatest(net, net_before)).alias("max_net"),
            F.count_if(delta != 0).alias("moves"),
            F.min(delta_sort_key).alias("largest"),
            F.count_if(F.signum(net) * F.signum(net_before) < 0).alias("sign_flips"),
        )
        .join(
            F.broadcast(timeline.loads),
            F.col("largest.load_no") == F.col("load_no"),
            "left",
        )
    )
    clients_df = timeline.history.select("client_id").distinct()
    return (
        clients_df.join(client_stats_df, "client_id", "left")
        .fillna(0, ["last_net", "min_net", "max_net", "moves", "sign_flips"])
        .select(
            "client_id",
            *_cast_money_totals(
                **{name: F.col(name) for name in ("last_net", "min_net", "max_net")}
            ),
            "moves",
            *_cast_money_totals(largest_move=F.col("largest.move")),
            F.col("load_date").alias("largest_move_on"),
            "sign_flips",
        )
    )


def _cast_money_totals(**columns: Column) -> list[Column]:
    return [column.cast(MONEY_TOTAL).alias(name) for name, column in columns.items()]
