"""Daily close: ingest new files, then publish the flows report with its snapshot date."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.errors import DataQualityError
from snapledger.plans.ingest import ingest
from snapledger.reports.flows import compute_closing_figures
from snapledger.sources.store import Store
from snapledger.sources.versions import publish_table
from snapledger.spec import MOVEMENTS, FeedSpec


class DailyCloseResult(NamedTuple):
    """The published report and, if the ingest stopped at a rejected file, the error."""

    report: DataFrame
    rejection: DataQualityError | None


def run_daily_close(
    spark: SparkSession,
    inbox_folder: str,
    store_folder: str,
    report_folder: str,
    spec: FeedSpec = MOVEMENTS,
) -> DailyCloseResult:
    """Ingest, then publish the closing figures of the completed loads to ``<report_folder>/<snapshot date>``.

    A rejected file does not block the report, which then uses the last successfully loaded snapshot.
    """
    try:
        store, rejection = ingest(spark, inbox_folder, store_folder, spec), None
    except DataQualityError as error:
        store, rejection = Store.open(spark, store_folder), error
    figures_df = compute_closing_figures(store.loads.current())
    snapshot_date = F.lit(store.last_snapshot_date).cast("date").alias("snapshot_date")
    report_df = figures_df.select(
        "dimension",
        "value",
        snapshot_date,
        *figures_df.drop("dimension", "value").columns,
    )
    return DailyCloseResult(
        publish_table(
            report_df, f"{report_folder}/{store.last_snapshot_date or 'undated'}"
        ),
        rejection,
    )
