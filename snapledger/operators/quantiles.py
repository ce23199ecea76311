"""Exact medians with bounded memory.

Spark's built-in ``median`` collects all distinct values in one task. Here each pass builds a histogram with a
fixed number of buckets and narrows the search to the bucket containing the median. Memory use is constant,
and the search converges within six passes even over the full 64-bit integer range.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapledger.functions.columns import explode_structs, make_struct

DEFAULT_NUM_BUCKETS = 2048


@dataclass(frozen=True)
class _ValueRange:
    """An inclusive range of one column's values, from ``low`` to ``high``."""

    column: str
    low: int
    high: int

    def bucket(self, buckets: int) -> Column:
        width = (self.high - self.low) // buckets + 1
        value = F.col(self.column)
        return F.when(
            value.between(self.low, self.high),
            F.call_function("div", value - self.low, F.lit(width)),
        )


@dataclass
class _RankSearch:
    """State of the search for the value at the 1-based ``rank`` within ``span``."""

    span: _ValueRange
    rank: int

    def narrow(self, histogram: Sequence[Row]) -> None:
        for bucket in histogram:
            if self.rank <= bucket.rows:
                self.span = _ValueRange(self.span.column, bucket.low, bucket.high)
                return
            self.rank -= bucket.rows


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str], buckets: int = DEFAULT_NUM_BUCKETS
) -> dict[str, Decimal | None]:
    """Return the median of each non-negative integer column, averaging the two middle values for an even count.

    Nulls are ignored, and a column with no values yields ``None``. ``df`` is scanned once per pass, so it
    should be materialized first.
    """
    column_stats = df.agg(
        *(F.struct(F.count(name), F.min(name), F.max(name)) for name in columns)
    ).first()
    searches_by_column = {
        name: [
            _RankSearch(_ValueRange(name, low, high), rank)
            for rank in ((count + 1) // 2, count // 2 + 1)
        ]
        for name, (count, low, high) in zip(columns, column_stats)
        if count
    }
    searches = [search for pair in searches_by_column.values() for search in pair]
    while pending := [
        search for search in searches if search.span.low < search.span.high
    ]:
        histograms = _compute_histograms(
            df, list({search.span for search in pending}), buckets
        )
        for search in pending:
            search.narrow(histograms[search.span])
    medians = {
        name: Decimal(lower.span.low + upper.span.low) / 2
        for name, (lower, upper) in searches_by_column.items()
    }
    return {name: medians.get(name) for name in columns}


def _compute_histograms(
    df: DataFrame, spans: Sequence[_ValueRange], buckets: int
) -> dict[_ValueRange, list[Row]]:
    """Compute the count, min and max of up to ``buckets`` buckets per span, for all spans in one pass."""
    bucketed_df = df.select(
        explode_structs(
            make_struct(
                span_no=span_no,
                bucket=span.bucket(buckets),
                value=F.col(span.column).cast("long"),
            )
            for span_no, span in enumerate(spans)
        )
    )
    histogram_df = (
        bucketed_df.filter(F.col("bucket").isNotNull())
        .groupBy("span_no", "bucket")
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    rows = sorted(histogram_df.collect())
    return {
        span: [row for row in rows if row.span_no == span_no]
        for span_no, span in enumerate(spans)
    }
