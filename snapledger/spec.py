"""Per-source configuration: file naming, column mapping, value formats, quality rules and business key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column

from snapledger.schema import (
    BUSINESS_KEY,
    DATA_COLUMNS,
    ERROR,
    INFLOW,
    OUTFLOW,
    RAW_COLUMNS,
    SEVERITIES,
    WARNING,
)


@dataclass(frozen=True)
class Rule:
    """A data quality rule evaluated on normalized rows.

    ``fails_when`` is a SQL predicate on the data columns; rows for which it evaluates to null pass. A single
    row failing an ERROR rule rejects the snapshot, while WARNING failures are only recorded.
    """

    name: str
    severity: str
    fails_when: str

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"severity of rule {self.name} must be one of {SEVERITIES}"
            )


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """Configuration for one snapshot source. Derive variants with ``dataclasses.replace(MOVEMENTS, ...)``.

    ``source_columns`` maps each data column to its name in the source files; unmapped data columns are
    loaded as null. ``refinements`` maps data columns to additional normalization functions, such as
    ``F.lower``. Changing normalization changes row hashes, so it requires a backfill of the store
    or, when adding a refinement, a migration.
    """

    file_prefix: str
    file_suffix: str
    source_columns: Mapping[str, str]
    date_formats: Sequence[str]
    type_synonyms: Mapping[str, str]
    business_key: Sequence[str]
    rules: Sequence[Rule]
    refinements: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_columns = sorted(
            {*self.source_columns, *self.business_key, *self.refinements}
            - set(DATA_COLUMNS)
        )
        if unknown_columns:
            raise ValueError(f"not data columns: {', '.join(unknown_columns)}")
        if len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError("rule names must be unique")

    @property
    def required_columns(self) -> tuple[str, ...]:
        """The columns that every source file must contain."""
        return tuple(self.source_columns.values())


# File naming, value formats and default quality rules for the daily money movements feed.
MOVEMENTS = FeedSpec(
    file_prefix="movimientos_dia_",
    file_suffix=".parquet",
    source_columns=dict(zip(DATA_COLUMNS, RAW_COLUMNS)),
    date_formats=("yyyy-M-d", "d/M/yyyy"),
    type_synonyms={"entrada": INFLOW, "in": INFLOW, "salida": OUTFLOW, "out": OUTFLOW},
    business_key=BUSINESS_KEY,
    rules=(
        Rule("client_id_not_null", ERROR, "client_id IS NULL"),
        Rule("date_parsed", ERROR, "date IS NULL"),
        Rule("type_mapped", ERROR, "type IS NULL"),
        Rule("product_not_null", WARNING, "product IS NULL"),
        Rule("fund_not_null", WARNING, "fund IS NULL"),
        Rule("amount_not_null", WARNING, "amount IS NULL"),
        Rule("amount_not_negative", WARNING, "amount < 0"),
        Rule("amount_not_zero", WARNING, "amount = 0"),
        Rule("description_not_null", WARNING, "description IS NULL"),
        Rule("commercial_name_not_null", WARNING, "commercial_name IS NULL"),
    ),
)
