"""Table constraints, validated after writing because Parquet cannot enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.columns import explode_structs, make_struct, sum_or_zero
from snapledger.schema import OPERATIONS, SEVERITIES, STATUSES


@dataclass(frozen=True)
class TableConstraints:
    """A table's unique key, non-nullable columns and allowed values per column."""

    unique: Sequence[str]
    not_null: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)


CURRENT_CONSTRAINTS = TableConstraints(
    unique=["row_hash"], not_null=["row_hash", "client_id", "valid_from"]
)
HISTORY_CONSTRAINTS = TableConstraints(
    unique=["row_hash", "load_id"],
    not_null=["row_hash", "operation", "client_id", "valid_from", "load_id"],
    allowed={"operation": OPERATIONS},
)
AUDIT_CONSTRAINTS = TableConstraints(
    unique=["load_id"],
    not_null=["load_id", "file_name", "file_checksum", "started_at", "status"],
    allowed={"status": STATUSES},
)
QUALITY_CONSTRAINTS = TableConstraints(
    unique=["load_id", "rule_name"],
    not_null=[
        "load_id",
        "rule_name",
        "severity",
        "failed_rows",
        "total_rows",
        "passed",
    ],
    allowed={"severity": SEVERITIES},
)


def check_constraints(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return one row per constraint with its violation count, computed in a single table scan."""
    violation_conditions = {
        ("not_null", name): F.col(name).isNull() for name in constraints.not_null
    }
    for name, values in constraints.allowed.items():
        violation_conditions["allowed", name] = ~F.col(name).isin(*values)
    per_key = df.groupBy(*constraints.unique).agg(
        F.count("*").alias("key_rows"),
        *(
            F.count_if(condition).alias("_".join(label))
            for label, condition in violation_conditions.items()
        ),
    )
    violation_counts = {
        label: sum_or_zero("_".join(label)) for label in violation_conditions
    }
    violation_counts["unique", ",".join(constraints.unique)] = sum_or_zero(
        F.col("key_rows") - 1
    )
    results = [
        make_struct(
            kind=kind,
            target=target,
            rows_checked=sum_or_zero("key_rows"),
            violations=count,
        )
        for (kind, target), count in violation_counts.items()
    ]
    return per_key.agg(explode_structs(results)).withColumn(
        "passed", F.col("violations") == 0
    )
