"""Table schemas, column lists and enumerated column values."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
COUNT = LongType()
FLAG = BooleanType()
CLOCK = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_DIFF = DecimalType(19, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Enumerated column values: movement types, history operations, load statuses and rule severities.
INFLOW, OUTFLOW = TYPES = ("entrada", "salida")
INSERT, UPDATE, DELETE = OPERATIONS = ("INSERT", "UPDATE", "DELETE")
RUNNING, SUCCESS, FAILED = STATUSES = ("RUNNING", "SUCCESS", "FAILED")
ERROR, WARNING = SEVERITIES = ("ERROR", "WARNING")


def table(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema by concatenating ``schemas`` and appending ``columns``. Fields are nullable, as in Parquet."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMA = table(
    id_cliente=TEXT,
    date=TEXT,
    product=TEXT,
    type=TEXT,
    fund=TEXT,
    amount=DoubleType(),
    description=TEXT,
    commercial_name=TEXT,
)
DATA_SCHEMA = table(
    client_id=TEXT,
    date=DAY,
    product=TEXT,
    type=TEXT,
    fund=TEXT,
    amount=MONEY,
    description=TEXT,
    commercial_name=TEXT,
)
_CHANGE_SCHEMA = table(
    table(row_hash=TEXT, previous_row_hash=TEXT, operation=TEXT),
    DATA_SCHEMA,
    valid_from=DAY,
)

# The four core tables of a store.
CURRENT_SCHEMA = table(table(row_hash=TEXT), DATA_SCHEMA, valid_from=DAY)
HISTORY_SCHEMA = table(_CHANGE_SCHEMA, valid_to=DAY, load_id=COUNT)
AUDIT_SCHEMA = table(
    load_id=COUNT,
    snapshot_date=DAY,
    file_name=TEXT,
    file_checksum=TEXT,
    started_at=CLOCK,
    finished_at=CLOCK,
    status=TEXT,
    rows_read=COUNT,
    rows_quarantined=COUNT,
    rows_inserted=COUNT,
    rows_updated=COUNT,
    rows_deleted=COUNT,
    rows_unchanged=COUNT,
    error_message=TEXT,
)
QUALITY_SCHEMA = table(
    load_id=COUNT,
    file_name=TEXT,
    rule_name=TEXT,
    severity=TEXT,
    failed_rows=COUNT,
    total_rows=COUNT,
    failed_pct=DecimalType(5, 2),
    passed=FLAG,
)

# Supporting tables: staged snapshots, raw snapshot rows and file metadata, the change feed and analyst reviews.
STAGED_SCHEMA = table(
    table(row_hash=TEXT), DATA_SCHEMA, amount_unfit=FLAG, snapshot_date=DAY
)
SNAPSHOT_ROWS_SCHEMA = table(table(file_name=TEXT), RAW_SCHEMA)
SNAPSHOT_FILES_SCHEMA = table(file_name=TEXT, file_checksum=TEXT, arrived_at=CLOCK)
CHANGE_LOG_SCHEMA = table(_CHANGE_SCHEMA, load_id=COUNT, logged_at=CLOCK)
PAIR_REVIEWS_SCHEMA = table(
    review_id=COUNT,
    snapshot_date=DAY,
    old_row_hash=TEXT,
    new_row_hash=TEXT,
    same_movement=FLAG,
    reviewed_at=CLOCK,
)

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
DATA_COLUMNS = tuple(DATA_SCHEMA.names)

# The business key is not unique: it is only used to match a removed row to its corrected version.
# The detail columns are the ones a correction can change.
BUSINESS_KEY = ("client_id", "date", "product", "fund", "type")
DETAIL_COLUMNS = ("amount", "description", "commercial_name")
