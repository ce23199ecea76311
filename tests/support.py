"""Helpers for building small inputs and comparing results."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from snapledger.schema import RAW_SCHEMA


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples in which NaN values compare equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in rows
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    # With caching operators on, DuckDB 2.0 hits an internal error on the longest statement once every few hundred runs.
    connection.execute("SET enable_caching_operators = false")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def write_rows(path, rows, schema=RAW_SCHEMA):
    """Write dict rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        parquet.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), file
        )
    return str(path)


def march_date(day):
    """Return the date for the given day of March 2024."""
    return date(2024, 3, day)


def movement(client, amount, day=1, **changes):
    """Build a synthetic raw movement row, with `changes` overriding the default column values."""
    return {
        "id_cliente": client,
        "date": march_date(day).isoformat(),
        "product": "Plazo",
        "type": "entrada",
        "fund": "semilla",
        "amount": amount,
        "description": "x",
        "commercial_name": "y",
        **changes,
    }


def make_history_row(row_hash, operation, start_day, end_day=None, amount=1, **changes):
    """Build a synthetic history row that is valid from `start_day` to `end_day` of March 2024."""
    return {
        **movement(None, None if amount is None else Decimal(amount)),
        "client_id": "A",
        "date": march_date(1),
        "row_hash": row_hash,
        "operation": operation,
        "valid_from": march_date(start_day),
        "valid_to": end_day and march_date(end_day),
        "load_id": start_day,
        **changes,
    }


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
