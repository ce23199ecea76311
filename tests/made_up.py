"""Small tables, made up for the tests, that are as awkward as the schemas allow.

Values come from tiny pools, so rows collide all the time, and the text is corrupted on purpose. The history is
deliberately unsound: links dangle, periods overlap or run backwards, and hashes are open more than once.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import DoubleType

from snapledger.schema import AUDIT_SCHEMA, DATA_COLUMNS, RAW_SCHEMA, TEXT, table
from snapledger.sources.tables import DECLARED_SCHEMAS
from tests.support import march_date, movement, write_rows

SCHEMAS = {
    **DECLARED_SCHEMAS,
    "load_audit": table(
        **{
            field.name: field.dataType
            for field in AUDIT_SCHEMA
            if not field.name.startswith("rows_")
        }
    ),
    "manual_extract": table(
        sucursal=TEXT,
        **{field.name: field.dataType for field in reversed(RAW_SCHEMA.fields)},
    ),
    "legacy_extract": table(
        id_cliente=TEXT,
        date=TEXT,
        product=TEXT,
        type=TEXT,
        fondo=TEXT,
        amount=DoubleType(),
        description=TEXT,
    ),
}

VALID_RAW_VALUES = {
    "id_cliente": ["A", "A", " A", "B", "b", "C  1", "\tA"],
    "date": [
        "2024-02-28",
        "28/2/2024",
        " 2024-2-28 ",
        "29/02/2024",
        "2024-01-31",
        "1/2/2024",
    ],
    "product": ["Plazo", "Plazo", " Plazo ", "PLAZO", None, ""],
    "type": ["entrada", "IN", " In ", "salida", "OUT"],
    "fund": ["cóndor", "CÓNDOR", "cóndor ", "caja ágil", "  "],
    "amount": [
        1.0,
        1.004,
        1.005,
        2.675,
        -1.0,
        -0.125,
        0.0,
        -0.0,
        -0.001,
        1e-7,
        None,
        7.5e13 + 0.25,
        9.9e15,
    ],
    "description": [
        "x",
        "x",
        None,
        "null",
        'a "b" \\ c/',
        "a\r\n\f b\x0b\x08\x1f\x7f",
        "🙂 口",
        "long " * 900,
    ],
    "commercial_name": ["y", "y", "Y", None, "(no informado)", "é", "é"],
}
INVALID_RAW_VALUES = {
    "id_cliente": [None, "", "   "],
    "date": [
        None,
        "",
        "31/02/2024",
        "2024-13-01",
        "02/28/2024",
        "24-02-28",
        "2024-2-28\n",
        "2024-2-28T00",
        "٢٠٢٤-1-1",
    ],
    "type": [None, "in/out", "\tin"],
    "amount": [float("nan"), float("inf"), float("-inf"), 1e16, -2.5e17],
}
STORED_VALUES = {
    "client_id": ["A", "A", "A", "B", "b", ""],
    "date": [
        date(2024, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 1, 31),
        march_date(20),
        None,
    ],
    "product": ["Plazo", "Plazo", "Plazo", "PLAZO", None],
    "type": ["entrada", "entrada", "entrada", "salida", None, "otro"],
    "fund": ["cóndor", "cóndor", "cóndor", None],
    "amount": [
        *map(
            Decimal,
            "1.00 1.00 -1.00 1.01 0.00 -0.01 5000000.00 -5000000.00 250000000.00".split(),
        ),
        None,
    ],
    "description": ["x", "x", "null", None],
    "commercial_name": ["y", "y", None, "(no informado)"],
}
# (file name, day of March of the snapshot date, whether the file has invalid rows that a load must reject)
FILES = [
    ("movimientos_dia_9.parquet", 9, False),
    ("movimientos_dia_2 [a]{b}*%20ñ:.parquet", 11, False),
    ("movimientos_dia_10.parquet", 12, False),
    ("movimientos_dia_2024-02-30.parquet", 14, False),
    ("movimientos_dia_2024-02-01_2024-03-15.parquet", 15, True),
    ("movimientos_dia_2024-03-15.parquet", 15, False),
    ("unlisted.parquet", 13, True),
]
LOAD_DAYS = [
    date(2024, 2, 25),
    date(2024, 2, 29),
    march_date(1),
    march_date(2),
    march_date(4),
    march_date(5),
    march_date(8),
    march_date(9),
]


def write_tables(tables, output_dir):
    """Write each table as a directory of two Parquet part files. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        for part in (0, 1):
            write_rows(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                tables.get(name, [])[part::2],
                schema,
            )
    return str(output_dir)


def generate_edge_case_tables(seed):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    listed_files = [name for name, _, _ in FILES[:-1]] + [
        "movimientos_dia_empty.parquet",
        "movimientos_dia_undated.parquet",
    ]
    checksums = {
        name: f"sum of {name}"
        for name in [*listed_files, "Movimientos_dia_1.parquet", "aviso.txt"]
    }
    checksums["movimientos_dia_10_copia.parquet"] = checksums[
        "movimientos_dia_10.parquet"
    ]
    now = datetime(2024, 3, 10, 2, 25)
    return {
        "snapshot_rows": _generate_snapshot_rows(rng),
        "snapshot_files": [
            {"file_name": n, "file_checksum": c, "arrived_at": now}
            for n, c in checksums.items()
        ],
        "movement_history": history,
        "load_audit": [
            {
                "load_id": load_id,
                "snapshot_date": day,
                "file_name": "earlier",
                "file_checksum": checksums[FILES[0 if status == "SUCCESS" else 1][0]],
                "started_at": now,
                "status": status,
            }
            for load_id, (day, status) in enumerate(
                zip(
                    [*LOAD_DAYS, None, march_date(30), march_date(30), march_date(30)],
                    ["SUCCESS"] * 9 + ["FAILED", "ok", "RUNNING"],
                )
            )
        ],
        "change_log": _generate_change_log(rng, now),
        "pair_reviews": [
            {
                "review_id": review_id,
                "snapshot_date": old_row["valid_from"],
                "old_row_hash": old_row["row_hash"],
                "new_row_hash": rng.choice(history)["row_hash"],
                "same_movement": rng.choice([True, False, None]),
                "reviewed_at": now,
            }
            for review_id, old_row in enumerate(rng.choices(history, k=150))
        ],
        "manual_extract": [
            {**_generate_raw_row(rng, True), "sucursal": rng.choice("NS")}
            for _ in range(60)
        ]
        + [
            movement("A", amount) for amount in (float("nan"), None, float("inf"), None)
        ],
        "legacy_extract": [
            {**_generate_raw_row(rng, True), "fondo": "Cóndor"} for _ in range(60)
        ],
    }


def content_hash(row):
    """Compute the hash of a normalized row without Spark. Only valid for text without control characters."""

    def serialize(value):
        return (
            str(value)
            if isinstance(value, Decimal)
            else json.dumps(value, ensure_ascii=False, default=str)
        )

    json_fields = ",".join(f'"{name}":{serialize(row[name])}' for name in DATA_COLUMNS)
    return hashlib.md5(f"{{{json_fields}}}".encode()).hexdigest()


def _sample_column_values(rng, values_by_column):
    return {name: rng.choice(values) for name, values in values_by_column.items()}


def _generate_raw_row(rng, allow_invalid):
    invalid_values = {
        name: value
        for name, value in _sample_column_values(rng, INVALID_RAW_VALUES).items()
        if allow_invalid and rng.random() < 0.15
    }
    return _sample_column_values(rng, VALID_RAW_VALUES) | invalid_values


def _make_shared_movements():
    """Return (raw, stored) row pairs for the movements shared by the snapshot files and the history."""
    raw_rows = [movement(f"S{i // 3}", float(i)) for i in range(45)]
    return [
        (
            raw,
            raw
            | {
                "client_id": raw["id_cliente"],
                "amount": Decimal(f"{raw['amount']:.2f}"),
            },
        )
        for raw in raw_rows
    ]


def _generate_snapshot_rows(rng):
    row_pool = [_generate_raw_row(rng, False) for _ in range(120)] + [
        raw for raw, _ in _make_shared_movements()
    ]
    rows = [
        {
            **movement("A", 1.0, date="s/f"),
            "file_name": "movimientos_dia_undated.parquet",
        }
    ]
    for file_name, day, has_invalid_rows in FILES:
        file_rows = [
            movement("A", 1.0, day),
            *rng.choices(row_pool, k=130),
            *(_generate_raw_row(rng, has_invalid_rows) for _ in range(40)),
        ]
        rows += [{**row, "file_name": file_name} for row in file_rows]
    return rng.sample(rows, len(rows))


def _generate_history(rng):
    rows_by_hash = {
        content_hash(stored): stored | {"date": march_date(1)}
        for _, stored in _make_shared_movements()
    }
    rows_by_hash |= {
        f"h{i}": _sample_column_values(rng, STORED_VALUES) for i in range(150)
    }
    rows_by_hash["h0"]["amount"], rows_by_hash["h1"]["amount"] = Decimal(
        "9999999999999999.99"
    ), Decimal("-9999999999999999.98")
    return [
        {
            **row,
            **(_sample_column_values(rng, STORED_VALUES) if rng.random() < 0.2 else {}),
            "row_hash": row_hash,
            "previous_row_hash": rng.choice(
                [
                    None,
                    "lost",
                    "h0",
                    "h1",
                    row_hash,
                    *rng.sample(sorted(rows_by_hash), 12),
                ]
            ),
            "operation": rng.choice(
                ["INSERT"] * 4 + ["UPDATE"] * 4 + ["DELETE"] * 4 + ["delete"]
            ),
            "valid_from": day,
            "valid_to": rng.choice(
                [
                    None,
                    None,
                    None,
                    *(day + timedelta(days) for days in (-1, 0, 1, 2, 3, 30)),
                ]
            ),
            "load_id": rng.choice([LOAD_DAYS.index(day)] * 8 + [9, 40]),
        }
        for row_hash, row in rows_by_hash.items()
        for day in rng.sample(LOAD_DAYS, rng.randint(1, 6))
    ]


def _generate_change_log(rng, now):
    records = [
        {
            **_sample_column_values(rng, STORED_VALUES),
            "row_hash": f"c{i}",
            "previous_row_hash": rng.choice(
                [None, f"c{i}", f"c{rng.randrange(70)}", f"c{rng.randrange(70)}"]
            ),
            "operation": rng.choice(
                ["INSERT"] * 4 + ["UPDATE"] * 3 + ["DELETE"] * 2 + [None, "DELETE "]
            ),
            "client_id": rng.choice(["A", None]),
            "valid_from": rng.choice([None, *LOAD_DAYS]),
            "load_id": load_id,
            "logged_at": now
            + timedelta(minutes=rng.choice([0, 4, 5, 15, -60 * 24 * 400])),
        }
        for i in range(60)
        for load_id in rng.sample(range(13), rng.randint(1, 5))
    ]
    return rng.sample(records, len(records)) + rng.choices(records, k=40)
