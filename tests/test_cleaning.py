"""Cleaning of single values, and row identity. The odd spellings are made up for the test."""

import hashlib
from dataclasses import replace
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapledger.functions.dates import parse_date
from snapledger.functions.money import to_billions, percent
from snapledger.operators.identity import expand_copies, with_row_hash
from snapledger.operators.normalize import normalize
from snapledger.schema import COUNT, MONEY_TOTAL, RAW_SCHEMA, TEXT, table
from snapledger.sources.tables import local_table
from snapledger.spec import MOVEMENTS, Rule
from tests.made_up import content_hash
from tests.support import to_multiset, movement


def normalize_values(spark, column, values, spec=MOVEMENTS):
    raw_df = local_table(
        spark, [{spec.source_columns[column]: value} for value in values], RAW_SCHEMA
    )
    return [row[column] for row in normalize(raw_df, spec).collect()]


@pytest.mark.parametrize(
    ("column", "readings"),
    [
        (
            "client_id",
            {
                "": None,
                "   ": None,
                " a  b ": "a b",
                "\ta": " a",
                "a\r\n": "a ",
                "\t": " ",
                None: None,
            },
        ),
        ("description", {"a  b": "a  b", "a\vb": "a\vb", "a \f\tb": "a b", "Ñ": "Ñ"}),
        ("fund", {" CÓNDOR  Estable": "cóndor estable", "": None}),
        (
            "type",
            {
                " IN ": "entrada",
                "Entrada": "entrada",
                "out": "salida",
                "in/out": None,
                "\tin": None,
            },
        ),
        (
            "date",
            {
                "05/10/2024": date(2024, 10, 5),
                " 2024-2-9 ": date(2024, 2, 9),
                "29/2/2024": date(2024, 2, 29),
                **dict.fromkeys(
                    [
                        "29/2/2023",
                        "31/02/2024",
                        "24-02-09",
                        "2024-02",
                        "2024-02-09 1",
                        "2024-02-09\n",
                    ]
                ),
                **dict.fromkeys(
                    ["0000-01-01", "20240209", "2024/02/09", "002024-02-09", "1/2/24"]
                ),
            },
        ),
        (
            "amount",
            {
                1.005: Decimal("1.01"),
                -0.125: Decimal("-0.13"),
                -0.001: Decimal(0),
                1e16: None,
            },
        ),
    ],
)
def test_normalization_only_changes_formatting(spark, column, readings):
    assert normalize_values(spark, column, readings) == list(readings.values())


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.none() | st.floats() | st.floats(-1e16, 1e16), min_size=20, max_size=60)
)
def test_amounts_round_from_shortest_repr_to_cents_or_are_flagged(spark, amounts):
    rows = normalize(
        local_table(spark, [{"amount": amount} for amount in amounts], RAW_SCHEMA)
    ).collect()
    for amount, row in zip(amounts, rows, strict=True):
        in_range = amount is not None and abs(amount) < 1e16
        assert row.amount == (
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if in_range
            else None
        )
        assert row.amount_unfit == (amount is not None and not in_range)


def test_spec_supports_custom_date_formats_and_type_synonyms(spark):
    spec = replace(
        MOVEMENTS,
        date_formats=["d/M/yyyy", "M/d/yyyy", "yyyyMMdd"],
        type_synonyms={"Abono": "entrada"},
    )
    expected_dates = [date(2024, 2, 1), date(2024, 2, 13), date(2024, 2, 19)]
    assert (
        normalize_values(spark, "date", ["1/2/2024", "2/13/2024", "20240219"], spec)
        == expected_dates
    )
    assert normalize_values(spark, "type", ["ABONO", "in"], spec) == ["entrada", None]


def test_invalid_spec_raises_value_error(spark):
    with pytest.raises(ValueError, match="date format"):
        parse_date(F.col("date"), ["d/M/yy"])
    with pytest.raises(ValueError, match="not data columns: account"):
        replace(MOVEMENTS, business_key=["account"])
    with pytest.raises(ValueError, match="unique"):
        replace(MOVEMENTS, rules=MOVEMENTS.rules * 2)
    with pytest.raises(ValueError, match="severity"):
        Rule("large", "NOTICE", "amount > 1")


def test_billions_and_percentages_avoid_double_rounding(spark):
    amounts = ["49999999.99", "50000000.00", "-50000000.00", "-0.01"]
    totals_df = local_table(
        spark, [{"net": Decimal(amount)} for amount in amounts], table(net=MONEY_TOTAL)
    )
    billions_df = totals_df.select(to_billions(F.col("net"), 1).cast(TEXT))
    assert [row[0] for row in billions_df.collect()] == ["0.0", "0.1", "-0.1", "0.0"]

    counts = [(1, 16), (-1, 16), (10**12 - 1, 16 * 10**12), (1, 0)]
    counts_df = local_table(
        spark, [{"a": a, "b": b} for a, b in counts], table(a=COUNT, b=COUNT)
    )
    percent_df = counts_df.select(percent(F.col("a"), F.col("b")).cast(TEXT))
    assert [row[0] for row in percent_df.collect()] == ["6.3", "-6.3", "6.2", None]


def test_row_hash_numbers_duplicates_and_ignores_formatting(spark):
    raw_rows = [
        movement("A", 5.0),
        movement(" A", 5.001, type="IN", date="1/3/2024"),
        movement("A", 5.0),
    ]
    rows = (
        with_row_hash(normalize(local_table(spark, raw_rows, RAW_SCHEMA)))
        .orderBy("copy_no")
        .collect()
    )
    base_hash = content_hash(rows[0])
    duplicate_hashes = [
        hashlib.md5(f"{base_hash}#{copy_no}".encode()).hexdigest() for copy_no in (2, 3)
    ]
    assert [row.row_hash for row in rows] == [base_hash, *duplicate_hashes]


def test_content_hash_distinguishes_nulls_and_field_boundaries(spark):
    field_values = [
        (None, "x"),
        ("x", None),
        ("null", "x"),
        ('x","commercial_name":"x', None),
        ("x", "x"),
    ]
    raw_rows = [
        movement("A", 1.0, description=text, commercial_name=name)
        for text, name in field_values
    ]
    assert (
        with_row_hash(normalize(local_table(spark, raw_rows, RAW_SCHEMA)))
        .select("content_hash")
        .distinct()
        .count()
        == 5
    )


def test_expand_copies_distributes_rows_evenly_across_partitions(spark):
    normalized_df = normalize(local_table(spark, [movement("A", 1.0)], RAW_SCHEMA))
    expanded_df = expand_copies(normalized_df, F.lit(3), F.lit(1000), in_place=70)
    assert sorted(row.copy_no for row in expanded_df.collect()) == list(range(3, 1001))
    assert max(to_multiset(expanded_df.select(F.spark_partition_id())).values()) < 150
