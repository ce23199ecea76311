"""Loads move and store narrow rows, and lose nothing by it. The odd texts and hashes are made up for the test."""

from itertools import product

from pyarrow import parquet

from snapledger.operators.packing import (
    pack_hashes,
    pack_text_columns,
    unpack_hashes,
    unpack_text_columns,
)
from snapledger.plans.upkeep import compact, roll_back_store
from snapledger.schema import AUDIT_SCHEMA, HISTORY_SCHEMA
from snapledger.sources.store import Store
from snapledger.sources.tables import local_table
from tests.support import to_multiset, march_date, make_history_row

TEXTS = [None, "", "é🙂", "\x1e", "a\x1fb", "\x00"]
HASHES = ["0af9" * 8, "0AF9" * 8, "0af9" * 8 + "\n", "0af9" * 4, "", "é", None]


def make_edge_case_history(spark):
    rows = (
        make_history_row(
            f"{n:032x}",
            "UPDATE",
            1,
            previous_row_hash=previous_hash,
            client_id=client_id,
            fund=text,
            commercial_name=text,
        )
        for n, (previous_hash, client_id, text) in enumerate(
            product(HASHES, TEXTS, TEXTS)
        )
    )
    return local_table(spark, rows, HISTORY_SCHEMA)


def get_compression_codecs(store_dir):
    files = store_dir.glob("*/opening/*/*/*.parquet")
    return {
        parquet.read_metadata(file).row_group(0).column(0).compression for file in files
    }


def test_packed_rows_are_narrower_and_round_trip(spark):
    history_df = make_edge_case_history(spark)
    packed_df = pack_text_columns(pack_hashes(history_df))
    assert {len(row.row_hash) for row in packed_df.collect()} == {16}
    assert packed_df.filter("odd_texts IS NULL").count() == len(HASHES) * 4 * 4
    assert to_multiset(
        unpack_hashes(unpack_text_columns(packed_df.repartition(2))).select(
            HISTORY_SCHEMA.names
        )
    ) == to_multiset(history_df)


def test_rollback_preserves_edge_case_rows_and_compresses_hashes(spark, tmp_path):
    Store.create(
        str(tmp_path),
        make_edge_case_history(spark),
        local_table(spark, [], AUDIT_SCHEMA),
    )
    assert to_multiset(
        roll_back_store(spark, str(tmp_path), march_date(1)).loads.history()
    ) == to_multiset(make_edge_case_history(spark))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_compaction_preserves_edge_case_rows_and_compresses_hashes(spark, tmp_path):
    Store.create(
        str(tmp_path),
        make_edge_case_history(spark),
        local_table(spark, [], AUDIT_SCHEMA),
    )
    assert to_multiset(compact(spark, str(tmp_path)).loads.history()) == to_multiset(
        make_edge_case_history(spark)
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
