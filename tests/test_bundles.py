"""Test partitioning a snapshot bundle into the inbox directory layout."""

from hashlib import md5

from snapledger.schema import SNAPSHOT_FILES_SCHEMA, SNAPSHOT_ROWS_SCHEMA
from snapledger.sources.inbox import _by_delivery
from snapledger.sources.tables import local_table, read_parquet
from tests.support import to_multiset, movement, get_physical_plan, write_rows


def test_delivery_hash_is_computed_per_listed_file_not_per_row(spark, tmp_path):
    rows = [
        movement("A", 1.0, file_name="listed"),
        movement("B", 1.0, file_name="other"),
    ]
    bundle_df = read_parquet(
        spark, write_rows(tmp_path / "rows.parquet", rows, SNAPSHOT_ROWS_SCHEMA)
    )
    delivery_df = _by_delivery(
        local_table(spark, [{"file_name": "listed"}] * 2, SNAPSHOT_FILES_SCHEMA),
        bundle_df,
    )
    assert "md5" not in get_physical_plan(delivery_df).partition("BroadcastExchange")[0]
    assert to_multiset(delivery_df.select("id_cliente", "delivery")) == to_multiset(
        [("A", md5(b"listed").hexdigest())]
    )
