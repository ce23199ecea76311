"""DuckDB reference SQL for cleaning, hashing and staging raw movements."""

from snapledger.queries.inputs_sql import (
    CLEAN_CTE,
    DATA_COLUMNS,
    HASHED_CTE,
    select_cleaned,
    select_hashed,
    normalize_movement_type,
    normalize_whitespace,
    parse_slash_date,
    parse_year_first_date,
)

NORMALIZED_MOVEMENTS = (
    f"WITH {CLEAN_CTE} SELECT file_name, {DATA_COLUMNS}, amount_unfit FROM clean"
)

ROW_HASHES = f"""
WITH {CLEAN_CTE}, {HASHED_CTE}
SELECT file_name, {DATA_COLUMNS}, content_hash, copy_no, row_hash FROM hashed"""

_STAGED = f"SELECT row_hash, {DATA_COLUMNS}, amount_unfit, max(date) OVER () AS snapshot_date FROM ({select_hashed('clean')})"

STAGED_MANUAL_EXTRACT = (
    f"WITH clean AS ({select_cleaned('manual_extract', '1 AS file_name')}) {_STAGED}"
)

STAGED_LEGACY_EXTRACT = f"""
WITH renamed AS (SELECT *, fondo AS fund, NULL::VARCHAR AS commercial_name FROM legacy_extract),
clean AS ({select_cleaned("renamed", "1 AS file_name", "%m/%d/%Y")})
{_STAGED}"""

SPELLING_MAP = f"""
WITH cells AS (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM (FROM snapshot_rows UNION ALL BY NAME FROM manual_extract)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (date, product, type, fund, commercial_name))
    GROUP BY ALL
)
SELECT column_name, raw_value,
       CASE column_name WHEN 'date' THEN coalesce({parse_year_first_date("raw_value")}, {parse_slash_date("raw_value")})::VARCHAR
                        WHEN 'type' THEN {normalize_movement_type("raw_value")}
                        WHEN 'fund' THEN lower({normalize_whitespace("raw_value")})
                        ELSE {normalize_whitespace("raw_value")} END AS clean_value,
       CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'missing'
            WHEN clean_value IS NULL THEN 'unrecognized'
            WHEN clean_value = raw_value THEN 'unchanged'
            ELSE 'reformatted' END AS outcome,
       row_count
FROM cells"""
