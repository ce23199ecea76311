"""DuckDB reference SQL for change detection between consecutive snapshots."""

from snapledger.queries.inputs_sql import (
    BUSINESS_KEY,
    CLEAN_CTE,
    DATA_COLUMNS,
    HASHED_CTE,
    RAW_COLUMNS,
    SERIES_CTES,
)

CHANGES_CTES = f"""
{CLEAN_CTE}, {HASHED_CTE}, {SERIES_CTES}, later AS (
    SELECT snapshot_date, row_hash, {DATA_COLUMNS} FROM series JOIN hashed USING (file_name)
), earlier AS (
    SELECT snapshot_date, row_hash, {DATA_COLUMNS} FROM series JOIN hashed ON hashed.file_name = previous_file
), diff AS (
    SELECT 'appeared' AS side, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT 'vanished', * FROM (FROM earlier EXCEPT FROM later)
), alone AS (
    SELECT * FROM diff QUALIFY count(*) OVER (PARTITION BY snapshot_date, side, {BUSINESS_KEY}) = 1
), pairs AS (
    SELECT snapshot_date, {BUSINESS_KEY}, o.row_hash AS old_row_hash, n.row_hash AS new_row_hash,
           o.amount AS old_amount, n.amount AS new_amount,
           o.description AS old_description, n.description AS new_description,
           o.commercial_name AS old_commercial_name, n.commercial_name AS new_commercial_name
    FROM alone o JOIN alone n USING (snapshot_date, {BUSINESS_KEY})
    WHERE o.side = 'vanished' AND n.side = 'appeared'
)"""

SNAPSHOT_DIFF = f"""
WITH {CHANGES_CTES}
SELECT snapshot_date, side, row_hash, {DATA_COLUMNS}
FROM diff JOIN series USING (snapshot_date) WHERE series_no > 1"""

CORRECTION_PAIRS = f"WITH {CHANGES_CTES} SELECT * FROM pairs"

CHANGE_COUNTS = f"""
WITH {CHANGES_CTES}, identical AS (
    SELECT snapshot_date, {RAW_COLUMNS} FROM series JOIN snapshot_rows USING (file_name)
    INTERSECT ALL
    SELECT snapshot_date, {RAW_COLUMNS} FROM series JOIN snapshot_rows r ON r.file_name = previous_file
), counted AS (
    SELECT file_name, snapshot_date, row_count,
           (SELECT count(*) FROM diff WHERE snapshot_date = s.snapshot_date AND side = 'appeared') AS appeared,
           (SELECT count(*) FROM diff WHERE snapshot_date = s.snapshot_date AND side = 'vanished') AS vanished,
           (SELECT count(*) FROM pairs WHERE snapshot_date = s.snapshot_date) AS paired,
           (SELECT count(*) FROM identical WHERE snapshot_date = s.snapshot_date) AS rows_identical
    FROM series s JOIN files USING (file_name, snapshot_date)
)
SELECT file_name, snapshot_date, row_count AS rows_read, appeared - paired AS rows_inserted,
       paired AS rows_updated, vanished - paired AS rows_deleted, row_count - appeared AS rows_unchanged,
       rows_identical, rows_unchanged - rows_identical AS rows_respelled
FROM counted"""

_CANDIDATE_KEYS = {
    "base": "client_id, date, product",
    "with_fund": "client_id, date, product, fund",
    "business": BUSINESS_KEY,
    "with_description": f"{BUSINESS_KEY}, description",
    "with_entity": f"{BUSINESS_KEY}, commercial_name",
}

KEY_SENSITIVITY = f"WITH {CHANGES_CTES} " + " UNION ALL ".join(
    f"""
SELECT snapshot_date, '{key_name}' AS key_name, count(*) FILTER (candidates = 1) AS corrections,
       count(*) FILTER (candidates > 1) AS ambiguous_keys,
       coalesce(sum(candidates) FILTER (candidates > 1), 0)::BIGINT AS ambiguous_pairs
FROM series LEFT JOIN (
    SELECT snapshot_date, count(*) AS candidates FROM diff o JOIN diff n USING (snapshot_date, {key_columns})
    WHERE o.side = 'vanished' AND n.side = 'appeared' GROUP BY snapshot_date, {key_columns}
) USING (snapshot_date)
WHERE series_no > 1 GROUP BY snapshot_date"""
    for key_name, key_columns in _CANDIDATE_KEYS.items()
)
