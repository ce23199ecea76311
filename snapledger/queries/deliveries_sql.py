"""DuckDB reference SQL for the dates, load order and schema of the snapshot files."""

from snapledger.queries.inputs_sql import (
    CLEAN_CTE,
    IS_SNAPSHOT,
    PENDING_CTE,
    RAW_COLUMNS,
    SERIES_CTES,
    parse_year_first_date,
)

SNAPSHOT_DATES = f"WITH {CLEAN_CTE}, {SERIES_CTES} SELECT files.*, series_no FROM files LEFT JOIN series USING (file_name)"

PENDING_SNAPSHOTS = f"WITH {CLEAN_CTE}, {PENDING_CTE} SELECT * FROM pending"

DECLARED_DATES = f"""
WITH {CLEAN_CTE}, named AS (
    SELECT file_name, regexp_extract(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS stretch
    FROM snapshot_files WHERE {IS_SNAPSHOT}
), declared AS (
    SELECT file_name, {parse_year_first_date("stretch")} AS declared_date FROM named
)
SELECT file_name, declared_date, max(date) AS inferred_date, coalesce(declared_date, max(date)) AS effective_date,
       count(*) FILTER (date > declared_date) AS future_rows, declared_date = max(date) AS dates_agree
FROM declared LEFT JOIN clean USING (file_name)
GROUP BY file_name, declared_date"""

REQUIRED_COLUMNS_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name,
       coalesce(array_to_string([n FOR n IN required IF NOT list_contains(present, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN present IF NOT list_contains(required, n)], ','), '') AS extra_columns,
       list_has_all(present, required) AS accepted, (SELECT count(*) FROM {table}) AS row_count
FROM (SELECT list(column_name ORDER BY column_name) AS present, string_split('{RAW_COLUMNS}', ', ') AS required
      FROM (DESCRIBE {table}))"""
    for table in ("snapshot_rows", "manual_extract", "legacy_extract")
)
