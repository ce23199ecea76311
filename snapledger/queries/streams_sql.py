"""DuckDB SQL for the expected final output of the streaming jobs."""

from snapledger.queries.inputs_sql import (
    CLEAN_CTE,
    DATA_COLUMNS,
    HASHED_CTE,
    IS_VALID_CHANGE,
    QUARANTINE_REASONS,
    RULE_OUTCOME_COLUMNS,
    RULE_RESULTS_CTE,
    SERIES_CTES,
)

STREAMED_CURRENT = f"""
WITH {CLEAN_CTE}, {HASHED_CTE}, {SERIES_CTES}, unbroken AS (
    SELECT * FROM hashed JOIN series USING (file_name)
    QUALIFY series_no + row_number() OVER (PARTITION BY row_hash ORDER BY series_no DESC)
            = (SELECT count(*) + 1 FROM series)
)
SELECT row_hash, {DATA_COLUMNS}, min(snapshot_date) AS valid_from FROM unbroken GROUP BY ALL"""

ROUTED_ROWS = f"""
WITH {CLEAN_CTE}
SELECT if(reasons IS NULL, 'staged', 'quarantine') AS sink, *
FROM (SELECT file_name, {DATA_COLUMNS}, {QUARANTINE_REASONS} AS reasons FROM clean)"""

QUALITY_COUNTERS = f"""
WITH {CLEAN_CTE}, {RULE_RESULTS_CTE}
SELECT *, {RULE_OUTCOME_COLUMNS},
       bool_or(severity = 'ERROR' AND failed_rows > 0) OVER (PARTITION BY file_name) AS file_blocked
FROM rule_results"""

REPLICATED_CURRENT = f"""
WITH usable AS (SELECT DISTINCT * EXCLUDE (logged_at) FROM change_log WHERE {IS_VALID_CHANGE})
SELECT row_hash, {DATA_COLUMNS}, valid_from, load_id FROM usable u
WHERE operation <> 'DELETE'
  AND NOT EXISTS (FROM usable n WHERE n.row_hash = u.row_hash AND n.load_id > u.load_id)
  AND NOT EXISTS (FROM usable n WHERE n.previous_row_hash = u.row_hash AND n.load_id >= u.load_id
                                  AND n.operation = 'UPDATE')"""

REPLICATED_DAILY_FLOW = f"""
SELECT date, count(*) AS row_count, coalesce(sum(if(type = 'entrada', amount, -amount)), 0) AS net
FROM ({REPLICATED_CURRENT}) GROUP BY date"""

CHANGE_WINDOWS = """
SELECT time_bucket(INTERVAL 10 MINUTES, logged_at) AS window_start, load_id,
       count(*) FILTER (operation = 'INSERT') AS inserted, count(*) FILTER (operation = 'UPDATE') AS corrected,
       count(*) FILTER (operation = 'DELETE') AS deleted, count(*) - inserted - corrected - deleted AS invalid
FROM (SELECT DISTINCT * FROM change_log) GROUP BY window_start, load_id"""
