"""DuckDB SQL for snapshot data quality checks and stored table integrity checks."""

from snapledger.queries.inputs_sql import (
    CLEAN_CTE,
    DATA_COLUMNS,
    IS_SNAPSHOT,
    IS_VALID_CHANGE,
    QUARANTINE_REASONS,
    RULE_OUTCOME_COLUMNS,
    RULE_RESULTS_CTE,
    SERIES_CTES,
    select_rate_drift,
)

QUALITY_RESULTS = f"WITH {CLEAN_CTE}, {RULE_RESULTS_CTE} SELECT *, {RULE_OUTCOME_COLUMNS} FROM rule_results"

GATE_VERDICTS = f"""
WITH {CLEAN_CTE}, {RULE_RESULTS_CTE}, listed AS (
    SELECT file_name, max(date) AS snapshot_date, count(amount_unfit) AS row_count, bool_or(amount_unfit) AS unfit,
           (SELECT max(snapshot_date) FROM load_audit WHERE status = 'SUCCESS') AS last_loaded
    FROM snapshot_files LEFT JOIN clean USING (file_name) WHERE {IS_SNAPSHOT} GROUP BY file_name
), broken AS (
    SELECT file_name, rule_name, severity FROM rule_results WHERE failed_rows > 0
    UNION ALL SELECT file_name, 'file_not_empty', 'ERROR' FROM listed WHERE row_count = 0
    UNION ALL SELECT file_name, 'snapshot_after_last_load', 'ERROR' FROM listed
              WHERE last_loaded IS NOT NULL AND (snapshot_date IS NULL OR snapshot_date <= last_loaded)
)
SELECT file_name, snapshot_date, row_count,
       if(unfit, 'amount_unfit',
          coalesce(string_agg(rule_name, ',' ORDER BY rule_name) FILTER (severity = 'ERROR'), '')) AS errors,
       count(*) FILTER (severity = 'WARNING') AS warning_rules, errors = '' AS accepted
FROM listed LEFT JOIN broken USING (file_name)
GROUP BY file_name, snapshot_date, row_count, unfit"""

QUARANTINED_ROWS = f"""
WITH {CLEAN_CTE} SELECT raw.*, {QUARANTINE_REASONS} AS reasons FROM clean WHERE reasons IS NOT NULL"""

QUALITY_DRIFT = f"""
WITH {CLEAN_CTE}, {SERIES_CTES} {select_rate_drift(f"({QUALITY_RESULTS}) JOIN series USING (file_name)")}"""


def _select_violations(
    table: str,
    not_null_columns: str,
    enum_column: str,
    allowed_values: str,
    unique_key: str,
) -> str:
    checks = [
        ("not_null", column, f"count(*) - count({column})")
        for column in not_null_columns.split()
    ]
    checks.append(
        (
            "allowed",
            enum_column,
            f"count(*) FILTER ({enum_column} NOT IN {tuple(allowed_values.split())})",
        )
    )
    checks.append(
        ("unique", unique_key, f"count(*) - count(DISTINCT row({unique_key}))")
    )
    return " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, '{kind}' AS kind, '{target}' AS target, count(*) AS rows_checked,
       {count_expr} AS violations, violations = 0 AS passed FROM {table}"""
        for kind, target, count_expr in checks
    )


_CHANGE_CONSTRAINTS = (
    "row_hash operation client_id valid_from load_id",
    "operation",
    "INSERT UPDATE DELETE",
)
_AUDIT_CONSTRAINTS = (
    "load_id file_name file_checksum started_at status",
    "status",
    "RUNNING SUCCESS FAILED",
)

CONSTRAINT_VIOLATIONS = f"""
{_select_violations("movement_history", *_CHANGE_CONSTRAINTS, "row_hash,load_id")} UNION ALL
{_select_violations("change_log", *_CHANGE_CONSTRAINTS, "row_hash,load_id")} UNION ALL
{_select_violations("load_audit", *_AUDIT_CONSTRAINTS, "load_id")}"""

HISTORY_INTEGRITY = f"""
WITH used AS (
    SELECT DISTINCT *
    FROM (SELECT 'movement_history' AS table_name, * FROM movement_history
          UNION ALL BY NAME SELECT 'change_log' AS table_name, * FROM change_log)
    WHERE {IS_VALID_CHANGE}
), events AS (
    SELECT table_name, hash, valid_from, NOT bool_or(ends) AS live
    FROM (SELECT table_name, row_hash AS hash, valid_from, operation = 'DELETE' AS ends FROM used
          UNION ALL SELECT table_name, previous_row_hash, valid_from, true FROM used WHERE operation = 'UPDATE')
    GROUP BY ALL
), assessed AS (
    SELECT *,
           (SELECT arg_max(live, e.valid_from) FROM events e WHERE e.table_name = u.table_name
               AND e.hash = u.row_hash AND e.valid_from < u.valid_from) IS TRUE AS own_live,
           (SELECT arg_max(live, e.valid_from) FROM events e WHERE e.table_name = u.table_name
               AND e.hash = u.previous_row_hash AND e.valid_from < u.valid_from) IS TRUE AS previous_live
    FROM used u
)
SELECT table_name, valid_from AS load_date, count(*) AS records,
       count(*) FILTER (operation <> 'DELETE' AND own_live) AS double_starts,
       count(*) FILTER (operation = 'DELETE' AND NOT own_live) AS orphan_deletes,
       count(*) FILTER (operation = 'UPDATE' AND NOT previous_live) AS dangling_updates
FROM assessed GROUP BY ALL"""

FILE_RECONCILIATION = f"""
WITH {CLEAN_CTE}, {SERIES_CTES}, stored AS (
    SELECT file_name, {DATA_COLUMNS} FROM files JOIN movement_history
      ON operation <> 'DELETE' AND valid_from <= snapshot_date AND coalesce(valid_to > snapshot_date, true)
), matched AS (
    SELECT file_name, {DATA_COLUMNS} FROM clean INTERSECT ALL SELECT * FROM stored
), counted AS (
    SELECT file_name, snapshot_date, row_count AS file_rows,
           (SELECT count(*) FROM stored s WHERE s.file_name = f.file_name) AS store_rows,
           (SELECT count(*) FROM matched m WHERE m.file_name = f.file_name) AS matched_rows
    FROM files f
)
SELECT *, file_rows - matched_rows AS only_in_file, store_rows - matched_rows AS only_in_store,
       only_in_file = 0 AND only_in_store = 0 AS reconciled
FROM counted"""
