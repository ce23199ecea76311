"""DuckDB SQL for the expected store contents after each load job."""

from snapledger.queries.changes_sql import CHANGES_CTES
from snapledger.queries.inputs_sql import (
    BUSINESS_KEY,
    CLEAN_CTE,
    DATA_COLUMNS,
    IS_SNAPSHOT,
    PENDING_CTE,
    QUARANTINE_REASONS,
    RULE_OUTCOME_COLUMNS,
    RULE_RESULTS_CTE,
    select_churn_rates,
    select_hashed,
    unpivot_sections,
    select_rate_drift,
    select_row_rule_results,
)

_UP_TO_FIRST_REJECTED = """
    SELECT *, errors = '' AS accepted FROM assessed
    WHERE load_order <= ALL (SELECT load_order FROM assessed WHERE errors <> '')"""
_FIRST_DATED_ATTEMPT = "SELECT *, true AS accepted FROM assessed WHERE load_order = 1 AND snapshot_date IS NOT NULL"


def _build_ingest_ctes(
    attempts_sql: str = _UP_TO_FIRST_REJECTED,
    loadable: str = "true",
    skipped_ids: int = 0,
) -> str:
    """Build the CTEs for one ingest run, including ``attempts``, ``recorded`` (changes) and ``final`` (history)."""
    return f"""
{CLEAN_CTE}, {PENDING_CTE}, staged AS ({select_hashed(f"(SELECT * FROM clean WHERE {loadable})")}), tallied AS (
    SELECT p.*, load_order + {skipped_ids} + (SELECT coalesce(max(load_id), 0) FROM load_audit) AS load_id,
           greatest((SELECT max(snapshot_date) FROM load_audit WHERE status = 'SUCCESS'),
                    lag(snapshot_date) OVER (ORDER BY load_order)) AS last_loaded,
           coalesce(row_count, 0) AS row_count, unfit, no_client, no_date, no_type
    FROM pending p LEFT JOIN (
        SELECT file_name, count(*) AS row_count, bool_or(amount_unfit) AS unfit,
               bool_or(client_id IS NULL) AS no_client, bool_or(date IS NULL) AS no_date,
               bool_or(type IS NULL) AS no_type
        FROM staged GROUP BY file_name
    ) USING (file_name)
), assessed AS (
    SELECT *, last_loaded IS NOT NULL AND coalesce(snapshot_date <= last_loaded, true) AS stale,
           if(unfit, 'amount_unfit', concat_ws(',',
              if(no_client, 'client_id_not_null', NULL), if(no_date, 'date_parsed', NULL),
              if(row_count = 0, 'file_not_empty', NULL), if(stale, 'snapshot_after_last_load', NULL),
              if(no_type, 'type_mapped', NULL))) AS errors
    FROM tallied
), attempts AS ({attempts_sql}
), opening AS (
    SELECT 0 AS step, row_hash, {DATA_COLUMNS} FROM movement_history
    WHERE valid_to IS NULL AND operation <> 'DELETE'
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY row_hash)
), delivered AS (
    SELECT load_order AS step, row_hash, {DATA_COLUMNS},
           row_hash IN (SELECT row_hash FROM opening)
           AND row_number() OVER (PARTITION BY row_hash ORDER BY load_order) = load_order AS as_stored
    FROM attempts JOIN staged USING (file_name) WHERE accepted
), held AS (
    FROM opening
    UNION ALL SELECT d.step, o.* EXCLUDE (step) FROM delivered d JOIN opening o USING (row_hash) WHERE as_stored
    UNION ALL SELECT * EXCLUDE (as_stored) FROM delivered WHERE NOT as_stored
), changed AS (
    SELECT load_id, snapshot_date, step = load_order AS appeared, row_hash, {DATA_COLUMNS}
    FROM attempts JOIN held ON step IN (load_order, load_order - 1) WHERE accepted
    QUALIFY count(*) OVER (PARTITION BY load_id, row_hash) = 1
), alone AS (
    SELECT * FROM changed QUALIFY count(*) OVER (PARTITION BY load_id, appeared, {BUSINESS_KEY}) = 1
), partners AS (
    SELECT load_id, a.row_hash, b.row_hash AS partner
    FROM alone a JOIN alone b USING (load_id, {BUSINESS_KEY}) WHERE a.appeared <> b.appeared
), recorded AS (
    SELECT row_hash, partner AS previous_row_hash,
           CASE WHEN NOT appeared THEN 'DELETE' WHEN partner IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS operation,
           {DATA_COLUMNS}, snapshot_date AS valid_from,
           (SELECT min(n.snapshot_date) FROM changed n
            WHERE n.row_hash = c.row_hash AND n.load_id > c.load_id) AS valid_to,
           load_id
    FROM changed c LEFT JOIN partners USING (load_id, row_hash) WHERE appeared OR partner IS NULL
), final AS (
    SELECT * REPLACE (
        coalesce(valid_to, (SELECT min(snapshot_date) FROM changed c WHERE c.row_hash = h.row_hash)) AS valid_to)
    FROM movement_history h
    UNION ALL BY NAME SELECT * FROM recorded
), final_current AS (
    SELECT row_hash, {DATA_COLUMNS}, valid_from FROM final WHERE valid_to IS NULL AND operation <> 'DELETE'
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY row_hash)
), counts AS (
    SELECT load_id, (SELECT count(*) FROM clean c WHERE c.file_name = a.file_name) AS rows_read,
           count(*) FILTER (operation = 'INSERT') AS rows_inserted,
           count(*) FILTER (operation = 'UPDATE') AS rows_updated,
           count(*) FILTER (operation = 'DELETE') AS rows_deleted,
           row_count - rows_inserted - rows_updated AS rows_unchanged
    FROM attempts a LEFT JOIN recorded USING (load_id) WHERE accepted GROUP BY load_id, file_name, row_count
)"""


INGEST_AUDIT = f"""
WITH {_build_ingest_ctes()}
SELECT load_id, file_name, file_checksum, snapshot_date, if(accepted, 'SUCCESS', 'FAILED') AS status,
       rows_read, rows_inserted, rows_updated, rows_deleted, rows_unchanged,
       'rules broken: ' || nullif(errors, '') AS error_message
FROM attempts LEFT JOIN counts USING (load_id)"""

QUARANTINE_AUDIT = f"""
WITH {_build_ingest_ctes(loadable=f"{QUARANTINE_REASONS} IS NULL")}
SELECT load_id, file_name, snapshot_date, if(accepted, 'SUCCESS', 'FAILED') AS status, rows_read,
       rows_read - row_count AS rows_quarantined, rows_inserted, rows_updated, rows_deleted, rows_unchanged
FROM attempts LEFT JOIN counts USING (load_id)"""

CURRENT_FROM_EMPTY_STORE = f"""
WITH no_history AS (FROM movement_history LIMIT 0), no_audit AS (FROM load_audit LIMIT 0)
SELECT * FROM (
    WITH movement_history AS (FROM no_history), load_audit AS (FROM no_audit), {_build_ingest_ctes()}
    SELECT * FROM final_current
)"""

_RECORDED_RESULTS = f"""
SELECT *, {RULE_OUTCOME_COLUMNS} FROM (
    SELECT load_id, snapshot_date, r.* FROM validated JOIN rule_results r USING (file_name)
    UNION ALL
    SELECT load_id, snapshot_date, file_name, unnest(['file_not_empty', 'snapshot_after_last_load']), 'ERROR',
           unnest([row_count = 0, stale])::BIGINT, 1
    FROM validated
)"""

QUALITY_AFTER_RERUN = f"""
WITH {_build_ingest_ctes()}, {RULE_RESULTS_CTE}, validated AS (
    SELECT * FROM (FROM attempts UNION ALL SELECT * REPLACE (load_id + 1 AS load_id) FROM attempts WHERE NOT accepted)
    WHERE errors <> 'amount_unfit'
)
SELECT * EXCLUDE (snapshot_date) FROM ({_RECORDED_RESULTS})"""

HISTORY_AFTER_RESTART = f"WITH {_build_ingest_ctes(skipped_ids=1)} SELECT * FROM final"

CLOSING_REPORT = f"WITH {_build_ingest_ctes()} " + " UNION ALL ".join(
    f"""
SELECT '{column or "total"}' AS dimension, {column or "NULL::VARCHAR"} AS value,
       greatest((SELECT max(snapshot_date) FROM attempts WHERE accepted),
                (SELECT max(snapshot_date) FROM load_audit WHERE status = 'SUCCESS')) AS snapshot_date,
       count(*) AS row_count, count(*) - count(amount) AS missing_amounts,
       sum(if(type = 'entrada', amount, NULL)) AS inflow, sum(if(type = 'salida', amount, NULL)) AS outflow,
       sum(if(type = 'entrada', amount, -amount)) AS net
FROM final_current GROUP BY ({column})"""
    for column in ("", "product", "fund", "commercial_name")
)

RUN_LOG = f"""
WITH {_build_ingest_ctes()}, earlier AS (
    SELECT file_checksum, min(load_id) AS load_id, arg_min(file_name, load_id) AS file_name
    FROM load_audit WHERE status = 'SUCCESS' GROUP BY file_checksum
)
SELECT f.file_name,
       CASE WHEN NOT fits THEN 'ignored' WHEN e.load_id IS NOT NULL THEN 'already_loaded'
            WHEN p.file_name <> f.file_name THEN 'duplicate'
            WHEN a.accepted THEN 'loaded' WHEN NOT a.accepted THEN 'rejected' ELSE 'waiting' END AS outcome,
       coalesce(e.load_id, a.load_id) AS load_id, coalesce(e.file_name, nullif(p.file_name, f.file_name)) AS same_as,
       nullif(a.errors, '') AS errors
FROM (SELECT *, {IS_SNAPSHOT} AS fits FROM snapshot_files) f
LEFT JOIN earlier e ON fits AND e.file_checksum = f.file_checksum
LEFT JOIN pending p ON fits AND p.file_checksum = f.file_checksum
LEFT JOIN attempts a ON a.file_name = f.file_name"""

# Recompute each stored load's counts and rule results from the history as of its snapshot date.
_RECOVERED_CTES = f"""
stored_loads AS (
    FROM load_audit WHERE status = 'SUCCESS' AND snapshot_date IS NOT NULL
), stored_states AS (
    SELECT l.load_id, {DATA_COLUMNS} FROM stored_loads l JOIN movement_history
    ON operation <> 'DELETE' AND valid_from <= snapshot_date AND coalesce(valid_to > snapshot_date, true)
), stored_counts AS (
    SELECT load_id, snapshot_date, rows_read,
           count(*) FILTER (operation = 'INSERT') AS rows_inserted,
           count(*) FILTER (operation = 'UPDATE') AS rows_updated,
           count(*) FILTER (operation = 'DELETE') AS rows_deleted,
           rows_read - rows_inserted - rows_updated AS rows_unchanged
    FROM (SELECT *, (SELECT count(*) FROM stored_states s WHERE s.load_id = l.load_id) AS rows_read FROM stored_loads l)
    LEFT JOIN movement_history USING (load_id) GROUP BY load_id, snapshot_date, rows_read
), stored_results AS (
    SELECT *, {RULE_OUTCOME_COLUMNS} FROM (
        {select_row_rule_results("stored_states", "load_id")}
        UNION ALL SELECT load_id, 'file_not_empty', 'ERROR', (rows_read = 0)::BIGINT, 1 FROM stored_counts
        UNION ALL
        SELECT load_id, 'snapshot_after_last_load', 'ERROR',
               (EXISTS (FROM stored_loads e
                        WHERE e.load_id < l.load_id AND e.snapshot_date >= l.snapshot_date))::BIGINT, 1
        FROM stored_loads l)
)"""

RECOVERED_RECORDS = f"WITH {_RECOVERED_CTES} SELECT * FROM stored_counts JOIN stored_results USING (load_id)"

MONITORING_REPORT = f"""
WITH {_build_ingest_ctes()}, {RULE_RESULTS_CTE}, {_RECOVERED_CTES}, validated AS (FROM attempts WHERE accepted), watched AS (
    SELECT load_id, snapshot_date, file_name FROM (FROM stored_loads UNION ALL BY NAME FROM validated)
    QUALIFY load_id = max(load_id) OVER (PARTITION BY snapshot_date)
), load_counts AS (
    SELECT w.snapshot_date AS load_date, rows_read - rows_inserted + rows_deleted AS previous_rows,
           rows_inserted AS inserted, rows_updated AS corrected, rows_deleted AS deleted
    FROM watched w JOIN (FROM counts UNION ALL BY NAME FROM stored_counts) USING (load_id)
), load_results AS (
    SELECT w.*, rule_name, severity, failed_pct
    FROM watched w JOIN ({_RECORDED_RESULTS} UNION ALL BY NAME FROM stored_results) USING (load_id)
)""" + unpivot_sections(
    load_churn=(select_churn_rates("load_counts"), "load_date"),
    rule_failures=(select_rate_drift("load_results"), "rule_name", "snapshot_date"),
)

HISTORY_AFTER_ROLLBACK = f"""
WITH kept_history AS (
    SELECT * REPLACE (if(valid_to > '2024-02-28', NULL, valid_to) AS valid_to)
    FROM movement_history WHERE valid_from <= '2024-02-28'
), kept_audit AS (
    SELECT * REPLACE (if(status = 'SUCCESS' AND snapshot_date > '2024-02-28', 'FAILED', status) AS status)
    FROM load_audit
)
SELECT * FROM (
    WITH movement_history AS (FROM kept_history), load_audit AS (FROM kept_audit), {_build_ingest_ctes()}
    SELECT * FROM final
)"""

MIGRATED_HISTORY = f"""
WITH loads AS (
    SELECT valid_from AS load_date, max(load_id) AS load_id, row_number() OVER (ORDER BY valid_from) AS step
    FROM movement_history GROUP BY valid_from
), states AS (
    SELECT step AS file_name, false AS amount_unfit,
           h.* REPLACE (lower(product) AS product, lower(commercial_name) AS commercial_name)
    FROM loads JOIN movement_history h
    ON operation <> 'DELETE' AND valid_from <= load_date AND coalesce(valid_to > load_date, true)
), changed AS (
    SELECT load_id, load_date, file_name = step AS appeared, row_hash, {DATA_COLUMNS}
    FROM loads JOIN (SELECT * EXCLUDE (load_id) FROM ({select_hashed("(SELECT * EXCLUDE (row_hash) FROM states)")}))
    ON file_name IN (step, step - 1)
    QUALIFY count(*) OVER (PARTITION BY step, row_hash) = 1
), alone AS (
    SELECT * FROM changed QUALIFY count(*) OVER (PARTITION BY load_date, appeared, {BUSINESS_KEY}) = 1
), partners AS (
    SELECT load_date, a.row_hash, b.row_hash AS partner
    FROM alone a JOIN alone b USING (load_date, {BUSINESS_KEY}) WHERE a.appeared <> b.appeared
)
SELECT row_hash, partner AS previous_row_hash,
       CASE WHEN NOT appeared THEN 'DELETE' WHEN partner IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       {DATA_COLUMNS}, load_date AS valid_from,
       (SELECT min(n.load_date) FROM changed n WHERE n.row_hash = c.row_hash AND n.load_date > c.load_date) AS valid_to,
       load_id
FROM changed c LEFT JOIN partners USING (load_date, row_hash) WHERE appeared OR partner IS NULL"""

MERGED_HISTORY = f"WITH {_build_ingest_ctes(_FIRST_DATED_ATTEMPT)} SELECT * FROM final"

UPSERTED_CURRENT = (
    f"WITH {_build_ingest_ctes(_FIRST_DATED_ATTEMPT)} SELECT * FROM final_current"
)

REBUILT_HISTORY = f"""
WITH {CHANGES_CTES}
SELECT d.row_hash, p.old_row_hash AS previous_row_hash,
       CASE WHEN side = 'vanished' THEN 'DELETE' WHEN old_row_hash IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS operation,
       d.* EXCLUDE (side, snapshot_date, row_hash), d.snapshot_date AS valid_from,
       (SELECT min(n.snapshot_date) FROM diff n
        WHERE n.row_hash = d.row_hash AND n.snapshot_date > d.snapshot_date) AS valid_to,
       series_no AS load_id
FROM diff d JOIN series USING (snapshot_date)
LEFT JOIN pairs p ON p.snapshot_date = d.snapshot_date AND p.new_row_hash = d.row_hash
WHERE NOT EXISTS (FROM pairs c WHERE c.snapshot_date = d.snapshot_date AND c.old_row_hash = d.row_hash)"""
