"""DuckDB reference SQL for reading and rebuilding the history and tracing record lineage."""

from snapledger.queries.inputs_sql import DATA_COLUMNS, HISTORY_CTES, IS_VALID_CHANGE

LOAD_FOOTPRINTS = f"""
WITH {HISTORY_CTES}
SELECT load_id, snapshot_date, file_name, status,
       (SELECT count(*) FROM history h WHERE h.load_id = a.load_id) AS history_rows,
       (SELECT count(*) FROM live WHERE valid_from = snapshot_date AND status = 'SUCCESS') AS current_rows,
       NULL::BIGINT AS failed_rules
FROM load_audit a"""

VALIDITY_PERIODS = f"""
WITH usable AS (SELECT DISTINCT * EXCLUDE (logged_at) FROM change_log WHERE {IS_VALID_CHANGE})
SELECT row_hash, previous_row_hash, operation, {DATA_COLUMNS}, valid_from,
       least((SELECT min(n.valid_from) FROM usable n WHERE n.valid_from > u.valid_from AND n.row_hash = u.row_hash),
             (SELECT min(n.valid_from) FROM usable n WHERE n.valid_from > u.valid_from
                 AND n.operation = 'UPDATE' AND n.previous_row_hash = u.row_hash)) AS valid_to,
       load_id
FROM usable u"""

CURRENT_ROWS = (
    f"WITH {HISTORY_CTES} SELECT row_hash, {DATA_COLUMNS}, valid_from FROM live"
)

STATES_AS_OF = f"""
SELECT as_of_date, row_hash, {DATA_COLUMNS}, valid_from
FROM (VALUES (DATE '2024-02-25'), (DATE '2024-02-29')) asked(as_of_date)
JOIN movement_history ON operation <> 'DELETE' AND valid_from <= as_of_date AND coalesce(valid_to > as_of_date, true)"""

STATE_CHANGES = f"""
WITH asked AS ({STATES_AS_OF})
SELECT if(as_of_date = DATE '2024-02-29', 'appeared', 'vanished') AS side, * EXCLUDE (as_of_date) FROM asked a
WHERE NOT EXISTS (FROM asked b WHERE b.row_hash = a.row_hash AND b.as_of_date <> a.as_of_date)"""

REAPPEARANCES = f"""
WITH {HISTORY_CTES}
SELECT d.row_hash, d.valid_from AS deleted_on, min(v.valid_from) AS returned_on,
       arg_min(v.operation, v.valid_from) AS returned_as, min(v.valid_from) - d.valid_from AS days_absent,
       d.client_id, d.date, d.amount
FROM history d JOIN versions v ON v.row_hash = d.row_hash AND v.valid_from > d.valid_from
WHERE d.operation = 'DELETE'
GROUP BY d.row_hash, d.valid_from, d.client_id, d.date, d.amount"""

CORRECTION_CHAINS = f"""
WITH RECURSIVE {HISTORY_CTES}, walk AS (
    SELECT row_hash, valid_from, amount, valid_to, row_hash AS origin_row_hash, valid_from AS origin_valid_from,
           amount AS origin_amount, 0::BIGINT AS depth
    FROM versions
    UNION ALL
    SELECT w.row_hash, w.valid_from, w.amount, w.valid_to, c.previous_row_hash, c.old_valid_from,
           c.old_amount, depth + 1
    FROM walk w JOIN corrections c ON c.row_hash = origin_row_hash AND c.valid_from = origin_valid_from
)
SELECT row_hash, valid_from, origin_row_hash, origin_valid_from, depth,
       (amount::DECIMAL(19, 2) - origin_amount)::DECIMAL(19, 2) AS amount_drift, valid_to IS NULL AS is_current
FROM walk QUALIFY depth = max(depth) OVER (PARTITION BY row_hash, valid_from)"""

AMOUNT_FILL_DELAYS = f"""
WITH RECURSIVE {HISTORY_CTES}, walk AS (
    SELECT row_hash, valid_from AS filled_on, client_id, amount, previous_row_hash AS reached, old_valid_from AS since
    FROM corrections WHERE amount IS NOT NULL AND old_amount IS NULL
    UNION ALL
    SELECT w.row_hash, filled_on, w.client_id, w.amount, c.previous_row_hash, c.old_valid_from
    FROM walk w JOIN corrections c ON c.row_hash = reached AND c.valid_from = since AND c.old_amount IS NULL
)
SELECT row_hash, filled_on, client_id, amount, min(since) AS missing_since, count(*) AS null_versions,
       filled_on - min(since) AS days_missing
FROM walk GROUP BY row_hash, filled_on, client_id, amount"""

KEY_EDITS = """
WITH keyed AS (
    SELECT *, [date::VARCHAR, product, fund, type] AS parts FROM movement_history WHERE amount <> 0
), candidates AS (
    SELECT valid_from, o.row_hash AS old_row_hash, n.row_hash AS new_row_hash, client_id, amount,
           o.parts AS old_parts, n.parts AS new_parts,
           [i FOR i IN [1, 2, 3, 4] IF o.parts[i] IS DISTINCT FROM n.parts[i]] AS edits
    FROM keyed o JOIN keyed n USING (valid_from, client_id, amount)
    WHERE o.operation = 'DELETE' AND n.operation = 'INSERT'
      AND o.description IS NOT DISTINCT FROM n.description
      AND o.commercial_name IS NOT DISTINCT FROM n.commercial_name
)
SELECT valid_from AS load_date, old_row_hash, new_row_hash, client_id, amount,
       ['date', 'product', 'fund', 'type'][edits[1]] AS edited_column,
       old_parts[edits[1]] AS old_value, new_parts[edits[1]] AS new_value
FROM candidates WHERE len(edits) = 1
QUALIFY count(*) OVER (PARTITION BY valid_from, old_row_hash) = 1
    AND count(*) OVER (PARTITION BY valid_from, new_row_hash) = 1"""
