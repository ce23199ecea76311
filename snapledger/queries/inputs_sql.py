"""Shared DuckDB SQL fragments for cleaning, row hashing, the snapshot series and point-in-time history states.

These reference implementations favor clarity and are not optimized for scale.
"""

RAW_COLUMNS = (
    "id_cliente, date, product, type, fund, amount, description, commercial_name"
)
DATA_COLUMNS = (
    "client_id, date, product, type, fund, amount, description, commercial_name"
)
BUSINESS_KEY = "client_id, date, product, fund, type"
IS_SNAPSHOT = (
    "starts_with(file_name, 'movimientos_dia_') AND ends_with(file_name, '.parquet')"
)
IS_INVALID_AMOUNT = "coalesce(NOT isfinite(amount) OR abs(amount) >= 1e16, false)"


def normalize_whitespace(column: str) -> str:
    """Return SQL that trims spaces, converts empty strings to null and collapses whitespace."""
    return rf"regexp_replace(nullif(trim({column}, ' '), ''), '[ \t\r\n\f]+', ' ', 'g')"


def day(column: str, pattern: str, date_format: str) -> str:
    """Return SQL that parses a date, yielding null unless the text matches ``pattern`` and is a valid date."""
    return f"""CASE WHEN regexp_full_match({normalize_whitespace(column)}, '{pattern}') AND NOT contains({column}, '0000')
                    THEN try_strptime({normalize_whitespace(column)}, '{date_format}')::DATE END"""


def parse_year_first_date(column: str) -> str:
    """Return SQL that parses a year-month-day date."""
    return day(column, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d")


def parse_slash_date(column: str, date_format: str = "%d/%m/%Y") -> str:
    """Return SQL that parses a slash-separated date with the year last."""
    return day(column, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", date_format)


def normalize_movement_type(column: str) -> str:
    """Return SQL that maps a movement type to its canonical name, or null if unrecognized."""
    normalized = f"lower({normalize_whitespace(column)})"
    return f"CASE WHEN {normalized} IN ('entrada', 'in') THEN 'entrada' WHEN {normalized} IN ('salida', 'out') THEN 'salida' END"


def select_cleaned(
    source: str, passthrough_columns: str, slash_date_format: str = "%d/%m/%Y"
) -> str:
    """Build a query that selects the cleaned rows of a raw table."""
    return f"""
    SELECT {passthrough_columns}, {normalize_whitespace("id_cliente")} AS client_id,
           coalesce({parse_year_first_date("r.date")}, {parse_slash_date("r.date", slash_date_format)}) AS date,
           {normalize_whitespace("product")} AS product, {normalize_movement_type("type")} AS type, lower({normalize_whitespace("fund")}) AS fund,
           CASE WHEN NOT {IS_INVALID_AMOUNT} THEN round(amount::VARCHAR::DECIMAL(38, 21), 2) END::DECIMAL(18, 2) AS amount,
           {normalize_whitespace("description")} AS description, {normalize_whitespace("commercial_name")} AS commercial_name,
           {IS_INVALID_AMOUNT} AS amount_unfit
    FROM {source} r"""


def select_hashed(source: str) -> str:
    """Build a query that adds ``content_hash``, a per-file ``copy_no`` and ``row_hash`` to cleaned rows."""
    json_values = {
        name: f"to_json({name})::VARCHAR" for name in DATA_COLUMNS.split(", ")
    } | {"amount": "amount::VARCHAR"}
    json_fields = " || ',' || ".join(
        f"""'"{name}":' || coalesce({value}, 'null')"""
        for name, value in json_values.items()
    )
    return f"""
    SELECT *, if(copy_no > 1, md5(concat(content_hash, '#', copy_no)), content_hash) AS row_hash
    FROM (SELECT *, md5('{{' || {json_fields} || '}}') AS content_hash,
                 row_number() OVER (PARTITION BY file_name, {DATA_COLUMNS} ORDER BY amount_unfit) AS copy_no
          FROM {source})"""


def ratio(numerator: str, denominator: str, digits: int, places: int) -> str:
    """Return SQL for a ratio in integer arithmetic, rounded half away from zero. Division by zero yields null."""
    numerator = f"({numerator})::HUGEINT"
    denominator = f"nullif(({denominator})::HUGEINT, 0)"
    unscaled_value = f"sign({numerator}) * ((2 * {10**places} * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-places})::DECIMAL({digits}, {places})"


def percent(part: str, total: str, digits: int = 4, places: int = 1) -> str:
    """Return SQL for ``part`` as a percentage of ``total``."""
    return ratio(f"100 * ({part})", total, digits, places)


def to_billions(amount: str, places: int) -> str:
    """Return SQL that converts an amount to billions."""
    return ratio(f"({amount}) * 100", str(10**11), 20, places)


def select_churn_rates(load_counts: str) -> str:
    """Build a query that adds churn percentages and an alert flag to per-load counts."""
    return f"""
SELECT *, coalesce(greatest(abs(pct_corrected - lag(pct_corrected) OVER by_date),
                            abs(pct_deleted - lag(pct_deleted) OVER by_date)) >= 5, false) AS alert
FROM (SELECT *, {percent("previous_rows - corrected - deleted", "previous_rows", 20)} AS pct_unchanged,
             {percent("corrected", "previous_rows", 20)} AS pct_corrected,
             {percent("deleted", "previous_rows", 20)} AS pct_deleted
      FROM {load_counts})
WINDOW by_date AS (ORDER BY load_date)"""


def select_rate_drift(rule_results: str) -> str:
    """Build a query for each rule's failure rate drift between snapshots, with an alert flag."""
    return f"""
SELECT snapshot_date, file_name, rule_name, severity, failed_pct, previous_pct,
       (failed_pct - previous_pct)::DECIMAL(5, 2) AS change_points,
       coalesce(severity = 'WARNING' AND abs(change_points) >= 2, false) AS alert
FROM (SELECT *, lag(failed_pct) OVER (PARTITION BY rule_name ORDER BY snapshot_date) AS previous_pct FROM {rule_results})"""


def select_row_rule_results(source: str, by: str = "file_name") -> str:
    """Build a query that counts failed and total rows for each row-level rule, per group of cleaned rows."""
    return f"""
    SELECT {by}, rule_name,
           if(rule_name IN ('client_id_not_null', 'date_parsed', 'type_mapped'), 'ERROR', 'WARNING') AS severity,
           failed_rows, total_rows
    FROM (SELECT {by}, count(*) AS total_rows,
                 count(*) - count(client_id) AS client_id_not_null,
                 count(*) - count(date) AS date_parsed,
                 count(*) - count(type) AS type_mapped,
                 count(*) - count(product) AS product_not_null,
                 count(*) - count(fund) AS fund_not_null,
                 count(*) - count(amount) AS amount_not_null,
                 count(*) FILTER (amount < 0) AS amount_not_negative,
                 count(*) FILTER (amount = 0) AS amount_not_zero,
                 count(*) - count(description) AS description_not_null,
                 count(*) - count(commercial_name) AS commercial_name_not_null
          FROM {source} GROUP BY {by})
    UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE ({by}, total_rows))))"""


def unpivot_sections(**sections: tuple[str, ...]) -> str:
    """Unpivot and union several queries into one row per value, cast to text. Each is ``(query, *key_columns)``."""

    def unpivot_section(name: str, query: str, *key_columns: str) -> str:
        key_1, key_2, *_ = *key_columns, "NULL", "NULL"
        return f"""
SELECT section, {key_1} AS key_1, {key_2} AS key_2, measure, value
FROM (SELECT '{name}' AS section, COLUMNS(*)::VARCHAR FROM ({query}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE ({", ".join(["section", *key_columns])}))))"""

    return " UNION ALL ".join(
        unpivot_section(name, *section) for name, section in sections.items()
    )


CLEAN_CTE = f"clean AS ({select_cleaned('snapshot_rows', 'file_name, r AS raw')})"
HASHED_CTE = f"hashed AS ({select_hashed('clean')})"

SERIES_CTES = """
files AS (
    SELECT file_name, count(*) AS row_count, count(*) - count(date) AS undated_rows,
           min(date) AS first_date, max(date) AS snapshot_date
    FROM clean GROUP BY file_name
), series AS (
    SELECT *, row_number() OVER by_date AS series_no, lag(file_name) OVER by_date AS previous_file
    FROM (SELECT min(file_name) AS file_name, snapshot_date FROM files WHERE snapshot_date IS NOT NULL GROUP BY 2)
    WINDOW by_date AS (ORDER BY snapshot_date)
)"""

PENDING_CTE = f"""
pending AS (
    SELECT file_name, file_checksum, snapshot_date,
           row_number() OVER (ORDER BY snapshot_date NULLS LAST, file_name) AS load_order
    FROM (SELECT min(file_name) AS file_name, file_checksum FROM snapshot_files
          WHERE {IS_SNAPSHOT}
            AND file_checksum NOT IN (SELECT file_checksum FROM load_audit WHERE status = 'SUCCESS')
          GROUP BY file_checksum)
    LEFT JOIN (SELECT file_name, max(date) AS snapshot_date FROM clean GROUP BY 1) USING (file_name)
)"""

RULE_RESULTS_CTE = f"rule_results AS ({select_row_rule_results('clean')})"
RULE_OUTCOME_COLUMNS = f"{percent('failed_rows', 'total_rows', 5, 2)} AS failed_pct, failed_rows = 0 AS passed"

QUARANTINE_REASONS = """nullif(concat_ws(',', if(amount_unfit, 'amount_unfit', NULL),
    if(client_id IS NULL, 'client_id_not_null', NULL), if(clean.date IS NULL, 'date_parsed', NULL),
    if(clean.type IS NULL, 'type_mapped', NULL)), '')"""

IS_VALID_CHANGE = """valid_from IS NOT NULL AND operation IN ('INSERT', 'UPDATE', 'DELETE')
    AND load_id IN (SELECT load_id FROM load_audit WHERE status = 'SUCCESS')"""

HISTORY_CTES = """
history AS (
    SELECT *, if(type = 'entrada', amount, -amount) AS net FROM movement_history
), versions AS (
    SELECT * FROM history WHERE operation <> 'DELETE'
), live AS (
    SELECT * FROM versions WHERE valid_to IS NULL
), loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_date
    FROM (SELECT DISTINCT valid_from AS load_date FROM history)
), states AS (
    SELECT * FROM loads JOIN versions ON valid_from <= load_date AND coalesce(valid_to > load_date, true)
), previous_states AS (
    SELECT * FROM loads JOIN versions ON valid_from <= previous_date AND coalesce(valid_to > previous_date, true)
), added AS (
    SELECT * FROM loads JOIN history ON valid_from = load_date WHERE previous_date IS NOT NULL
), fates AS (
    SELECT *, CASE WHEN EXISTS (FROM history h WHERE h.operation = 'UPDATE' AND h.valid_from = s.load_date
                                                 AND h.previous_row_hash = s.row_hash) THEN 'corrected'
                   WHEN EXISTS (FROM history h WHERE h.operation = 'DELETE' AND h.valid_from = s.load_date
                                                 AND h.row_hash = s.row_hash) THEN 'deleted'
                   ELSE 'unchanged' END AS fate
    FROM previous_states s
), corrections AS (
    SELECT n.*, o.valid_from AS old_valid_from, o.amount AS old_amount, o.net AS old_net,
           o.description AS old_description, o.commercial_name AS old_commercial_name
    FROM history n JOIN versions o ON n.previous_row_hash = o.row_hash AND o.valid_from < n.valid_from
    WHERE n.operation = 'UPDATE'
    QUALIFY o.valid_from = max(o.valid_from) OVER (PARTITION BY n.row_hash, n.valid_from)
)"""
