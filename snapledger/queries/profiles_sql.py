"""DuckDB SQL for exact data profiling of the raw snapshots."""

from snapledger.queries.inputs_sql import (
    CLEAN_CTE,
    DATA_COLUMNS,
    RAW_COLUMNS,
    unpivot_sections,
    percent,
    normalize_whitespace,
    parse_slash_date,
    parse_year_first_date,
)

ROW_SUMMARY = f"""
SELECT file_name, count(*) AS row_count, count(DISTINCT id_cliente) AS clients,
       row_count - count(DISTINCT row({RAW_COLUMNS})) AS duplicate_rows
FROM snapshot_rows GROUP BY file_name"""

CANDIDATE_KEYS = " UNION ALL ".join(
    f"""
SELECT file_name, 'id_cliente,date{extra_columns}' AS key_columns, count(DISTINCT row(id_cliente, date{extra_columns})) AS distinct_keys,
       count(*) - distinct_keys AS repeated_rows
FROM snapshot_rows GROUP BY file_name"""
    for extra_columns in ("", ",product", ",product,fund", ",product,fund,type")
)

VALUE_COUNTS = """
SELECT column_name, raw_value, count(*) AS row_count FROM snapshot_rows
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (type, fund, product, description, commercial_name))
GROUP BY ALL"""

DATE_PATTERNS = r"""
SELECT regexp_replace(date, '\d', '9', 'g') AS pattern, count(*) AS row_count, min(date) AS example
FROM snapshot_rows GROUP BY pattern"""

DATE_COVERAGE = f"""
WITH {CLEAN_CTE}
SELECT count(*) - count(date) AS unparsed_rows, min(date) AS first_date, max(date) AS last_date FROM clean"""

NULL_COUNTS = """
SELECT file_name, count(*) AS row_count, row_count - count(amount) AS null_amounts,
       row_count - count(description) AS null_descriptions, row_count - count(commercial_name) AS null_entities
FROM snapshot_rows GROUP BY file_name"""

ENTITY_NULL_RATE = f"""
SELECT file_name, product, count(*) AS row_count, row_count - count(commercial_name) AS null_entities,
       {percent("null_entities", "row_count")} AS pct_null
FROM snapshot_rows GROUP BY file_name, product"""

AMOUNT_SIGNS = f"""
WITH {CLEAN_CTE}, signs AS (SELECT file_name, type, if(isnan(raw.amount), NULL, sign(raw.amount)) AS side FROM clean)
SELECT file_name, type, count(*) FILTER (side = -1) AS negative_rows, count(*) FILTER (side = 0) AS zero_rows,
       count(*) FILTER (side = 1) AS positive_rows, count(*) - count(side) AS null_rows
FROM signs GROUP BY ALL"""

DESCRIPTION_BY_TYPE = f"""
WITH {CLEAN_CTE}
SELECT file_name, raw.description AS description, count(*) FILTER (type = 'entrada') AS entrada,
       count(*) FILTER (type = 'salida') AS salida, count(*) - count(type) AS unmapped
FROM clean GROUP BY file_name, raw.description"""

PROFILE_REPORT = unpivot_sections(
    profile_row_summary=(ROW_SUMMARY, "file_name"),
    profile_candidate_keys=(CANDIDATE_KEYS, "file_name", "key_columns"),
    profile_value_counts=(VALUE_COUNTS, "column_name", "raw_value"),
    profile_date_patterns=(DATE_PATTERNS, "pattern"),
    profile_date_coverage=(DATE_COVERAGE,),
    profile_null_counts=(NULL_COUNTS, "file_name"),
    profile_entity_null_rate=(ENTITY_NULL_RATE, "file_name", "product"),
    profile_amount_signs=(AMOUNT_SIGNS, "file_name", "type"),
    profile_description_by_type=(DESCRIPTION_BY_TYPE, "file_name", "description"),
)

DATE_ORDER_EVIDENCE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, min(first_day) AS range_start, min(last_day) AS range_end,
       count(parts) AS slash_rows, max(parts[1]) AS max_first, max(parts[2]) AS max_second,
       count(*) FILTER ({parse_slash_date("date")} BETWEEN first_day AND last_day) AS day_first_rows,
       count(*) FILTER ({parse_slash_date("date", "%m/%d/%Y")} BETWEEN first_day AND last_day) AS month_first_rows,
       ['month_first', 'undecided', 'day_first'][sign(day_first_rows - month_first_rows) + 2] AS verdict
FROM (SELECT date, min({parse_year_first_date("date")}) OVER () AS first_day, max({parse_year_first_date("date")}) OVER () AS last_day,
             CASE WHEN regexp_full_match({normalize_whitespace("date")}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                  THEN string_split(trim(date), '/')::BIGINT[] END AS parts
      FROM {table})"""
    for table in ("snapshot_rows", "manual_extract", "legacy_extract")
)

CARDINALITIES = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"""
SELECT '{raw_column}' AS column_name, count(DISTINCT raw.{raw_column}) AS raw_distinct, count(DISTINCT {clean_column}) AS clean_distinct
FROM clean"""
    for raw_column, clean_column in zip(
        RAW_COLUMNS.split(", "), DATA_COLUMNS.split(", ")
    )
)

ENTITY_DEPENDENCY = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(f"""
SELECT file_name, '{column}' AS determinant, entity_count, count(*) AS group_count,
       sum(gaps)::BIGINT AS rows_without_entity
FROM (SELECT file_name, count(DISTINCT commercial_name) AS entity_count, count(*) - count(commercial_name) AS gaps
      FROM clean WHERE {column} IS NOT NULL GROUP BY file_name, {column})
GROUP BY file_name, entity_count""" for column in ("product", "client_id"))

MINIMAL_KEYS = f"""
WITH {CLEAN_CTE}, qualifying AS (
    SELECT left_out, sum(copies - 1)::BIGINT AS repeated_rows
    FROM (SELECT grouping({DATA_COLUMNS}) AS left_out, count(*) AS copies
          FROM clean GROUP BY file_name, CUBE ({DATA_COLUMNS}))
    WHERE left_out < 255 GROUP BY left_out HAVING 20 * sum(copies - 1) <= sum(copies)
), minimal AS (
    SELECT [string_split('{DATA_COLUMNS}', ', ')[i] FOR i IN range(1, 9) IF left_out & (256 >> i) = 0] AS names, *
    FROM qualifying q
    WHERE NOT EXISTS (FROM qualifying s WHERE s.left_out > q.left_out AND s.left_out & q.left_out = q.left_out)
)
SELECT array_to_string(names, ',') AS key_columns, len(names) AS key_size, repeated_rows FROM minimal"""
