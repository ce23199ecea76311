"""DuckDB SQL for the corpus queries whose results can be stated exactly.

These say what each result is in the most direct way, with no thought for scale. A query may return further columns
after those of its statement.
"""

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)"""
_TEXT_EXPR = "coalesce(text, '')"
_LOWERCASE_TEXT_EXPR = f"translate({_TEXT_EXPR}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_REACHABILITY_CTE = """reach(id, other) AS (
    SELECT id, id FROM nodes UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

SECRET_COUNTS = f"""
SELECT doc_id,
       len([value FOR value IN regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_SECRET_ASSIGNMENT_PATTERN}', 2) IF len(value) >= 8]) AS n_assign,
       len([value FOR value IN regexp_extract_all({_TEXT_EXPR}, 'AKIA[A-Z0-9]+') IF len(value) >= 16]) AS n_access,
       len([value FOR value IN regexp_extract_all({_TEXT_EXPR}, '[0-9a-f]+') IF len(value) >= 32]) AS n_hex
FROM documents"""

EXACT_DUPLICATES = f"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, len({_TEXT_EXPR}) AS code_points, regexp_replace({_TEXT_EXPR}, '{_WHITESPACE_PATTERN}', '', 'g') AS content
      FROM documents)"""

SOURCE_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all({_TEXT_EXPR}, '{_WORD_PATTERN}')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), rates AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER by_limit - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER by_limit - weight)) AS rate
    FROM sources WINDOW by_limit AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(rate) FROM rates)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id,
           list_distinct([array_to_string(words[n:n + 2], ' ')
                          FOR n IN generate_series(1, least(len(words), greatest(len(words) - 2, 1)))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '{_WORD_PATTERN}') AS words FROM documents)
), elements AS (
    SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes
), links AS (
    SELECT x.id AS a, y.id AS b FROM elements x JOIN elements y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), {_REACHABILITY_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT_EXPR}, '{_WORD_PATTERN}') AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM (SELECT *, whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
          FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    FROM nodes WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
                 AND list_bool_or([x <> 0 FOR x IN vector])
), links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.98
), {_REACHABILITY_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components"""
