"""DuckDB reference SQL for the queries in ``ingest``."""

from calltide.plans.shared_sql import (
    CALL_COLUMNS,
    CODE_ENTRIES_CTE,
    MESSAGES_CTE,
    REBUILT_TIME,
    file_calls_cte,
    with_typed_fields,
)

CALLS_IN_FILES = f"WITH {file_calls_cte()} SELECT * FROM file_calls"

ENTRIES_IN_CODE_FILES = f"""
WITH {CODE_ENTRIES_CTE} SELECT file_name, disposition, description FROM entries"""

AMENDED_CODES = f"""
WITH {CODE_ENTRIES_CTE},
winners AS (SELECT DISTINCT ON (disposition) * FROM amendments ORDER BY precedence DESC)
SELECT coalesce(disposition, disposition_code) AS disposition_code,
       coalesce(w.description, r.description) AS description, file_name AS source_file,
       CASE WHEN r.description IS NULL THEN 'inserted'
            WHEN r.description <> w.description THEN 'updated' ELSE 'kept' END AS change_kind
FROM winners w FULL JOIN radio_codes r ON disposition = r.disposition_code"""

PARSED_MESSAGES = f"WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset, {CALL_COLUMNS} FROM messages"

MESSAGE_STATUSES = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, decode(msg_key) AS key_text, value_text,
       CASE WHEN payload_state IN ('empty', 'ok') THEN payload_state ELSE 'error' END
           AS payload_status
FROM messages"""

LABELLED_CALLS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, crime_id, original_crime_type_name, call_date_time, disposition,
       description
FROM messages LEFT JOIN radio_codes ON disposition = disposition_code
WHERE payload_state NOT IN ('empty', 'broken')"""

_VALIDATION_STATUS = """CASE
    WHEN payload_state <> 'ok' THEN payload_state
    WHEN crime_id IS NULL OR original_crime_type_name IS NULL OR call_date_time IS NULL
        THEN 'missing_field'
    ELSE 'accepted' END"""

MESSAGE_VALIDATION_RESULTS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, {_VALIDATION_STATUS} AS verdict, crime_id,
       CASE WHEN verdict = 'accepted' THEN call_date_time::DATE END AS call_day
FROM messages"""

REPAIRED_MESSAGES = f"""
WITH {MESSAGES_CTE},
unwrapped AS (
    SELECT msg_partition, msg_offset, {_VALIDATION_STATUS} AS verdict,
           CASE WHEN try(json_array_length(value_text)) = 1 THEN (value_text->0)::TEXT
                ELSE value_text END AS value_text
    FROM messages WHERE verdict <> 'accepted'),
repaired AS (
    SELECT * REPLACE (coalesce(call_date_time, {REBUILT_TIME}) AS call_date_time),
           call_date_time IS NULL AND {REBUILT_TIME} IS NOT NULL AS time_rebuilt
    FROM {with_typed_fields("unwrapped")})
SELECT msg_partition, msg_offset, verdict,
       crime_id IS NOT NULL AND original_crime_type_name IS NOT NULL
           AND call_date_time IS NOT NULL AS is_recovered,
       time_rebuilt, {CALL_COLUMNS}
FROM repaired"""
