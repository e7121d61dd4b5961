"""DuckDB reference SQL for the queries in ``data_quality``."""

from calltide.plans.shared_sql import (
    CALL_COLUMNS,
    IS_CLOCK_TIME,
    MESSAGES_CTE,
    REBUILT_TIME,
    file_calls_cte,
)
from calltide.schemas import CALL_SCHEMA, CALL_FIELDS

_VERSION_ORDER_DESC = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in ("report_date", "call_date_time", *CALL_FIELDS)
)

CURRENT_VERSIONS = f"""
SELECT {CALL_COLUMNS}, sum(copies) OVER same_id::BIGINT AS row_count,
       count(*) OVER same_id AS version_count
FROM (SELECT *, count(*) AS copies FROM service_calls WHERE crime_id <> '' GROUP BY ALL)
WINDOW same_id AS (PARTITION BY crime_id)
QUALIFY row_number() OVER (same_id ORDER BY {_VERSION_ORDER_DESC}) = 1"""

REPAIRED_TIMES = f"""
SELECT crime_id, original_crime_type_name, coalesce(call_date_time, {REBUILT_TIME}) AS event_time,
       CASE WHEN call_date_time IS NOT NULL THEN 'given'
            WHEN event_time IS NOT NULL THEN 'rebuilt' ELSE 'none' END AS time_source
FROM service_calls"""


def _field_profile_sql(name: str) -> str:
    string_expr = (
        name if CALL_SCHEMA[name].dataType.simpleString() == "string" else "NULL::TEXT"
    )
    return f"""
SELECT '{name}' AS field_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       count(*) FILTER (trim({string_expr}, ' ') = '') AS blank_count,
       count(DISTINCT {name}) AS distinct_count, max(length({string_expr}))::INT AS max_length
FROM service_calls"""


FIELD_PROFILE = " UNION ALL ".join(map(_field_profile_sql, CALL_FIELDS))

INCONSISTENCIES_BY_AGENCY = f"""
WITH checked AS (
    SELECT agency_id, NOT {IS_CLOCK_TIME} AS malformed,
           {IS_CLOCK_TIME} AND call_time <> strftime(call_date_time, '%H:%M') AS other_time,
           call_date <> call_date_time::DATE AS other_date, report_date < call_date AS early,
           offense_date > call_date AS late
    FROM service_calls)
SELECT agency_id, count(*) AS call_count, count(*) FILTER (malformed) AS malformed_time,
       count(*) FILTER (other_time) AS time_mismatch, count(*) FILTER (other_date) AS date_mismatch,
       count(*) FILTER (early) AS report_before_call, count(*) FILTER (late) AS offense_after_call,
       count(*) FILTER (malformed OR other_time OR other_date OR early OR late) AS flawed_count
FROM checked GROUP BY ALL"""

CODE_COVERAGE = """
WITH used AS (SELECT disposition AS code, count(*) AS calls FROM service_calls GROUP BY ALL)
SELECT coalesce(code, listed.disposition_code) AS disposition, listed.description,
       coalesce(calls, 0) AS call_count,
       CASE WHEN calls IS NULL THEN 'unused' WHEN code IS NULL THEN 'missing'
            WHEN listed.description IS NULL THEN 'unknown' ELSE 'matched' END AS coverage,
       CASE WHEN coverage = 'unknown' THEN similar_code.disposition_code END AS suggested_code
FROM used FULL JOIN radio_codes listed ON code = listed.disposition_code
LEFT JOIN radio_codes similar_code ON similar_code.disposition_code = translate(
    trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""

CANONICAL_SPELLINGS = r"""
SELECT *, first(original_crime_type_name) OVER (
              PARTITION BY normal_form ORDER BY call_count DESC, original_crime_type_name
          ) AS preferred_spelling,
       sum(call_count) OVER (PARTITION BY normal_form)::BIGINT AS group_call_count
FROM (SELECT original_crime_type_name, count(*) AS call_count,
             lower(trim(regexp_replace(nfc_normalize(original_crime_type_name),
                                       '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ')) AS normal_form
      FROM service_calls WHERE original_crime_type_name IS NOT NULL GROUP BY ALL)"""

MISSPELLING_GROUPS = """
WITH RECURSIVE spellings AS (
    SELECT lower(trim(original_crime_type_name, ' ')) AS spelling, count(*) AS call_count
    FROM service_calls WHERE spelling <> '' GROUP BY ALL),
cuts AS (
    SELECT spelling, unnest(range(length(spelling) + 1)) AS kept
    FROM spellings WHERE length(spelling) >= 6),
halves AS (
    SELECT spelling, left(spelling, kept) AS head, substr(spelling, kept + unnest([1, 2])) AS tail
    FROM cuts),
links AS MATERIALIZED (
    SELECT DISTINCT a.spelling AS one, b.spelling AS other
    FROM halves a JOIN halves b USING (head, tail)),
reached(spelling, member) AS (
    SELECT spelling, spelling FROM spellings
    UNION SELECT spelling, other FROM reached JOIN links ON one = member)
SELECT own.spelling, own.call_count,
       first(member ORDER BY peer.call_count DESC, member) AS group_spelling,
       count(*) AS group_size, sum(peer.call_count)::BIGINT AS group_call_count
FROM spellings own JOIN reached USING (spelling) JOIN spellings peer ON peer.spelling = member
GROUP BY ALL"""

RECONCILIATION = f"""
WITH {MESSAGES_CTE},
sides AS (
    SELECT crime_id, original_crime_type_name, disposition, call_date_time, false AS sent
    FROM service_calls
    UNION ALL
    SELECT crime_id, original_crime_type_name, disposition, call_date_time, true FROM messages),
numbers AS (
    SELECT min(call_date_time)::DATE AS call_day, count(*) FILTER (NOT sent) AS stored_rows,
           count(*) FILTER (sent) AS sent_rows,
           count(DISTINCT (original_crime_type_name, disposition, call_date_time, sent))
               = 2 * count(DISTINCT (original_crime_type_name, disposition, call_date_time)) AS same
    FROM sides WHERE crime_id <> '' GROUP BY crime_id)
SELECT call_day,
       CASE WHEN sent_rows = 0 THEN 'history_only' WHEN stored_rows = 0 THEN 'topic_only'
            WHEN same THEN 'same' ELSE 'different' END AS match_status,
       count(*) AS id_count, sum(stored_rows)::BIGINT AS history_rows,
       sum(sent_rows)::BIGINT AS message_count
FROM numbers GROUP BY ALL"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {MESSAGES_CTE},
fields AS (
    SELECT msg_timestamp::DATE AS arrival_day, key AS field_name, arg_max(type, id) AS kind
    FROM (SELECT * FROM messages WHERE json_type(body) = 'OBJECT'), json_each(body)
    GROUP BY msg_partition, msg_offset, arrival_day, field_name)
SELECT arrival_day, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
           AS value_kind,
       count(*) AS message_count, field_name IN {CALL_FIELDS} AS is_declared
FROM fields GROUP BY ALL"""

OFFSET_GAPS = """
SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(msg_timestamp) OVER by_offset AS time_before, msg_timestamp AS time_after
FROM call_messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY missing_count > 0"""

DUPLICATE_PAYLOADS = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, crime_id, count(*) OVER copies AS copy_count,
       count(DISTINCT msg_partition) OVER copies AS partition_count, msg_timestamp AS first_sent,
       max(msg_timestamp) OVER copies AS last_sent
FROM messages WHERE payload_state <> 'empty'
WINDOW copies AS (PARTITION BY msg_value)
QUALIFY copy_count > 1
    AND row_number() OVER (copies ORDER BY msg_timestamp, msg_partition, msg_offset) = 1"""

CONSOLIDATED_DAILY_COUNTS = rf"""
WITH {MESSAGES_CTE}, {file_calls_cte(column="modified_at")},
records AS (
    SELECT * REPLACE (coalesce(call_date_time, {REBUILT_TIME}) AS call_date_time)
    FROM (SELECT {CALL_COLUMNS}, 1 AS trust, report_date::TIMESTAMP AS dated FROM service_calls
          UNION ALL SELECT {CALL_COLUMNS}, 2, modified_at FROM file_calls
          UNION ALL SELECT {CALL_COLUMNS}, 3, msg_timestamp FROM messages)),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY crime_id) AS versions
    FROM records WHERE crime_id <> '' AND call_date_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY crime_id
        ORDER BY trust DESC, dated DESC NULLS LAST, call_date_time DESC,
                 original_crime_type_name DESC NULLS LAST, disposition DESC NULLS LAST))
SELECT call_date_time::DATE AS call_day,
       lower(trim(regexp_replace(nfc_normalize(original_crime_type_name),
                                 '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')) AS crime_type,
       description, count(*) AS call_count, sum(versions)::BIGINT AS record_count
FROM winners LEFT JOIN radio_codes ON disposition = disposition_code GROUP BY ALL"""

EARLY_SENDERS = f"""
WITH {MESSAGES_CTE},
ranked AS (
    SELECT agency_id, call_date_time, date_trunc('hour', msg_timestamp) AS hour_start,
           epoch_us(call_date_time) - epoch_us(msg_timestamp) AS ahead,
           time_bucket(INTERVAL 20 SECOND, msg_timestamp) AS slot,
           row_number() OVER (
               ORDER BY call_date_time DESC, msg_timestamp, msg_partition, msg_offset) AS place
    FROM messages WHERE call_date_time IS NOT NULL),
blamed AS (
    SELECT min(place) OVER earlier AS leader FROM ranked
    WINDOW earlier AS (ORDER BY slot GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY call_date_time + INTERVAL 5 MINUTE < max(call_date_time) OVER earlier
        AND (call_date_time + INTERVAL 5 MINUTE
             < max(call_date_time) FILTER (ahead <= 0) OVER earlier) IS NOT TRUE)
SELECT agency_id, hour_start, count(DISTINCT place) AS early_count,
       max(ahead) / 1e6 AS max_ahead_seconds, count(leader) AS made_late_count
FROM ranked LEFT JOIN blamed ON leader = place WHERE ahead > 0 GROUP BY ALL"""
