"""DuckDB reference SQL for the queries in ``live_counts``."""

from calltide.plans.shared_sql import (
    MESSAGES_CTE,
    file_calls_cte,
    labelled_counts_sql,
    type_counts_sql,
    sliding_windows_sql,
)

# Join each message to the late-data watermark in effect at the start of its daily batch.
_DAILY_BATCHES_CTE = f"""{MESSAGES_CTE},
batches AS (
    SELECT msg_timestamp::DATE AS batch_day,
           max(max(call_date_time)) OVER (
               ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) - INTERVAL 5 MINUTE AS closed_through
    FROM messages GROUP BY batch_day),
arrivals AS (SELECT * FROM messages JOIN batches ON batch_day = msg_timestamp::DATE)"""

_IS_CLOSED = (
    "window_end <= (SELECT max(call_date_time) - INTERVAL 5 MINUTE FROM messages)"
)
_IS_EMITTED = (
    f"(closed_through IS NULL OR window_end > closed_through) AND {_IS_CLOSED}"
)

RUNNING_COUNTS = f"WITH {MESSAGES_CTE} {type_counts_sql('messages')}"

CLOSED_WINDOW_COUNTS = (
    f"WITH {_DAILY_BATCHES_CTE} {labelled_counts_sql('arrivals', _IS_EMITTED)}"
)

OPEN_WINDOW_COUNTS = f"""
WITH {MESSAGES_CTE}
SELECT * RENAME (call_count AS held_count),
       (SELECT max(call_date_time) - INTERVAL 5 MINUTE FROM messages) AS final_watermark
FROM ({labelled_counts_sql("messages", f"NOT {_IS_CLOSED}")})"""

CORRECTED_COUNTS = f"""
WITH {_DAILY_BATCHES_CTE}
SELECT original_crime_type_name, disposition, window_start, window_end,
       count(*) FILTER ({_IS_EMITTED}) AS emitted_count, count(*) AS call_count, description
FROM {sliding_windows_sql("arrivals")} LEFT JOIN radio_codes ON disposition = disposition_code
WHERE {_IS_CLOSED} GROUP BY ALL HAVING emitted_count < call_count"""

RUNNING_AND_CLOSED_COUNTS = f"""
WITH {_DAILY_BATCHES_CTE}
SELECT original_crime_type_name, window_start, window_end, count(*) AS running_count,
       count(*) FILTER ({_IS_EMITTED}) AS closed_count,
       count(description) FILTER ({_IS_EMITTED}) AS labelled_count
FROM {sliding_windows_sql("arrivals")} LEFT JOIN radio_codes ON disposition = disposition_code
GROUP BY ALL"""

# Only the progress report columns that don't depend on machine speed.
BATCH_SIZES = f"""
WITH {MESSAGES_CTE},
days AS (SELECT msg_timestamp::DATE AS day, count(*) AS input_rows FROM messages GROUP BY ALL),
windows AS (
    SELECT min(msg_timestamp)::DATE AS first_day FROM {sliding_windows_sql("messages")}
    GROUP BY original_crime_type_name, window_start)
SELECT row_number() OVER (ORDER BY day) - 1 AS batch_no, input_rows,
       (SELECT count(*) FROM windows WHERE first_day <= day) AS result_rows
FROM days"""

LABELLED_COUNTS_FROM_FILES = (
    f"WITH {file_calls_cte()} {labelled_counts_sql('file_calls')}"
)

COUNTS_AT_STOP_AND_END = f"""
WITH {MESSAGES_CTE},
span AS (SELECT epoch_us(min(msg_timestamp)) + epoch_us(max(msg_timestamp)) AS ends FROM messages)
SELECT original_crime_type_name, window_start, window_end,
       count(*) FILTER (2 * epoch_us(msg_timestamp) <= (SELECT ends FROM span)) AS count_at_stop,
       count(*) AS call_count
FROM {sliding_windows_sql("messages")} GROUP BY ALL"""

LATE_MESSAGES = f"""
WITH {_DAILY_BATCHES_CTE}
SELECT msg_partition, msg_offset, crime_id, call_date_time, closed_through,
       count(*)::INT AS windows_missed
FROM {sliding_windows_sql("arrivals")} WHERE window_end <= closed_through GROUP BY ALL"""

BACKFILLED_COUNTS = f"""
WITH {MESSAGES_CTE},
cutover AS (SELECT coalesce(max(call_date_time)::DATE, '0001-01-01') AS day FROM service_calls),
counted AS (
    SELECT original_crime_type_name, call_date_time, false AS live FROM service_calls
    WHERE call_date_time < (SELECT day FROM cutover)
    UNION ALL
    SELECT original_crime_type_name, call_date_time, true FROM messages
    WHERE call_date_time >= (SELECT day FROM cutover))
SELECT original_crime_type_name, window_start, window_end,
       count(*) FILTER (NOT live) AS history_count, count(*) FILTER (live) AS live_count,
       count(*) AS call_count
FROM {sliding_windows_sql("counted")} GROUP BY ALL"""

_DISTINCT_FILES = (
    "(SELECT min(file_name) AS file_name, file_text FROM call_files GROUP BY ALL)"
)

COUNTS_CHANGED_BY_FILES = f"""
WITH {file_calls_cte(_DISTINCT_FILES)},
counted AS (
    SELECT original_crime_type_name, call_date_time, false AS added FROM service_calls
    UNION ALL SELECT original_crime_type_name, call_date_time, true FROM file_calls)
SELECT original_crime_type_name, window_start, window_end,
       count(*) FILTER (NOT added) AS count_before, count(*) AS count_after
FROM {sliding_windows_sql("counted")} GROUP BY ALL HAVING bool_or(added)"""

DISTINCT_CALL_COUNTS = f"""
WITH {MESSAGES_CTE},
calls AS (
    SELECT DISTINCT crime_id, original_crime_type_name, call_date_time FROM messages
    WHERE crime_id <> ''
    UNION ALL
    SELECT crime_id, original_crime_type_name, call_date_time FROM messages
    WHERE coalesce(crime_id, '') = '')
{type_counts_sql("calls")}"""

UPSERTED_COUNTS = f"""
WITH {MESSAGES_CTE}
SELECT original_crime_type_name, window_start, window_end, count(*) AS call_count,
       count(DISTINCT msg_timestamp::DATE) AS write_count,
       max(msg_timestamp)::DATE AS last_batch_day
FROM {sliding_windows_sql("messages")} GROUP BY ALL"""

HOURLY_PEAKS = f"""
SELECT original_crime_type_name,
       date_trunc('hour', window_end - INTERVAL 1 MICROSECOND) AS hour_start,
       max(call_count) AS peak_count, count(*) AS active_windows
FROM ({type_counts_sql("service_calls")})
WHERE hour_start + INTERVAL 65 MINUTE <= (SELECT max(call_date_time) FROM service_calls)
GROUP BY ALL"""

SURGE_ALERTS = f"""
WITH {MESSAGES_CTE},
usual AS (
    SELECT original_crime_type_name AS kind, hour(call_date_time) AS hour_of_day, count(*) AS calls
    FROM service_calls WHERE call_date_time IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT *, (SELECT count(DISTINCT call_date_time::DATE) FROM service_calls) AS days
    FROM ({type_counts_sql("messages")})
    LEFT JOIN usual
        ON kind IS NOT DISTINCT FROM original_crime_type_name AND hour_of_day = hour(window_start))
SELECT original_crime_type_name, window_start, window_end, call_count,
       coalesce(calls / (6 * days), 0) AS expected_count
FROM judged WHERE call_count >= 3 AND 6 * days * call_count >= 5 * coalesce(calls, 0)"""
