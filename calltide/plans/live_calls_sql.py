"""DuckDB reference SQL for the queries in ``live_calls``."""

from calltide.plans.shared_sql import CALL_COLUMNS, MESSAGES_CTE, LOCATED_CALLS_CTE

UPSERTED_CALLS = f"""
WITH {MESSAGES_CTE},
winners AS (
    SELECT DISTINCT ON (crime_id) {CALL_COLUMNS} FROM messages WHERE crime_id <> ''
    ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC)
SELECT *, CASE WHEN crime_id IN (SELECT crime_id FROM service_calls)
               THEN 'updated' ELSE 'inserted' END AS origin
FROM winners
UNION ALL
SELECT {CALL_COLUMNS}, 'history' FROM service_calls ANTI JOIN winners USING (crime_id)"""

CLOSED_SESSIONS = f"""
WITH {LOCATED_CALLS_CTE},
gaps AS (
    SELECT *, call_date_time - lag(call_date_time) OVER (
        PARTITION BY city, address ORDER BY call_date_time) AS gap
    FROM placed),
sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE) OVER (
        PARTITION BY city, address ORDER BY call_date_time) AS session_no
    FROM gaps)
SELECT city, address, min(call_date_time) AS first_call, max(call_date_time) AS last_call,
       count(*) AS call_count, count(DISTINCT original_crime_type_name) AS type_count
FROM sessions GROUP BY city, address, session_no
HAVING last_call + INTERVAL 20 MINUTE <= (SELECT max(call_date_time) FROM placed)"""

REPEAT_MATCHES = f"""
WITH {MESSAGES_CTE},
used AS (
    SELECT * FROM messages
    WHERE trim(crime_id, ' ') <> '' AND trim(original_crime_type_name, ' ') <> ''
      AND trim(city, ' ') <> '' AND trim(address, ' ') <> '')
SELECT m.msg_partition, m.msg_offset, m.crime_id, m.call_date_time,
       count(DISTINCT e.crime_id) AS match_count,
       first(e.crime_id ORDER BY e.call_date_time, e.crime_id) AS first_crime_id
FROM used m JOIN used e USING (original_crime_type_name, city, address)
WHERE e.crime_id <> m.crime_id AND e.call_date_time < m.call_date_time
  AND e.call_date_time >= m.call_date_time - INTERVAL 10 MINUTE
GROUP BY ALL"""

DISPOSITION_CHANGES = f"""
WITH {MESSAGES_CTE},
steps AS (
    SELECT *, row_number() OVER arrival AS step, lag(disposition) OVER arrival AS old_disposition
    FROM messages WHERE crime_id <> ''
    WINDOW arrival AS (PARTITION BY crime_id ORDER BY msg_timestamp, msg_partition, msg_offset))
SELECT crime_id, row_number() OVER (PARTITION BY crime_id ORDER BY step) AS change_no,
       msg_timestamp AS changed_at, old_disposition, disposition AS new_disposition,
       description AS new_description
FROM steps LEFT JOIN radio_codes ON disposition = disposition_code
WHERE step > 1 AND disposition IS DISTINCT FROM old_disposition"""

AGENCY_INACTIVITY_GAPS = f"""
WITH {MESSAGES_CTE},
gaps AS (
    SELECT agency_id, msg_timestamp AS silent_from,
           lead(msg_timestamp) OVER (PARTITION BY agency_id ORDER BY msg_timestamp) AS resumed_at,
           (SELECT max(msg_timestamp) FROM messages) AS latest
    FROM messages WHERE agency_id IS NOT NULL)
SELECT agency_id, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, latest)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM gaps WHERE silent_seconds > 1800"""
