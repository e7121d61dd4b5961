"""DuckDB reference SQL for the queries in ``capacity``."""

from calltide.plans.shared_sql import MESSAGES_CTE, json_timestamp


def _json_integer(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN ('BIGINT', 'UBIGINT') THEN ({expr})::BIGINT END"


def _json_number(expr: str) -> str:
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    return f"CASE WHEN json_type({expr}) IN ({numeric_types}) THEN ({expr})::DOUBLE END"


_PROGRESS_RECORDS_CTE = f"""
records AS MATERIALIZED (
    SELECT run_id, line_no, {_json_integer("body->'batchId'")} AS batch_id,
           {json_timestamp("timestamp")} AS batch_time,
           {_json_integer("body->'numInputRows'")} AS input_rows,
           {_json_number("body->'inputRowsPerSecond'")} AS input_rows_per_second,
           {_json_number("body->'processedRowsPerSecond'")} AS processed_rows_per_second,
           {_json_integer("body->'$.durationMs.triggerExecution'")} AS duration_ms,
           list_sum([{_json_integer("size")}
                     FOR size IN json_extract(body, '$.stateOperators[*].numRowsTotal')])::BIGINT
               AS state_rows
    FROM (SELECT DISTINCT run_id, line_no, try_cast(log_line AS JSON) AS body FROM progress_logs)
    WHERE batch_id IS NOT NULL)"""

BATCH_REPORT = f"""
WITH {_PROGRESS_RECORDS_CTE}
SELECT records.* EXCLUDE (state_rows), duration_ms > trigger_interval_ms AS overran
FROM records LEFT JOIN stream_runs USING (run_id)"""

SETTINGS_COMPARISON = f"""
WITH {_PROGRESS_RECORDS_CTE}
SELECT trigger_interval_ms, max_offsets_per_trigger, shuffle_partitions,
       count(DISTINCT run_id) AS run_count, count(*) AS batch_count,
       sum(input_rows)::BIGINT AS input_rows,
       1000 * sum(input_rows) / sum(duration_ms) AS rows_per_second,
       list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_duration_ms,
       avg((duration_ms > trigger_interval_ms)::INT) AS overrun_share
FROM records JOIN stream_runs USING (run_id) WHERE input_rows > 0 AND duration_ms > 0
GROUP BY ALL"""

OVERRUN_STREAKS = f"""
WITH {_PROGRESS_RECORDS_CTE},
timed AS (
    SELECT *, duration_ms - trigger_interval_ms AS excess,
           count(*) FILTER (duration_ms <= trigger_interval_ms) OVER (
               PARTITION BY run_id ORDER BY line_no) AS streak
    FROM records JOIN stream_runs USING (run_id))
SELECT run_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS batch_count,
       sum(excess)::BIGINT AS behind_ms, max(duration_ms) AS worst_duration_ms
FROM timed WHERE excess > 0 GROUP BY run_id, streak"""

STATE_GROWTH = f"""
WITH {_PROGRESS_RECORDS_CTE},
steps AS (
    SELECT *, lag(state_rows) OVER (PARTITION BY run_id ORDER BY line_no) AS rows_before
    FROM records WHERE state_rows IS NOT NULL)
SELECT run_id, lower(min(output_mode)) AS output_mode, count(*) AS record_count,
       arg_min(state_rows, line_no) AS first_state_rows,
       arg_max(state_rows, line_no) AS last_state_rows, max(state_rows) AS peak_state_rows,
       count(*) FILTER (state_rows < rows_before) AS shrink_count,
       shrink_count = 0 AND last_state_rows > first_state_rows AS only_grows
FROM steps LEFT JOIN stream_runs USING (run_id) GROUP BY run_id"""

BATCH_COST = f"""
WITH {_PROGRESS_RECORDS_CTE}
SELECT shuffle_partitions, cores, count(*) AS batch_count,
       if(count(DISTINCT input_rows) > 1, regr_intercept(duration_ms, input_rows), NULL)
           AS fixed_ms,
       if(count(DISTINCT input_rows) > 1, regr_slope(duration_ms, input_rows), NULL) AS ms_per_row,
       if(count(DISTINCT input_rows) > 1 AND count(DISTINCT duration_ms) > 1,
          corr(duration_ms, input_rows) ** 2, NULL) AS r_squared
FROM records JOIN stream_runs USING (run_id) WHERE input_rows > 0 AND duration_ms IS NOT NULL
GROUP BY ALL"""

MAX_BATCH_SIZES = f"""
SELECT shuffle_partitions, cores, trigger_interval_ms,
       CASE WHEN ms_per_row > 0
            THEN greatest(floor((0.8 * trigger_interval_ms - fixed_ms) / ms_per_row), 0)::BIGINT
       END AS batch_limit,
       batch_limit * 1000 / trigger_interval_ms AS rows_per_second
FROM (SELECT *, unnest([5000, 10000, 20000, 60000])::BIGINT AS trigger_interval_ms
      FROM ({BATCH_COST}))"""

LOG_HEALTH = f"""
WITH {_PROGRESS_RECORDS_CTE},
lines AS (
    SELECT *, CASE WHEN input_rows IS DISTINCT FROM 0 THEN batch_id END AS worked_on
    FROM (SELECT DISTINCT * FROM progress_logs) LEFT JOIN records USING (run_id, line_no))
SELECT run_id, count(started_at) > 0 AS is_listed, count(DISTINCT batch_id) AS batch_count,
       coalesce(max(batch_id) - min(batch_id) + 1 - batch_count, 0) AS missing_batches,
       count(worked_on) - count(DISTINCT worked_on) AS retries,
       count(*) FILTER (input_rows = 0) AS idle_triggers,
       count(*) FILTER (starts_with(ltrim(log_line, '0123456789/-+:.,TZ[] '), 'WARN'))
           AS warning_lines,
       count(log_line) - count(batch_id) - warning_lines AS unreadable_lines
FROM lines FULL JOIN stream_runs USING (run_id) GROUP BY run_id"""

PARTITION_LOAD = """
SELECT msg_partition, date_trunc('hour', msg_timestamp) AS hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
       max(in_slot) AS peak_per_trigger, count(*) / max(in_hour) AS hour_share
FROM (SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', msg_timestamp)) AS in_hour,
             count(*) OVER (
                 PARTITION BY msg_partition, time_bucket(INTERVAL 20 SECOND, msg_timestamp)
             ) AS in_slot
      FROM call_messages)
GROUP BY ALL"""

RESTART_OFFSETS = f"""
WITH {MESSAGES_CTE},
hours AS (SELECT DISTINCT msg_partition, date_trunc('hour', call_date_time) AS hour_start
          FROM messages)
SELECT msg_partition, hour_start, min(msg_offset) AS start_offset, max(msg_offset) AS end_offset,
       count(*) AS call_count
FROM hours JOIN messages USING (msg_partition) WHERE call_date_time >= hour_start GROUP BY ALL"""

LATENESS_BY_DELAY = f"""
WITH {MESSAGES_CTE},
judged AS (
    SELECT call_date_time, max(call_date_time) OVER (
        ORDER BY time_bucket(INTERVAL 20 SECOND, msg_timestamp)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS frontier
    FROM messages WHERE call_date_time IS NOT NULL)
SELECT delay_minutes, count(call_date_time) AS message_count,
       count(*) FILTER (call_date_time < frontier - to_minutes(delay_minutes)) AS late_count,
       count(*) FILTER (time_bucket(INTERVAL 5 MINUTE, call_date_time) + INTERVAL 10 MINUTE
                        <= frontier - to_minutes(delay_minutes)) AS lost_count
FROM (SELECT unnest([1, 5, 15, 60, 360, 1440]) AS delay_minutes) LEFT JOIN judged ON true
GROUP BY ALL"""

BACKLOG_BY_LIMIT = """
WITH slots AS (
    SELECT time_bucket(INTERVAL 20 SECOND, msg_timestamp) AS slot_start, count(*) AS arrival_count
    FROM call_messages GROUP BY ALL),
summed AS (
    SELECT *, sum(arrival_count) OVER (ORDER BY slot_start) AS arrived,
           epoch_us(slot_start) // 20000000 AS slot
    FROM slots)
SELECT batch_limit, slot_start, arrival_count,
       greatest(0, arrived - batch_limit * (slot + 1)
                   - min(arrived - arrival_count - batch_limit * slot) OVER (
                         PARTITION BY batch_limit ORDER BY slot))::BIGINT AS backlog
FROM (SELECT *, unnest([2, 20, 120, 200]) AS batch_limit FROM summed)"""
