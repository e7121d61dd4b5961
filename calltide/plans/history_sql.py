"""DuckDB reference SQL for the queries in ``history``."""

from calltide.plans.shared_sql import (
    CODE_ENTRIES_CTE,
    LOCATED_CALLS_CTE,
    labelled_counts_sql,
    type_counts_sql,
    sliding_windows_sql,
)

CALLS_IN_WINDOWS = f"""
SELECT original_crime_type_name, disposition, call_date_time, window_start, window_end
FROM {sliding_windows_sql("service_calls")}"""

WINDOW_COUNTS = type_counts_sql("service_calls")

LABELLED_COUNTS = labelled_counts_sql("service_calls")

TOP_TYPES_PER_WINDOW = f"""
SELECT window_start, window_end,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY call_count DESC, original_crime_type_name)::INT AS type_rank,
       original_crime_type_name, call_count,
       call_count / sum(call_count) OVER (PARTITION BY window_start) AS window_share
FROM ({WINDOW_COUNTS}) WHERE original_crime_type_name IS NOT NULL QUALIFY type_rank <= 3"""

DAILY_PEAK_WINDOWS = f"""
SELECT original_crime_type_name, window_start::DATE AS window_day, window_start, window_end,
       call_count, count(*) OVER type_day AS active_windows
FROM ({WINDOW_COUNTS})
WINDOW type_day AS (PARTITION BY original_crime_type_name, window_start::DATE)
QUALIFY row_number() OVER (type_day ORDER BY call_count DESC, window_start) = 1"""

SUBTOTALS = """
SELECT (3 - bit_count(grouping(call_day, city, original_crime_type_name)))::INT AS detail_level,
       call_day, city, original_crime_type_name, count(*) AS call_count,
       count(DISTINCT nullif(crime_id, '')) AS distinct_calls
FROM (SELECT *, call_date_time::DATE AS call_day FROM service_calls)
GROUP BY ROLLUP (call_day, city, original_crime_type_name) HAVING count(*) > 0"""

WEEKLY_PROFILE = """
WITH timed AS (
    SELECT original_crime_type_name, call_date_time::DATE AS call_day,
           isodow(call_date_time)::INT AS iso_weekday, hour(call_date_time)::INT AS hour_of_day
    FROM service_calls WHERE call_date_time IS NOT NULL),
weekdays AS (SELECT iso_weekday, count(DISTINCT call_day) AS days FROM timed GROUP BY ALL)
SELECT original_crime_type_name, iso_weekday, hour_of_day, count(*) AS call_count,
       count(*) / sum(count(*)) OVER (PARTITION BY original_crime_type_name) AS type_share,
       count(*) / min(days) AS calls_per_day
FROM timed JOIN weekdays USING (iso_weekday) GROUP BY 1, 2, 3"""

GAP_FILLED_HOURLY_COUNTS = """
WITH hourly AS (
    SELECT original_crime_type_name AS kind, date_trunc('hour', call_date_time) AS start,
           count(*) AS calls
    FROM service_calls WHERE call_date_time IS NOT NULL GROUP BY ALL),
hours AS (
    SELECT kind AS original_crime_type_name, call_day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT kind, start::DATE AS call_day FROM hourly))
SELECT original_crime_type_name, hour_start, coalesce(calls, 0) AS call_count,
       sum(call_count) OVER (PARTITION BY original_crime_type_name, hour_start::DATE
                             ORDER BY hour_start)::BIGINT AS day_running_count
FROM hours
LEFT JOIN hourly ON kind IS NOT DISTINCT FROM original_crime_type_name AND start = hour_start"""

DAILY_TREND = """
WITH days AS (
    SELECT original_crime_type_name, call_date_time::DATE AS call_day, count(*) AS call_count
    FROM service_calls WHERE call_date_time IS NOT NULL GROUP BY ALL)
SELECT d.*, sum(e.call_count) FILTER (d.call_day - e.call_day < 7)::BIGINT AS last_week_count,
       sum(e.call_count)::BIGINT - last_week_count AS prior_week_count,
       (last_week_count - prior_week_count) / nullif(prior_week_count, 0) AS relative_change
FROM days d JOIN days e
    ON d.original_crime_type_name IS NOT DISTINCT FROM e.original_crime_type_name
    AND d.call_day - e.call_day BETWEEN 0 AND 13
GROUP BY 1, 2, 3"""

SURGE_WINDOWS = f"""
SELECT w.*, count(c.call_date_time) AS prior_day_count
FROM (SELECT * FROM ({WINDOW_COUNTS}) WHERE call_count >= 5) w
LEFT JOIN service_calls c
    ON c.original_crime_type_name IS NOT DISTINCT FROM w.original_crime_type_name
    AND c.call_date_time >= window_start - INTERVAL 24 HOUR AND c.call_date_time < window_start
GROUP BY 1, 2, 3, 4 HAVING 144 * call_count >= 10 * prior_day_count"""

OUTCOME_SHARES = """
SELECT *, call_count / sum(call_count) OVER (PARTITION BY original_crime_type_name) AS type_share,
       type_share / (sum(call_count) OVER (PARTITION BY description) / sum(call_count) OVER ())
           AS lift
FROM (SELECT original_crime_type_name, description, count(*) AS call_count
      FROM service_calls LEFT JOIN radio_codes ON disposition = disposition_code GROUP BY ALL)"""

OUTCOMES_WITH_AS_OF_DESCRIPTIONS = f"""
WITH {CODE_ENTRIES_CTE}
SELECT call_day, disposition, description, count(*) AS call_count
FROM (SELECT call_date_time::DATE AS call_day, disposition,
             coalesce((SELECT arg_max(a.description, precedence) FROM amendments a
                       WHERE a.disposition = c.disposition AND issued_at <= call_date_time),
                      description) AS description
      FROM service_calls c LEFT JOIN radio_codes ON disposition = disposition_code
      WHERE call_date_time IS NOT NULL)
GROUP BY ALL"""

REPORTING_DELAYS = """
SELECT original_crime_type_name, count(*) AS call_count, avg((delay = 0)::INT) AS same_day_share,
       avg(delay) AS mean_delay_days,
       list_sort(list(delay))[(90 * count(*) + 99) // 100] AS p90_delay_days,
       max(delay) AS max_delay_days
FROM (SELECT *, (report_date - offense_date)::INT AS delay FROM service_calls)
WHERE delay >= 0 GROUP BY ALL"""

HOTSPOTS = """
WITH keyed AS (
    SELECT *, lower(trim(city, ' ')) AS city_key,
           string_split(lower(trim(address, ' ')), '/') AS sides,
           array_to_string(if(len(sides) = 2, list_sort(sides), sides), '/') AS address_key
    FROM service_calls),
weighed AS (
    SELECT *, count(original_crime_type_name) OVER (
        PARTITION BY city_key, address_key, original_crime_type_name) AS type_calls
    FROM keyed WHERE city_key <> '' AND address_key <> '')
SELECT city_key,
       row_number() OVER (PARTITION BY city_key ORDER BY count(*) DESC, address_key)::INT
           AS address_rank,
       address_key, count(*) AS call_count, count(DISTINCT call_date_time::DATE) AS active_days,
       first(original_crime_type_name ORDER BY type_calls DESC, original_crime_type_name)
           AS top_crime_type
FROM weighed GROUP BY city_key, address_key QUALIFY address_rank <= 10"""

REPEAT_RATES = f"""
WITH {LOCATED_CALLS_CTE},
gaps AS (
    SELECT original_crime_type_name, epoch_us(call_date_time) - max(epoch_us(call_date_time)) OVER (
        PARTITION BY city, address ORDER BY epoch_us(call_date_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM placed)
SELECT original_crime_type_name, count(*) AS call_count,
       count(*) FILTER (gap <= 600e6) AS within_10_minutes,
       count(*) FILTER (gap <= 3600e6) AS within_1_hour,
       count(*) FILTER (gap <= 86400e6) AS within_1_day,
       list_sort(list(gap))[(count(gap) + 1) // 2] / 1e6 AS median_gap_seconds
FROM gaps GROUP BY ALL"""

FOLLOW_UPS = f"""
WITH {LOCATED_CALLS_CTE},
used AS MATERIALIZED (
    SELECT row_number() OVER () AS call_no, city, address, call_date_time,
           original_crime_type_name AS kind, count(*) OVER (PARTITION BY kind) AS kind_calls
    FROM placed WHERE kind IS NOT NULL)
SELECT a.kind AS first_type, b.kind AS next_type, count(DISTINCT a.call_no) AS followed_count,
       a.kind_calls AS first_type_count, followed_count / a.kind_calls AS followed_share
FROM used a JOIN used b ON a.city IS NOT DISTINCT FROM b.city AND a.address = b.address
    AND b.call_date_time > a.call_date_time
    AND b.call_date_time <= a.call_date_time + INTERVAL 60 MINUTE
GROUP BY a.kind, b.kind, a.kind_calls"""

INCIDENTS = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT crime_id, city, call_date_time, unnest([0, 1]) AS site_kind,
           unnest([address, common_location]) AS site
    FROM service_calls WHERE crime_id <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT a.crime_id AS one, b.crime_id AS other
    FROM visits a JOIN visits b USING (site_kind, site)
    WHERE a.city IS NOT DISTINCT FROM b.city AND trim(site, ' ') <> ''
      AND abs(epoch_us(a.call_date_time) - epoch_us(b.call_date_time)) <= 900e6),
reached(crime_id, origin) AS (
    SELECT crime_id, crime_id FROM visits
    UNION
    SELECT other, origin FROM reached JOIN links ON one = crime_id WHERE origin < other)
SELECT crime_id, min(origin) AS incident_id,
       count(*) OVER (PARTITION BY min(origin)) AS incident_size
FROM reached GROUP BY crime_id"""
