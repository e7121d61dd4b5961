"""Shared DuckDB SQL fragments used to build the reference queries."""

from calltide.schemas import CALL_SCHEMA, CALL_FIELDS

CALL_COLUMNS = ", ".join(CALL_FIELDS)

IS_CLOCK_TIME = "regexp_full_match(call_time, '([01][0-9]|2[0-3]):[0-5][0-9]')"
REBUILT_TIME = f"CASE WHEN {IS_CLOCK_TIME} THEN call_date + call_time::TIME END"


def json_timestamp(field: str) -> str:
    """Build an expression that parses a field of the JSON ``body`` as a UTC timestamp."""
    text = f"(body->>'{field}')"
    return rf"""CASE
        WHEN json_type(body, '{field}') IN ('BIGINT', 'UBIGINT')
            THEN make_timestamp({text}::BIGINT * 1000000)
        WHEN regexp_full_match({text}, '[\d-]{{10}}T[\d:]{{8}}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - coalesce(try_cast(regexp_extract({text}, '\+(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
                + coalesce(try_cast(regexp_extract({text}, '-(\d\d:\d\d)$', 1) AS INTERVAL), '0s')
    END"""


def _call_field(name: str) -> str:
    data_type = CALL_SCHEMA[name].dataType.simpleString()
    if data_type == "date":
        return rf"try_cast(regexp_extract(body->>'{name}', '^(\d{{4}}-\d\d-\d\d)(T|$)', 1) AS DATE)"
    return f"(body->>'{name}')" if data_type == "string" else json_timestamp(name)


_TYPED_FIELDS = ",\n".join(f"{_call_field(name)} AS {name}" for name in CALL_FIELDS)
_HAS_BAD_VALUE = " OR ".join(
    f"((body->>'{name}') IS NOT NULL AND {name} IS NULL)"
    for name in ("report_date", "call_date", "offense_date", "call_date_time")
)


def with_typed_fields(source: str) -> str:
    """Build a subquery that parses ``value_text`` into a JSON ``body`` and its 14 typed fields."""
    return f"""(
    SELECT *, {_TYPED_FIELDS}
    FROM (SELECT *, CASE WHEN try(json_type(value_text)) IN ('OBJECT', 'NULL')
                         THEN value_text::JSON END AS body
          FROM {source}))"""


# Each message with its envelope, decoded text, 14 typed fields and payload parse status.
MESSAGES_CTE = f"""
texts AS (
    SELECT *, coalesce(try(decode(msg_value)),
                       replace(decode(msg_value, 'replace'), '?', chr(65533))) AS value_text
    FROM call_messages),
messages AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(coalesce(value_text, ''), '[ \\t\\r\\n]*') THEN 'empty'
                   WHEN body IS NULL THEN 'broken'
                   WHEN {_HAS_BAD_VALUE} THEN 'bad_value'
                   ELSE 'ok' END AS payload_state
    FROM {with_typed_fields("texts")})"""


def file_elements_cte(table: str) -> str:
    """Build the ``elements`` CTE, exploding readable files in ``table`` into JSON ``body`` rows."""
    return f"""
elements AS MATERIALIZED (
    SELECT * EXCLUDE (file_text, items), unnest(items) AS body,
           generate_subscripts(items, 1) AS position
    FROM (SELECT *, CASE WHEN try(json_type(file_text)) = 'ARRAY'
                         THEN json_extract(file_text, '$[*]') END AS items
          FROM {table}))"""


def file_calls_cte(table: str = "call_files", column: str = "file_name") -> str:
    """Build the ``file_calls`` CTE: ``column`` and typed calls from readable files in ``table``."""
    return f"""{file_elements_cte(table)},
file_calls AS (SELECT {column}, {_TYPED_FIELDS} FROM elements WHERE json_type(body) = 'OBJECT')"""


# All code file entries (``entries``), and the complete ones ranked by precedence (``amendments``).
CODE_ENTRIES_CTE = f"""{file_elements_cte("code_files")},
entries AS (
    SELECT file_name, issued_at, position, body->>'disposition_code' AS disposition,
           body->>'description' AS description
    FROM elements WHERE json_type(body) = 'OBJECT'),
amendments AS (
    SELECT *, row_number() OVER (ORDER BY issued_at, file_name, position) AS precedence
    FROM entries WHERE disposition IS NOT NULL AND description IS NOT NULL)"""

# Historical calls with a non-blank address and a non-null timestamp.
LOCATED_CALLS_CTE = """
placed AS (SELECT * FROM service_calls
           WHERE trim(address, ' ') <> '' AND call_date_time IS NOT NULL)"""


def sliding_windows_sql(source: str) -> str:
    """Build a subquery assigning each timestamped row of ``source`` to its two sliding windows."""
    return f"""(
    SELECT *, window_start + INTERVAL 10 MINUTE AS window_end
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, call_date_time)
                    - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
          FROM {source} WHERE call_date_time IS NOT NULL))"""


def type_counts_sql(source: str) -> str:
    """Build a query counting the rows of ``source`` per crime type and sliding window."""
    return f"""
SELECT original_crime_type_name, window_start, window_end, count(*) AS call_count
FROM {sliding_windows_sql(source)} GROUP BY ALL"""


def labelled_counts_sql(source: str, condition: str = "true") -> str:
    """Build a query counting rows per crime type, disposition and window, with descriptions."""
    return f"""
SELECT original_crime_type_name, disposition, window_start, window_end, count(*) AS call_count,
       description
FROM {sliding_windows_sql(source)} LEFT JOIN radio_codes ON disposition = disposition_code
WHERE {condition} GROUP BY ALL"""
