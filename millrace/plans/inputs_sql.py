"""DuckDB CTEs that parse an export's inputs, shared by the ``*_sql`` modules.

Those modules define each plan's expected result in simple, unoptimized SQL so that tests can
check the Spark jobs against an independent engine. Timestamps are returned as timezone-naive UTC.
"""


def _parse_timestamp_sql(expr: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    timezone_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"""make_timestamp(epoch_us(try_cast(CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{datetime_pattern}{timezone_pattern}') THEN {expr}
    END AS TIMESTAMPTZ)))"""


def _json_object_sql(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


# Shared WITH clause. Queries append either more CTEs or their final SELECT.
INPUT_CTES = rf"""
WITH RECURSIVE
stored_users AS (
    SELECT user_id, make_timestamp(epoch_us(created_at)) AS created_at, country_code,
           device.os AS device_os, device.version AS device_version
    FROM user_table
),
stored_events AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp) FROM events_data
),
user_objects AS (
    SELECT *, {_json_object_sql("line")} AS doc
    FROM user_json_lines
    WHERE ends_with(file_name, '.json') AND NOT regexp_full_match(line, '[ \t\r]*')
),
user_lines AS (
    SELECT drop_date, file_name, line,
           doc ->> '$.user_id' AS user_id,
           {_parse_timestamp_sql("(doc ->> '$.created_at')")} AS created_at,
           doc ->> '$.country_code' AS country_code,
           doc ->> '$.device.os' AS device_os,
           CASE WHEN json_type(doc, '$.device.version') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.device.version' AS INTEGER) END AS device_version,
           CASE WHEN doc IS NULL THEN 'syntax'
                WHEN json_type(doc, '$.created_at') <> 'NULL' AND created_at IS NULL
                  OR json_type(doc, '$.device') NOT IN ('NULL', 'OBJECT')
                  OR json_type(doc, '$.device.version') <> 'NULL' AND device_version IS NULL
                THEN 'type' END AS defect
    FROM user_objects
),
user_records AS (
    SELECT drop_date, user_id, created_at, coalesce(country_code, 'UNKNOWN') AS country_code,
           device_os, device_version
    FROM user_lines WHERE defect IS NULL
),
all_user_rows AS (
    SELECT * REPLACE (coalesce(country_code, 'UNKNOWN') AS country_code) FROM stored_users
    UNION ALL
    SELECT * EXCLUDE (drop_date) FROM user_records
),
versions AS (SELECT * FROM all_user_rows WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
csv_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:"[^"]*"?|[^,"])*)', 1),
        lambda field: nullif(replace(field, '"', ''), '')
    ) AS fields
    FROM country_csv_lines
    WHERE ends_with(file_name, '.csv') AND NOT regexp_full_match(line, '[ \t\r]*')
),
country_records AS (
    SELECT drop_date, fields[1] AS country_code, fields[2] AS country_name
    FROM csv_lines WHERE line_no <> 1 AND len(fields) = 2
),
message_objects AS (
    SELECT * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
           {_json_object_sql("try(decode(value))")} AS doc
    FROM event_messages
),
topic_events AS (
    SELECT partition_no, offset_no, broker_time, value, doc,
           doc ->> '$.event_id' AS event_id,
           doc ->> '$.user_id' AS user_id,
           doc ->> '$.event_type' AS event_type,
           {_parse_timestamp_sql("(doc ->> '$.event_timestamp')")} AS event_timestamp,
           CAST(event_timestamp AS DATE) AS date
    FROM message_objects
),
punctual_events AS (
    SELECT * FROM topic_events
    WHERE event_timestamp BETWEEN broker_time - INTERVAL 10 MINUTE
                              AND broker_time + INTERVAL 10 MINUTE
),
pairs AS (
    SELECT user_id, coalesce(country_name, 'UNKNOWN') AS country_name
    FROM user_table LEFT JOIN countries_table USING (country_code)
),
homes AS (
    SELECT user_id, coalesce(min(country_name), 'UNKNOWN') AS country_name
    FROM user_table LEFT JOIN countries_table USING (country_code)
    GROUP BY user_id
),
located_events AS (SELECT * FROM stored_events LEFT JOIN homes USING (user_id))
"""

EVENT_COLUMNS = "event_id, user_id, event_type, event_timestamp, date"

# Window ordering that ranks the latest user row first, with deterministic ties and nulls last.
LATEST_USER_ORDER_BY = """ORDER BY created_at DESC NULLS LAST, country_code DESC NULLS LAST,
    device_os DESC NULLS LAST, device_version DESC NULLS LAST"""
