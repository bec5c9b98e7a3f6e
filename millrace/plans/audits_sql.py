"""DuckDB reference queries for the expected results of the ``audits`` plans on an export."""

from millrace.plans.inputs_sql import EVENT_COLUMNS, INPUT_CTES

_RECORD_LINES = """
record_lines AS (
    SELECT 'user' AS source, drop_date, file_name, line, defect FROM user_lines
    UNION ALL
    SELECT 'countries', drop_date, file_name, line,
           CASE WHEN len(fields) <> 2 THEN 'field_count' END
    FROM csv_lines WHERE line_no <> 1
)"""

INGEST_QUALITY_COUNTS = f"""{INPUT_CTES}, {_RECORD_LINES},
files AS (
    SELECT 'user' AS source, drop_date, file_name, ends_with(file_name, '.json') AS is_input
    FROM user_json_lines
    UNION
    SELECT 'countries', drop_date, file_name, ends_with(file_name, '.csv') FROM country_csv_lines
)
SELECT source, drop_date, file_name, is_input,
       CASE WHEN is_input THEN count(line) END AS raw_count,
       CASE WHEN is_input THEN count(line) - count(defect) END AS good_count,
       CASE WHEN is_input THEN count(defect) END AS corrupt_count
FROM files LEFT JOIN record_lines USING (source, drop_date, file_name)
GROUP BY source, drop_date, file_name, is_input
"""

CORRUPT_LINE_QUARANTINE = rf"""{INPUT_CTES}, {_RECORD_LINES}
SELECT source, drop_date, file_name, regexp_replace(line, '\r$', '') AS raw_line, defect AS reason
FROM record_lines WHERE defect IS NOT NULL
"""

USER_JSON_SCHEMA_INFERENCE = f"""{INPUT_CTES},
fields AS (
    SELECT [member.key] AS names, member.value, member.type
    FROM user_objects, json_each(doc) AS member
    UNION ALL
    SELECT list_append(names, member.key), member.value, member.type
    FROM fields, json_each(fields.value) AS member WHERE fields.type = 'OBJECT'
),
typed AS (
    SELECT names, list(DISTINCT type) FILTER (type <> 'NULL') AS types,
           count(*) FILTER (type <> 'NULL') AS value_count
    FROM fields GROUP BY names
)
SELECT array_to_string(names, '.') AS field_path,
       CASE WHEN list_has_all(['BIGINT', 'UBIGINT'], types) THEN 'bigint'
            WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], types) THEN 'double'
            WHEN types = ['BOOLEAN'] THEN 'boolean'
            WHEN types = ['OBJECT'] THEN 'struct'
            WHEN types = ['ARRAY'] THEN 'array'
            ELSE 'string' END AS inferred_type,
       value_count,
       field_path IN (
           'user_id', 'created_at', 'country_code', 'device', 'device.os', 'device.version'
       ) AS is_declared
FROM typed field
WHERE NOT EXISTS (
    SELECT 1 FROM typed parent
    WHERE len(parent.names) < len(field.names) AND field.names[:len(parent.names)] = parent.names
      AND parent.types <> ['OBJECT']
)
"""

COUNTRIES_CSV_PREVIEW = f"""{INPUT_CTES},
head AS (
    SELECT drop_date, file_name, fields, (row_number() OVER file)::INTEGER AS row_no,
           first(len(fields)) OVER file AS width
    FROM csv_lines
    WINDOW file AS (PARTITION BY drop_date, file_name ORDER BY line_no)
    QUALIFY row_no <= 5
)
SELECT drop_date, file_name, row_no, '_c' || place AS column_name, fields[place + 1] AS cell
FROM (SELECT *, unnest(range(width)) AS place FROM head)
"""

COUNTRIES_MERGE_CONFLICTS = f"""{INPUT_CTES},
repeated AS (
    SELECT drop_date, country_code, count(*) AS record_count,
           count(DISTINCT country_name) AS name_count
    FROM country_records WHERE country_code IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
clashes AS (
    SELECT DISTINCT drop_date, country_code, true AS clashes
    FROM country_records s JOIN (SELECT DISTINCT * FROM countries_table) t USING (country_code)
    WHERE s.country_name <> t.country_name
    GROUP BY drop_date, country_code, t.country_name HAVING count(*) > 1
)
SELECT repeated.*,
       CASE WHEN clashes.clashes THEN 'abort'
            WHEN country_code IN (SELECT country_code FROM countries_table) THEN 'harmless'
            ELSE 'duplicate_insert' END AS outcome
FROM repeated LEFT JOIN clashes USING (drop_date, country_code)
"""

USER_MERGE_CHANGE_FEED = f"""{INPUT_CTES},
incoming AS (SELECT user_id, max(created_at) AS incoming_created_at FROM user_records GROUP BY ALL),
known AS (SELECT user_id, min(created_at) AS stored_created_at FROM stored_users GROUP BY ALL)
SELECT incoming.user_id, incoming_created_at, stored_created_at,
       CASE WHEN known.user_id IS NULL THEN 'insert'
            WHEN incoming_created_at > stored_created_at THEN 'update'
            WHEN incoming_created_at = stored_created_at THEN 'skip_same_time'
            WHEN incoming_created_at < stored_created_at THEN 'skip_stale'
            ELSE 'skip_undated' END AS action
FROM incoming LEFT JOIN known ON incoming.user_id = known.user_id
"""

DIMENSION_KEY_AUDIT = f"""{INPUT_CTES},
keyed AS (
    SELECT 'user_table' AS table_name, user_id AS key_value, count(*) AS row_count,
           count(DISTINCT (created_at, country_code, device_os, device_version)) AS distinct_rows
    FROM stored_users GROUP BY user_id
    UNION ALL
    SELECT 'countries_table', country_code, count(*), count(DISTINCT [country_name])
    FROM countries_table GROUP BY country_code
)
SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS problem,
       row_count, distinct_rows
FROM keyed WHERE key_value IS NULL OR row_count > 1
"""

UNMAPPED_COUNTRY_CODES = """
SELECT country_code,
       CASE WHEN country_code IN (SELECT country_code FROM countries_table) THEN 'no_name'
            ELSE 'not_listed' END AS reason,
       count(DISTINCT u.user_id) AS user_count, count(e.user_id) AS event_rows
FROM (SELECT DISTINCT country_code, user_id FROM user_table) u
ANTI JOIN (FROM countries_table WHERE country_name IS NOT NULL) USING (country_code)
LEFT JOIN events_data e ON e.user_id = u.user_id
GROUP BY country_code
"""

ORPHAN_EVENT_USERS = f"""{INPUT_CTES}
SELECT user_id, count(*) AS event_rows,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       coalesce(user_id IN (SELECT user_id FROM user_records), false) AS is_pending
FROM stored_events ANTI JOIN user_table USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

EVENTS_QUALITY_BY_DAY = """
SELECT date, count(*) AS row_count,
       count(*) FILTER (
           coalesce(event_id, user_id, event_type) IS NULL AND event_timestamp IS NULL
       ) AS empty_rows,
       count(*) - count(event_id) AS null_ids,
       count(*) - count(user_id) AS null_users,
       count(*) - count(event_type) AS null_types,
       count(*) - count(event_timestamp) AS null_times,
       count(*) FILTER (event_type NOT IN ('view', 'click', 'purchase', 'login')) AS unknown_types,
       count(event_id) - count(DISTINCT event_id) AS repeated_ids
FROM events_data GROUP BY date
"""

TOPIC_BATCH_REPLAY = (
    f"{INPUT_CTES} SELECT partition_no, offset_no, {EVENT_COLUMNS} FROM topic_events"
)

EVENT_SCHEMA_DRIFT = f"""{INPUT_CTES}
SELECT CAST(broker_time AS DATE) AS arrival_date, member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS message_count,
       member.key IN ('event_id', 'user_id', 'event_type', 'event_timestamp') AS is_declared
FROM message_objects, json_each(doc) AS member
GROUP BY ALL
"""

TOPIC_STORE_RECONCILIATION = f"""{INPUT_CTES}
SELECT date_trunc('hour', broker_time) AS arrival_hour, count(*) AS message_count,
       count(stored.event_id) AS stored_count,
       count(sent.event_id) - count(stored.event_id) AS missing_count,
       count(*) - count(sent.event_id) AS no_id_count
FROM topic_events sent
LEFT JOIN (SELECT DISTINCT event_id FROM events_data) stored ON sent.event_id = stored.event_id
GROUP BY ALL
"""

TOPIC_OFFSET_AUDIT = """
SELECT partition_no, count(*) AS message_count,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap
FROM (
    SELECT *,
           offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1 AS gap
    FROM event_messages
)
GROUP BY partition_no
"""

WATERMARK_DELAY_SIZING = f"""{INPUT_CTES},
marked AS (
    SELECT event_timestamp, max(event_timestamp) OVER (
        ORDER BY broker_time, partition_no, offset_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_mark
    FROM topic_events WHERE event_timestamp IS NOT NULL
),
counted AS (
    SELECT delay_minutes, (SELECT count(*) FROM marked) AS message_count, (
        SELECT count(*) FROM marked WHERE high_mark >= event_timestamp + to_minutes(delay_minutes)
    ) AS late_count
    FROM (VALUES (1), (10), (60), (360), (1440)) delays(delay_minutes)
)
SELECT *, late_count / nullif(message_count, 0) AS late_share FROM counted
"""

# Expected preview of the user files. ``cell_json`` serialization differs between engines.
USER_PREVIEW_CELLS = rf"""{INPUT_CTES},
shown AS (
    SELECT drop_date, file_name,
           row_number() OVER (PARTITION BY drop_date, file_name ORDER BY line_no)::INT AS row_no,
           coalesce(doc::JSON, json_object('_corrupt_record', regexp_replace(line, '\r$', '')))
               AS doc
    FROM user_objects
),
cells AS (
    SELECT *, json_extract(doc, '/' || replace(replace(column_name, '~', '~0'), '/', '~1')) AS value
    FROM shown, (SELECT DISTINCT unnest(json_keys(doc)) AS column_name FROM shown)
    WHERE row_no <= 5
)
SELECT drop_date, file_name, row_no, column_name,
       CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS cell,
       CASE WHEN json_type(value) NOT IN ('VARCHAR', 'NULL') THEN value::VARCHAR END AS cell_json
FROM cells
"""
