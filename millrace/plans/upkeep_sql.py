"""Expected results for the ``upkeep`` plans, as DuckDB SQL over the exported tables."""

from millrace.plans.inputs_sql import EVENT_COLUMNS, INPUT_CTES

EVENTS_ROW_COUNT = "SELECT count(*) AS row_count FROM events_data"

MISSING_EVENTS = f"""
SELECT {EVENT_COLUMNS} FROM topic_events ANTI JOIN stored_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_no, offset_no) = 1
"""

EVENTS_BACKFILL_MERGE = (
    f"{INPUT_CTES} SELECT * FROM stored_events UNION ALL {MISSING_EVENTS}"
)

EVENTS_DEDUP_REWRITE = f"""{INPUT_CTES}
SELECT * FROM stored_events
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp NULLS LAST, user_id NULLS LAST, event_type NULLS LAST, date NULLS LAST
) = 1
"""

# The file count is exact for partitions that fit in one file; others may have up to twice as many.
EVENTS_COMPACTION = """
SELECT date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids,
       ceil(count(*) / 1000000)::BIGINT AS file_count
FROM events_data GROUP BY date
"""

COUNTRY_PURGE_CASCADE = f"""{INPUT_CTES}
SELECT * FROM stored_events
ANTI JOIN (SELECT user_id FROM user_table WHERE country_code = 'IN') USING (user_id)
"""

EVENTS_RETENTION_ROLLUP = """
SELECT CASE WHEN date < DATE '2025-12-16' THEN 'summary' ELSE 'raw' END AS tier,
       date, user_id, event_type, count(*) AS event_rows, count(event_id) AS event_count
FROM events_data GROUP BY ALL
"""

EVENTS_TOPIC_REPUBLISH = f"""{INPUT_CTES}
SELECT event_id, user_id, event_type,
       replace(strftime(event_timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text,
       json_object('event_id', event_id, 'user_id', user_id, 'event_type', event_type,
                   'event_timestamp', time_text)::VARCHAR AS value
FROM stored_events
"""
