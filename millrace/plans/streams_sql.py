"""Expected results for the ``streams`` plans, as DuckDB SQL over the exported tables."""

from millrace.plans.inputs_sql import EVENT_COLUMNS, LATEST_USER_ORDER_BY, INPUT_CTES

EVENTS_STREAM_INGEST = f"{INPUT_CTES} SELECT {EVENT_COLUMNS} FROM topic_events"

EVENTS_STREAM_RESTART = f"""{INPUT_CTES}
SELECT run_no, date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM topic_events)
WHERE run_no > 1 OR broker_time < TIMESTAMP '2026-01-20'
GROUP BY ALL
"""

EVENTS_STREAM_FAN_OUT = f"""{INPUT_CTES}
SELECT sink, date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids
FROM (SELECT *, unnest(['store', 'monitor']) AS sink FROM topic_events)
GROUP BY ALL
"""

EVENTS_STREAM_EXACT_DEDUP = f"""{INPUT_CTES}
SELECT {EVENT_COLUMNS} FROM topic_events WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY broker_time, partition_no, offset_no) = 1
"""

_DEAD_LETTERS = """
SELECT partition_no, offset_no,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN user_id IS NULL THEN 'no_user_id'
            WHEN event_timestamp IS NULL THEN 'bad_time'
            WHEN coalesce(event_type, '') NOT IN ('view', 'click', 'purchase', 'login')
            THEN 'bad_type' END AS reason,
       octet_length(value) AS value_bytes
FROM topic_events WHERE reason IS NOT NULL
"""

STREAM_DEAD_LETTERS = INPUT_CTES + _DEAD_LETTERS

STREAM_LATE_EVENTS = f"""{INPUT_CTES}
SELECT partition_no, offset_no, event_id, event_timestamp, max(event_timestamp) OVER (
    PARTITION BY partition_no ORDER BY broker_time, offset_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS high_mark
FROM topic_events
QUALIFY event_timestamp < high_mark - INTERVAL 10 MINUTE
"""

STREAM_ENRICHED_EVENTS = f"""{INPUT_CTES}
SELECT partition_no, offset_no, {EVENT_COLUMNS}, country_name
FROM topic_events LEFT JOIN homes USING (user_id)
"""

STREAM_ACTIVITY_REPORT = f"""{INPUT_CTES}
SELECT user_id, country_name, date, count(event_id) AS event_count
FROM topic_events LEFT JOIN pairs USING (user_id)
WHERE date IS NOT NULL GROUP BY ALL
"""

STREAM_USER_UPSERT = f"""{INPUT_CTES}
SELECT * FROM all_user_rows WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id {LATEST_USER_ORDER_BY}) = 1
"""

STREAM_USER_SESSIONS = f"""{INPUT_CTES},
spaced AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER timeline > INTERVAL 30 MINUTE AS opens
    FROM punctual_events WHERE user_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS number
    FROM spaced
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS event_rows, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, number
"""

STREAM_PURCHASE_ATTRIBUTION = f"""{INPUT_CTES}
SELECT p.partition_no, p.offset_no, p.user_id, p.event_timestamp AS purchase_time,
       max(c.event_timestamp) AS click_time
FROM punctual_events p
LEFT JOIN punctual_events c ON c.user_id = p.user_id AND c.event_type = 'click'
 AND c.event_timestamp BETWEEN p.event_timestamp - INTERVAL 30 MINUTE AND p.event_timestamp
WHERE p.event_type = 'purchase' AND p.user_id IS NOT NULL
GROUP BY ALL
"""

STREAM_WINDOW_COUNTS = f"""{INPUT_CTES}
SELECT time_bucket(INTERVAL 10 MINUTE, event_timestamp) AS window_start, event_type,
       count(*) AS event_rows
FROM punctual_events GROUP BY ALL
"""

STREAM_BURST_ALERTS = f"""{INPUT_CTES}
SELECT user_id, date_trunc('minute', event_timestamp) - to_minutes(earlier) AS window_start,
       count(*) AS event_rows
FROM (SELECT *, unnest(range(5)) AS earlier FROM punctual_events WHERE user_id IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 15
"""

STREAM_DAY_CLOSE = f"""{INPUT_CTES},
stall AS (
    SELECT partition_no, min(offset_no) AS held_from FROM topic_events
    WHERE partition_no = (SELECT min(partition_no) FROM topic_events)
      AND broker_time >= TIMESTAMP '2026-01-20'
    GROUP BY ALL
),
consumed AS (
    SELECT run_no, partition_no, offset_no, broker_time, date
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM topic_events) LEFT JOIN stall USING (partition_no)
    WHERE run_no = 2 OR held_from IS NULL OR offset_no < held_from
),
passings AS (
    SELECT run_no, d.date, partition_no, min(offset_no) AS passed_from,
           arg_min(broker_time, offset_no) AS passed_at
    FROM (SELECT DISTINCT run_no, date FROM consumed) d JOIN consumed USING (run_no)
    WHERE broker_time >= d.date + INTERVAL 1 DAY + INTERVAL 10 MINUTE
    GROUP BY ALL
),
closings AS (
    SELECT run_no, date, max(passed_at) AS closed_at FROM passings GROUP BY run_no, date
    HAVING count(*) = (SELECT count(DISTINCT partition_no) FROM topic_events)
)
SELECT run_no, date, count(*) - count(*) FILTER (offset_no >= passed_from) AS punctual_rows,
       count(*) FILTER (offset_no >= passed_from) AS late_rows, closed_at
FROM consumed
LEFT JOIN passings USING (run_no, date, partition_no)
LEFT JOIN closings USING (run_no, date)
WHERE date IS NOT NULL GROUP BY ALL
"""

# Batch and file counts are exact as long as each day's messages fit in one micro-batch.
STREAM_BATCH_LEDGER = f"""{INPUT_CTES}
SELECT broker_time::DATE AS arrival_date, date, 1::BIGINT AS batch_count, 1::BIGINT AS file_count,
       count(*) AS store_rows, count(*) AS monitor_rows
FROM topic_events GROUP BY ALL
"""

EVENTS_SCHEMA_UPGRADE = f"""{INPUT_CTES}
SELECT {EVENT_COLUMNS},
       CASE WHEN broker_time >= TIMESTAMP '2026-01-20' THEN doc ->> '$.app_build' END AS app_build
FROM topic_events
"""

DEAD_LETTER_REDRIVE = f"""{INPUT_CTES},
repaired AS (
    SELECT partition_no, offset_no, event_id, user_id,
           translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS event_type,
           coalesce(event_timestamp, broker_time) AS event_timestamp,
           coalesce(date, broker_time::DATE) AS date
    FROM topic_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT partition_no, offset_no, if(event_id IS NULL, 'dead', 'recovered') AS outcome,
       {EVENT_COLUMNS}
FROM ({_DEAD_LETTERS})
LEFT JOIN (FROM repaired WHERE event_type IN ('view', 'click', 'purchase', 'login'))
USING (partition_no, offset_no)
"""

STREAM_USER_LAST_SEEN = f"""{INPUT_CTES}
SELECT user_id, max(event_timestamp) AS last_seen,
       first(event_type ORDER BY event_timestamp DESC, event_type DESC NULLS LAST)
           AS last_event_type,
       max(event_timestamp) FILTER (event_type = 'login') AS last_login, count(*) AS event_rows
FROM topic_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY user_id
"""

# Event IDs that deduplication with a ten-minute watermark must retain.
IDS_WITH_A_TIMELY_COPY = f"""{INPUT_CTES}
SELECT DISTINCT event_id FROM topic_events
WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY event_timestamp + INTERVAL 10 MINUTE > max(event_timestamp) OVER (
    ORDER BY broker_time, partition_no, offset_no
)
"""

# Exact baseline for the stream's approximate daily active user counts.
EXACT_DAILY_ACTIVES = f"""{INPUT_CTES}
SELECT date, count(*) AS event_rows, count(DISTINCT user_id) AS active_users
FROM topic_events WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY date
"""
