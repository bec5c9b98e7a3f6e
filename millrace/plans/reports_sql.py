"""Expected results for the ``reports`` plans, as DuckDB SQL over the exported tables."""

from millrace.plans.inputs_sql import EVENT_COLUMNS, INPUT_CTES
from millrace.plans.loads_sql import MERGED_COUNTRIES, MERGED_USERS
from millrace.plans.upkeep_sql import MISSING_EVENTS

USER_COUNTRY_LOOKUP = f"{INPUT_CTES} SELECT * FROM pairs"

USER_ACTIVITY_REPORT = f"""{INPUT_CTES}
SELECT e.user_id, country_name, date, count(event_id) AS event_count
FROM stored_events e LEFT JOIN pairs p ON e.user_id = p.user_id AND date = DATE '2026-01-14'
GROUP BY ALL
"""

USER_ACTIVITY_ONE_DAY = f"""{INPUT_CTES}
SELECT user_id, country_name, date, count(event_id) AS event_count
FROM stored_events LEFT JOIN pairs USING (user_id)
WHERE date = DATE '2026-01-14'
GROUP BY ALL
"""

ACTIVITY_REPORT_BACKFILL = f"""{INPUT_CTES}
SELECT user_id, country_name, date, count(event_id) AS event_count
FROM stored_events LEFT JOIN pairs USING (user_id)
WHERE date IS NOT NULL
GROUP BY ALL
"""

# Continues a WITH clause that must define the late-arriving events as the ``late`` CTE.
_REFRESHED_REPORT = """
counted AS (
    SELECT user_id, country_name, date, count(event_id) AS event_count
    FROM (FROM stored_events UNION ALL FROM late) LEFT JOIN pairs USING (user_id)
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN date IN (SELECT date FROM late) THEN 2 ELSE 1 END AS run_no FROM counted
"""

ACTIVITY_REPORT_LATE_REFRESH = f"""{INPUT_CTES},
late AS (
    SELECT {EVENT_COLUMNS} FROM topic_events
    WHERE broker_time >= TIMESTAMP '2026-01-15' AND date < DATE '2026-01-15'
), {_REFRESHED_REPORT}"""

ACTIVITY_REPORT_STALE_REFRESH = (
    f"{INPUT_CTES}, late AS ({MISSING_EVENTS}), {_REFRESHED_REPORT}"
)

ACTIVITY_REPORT_BALANCE = f"""{INPUT_CTES},
stored AS (SELECT date, count(event_id) AS stored_events FROM events_data GROUP BY date),
reported AS (
    SELECT date, count(event_id) AS reported_events
    FROM events_data LEFT JOIN pairs USING (user_id) GROUP BY date
)
SELECT *, reported_events - stored_events AS surplus FROM stored JOIN reported USING (date)
"""

WAREHOUSE_END_TO_END = f"""{INPUT_CTES}, {MERGED_USERS}, {MERGED_COUNTRIES},
loaded_pairs AS (
    SELECT user_id, coalesce(country_name, 'UNKNOWN') AS country_name
    FROM merged_users LEFT JOIN merged_countries USING (country_code)
),
all_events AS (FROM stored_events UNION ALL SELECT {EVENT_COLUMNS} FROM topic_events)
SELECT e.user_id, country_name, date, count(event_id) AS event_count
FROM all_events e LEFT JOIN loaded_pairs p ON e.user_id = p.user_id AND date = DATE '2026-01-14'
GROUP BY ALL
"""

JOB_ENTRY_POINT = f"""{INPUT_CTES}
SELECT 1 AS call_no, 'batch' AS job_type, 'countries' AS table_name, 'ok' AS status,
       count(*) AS table_rows
FROM country_records
UNION ALL SELECT 2, 'batch', 'user', 'ok', count(*) FROM (SELECT DISTINCT user_id FROM user_records)
UNION ALL SELECT 3, 'streaming', 'events', 'ok', count(*) FROM event_messages
UNION ALL SELECT 4, 'batch', 'devices', 'rejected', NULL
UNION ALL SELECT 5, 'hourly', 'user', 'rejected', NULL
"""
