"""DuckDB reference queries for the expected results of the ``insights`` plans on an export."""

from millrace.plans.inputs_sql import INPUT_CTES

EVENTS_COUNTRY_AS_OF = f"""{INPUT_CTES},
instants AS (
    SELECT user_id, created_at, max(country_code) AS country_code FROM versions GROUP BY ALL
)
SELECT event_id, e.user_id, event_timestamp, country_code, created_at AS version_time
FROM stored_events e
ASOF LEFT JOIN instants v ON e.user_id = v.user_id AND e.event_timestamp >= v.created_at
"""

USER_COUNTRY_MOVES = f"""{INPUT_CTES},
instants AS (
    SELECT user_id, created_at, max(country_code) AS to_code
    FROM versions WHERE country_code <> 'UNKNOWN' GROUP BY ALL
),
steps AS (
    SELECT *, lag(to_code) OVER (PARTITION BY user_id ORDER BY created_at) AS from_code
    FROM instants
)
SELECT from_code, to_code, count(*) AS move_count, count(DISTINCT user_id) AS user_count
FROM steps WHERE from_code <> to_code GROUP BY ALL
"""

COUNTRY_DAILY_ACTIVITY = f"""{INPUT_CTES}
SELECT date, country_name, count(*) AS event_rows,
       count(*) FILTER (event_type = 'view') AS view_rows,
       count(*) FILTER (event_type = 'click') AS click_rows,
       count(*) FILTER (event_type = 'purchase') AS purchase_rows,
       count(*) FILTER (event_type = 'login') AS login_rows,
       count(*) FILTER (
           coalesce(event_type, '') NOT IN ('view', 'click', 'purchase', 'login')
       ) AS other_rows,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers
FROM located_events GROUP BY ALL
"""

TOP_USERS_PER_COUNTRY = f"""{INPUT_CTES},
weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, country_name, user_id,
           count(*) AS event_rows
    FROM located_events WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT week_start, country_name, (row_number() OVER league)::INTEGER AS place, user_id, event_rows
FROM weekly
WINDOW league AS (PARTITION BY week_start, country_name ORDER BY event_rows DESC, user_id)
QUALIFY place <= 10
"""

_VOLUMES = """
volumes AS (
    SELECT date, country_name, count(*) AS n FROM located_events WHERE date IS NOT NULL GROUP BY ALL
)"""

DAILY_VOLUME_ANOMALIES = f"""{INPUT_CTES}, {_VOLUMES},
compared AS (
    SELECT d.date, country_name,
           coalesce(sum(n) FILTER (v.date = d.date), 0)::BIGINT AS event_rows,
           coalesce(sum(n) FILTER (v.date < d.date), 0)::BIGINT AS previous_rows
    FROM (SELECT DISTINCT date FROM volumes) d
    JOIN volumes v ON v.date BETWEEN d.date - 7 AND d.date
    GROUP BY ALL
)
SELECT *, CASE WHEN 7 * event_rows > 3 * previous_rows THEN 'surge'
               WHEN 21 * event_rows < previous_rows THEN 'drop' END AS kind
FROM compared WHERE previous_rows >= 70 AND kind IS NOT NULL
"""

SQL_ACTIVITY_ROLLUP = f"""{INPUT_CTES}
SELECT CASE grouping(country_name, event_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'country'
            ELSE 'total' END AS level,
       country_name, event_type, count(*) AS event_rows, count(DISTINCT user_id) AS active_users
FROM located_events WHERE date <= DATE '2026-01-14'
GROUP BY ROLLUP (country_name, event_type)
"""

_USER_DAYS = """
WITH user_days AS (
    SELECT user_id, date, count(*) AS n, count(*) FILTER (event_type = 'purchase') AS bought
    FROM events_data WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)"""

ROLLING_ACTIVE_USERS = f"""{_USER_DAYS}
SELECT d.date,
       count(DISTINCT user_id) FILTER (u.date = d.date) AS users_1d,
       count(DISTINCT user_id) FILTER (u.date > d.date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT date FROM user_days) d
JOIN user_days u ON u.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
"""

COHORT_RETENTION = f"""{_USER_DAYS},
cohorts AS (
    SELECT user_id, date_trunc('week', min(date))::DATE AS cohort_week
    FROM user_days GROUP BY user_id
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_week, ((date - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM user_days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
"""

USER_ACTIVITY_PROFILE = f"""{_USER_DAYS},
days AS (
    SELECT *, date - (row_number() OVER (PARTITION BY user_id ORDER BY date))::INTEGER AS streak
    FROM user_days WHERE date <= DATE '2026-01-14'
),
streaks AS (SELECT *, count(*) OVER (PARTITION BY user_id, streak) AS streak_days FROM days)
SELECT user_id, coalesce(sum(n), 0)::BIGINT AS event_rows,
       coalesce(sum(bought), 0)::BIGINT AS purchases, count(date) AS active_days,
       coalesce(max(streak_days), 0) AS longest_streak,
       min(date) AS first_date, max(date) AS last_date,
       CASE WHEN last_date IS NULL THEN 'never' WHEN last_date >= DATE '2026-01-01' THEN 'active'
            ELSE 'dormant' END AS status
FROM (SELECT DISTINCT user_id FROM user_table WHERE user_id IS NOT NULL)
LEFT JOIN streaks USING (user_id)
GROUP BY user_id
"""

DEVICE_VERSION_ADOPTION = f"""{INPUT_CTES},
latest AS (
    SELECT * FROM stored_users WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY created_at DESC NULLS LAST, device_os DESC NULLS LAST,
                 device_version DESC NULLS LAST
    ) = 1
),
devices AS (
    SELECT device_os, device_version, count(DISTINCT u.user_id) AS user_count,
           count(e.user_id) AS event_rows
    FROM latest u LEFT JOIN events_data e ON e.user_id = u.user_id GROUP BY ALL
)
SELECT *, (
    SELECT sum(o.user_count) FROM devices o
    WHERE o.device_os IS NOT DISTINCT FROM d.device_os AND o.device_version <= d.device_version
) / (
    SELECT sum(o.user_count) FROM devices o
    WHERE o.device_os IS NOT DISTINCT FROM d.device_os AND o.device_version IS NOT NULL
) AS share_up_to
FROM devices d
"""

USER_SESSIONS = f"""{INPUT_CTES},
spaced AS (
    SELECT *, row_number() OVER timeline AS place,
           event_timestamp - lag(event_timestamp) OVER timeline > INTERVAL 30 MINUTE AS opens
    FROM stored_events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_timestamp, event_type NULLS FIRST)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY place) AS session_no
    FROM spaced
)
SELECT user_id, session_no,
       min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       first(event_type ORDER BY place) AS entry_type, last(event_type ORDER BY place) AS exit_type,
       count(*) AS event_rows, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session_no
"""

PURCHASE_FUNNEL = """
WITH logins AS (
    SELECT user_id, date, min(event_timestamp) AS login FROM events_data
    WHERE event_type = 'login' AND user_id IS NOT NULL AND date IS NOT NULL
      AND event_timestamp IS NOT NULL
    GROUP BY ALL
),
views AS (
    SELECT user_id, date, min(event_timestamp) AS viewed
    FROM events_data JOIN logins USING (user_id, date)
    WHERE event_type = 'view' AND event_timestamp > login GROUP BY ALL
),
clicks AS (
    SELECT user_id, date, min(event_timestamp) AS clicked
    FROM events_data JOIN views USING (user_id, date)
    WHERE event_type = 'click' AND event_timestamp > viewed GROUP BY ALL
),
purchases AS (
    SELECT user_id, date, min(event_timestamp) AS bought
    FROM events_data JOIN clicks USING (user_id, date)
    WHERE event_type = 'purchase' AND event_timestamp > clicked GROUP BY ALL
)
SELECT date, count(login) AS login_users, count(viewed) AS view_users,
       count(clicked) AS click_users, count(bought) AS purchase_users,
       count(bought) / count(login) AS conversion
FROM logins
LEFT JOIN views USING (user_id, date)
LEFT JOIN clicks USING (user_id, date)
LEFT JOIN purchases USING (user_id, date)
GROUP BY date
"""

# The queries below compute the ground truth used to test the approximations and models.

TYPE_SUCCESSORS = """
SELECT event_type, successor, count(*) AS n
FROM (
    SELECT event_type, CASE
        WHEN epoch_us(lead(event_timestamp) OVER timeline) - epoch_us(event_timestamp) <= 1800000000
        THEN lead(event_type) OVER timeline END AS successor
    FROM events_data
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_timestamp, event_type)
)
GROUP BY ALL
"""

EXACT_ACTIVE_USERS = f"""{INPUT_CTES}
SELECT period, date_trunc(period, date)::DATE AS period_start, country_name,
       count(*) AS event_rows, count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM located_events)
WHERE user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

EVENTS_PER_USER_BY_DATE = f"""{_USER_DAYS}
SELECT date, list(n) AS counts FROM user_days GROUP BY date
"""

ROWS_PER_USER = (
    "SELECT user_id, count(*) FROM events_data WHERE user_id IS NOT NULL GROUP BY ALL"
)

TYPE_SHARES = """
SELECT user_id,
       avg((event_type = 'view')::INTEGER) AS view_share,
       avg((event_type = 'click')::INTEGER) AS click_share,
       avg((event_type = 'purchase')::INTEGER) AS purchase_share,
       avg((event_type = 'login')::INTEGER) AS login_share
FROM events_data
WHERE user_id IS NOT NULL AND event_type IN ('view', 'click', 'purchase', 'login')
GROUP BY user_id
"""

PURCHASE_OUTCOMES = f"""{_USER_DAYS}
SELECT user_id, (sum(bought) FILTER (date <= DATE '2026-01-07'))::BIGINT AS past_purchases,
       bool_or(bought > 0 AND date BETWEEN DATE '2026-01-08' AND DATE '2026-01-14') AS purchased
FROM user_days GROUP BY user_id HAVING min(date) <= DATE '2026-01-07'
"""

CHURN_OUTCOMES = f"""{_USER_DAYS}
SELECT user_id,
       (DATE '2026-01-07' - max(date) FILTER (date <= DATE '2026-01-07'))::INTEGER AS idle_days,
       NOT bool_or(date BETWEEN DATE '2026-01-08' AND DATE '2026-01-14') AS churned
FROM user_days GROUP BY user_id
HAVING bool_or(date BETWEEN DATE '2025-12-25' AND DATE '2026-01-07')
"""

HELD_OUT_VOLUMES = f"""{INPUT_CTES}, {_VOLUMES},
asked AS (
    SELECT country_name, DATE '2026-01-07' + unnest([1, 2, 3, 4, 5, 6, 7]) AS date
    FROM (SELECT DISTINCT country_name FROM volumes WHERE date <= DATE '2026-01-07')
)
SELECT a.country_name, a.date,
       coalesce(sum(n) FILTER (v.date = a.date), 0)::BIGINT AS actual_rows,
       coalesce(sum(n) FILTER (v.date = a.date - 7), 0)::BIGINT AS week_before_rows
FROM asked a JOIN volumes v ON a.country_name IS NOT DISTINCT FROM v.country_name
GROUP BY ALL
"""
