"""DuckDB reference queries for the expected results of the ``loads`` plans on an export."""

from millrace.plans.inputs_sql import LATEST_USER_ORDER_BY, INPUT_CTES

_LATEST_RECORDS = f"""
incoming AS (
    SELECT * EXCLUDE (drop_date) FROM user_records
    QUALIFY row_number() OVER (PARTITION BY user_id {LATEST_USER_ORDER_BY}) = 1
)"""

MERGED_USERS = f"""{_LATEST_RECORDS},
remaining AS (SELECT * FROM stored_users WHERE country_code IS DISTINCT FROM 'IN'),
merged_users AS (
    SELECT t.* FROM remaining t
    ANTI JOIN incoming s ON s.user_id = t.user_id AND s.created_at > t.created_at
    UNION ALL
    SELECT s.* FROM remaining t
    JOIN incoming s ON s.user_id = t.user_id AND s.created_at > t.created_at
    UNION ALL
    SELECT * FROM incoming ANTI JOIN remaining USING (user_id)
)"""

# State of the countries table after merging each drop in order; step 0 is the stored table.
MERGED_COUNTRIES = """
country_drops AS (SELECT *, dense_rank() OVER (ORDER BY drop_date) AS step FROM country_records),
country_steps AS (
    SELECT 0::BIGINT AS step, country_code, country_name FROM countries_table
    UNION ALL
    (
        WITH matched AS (
            SELECT t.step + 1 AS step, t.country_code, t.country_name, (
                SELECT list(s.country_name) FROM country_drops s
                WHERE s.step = t.step + 1 AND s.country_code = t.country_code
                  AND s.country_name <> t.country_name
            ) AS renames
            FROM country_steps t WHERE t.step < (SELECT max(step) FROM country_drops)
        ),
        accepted AS (
            SELECT step FROM matched GROUP BY step HAVING max(coalesce(len(renames), 0)) < 2
        )
        SELECT step, country_code,
               coalesce(CASE WHEN step IN (FROM accepted) THEN renames[1] END, country_name)
        FROM matched
        UNION ALL
        SELECT step, country_code, country_name
        FROM country_drops SEMI JOIN accepted USING (step) ANTI JOIN matched USING (country_code)
    )
),
merged_countries AS (
    SELECT country_code, country_name FROM country_steps QUALIFY step = max(step) OVER ()
)"""

USER_JSON_READ = f"""{INPUT_CTES}
SELECT user_id, created_at, country_code, device_os, device_version
FROM user_lines WHERE defect IS NULL
"""

COUNTRIES_CSV_READ = f"{INPUT_CTES} SELECT * FROM country_records"

USER_DIMENSION_LOAD = f"{INPUT_CTES}, {MERGED_USERS} SELECT * FROM merged_users"

USER_FIRST_LOAD = (
    f"{INPUT_CTES}, {_LATEST_RECORDS} SELECT * FROM incoming WHERE user_id IS NOT NULL"
)

# The initial row is the stored row or, for a new user, the record from their first drop. The user's
# latest record replaces it only if strictly newer; timestamp ties resolve to the earliest drop.
USER_DAILY_LOADS_ARCHIVED = f"""{INPUT_CTES},
daily AS (
    SELECT * FROM user_records
    QUALIFY row_number() OVER (PARTITION BY drop_date, user_id {LATEST_USER_ORDER_BY}) = 1
),
starts AS (
    SELECT * FROM stored_users
    UNION ALL
    SELECT * EXCLUDE (drop_date) FROM daily ANTI JOIN stored_users USING (user_id)
    QUALIFY user_id IS NULL OR row_number() OVER (PARTITION BY user_id ORDER BY drop_date) = 1
),
winners AS (
    SELECT * EXCLUDE (drop_date) FROM daily
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, drop_date
    ) = 1
)
SELECT t.* FROM starts t
ANTI JOIN winners s ON s.user_id = t.user_id AND s.created_at > t.created_at
UNION ALL
SELECT s.* FROM starts t JOIN winners s ON s.user_id = t.user_id AND s.created_at > t.created_at
"""

USER_LOAD_RESTART = f"""{INPUT_CTES}, {_LATEST_RECORDS},
sizes AS (
    SELECT (SELECT count(*) FROM stored_users) AS stored,
           (SELECT count(*) FROM incoming ANTI JOIN stored_users USING (user_id)) AS added,
           (SELECT count(*) FROM incoming WHERE user_id IS NULL) AS keyless,
           (SELECT count(*) FROM stored_users t JOIN incoming s USING (user_id)
            WHERE s.created_at > t.created_at) AS newer
)
SELECT 'interrupted' AS stage, 0 AS inserted_rows, 0 AS updated_rows, stored AS row_count FROM sizes
UNION ALL SELECT 'resumed', added, newer, stored + added FROM sizes
UNION ALL SELECT 'repeated', keyless, 0, stored + added + keyless FROM sizes
"""

USER_DELETE_BY_COUNTRY = f"""{INPUT_CTES}
SELECT * FROM stored_users WHERE country_code IS DISTINCT FROM 'IN'
"""

USER_KEY_REPAIR = f"""{INPUT_CTES}
SELECT *
FROM (SELECT * REPLACE (coalesce(country_code, 'UNKNOWN') AS country_code) FROM stored_users)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id {LATEST_USER_ORDER_BY}) = 1
"""

USER_TABLE_VERSION_DIFF = f"""{INPUT_CTES}, {MERGED_USERS}
SELECT *, count(*) AS copies FROM (
    SELECT 'added' AS change, * FROM (FROM merged_users EXCEPT ALL FROM stored_users)
    UNION ALL
    SELECT 'removed', * FROM (FROM stored_users EXCEPT ALL FROM merged_users)
)
GROUP BY ALL
"""

USER_VERSION_HISTORY = f"""{INPUT_CTES},
instants AS (
    SELECT *, (country_code, device_os, device_version) AS state FROM versions
    QUALIFY row_number() OVER (PARTITION BY user_id, created_at {LATEST_USER_ORDER_BY}) = 1
),
changes AS (
    SELECT * FROM instants
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY created_at)
)
SELECT user_id, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS valid_to,
       country_code, device_os, device_version
FROM changes
"""

COUNTRIES_DIMENSION_LOAD = (
    f"{INPUT_CTES}, {MERGED_COUNTRIES} SELECT * FROM merged_countries"
)
