"""Ad hoc SQL queries over the warehouse tables."""

from typing import Any

from pyspark.sql import DataFrame

from millrace.warehouse import Warehouse

# Activity by home country and event type up to :end_date, with subtotals and a grand total.
# Events are pre-aggregated per user, which keeps the join small and avoids a distinct count.
ACTIVITY_ROLLUP_SQL = """
WITH homes AS (
    SELECT user_id, coalesce(min(country_name), 'UNKNOWN') AS country_name
    FROM user_table LEFT JOIN countries_table USING (country_code)
    GROUP BY user_id
),
user_types AS (
    SELECT user_id, event_type, count(*) AS event_rows
    FROM events_data
    WHERE date <= :end_date
    GROUP BY user_id, event_type
),
user_levels AS (
    SELECT user_id, event_type, sum(event_rows) AS event_rows,
           if(grouping(event_type) = 1, 'country', 'detail') AS level
    FROM user_types
    GROUP BY GROUPING SETS ((user_id, event_type), (user_id))
),
country_levels AS (
    SELECT level, country_name, event_type,
           sum(event_rows) AS event_rows, count(user_id) AS active_users
    FROM user_levels LEFT JOIN homes USING (user_id)
    GROUP BY level, country_name, event_type
)
SELECT * FROM country_levels
UNION ALL
SELECT 'total', NULL, NULL,
       coalesce(sum(event_rows) FILTER (WHERE level = 'country'), 0),
       coalesce(sum(active_users) FILTER (WHERE level = 'country'), 0)
FROM country_levels
"""


def run_sql(warehouse: Warehouse, sql_text: str, **parameters: Any) -> DataFrame:
    """Run a SQL query over the views ``user_table``, ``countries_table`` and ``events_data``.

    The views expose each table's current version. ``parameters`` are bound to the query's ``:name``
    markers as typed values and are never interpolated into the SQL string.
    """
    warehouse.users.read().createOrReplaceTempView("user_table")
    warehouse.countries.read().createOrReplaceTempView("countries_table")
    warehouse.events.read().createOrReplaceTempView("events_data")
    return warehouse.spark.sql(sql_text, args=parameters)
