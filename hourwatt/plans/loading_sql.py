"""DuckDB SQL for the results of ``hourwatt.plans.loading``."""

from hourwatt.plans.feeds_sql import PANEL, panel_sql
from hourwatt.plans.files_sql import FETCHES, READABLE_FILES, readings_sql

_ONLINE_FILES = f"""
SELECT * FROM ({READABLE_FILES})
WHERE dataset = 'price' AND origin = 'local' AND file_year BETWEEN 2021 AND 2025
   OR file_id IN (SELECT file_id FROM ({FETCHES}) WHERE outcome = 'fetched')
QUALIFY count(DISTINCT dataset) OVER () = 4
"""


def _local_files_sql(last_year: int) -> str:
    return f"""
SELECT * FROM ({READABLE_FILES})
WHERE origin = 'local' AND file_year BETWEEN 2021 AND {last_year} AND dataset IN ('price', 'storage', 'inflow', 'load')
QUALIFY count(*) OVER () = 4 * ({last_year} - 2020)
"""


def _line_readings_sql(files_query: str) -> str:
    return f"SELECT *, line_id AS row_id FROM ({readings_sql(files_query)})"


def _file_panel_sql(files_query: str) -> str:
    panel_query = panel_sql(_line_readings_sql(files_query), "file_year, row_id")
    return f"SELECT row_id AS line_id, subsystem_id, ts, price, storage, inflow, demand FROM ({panel_query})"


def latest_per_hour_sql(panel_query: str) -> str:
    """Return SQL that deduplicates ``panel_query`` by subsystem and timestamp, keeping the highest ``row_id``."""
    return f"SELECT * FROM ({panel_query}) QUALIFY row_id = max(row_id) OVER (PARTITION BY subsystem_id, ts)"


ONLINE_READINGS = _line_readings_sql(_ONLINE_FILES)

ONLINE_PANEL = _file_panel_sql(_ONLINE_FILES)

LOCAL_PANEL = _file_panel_sql(_local_files_sql(2024))

OUTAGE_SIMULATION = f"""
WITH works AS (
    SELECT EXISTS ({_local_files_sql(2024)}) AS to_2024, EXISTS ({_local_files_sql(2025)}) AS to_2025,
           EXISTS ({_ONLINE_FILES}) AS online
),
runs AS (
    SELECT 1 AS run, if(to_2024, 'local', 'failed') AS tier, 'to_2024' AS source FROM works
    UNION ALL SELECT 2, if(to_2025, 'local', 'failed'), 'to_2025' FROM works
    UNION ALL SELECT 3, 'snapshot', 'saved'
    UNION ALL SELECT 4, if(online, 'online', 'snapshot'), if(online, 'online', 'saved') FROM works
    UNION ALL SELECT 5, 'snapshot', if(online, 'online', 'saved') FROM works
),
panels AS (
    SELECT 'to_2024' AS source, ts, price, demand FROM ({LOCAL_PANEL})
    UNION ALL SELECT 'to_2025', ts, price, demand FROM ({_file_panel_sql(_local_files_sql(2025))})
    UNION ALL SELECT 'online', ts, price, demand FROM ({ONLINE_PANEL})
    UNION ALL SELECT 'saved', ts, price, demand FROM panel_snapshot
)
SELECT run, tier, count(ts) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(price) AS mean_price, avg(demand) AS mean_demand
FROM runs LEFT JOIN panels USING (source)
GROUP BY run, tier
"""

SAVED_HISTORY = "SELECT * FROM panel_snapshot ORDER BY ts, row_id"

MERGED_HISTORY = f"""
WITH sides AS (
    SELECT *, false AS is_fresh FROM ({latest_per_hour_sql("FROM panel_snapshot")})
    UNION ALL BY NAME
    SELECT *, true AS is_fresh FROM ({latest_per_hour_sql(PANEL)})
)
SELECT subsystem_id, ts, price, storage, inflow, demand,
       CASE WHEN count(*) OVER same_hour = 2 THEN 'updated' WHEN is_fresh THEN 'inserted' ELSE 'kept' END AS action
FROM sides
WINDOW same_hour AS (PARTITION BY subsystem_id, ts)
QUALIFY is_fresh = max(is_fresh) OVER same_hour
"""

BACKFILLED_YEARS = f"""
WITH snapshot AS (
    SELECT * FROM ({ONLINE_PANEL}) WHERE year(ts) <> 2022 OR NOT EXISTS ({_local_files_sql(2024)})
    UNION ALL
    SELECT * FROM ({LOCAL_PANEL}) WHERE year(ts) = 2022
)
SELECT subsystem_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(price) AS mean_price, avg(storage) AS mean_storage, avg(inflow) AS mean_inflow, avg(demand) AS mean_demand
FROM snapshot
GROUP BY ALL
"""
