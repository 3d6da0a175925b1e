"""DuckDB SQL for the output tables of ``hourwatt.plans.streams`` that have no batch equivalent."""

from hourwatt.plans.feeds_sql import FIRST_DAILY_READINGS, KEYED_READINGS
from hourwatt.plans.loading_sql import latest_per_hour_sql

CLEAN_PRICES = f"""
SELECT row_id, subsystem_id, ts, value AS price, received_at
FROM ({KEYED_READINGS})
WHERE dataset = 'price' AND value IS NOT NULL
"""

DEDUPLICATED_DAILY_READINGS = f"SELECT * EXCLUDE (n_rows) FROM ({FIRST_DAILY_READINGS})"

FEED_FRESHNESS = f"""
SELECT dataset, subsystem_id, count(*) AS n_rows, count(*) - count(value) AS n_no_value,
       count(*) FILTER (received_at > ts + INTERVAL 48 HOUR) AS n_late, max(received_at) AS last_received_at,
       last(ts ORDER BY received_at, row_id) AS last_ts, last(value ORDER BY received_at, row_id) AS last_value
FROM ({KEYED_READINGS})
GROUP BY dataset, subsystem_id
"""

DAILY_BASELINE_ERRORS = f"""
WITH hours AS ({latest_per_hour_sql(CLEAN_PRICES)})
SELECT subsystem_id, forecast_date, count(*) AS n_forecasts, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT f.subsystem_id, CAST(f.ts AS DATE) AS forecast_date, a.price - greatest(f.price, 61.07) AS miss
    FROM hours f JOIN hours a ON a.subsystem_id = f.subsystem_id AND a.ts = f.ts + INTERVAL 1 HOUR
)
GROUP BY subsystem_id, forecast_date
"""
