"""DuckDB reference queries for the exact results of ``hourwatt.plans.baselines``."""

from hourwatt.plans.features_sql import MODEL_ROWS, model_rows_sql
from hourwatt.plans.feeds_sql import PANEL

BASELINE_FORECASTS = f"""
SELECT row_id, subsystem_id, ts, target, greatest(price, 61.07) AS prediction, price < 61.07 AS floored,
       abs(target - prediction) AS abs_error
FROM ({MODEL_ROWS})
WHERE split = 'test'
"""

FEED_BASELINE_ERRORS = f"""
SELECT subsystem_id, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'validation') AS n_validation, count(miss) AS n_test,
       count(miss) FILTER (price < 61.07) AS n_floored,
       avg(abs(miss)) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, CASE WHEN split = 'test' THEN target - greatest(price, 61.07) END AS miss FROM ({model_rows_sql(PANEL)}))
GROUP BY subsystem_id
"""

# Omits recent_mean_label, since ties may round in either direction.
KPIS_BY_WINDOW = f"""
SELECT subsystem_id, window_rows, count(*) FILTER (age <= window_rows) AS n_recent,
       min(ts) FILTER (age <= window_rows) AS recent_start, avg(prediction) FILTER (age <= window_rows) AS recent_mean,
       avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse
FROM (
    SELECT *, CAST(unnest(range(24, 1001, 24)) AS INTEGER) AS window_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY subsystem_id ORDER BY ts DESC, row_id DESC) AS age
        FROM ({BASELINE_FORECASTS})
    )
)
GROUP BY subsystem_id, window_rows
"""

BASELINE_COMPARISON = f"""
WITH earlier AS (
    SELECT row_id, lag(price, 23) OVER w AS day_ago, lag(price, 167) OVER w AS week_ago
    FROM panel_snapshot
    WINDOW w AS (PARTITION BY subsystem_id ORDER BY ts, row_id)
)
SELECT subsystem_id, method, count(*) AS n_test, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT subsystem_id, unnest(['last', 'day', 'week', 'mean_24']) AS method,
           target - greatest(unnest([price, day_ago, week_ago, price_mean_24]), 61.07) AS miss
    FROM ({MODEL_ROWS}) JOIN earlier USING (row_id)
    WHERE split = 'test'
)
GROUP BY subsystem_id, method
"""

CALENDAR_ERRORS = f"""
SELECT coalesce(h, -1) AS hour, coalesce(w, -1) AS is_weekend,
       count(*) AS n_rows, count(*) FILTER (floored) AS n_floored,
       avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse, max(abs_error) AS max_error
FROM (SELECT *, CAST(hour(ts) AS INTEGER) AS h, CAST(isodow(ts) > 5 AS INTEGER) AS w FROM ({BASELINE_FORECASTS}))
GROUP BY CUBE (h, w)
HAVING count(*) > 0
"""

LARGEST_ERRORS = f"""
SELECT subsystem_id,
       CAST(row_number() OVER (PARTITION BY subsystem_id ORDER BY abs_error DESC, ts, row_id) AS INTEGER) AS place,
       row_id, ts, target, prediction, abs_error, storage, inflow, demand
FROM ({BASELINE_FORECASTS}) JOIN panel_snapshot USING (row_id, subsystem_id, ts)
QUALIFY place <= 10
"""
