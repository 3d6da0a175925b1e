"""DuckDB SQL for the exact results of ``hourwatt.plans.market``."""

from hourwatt.plans.feeds_sql import MEAN_LOAD
from hourwatt.plans.loading_sql import latest_per_hour_sql

_LATEST_PER_HOUR = latest_per_hour_sql("FROM panel_snapshot")

FLOOR_PRICE_RUNS = f"""
WITH marked AS (
    SELECT *, coalesce(lag(price) OVER w <= 61.07 AND lag(ts) OVER w + INTERVAL 1 HOUR = ts, false) AS continues
    FROM ({_LATEST_PER_HOUR})
    WINDOW w AS (PARTITION BY subsystem_id ORDER BY ts)
)
SELECT subsystem_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_hours,
       count(*) FILTER (price < 61.07) AS n_below, min(price) AS min_price
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY subsystem_id ORDER BY ts) AS spell FROM marked)
WHERE price <= 61.07
GROUP BY subsystem_id, spell
"""

PRICE_ROLLUP = f"""
SELECT subsystem_id, grain, CAST(date_trunc(grain, ts) AS DATE) AS period_start, count(*) AS n_hours,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price,
       sum(price * demand) FILTER (demand > 0) / sum(demand) FILTER (demand > 0) AS weighted_price,
       avg(storage) AS mean_storage, avg(inflow) AS mean_inflow
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM ({_LATEST_PER_HOUR}))
GROUP BY ALL
"""

PRICE_SPREADS = f"""
SELECT ts, count(*) AS n_subsystems, min(price) AS min_price, max(price) AS max_price,
       max(price) - min(price) AS spread,
       first(subsystem_id ORDER BY price, subsystem_id) AS cheapest_id,
       first(subsystem_id ORDER BY price DESC, subsystem_id) AS dearest_id
FROM ({_LATEST_PER_HOUR})
GROUP BY ts
"""

LOAD_PROFILES = f"""
SELECT subsystem_id, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS n_hours, avg(demand) AS mean_demand, max(demand) AS peak_demand
FROM ({MEAN_LOAD})
WHERE demand IS NOT NULL
GROUP BY ALL
"""

COUPLED_GROUPS = f"""
WITH RECURSIVE curves AS (
    SELECT subsystem_id, CAST(ts AS DATE) AS day, list(price ORDER BY ts) AS curve
    FROM ({_LATEST_PER_HOUR})
    WHERE ts = date_trunc('hour', ts)
    GROUP BY ALL
    HAVING count(*) = 24 AND max(price) > 61.07
),
links AS (SELECT DISTINCT a.subsystem_id AS a, b.subsystem_id AS b FROM curves a JOIN curves b USING (day, curve)),
reached (subsystem_id, other) AS (
    SELECT DISTINCT subsystem_id, subsystem_id FROM panel_snapshot
    UNION
    SELECT subsystem_id, b FROM reached JOIN links ON a = other
)
SELECT subsystem_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY subsystem_id
"""
