"""DuckDB SQL for the results of ``hourwatt.plans.features``."""

from hourwatt.plans.feeds_sql import TYPED_LOAD, TYPED_PRICES, single_series_sql
from hourwatt.plans.loading_sql import latest_per_hour_sql

_LAG_OFFSETS = (1, 2, 3, 24, 168)
_LAGS = [(name, offset) for offset in _LAG_OFFSETS for name in ("price", "demand")]
_FEATURE_COLUMNS = (
    *("price", "storage", "inflow", "hour", "day_of_week", "month", "is_weekend"),
    *(f"{name}_lag_{offset}" for name, offset in _LAGS),
    *("price_mean_24", "demand_mean_24"),
)
_FEATURE_ARRAY = f"CAST([{', '.join(_FEATURE_COLUMNS)}] AS DOUBLE[])"


def feature_table_sql(panel_query: str, order_by: str = "ts, row_id") -> str:
    """Return SQL that builds the feature table from ``panel_query``."""
    return f"""
SELECT * FROM (
    SELECT *, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
           CAST(month(ts) AS INTEGER) AS month, CAST(isodow(ts) > 5 AS INTEGER) AS is_weekend,
           {", ".join(f"lag({name}, {offset}) OVER w AS {name}_lag_{offset}" for name, offset in _LAGS)},
           avg(price) OVER m AS price_mean_24, avg(demand) OVER m AS demand_mean_24, lead(price) OVER w AS target
    FROM ({panel_query})
    WINDOW w AS (PARTITION BY subsystem_id ORDER BY {order_by}),
           m AS (PARTITION BY subsystem_id ORDER BY {order_by} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
WHERE COLUMNS(*) IS NOT NULL
"""


def model_rows_sql(panel_query: str, order_by: str = "ts, row_id") -> str:
    """Return SQL for the feature table with per-subsystem ``position``, row count ``n`` and ``split`` columns."""
    return f"""
SELECT *, CASE WHEN position < n * 8 // 10 THEN 'train' WHEN position < n * 9 // 10 THEN 'validation' ELSE 'test' END
          AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY subsystem_id ORDER BY {order_by}) - 1 AS position,
           count(*) OVER (PARTITION BY subsystem_id) AS n
    FROM ({feature_table_sql(panel_query, order_by)})
)
"""


FEATURE_TABLE = feature_table_sql("FROM panel_snapshot")

MODEL_ROWS = model_rows_sql("FROM panel_snapshot")

_SINGLE_SERIES_SNAPSHOT = single_series_sql("FROM panel_snapshot")

SINGLE_SERIES_FEATURES = f"SELECT * EXCLUDE (subsystem_id) FROM ({feature_table_sql(_SINGLE_SERIES_SNAPSHOT)})"

SPLITS = f"SELECT row_id, subsystem_id, ts, position, split FROM ({MODEL_ROWS})"

SINGLE_SERIES_SPLITS = f"SELECT row_id, ts, position, split FROM ({model_rows_sql(_SINGLE_SERIES_SNAPSHOT)})"

DESIGN_MATRIX = f"""
SELECT row_id, subsystem_id, ts, split, {_FEATURE_ARRAY} AS features, target AS label FROM ({MODEL_ROWS})
"""

TARGETS = """
SELECT row_id, subsystem_id, ts, lead(price) OVER w AS target, lead(ts) OVER w AS target_ts,
       CASE WHEN target_ts IS NULL THEN 'none' WHEN target_ts = ts THEN 'same_time'
            WHEN target_ts = ts + INTERVAL 1 HOUR THEN 'next_hour' ELSE 'other' END AS horizon
FROM panel_snapshot
WINDOW w AS (PARTITION BY subsystem_id ORDER BY ts, row_id)
"""

INCREMENTAL_FEATURES = f"""
SELECT * FROM ({FEATURE_TABLE})
WHERE row_id IN (SELECT row_id FROM ({TARGETS}) WHERE target_ts >= TIMESTAMP '2024-01-01')
"""

LOAD_LAGS = f"""
SELECT *, {", ".join(f"lag(demand, {offset}) OVER w AS demand_lag_{offset}" for offset in _LAG_OFFSETS)}
FROM ({TYPED_LOAD})
WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY subsystem_id, area_id ORDER BY ts, row_id)
"""

TRAILING_MEANS = f"""
SELECT *, CAST(count(price) OVER m AS INTEGER) AS n_present,
       CASE WHEN n_present = 24 THEN avg(price) OVER m END AS price_mean_24
FROM ({TYPED_PRICES})
WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL
WINDOW m AS (PARTITION BY subsystem_id ORDER BY ts, row_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""


def _value_at_offset_sql(column: str, hours: int) -> str:
    return f"(SELECT {column} FROM hours o WHERE o.subsystem_id = h.subsystem_id AND o.ts = h.ts + to_hours({hours}))"


TIME_BASED_FEATURES = f"""
WITH hours AS ({latest_per_hour_sql("FROM panel_snapshot")})
SELECT subsystem_id, ts, {", ".join(f"{_value_at_offset_sql(name, -offset)} AS {name}_lag_{offset}" for name, offset in _LAGS)},
       CASE WHEN count(*) OVER m = 24 THEN avg(price) OVER m END AS price_mean_24,
       CASE WHEN count(*) OVER m = 24 THEN avg(demand) OVER m END AS demand_mean_24,
       {_value_at_offset_sql("price", 1)} AS target
FROM hours h
WINDOW m AS (
    PARTITION BY subsystem_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
"""

GAPS = """
SELECT *, CAST(ceil((epoch_us(first_after) - epoch_us(last_before)) / 3600e6) - 1 AS BIGINT) AS missing_hours
FROM (
    SELECT subsystem_id, lag(ts) OVER (PARTITION BY subsystem_id ORDER BY ts) AS last_before, ts AS first_after
    FROM (SELECT DISTINCT subsystem_id, ts FROM panel_snapshot)
)
WHERE first_after > last_before + INTERVAL 1 HOUR
"""

_FEATURE_NAMES = f"SELECT unnest({list(_FEATURE_COLUMNS)}) AS feature"

_FEATURE_VALUES = f"SELECT split, target, unnest({list(_FEATURE_COLUMNS)}) AS feature, unnest({_FEATURE_ARRAY}) AS v FROM ({MODEL_ROWS})"

TARGET_CORRELATIONS = f"""
SELECT feature, count(v) AS n_rows, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
       CASE WHEN min(v) < max(v) AND min(target) < max(target) THEN corr(v, target) END AS correlation
FROM ({_FEATURE_NAMES}) LEFT JOIN (SELECT * FROM ({_FEATURE_VALUES}) WHERE split = 'train') USING (feature)
GROUP BY feature
"""

AUTOCORRELATIONS = """
WITH numbered AS (
    SELECT subsystem_id, price, row_number() OVER (PARTITION BY subsystem_id ORDER BY ts, row_id) AS i
    FROM panel_snapshot
)
SELECT a.subsystem_id, CAST(k AS INTEGER) AS lag_rows, count(*) AS n_pairs,
       CASE WHEN min(a.price) < max(a.price) AND min(b.price) < max(b.price) THEN corr(a.price, b.price) END
           AS correlation
FROM (SELECT *, unnest(range(1, 169)) AS k FROM numbered) a
JOIN numbered b ON b.subsystem_id = a.subsystem_id AND b.i = a.i - k
GROUP BY ALL
HAVING count(*) >= 2
"""

DRIFT = f"""
WITH counts AS (
    SELECT feature, round(v, 8) AS rounded, count(*) FILTER (split = 'train') AS train,
           count(*) FILTER (split = 'test') AS test
    FROM ({_FEATURE_VALUES})
    GROUP BY ALL
),
sides AS (
    SELECT feature, CAST(coalesce(sum(train), 0) AS BIGINT) AS n_train,
           CAST(coalesce(sum(test), 0) AS BIGINT) AS n_test,
           min(rounded) FILTER (train > 0) AS low, max(rounded) FILTER (train > 0) AS high
    FROM ({_FEATURE_NAMES}) LEFT JOIN counts USING (feature)
    GROUP BY feature
),
climbed AS (
    SELECT *, sum(train) OVER w AS train_up_to, sum(test) OVER w AS test_up_to
    FROM counts
    WINDOW w AS (PARTITION BY feature ORDER BY rounded ROWS UNBOUNDED PRECEDING)
)
SELECT feature, n_train, n_test,
       CASE WHEN n_train > 0 AND n_test > 0 THEN max(abs(train_up_to / n_train - test_up_to / n_test)) END AS distance,
       CASE WHEN n_train > 0 AND n_test > 0 THEN CAST(sum(if(rounded BETWEEN low AND high, 0, test)) AS BIGINT) END
           AS n_outside
FROM sides LEFT JOIN climbed USING (feature)
GROUP BY feature, n_train, n_test
"""
