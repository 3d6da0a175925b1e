"""DuckDB SQL for the results of ``hourwatt.plans.feeds``, plus fragments shared with other SQL modules."""


def parse_double_sql(text: str) -> str:
    """Return SQL that parses already trimmed text as a finite double, or null if invalid."""
    number = f"TRY_CAST({text} AS DOUBLE)"
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite({number}) THEN {number} END"


def parse_decimal_comma_sql(text: str) -> str:
    """Return SQL that parses decimal-comma text as a double, or null if invalid."""
    return parse_double_sql(f"replace(replace(trim({text}, ' '), '.', ''), ',', '.')")


def parse_bigint_sql(text: str) -> str:
    """Return SQL that parses text as a bigint, or null if invalid."""
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses text as a timestamp, or null if invalid."""
    text = f"trim({text}, ' ')"
    pattern = r"([1-9]\d{3}-\d\d-\d\d|\d\d/\d\d/[1-9]\d{3})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    date_candidates = ", ".join(
        f"try_strptime(left({text}, 10), '{fmt}')"
        for fmt in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y")
    )
    seconds = " + ".join(
        f"{unit_seconds} * coalesce(TRY_CAST(substr({text}, {start}, 2) AS INTEGER), 0)"
        for start, unit_seconds in ((12, 3600), (15, 60), (18, 1))
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN coalesce({date_candidates}) + to_seconds({seconds}) END"


def price_timestamp_sql(month: str, day: str, hour: str) -> str:
    """Return SQL that builds a timestamp from integer month (YYYYMM), day and hour, or null if invalid."""
    date = f"try_strptime(printf('%d-%02d-%02d', {month} // 100, {month} % 100, {day}), '%Y-%m-%d')"
    ts = f"{date} + to_hours(CASE WHEN {hour} BETWEEN -100000000 AND 100000000 THEN {hour} END)"
    return f"CASE WHEN {month} // 100 BETWEEN 1000 AND 9999 AND year({ts}) BETWEEN 1000 AND 9999 THEN {ts} END"


def _is_missing_sql(text: str) -> str:
    return f"coalesce(trim({text}, ' ') IN ('', 'NaN'), true)"


def _numeric_value_sql(value: str) -> str:
    return (
        f"CASE WHEN isfinite({value}) THEN {value} END, coalesce(isnan({value}), true)"
    )


READINGS = f"""
SELECT 'price' AS dataset, row_id, subsystem_id, CAST(NULL AS BIGINT) AS area_id, received_at,
       {price_timestamp_sql("mes_referencia", "dia", "hora")} AS ts,
       mes_referencia IS NULL OR dia IS NULL OR hora IS NULL AS no_time,
       {parse_decimal_comma_sql("pld_hora")} AS value, {_is_missing_sql("pld_hora")} AS no_value
FROM price_hourly
UNION ALL
SELECT 'storage', row_id, subsystem_id, NULL, received_at, {parse_timestamp_sql("ear_data")}, {_is_missing_sql("ear_data")},
       {parse_decimal_comma_sql("ear_verif_subsistema_percentual")}, {_is_missing_sql("ear_verif_subsistema_percentual")}
FROM storage_daily
UNION ALL
SELECT 'inflow', row_id, subsystem_id, NULL, received_at, {parse_timestamp_sql("ena_data")}, {_is_missing_sql("ena_data")},
       {_numeric_value_sql("ena_armazenavel_regiao_percentualmlt")}
FROM inflow_daily
UNION ALL
SELECT 'load', row_id, subsystem_id, area_id, received_at, {parse_timestamp_sql("din_instante")}, {_is_missing_sql("din_instante")},
       {_numeric_value_sql("val_cargaenergiahomwmed")}
FROM load_hourly
"""

KEYED_READINGS = (
    f"SELECT * FROM ({READINGS}) WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL"
)

TYPED_PRICES = f"SELECT row_id, subsystem_id, ts, value AS price FROM ({READINGS}) WHERE dataset = 'price'"

TYPED_LOAD = f"SELECT row_id, subsystem_id, area_id, ts, value AS demand FROM ({READINGS}) WHERE dataset = 'load'"

INVALID_ROWS = f"""
SELECT *, time_state = 'junk' OR value_state = 'junk' AS fails_strict
FROM (
    SELECT dataset, row_id, subsystem_id IS NOT NULL AS has_subsystem,
           CASE WHEN no_time THEN 'missing' WHEN ts IS NULL THEN 'junk' ELSE 'ok' END AS time_state,
           CASE WHEN no_value THEN 'missing' WHEN value IS NULL THEN 'junk' ELSE 'ok' END AS value_state
    FROM ({READINGS})
)
WHERE NOT has_subsystem OR time_state <> 'ok' OR value_state <> 'ok'
"""

FIRST_DAILY_READINGS = f"""
SELECT dataset, subsystem_id, ts, min(row_id) AS row_id, arg_min_null(value, row_id) AS value, count(*) AS n_rows
FROM ({KEYED_READINGS})
WHERE dataset IN ('storage', 'inflow')
GROUP BY dataset, subsystem_id, ts
"""

MEAN_LOAD = f"""
SELECT subsystem_id, ts, avg(value) AS demand, count(*) AS n_rows, count(value) AS n_values
FROM ({KEYED_READINGS})
WHERE dataset = 'load'
GROUP BY subsystem_id, ts
"""

OUTER_ALIGNMENT = f"""
WITH daily AS ({FIRST_DAILY_READINGS})
SELECT subsystem_id, ts,
       CAST(row_number() OVER (PARTITION BY subsystem_id, ts ORDER BY row_id) - 1 AS INTEGER) AS seq,
       row_id AS price_row_id, price, storage, inflow, demand
FROM (SELECT * FROM ({TYPED_PRICES}) WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL)
FULL JOIN (SELECT subsystem_id, ts, value AS storage FROM daily WHERE dataset = 'storage') USING (subsystem_id, ts)
FULL JOIN (SELECT subsystem_id, ts, value AS inflow FROM daily WHERE dataset = 'inflow') USING (subsystem_id, ts)
FULL JOIN ({MEAN_LOAD}) USING (subsystem_id, ts)
"""

FORWARD_FILLED = f"""
SELECT subsystem_id, ts,
       last_value(s IGNORE NULLS) OVER w AS storage, max(ts) FILTER (s IS NOT NULL) OVER w AS storage_ts,
       last_value(i IGNORE NULLS) OVER w AS inflow, max(ts) FILTER (i IS NOT NULL) OVER w AS inflow_ts
FROM (SELECT DISTINCT subsystem_id, ts, storage AS s, inflow AS i FROM ({OUTER_ALIGNMENT}))
WINDOW w AS (PARTITION BY subsystem_id ORDER BY ts)
"""

LOAD_ASOF_ALIGNMENT = f"""
SELECT row_id, subsystem_id, ts, demand, storage, inflow
FROM ({TYPED_LOAD}) JOIN ({FORWARD_FILLED}) USING (subsystem_id, ts)
"""

PRICES_AS_PUBLISHED = f"""
WITH usable AS (SELECT * FROM ({KEYED_READINGS}) WHERE value IS NOT NULL),
chosen AS (
    SELECT p.row_id, d.dataset, d.value, d.ts
    FROM usable p JOIN usable d ON d.subsystem_id = p.subsystem_id AND d.ts <= p.ts AND d.received_at <= p.ts
    WHERE p.dataset = 'price' AND d.dataset IN ('storage', 'inflow')
    QUALIFY row_number() OVER (
        PARTITION BY p.row_id, d.dataset ORDER BY d.ts DESC, d.received_at DESC, d.row_id DESC
    ) = 1
)
SELECT p.row_id, p.subsystem_id, p.ts, p.value AS price,
       s.value AS storage, s.ts AS storage_ts, i.value AS inflow, i.ts AS inflow_ts
FROM usable p
LEFT JOIN chosen s ON s.row_id = p.row_id AND s.dataset = 'storage'
LEFT JOIN chosen i ON i.row_id = p.row_id AND i.dataset = 'inflow'
WHERE p.dataset = 'price'
"""


def panel_sql(readings_query: str, order_by: str = "row_id") -> str:
    """Return SQL that builds the hourly panel from ``readings_query``. The ``order_by`` columns define input order."""
    return f"""
WITH placed AS (SELECT * FROM ({readings_query}) WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL),
kept AS (
    SELECT * FROM placed
    QUALIFY row_number() OVER (PARTITION BY dataset, subsystem_id, ts ORDER BY {order_by}) = 1 AND value IS NOT NULL
)
SELECT {order_by}, subsystem_id, ts, price, storage, inflow, demand
FROM (SELECT {order_by}, subsystem_id, ts, value AS price FROM placed WHERE dataset = 'price')
JOIN (SELECT subsystem_id, ts, avg(value) AS demand FROM placed WHERE dataset = 'load' GROUP BY ALL)
    USING (subsystem_id, ts)
ASOF LEFT JOIN (SELECT subsystem_id, ts, value AS storage FROM kept WHERE dataset = 'storage') USING (subsystem_id, ts)
ASOF LEFT JOIN (SELECT subsystem_id, ts, value AS inflow FROM kept WHERE dataset = 'inflow') USING (subsystem_id, ts)
WHERE price IS NOT NULL AND demand IS NOT NULL
"""


def single_series_sql(query: str) -> str:
    """Return SQL that assigns all rows of ``query`` to a single subsystem."""
    return f"SELECT * REPLACE (0 AS subsystem_id) FROM ({query})"


PANEL = panel_sql(READINGS)

SINGLE_SERIES_PANEL = f"""
SELECT row_id, row_number() OVER (ORDER BY ts, row_id) - 1 AS position, ts, price, storage, inflow, demand
FROM ({panel_sql(single_series_sql(READINGS))})
"""

PANEL_DROP_REPORT = f"""
SELECT r.subsystem_id, count(*) AS n_rows,
       count(*) FILTER (r.ts IS NULL) AS n_no_time,
       count(*) FILTER (r.ts IS NOT NULL AND r.price IS NULL) AS n_no_price,
       count(*) FILTER (r.ts IS NOT NULL AND r.price IS NOT NULL AND p.row_id IS NULL) AS n_no_demand,
       count(p.row_id) AS n_kept,
       count(p.row_id) FILTER (p.storage IS NULL OR p.inflow IS NULL) AS n_kept_incomplete
FROM ({TYPED_PRICES}) r LEFT JOIN ({PANEL}) p ON p.row_id = r.row_id
WHERE r.subsystem_id IS NOT NULL
GROUP BY r.subsystem_id
"""

LOOK_AHEAD_REPORT = f"""
SELECT p.subsystem_id, count(*) AS n_rows,
       count(*) FILTER (p.storage IS DISTINCT FROM k.storage) AS n_storage_differs,
       count(*) FILTER (p.inflow IS DISTINCT FROM k.inflow) AS n_inflow_differs,
       avg(abs(p.storage - k.storage)) AS mean_storage_gap, avg(abs(p.inflow - k.inflow)) AS mean_inflow_gap
FROM ({PANEL}) p JOIN ({PRICES_AS_PUBLISHED}) k USING (row_id)
GROUP BY p.subsystem_id
"""

PRICE_REVISIONS = f"""
SELECT subsystem_id, ts, count(*) AS n_rows, count(DISTINCT value) AS n_prices,
       first(value ORDER BY received_at, row_id) AS first_price, last(value ORDER BY received_at, row_id) AS last_price,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({KEYED_READINGS})
WHERE dataset = 'price' AND value IS NOT NULL
GROUP BY subsystem_id, ts
HAVING n_prices > 1
"""

LOAD_OUTLIERS = f"""
SELECT *, median(abs(demand - median_demand)) OVER (PARTITION BY subsystem_id, area_id) AS mad
FROM (
    SELECT *, median(demand) OVER (PARTITION BY subsystem_id, area_id) AS median_demand
    FROM ({TYPED_LOAD})
    WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL AND demand IS NOT NULL
)
QUALIFY mad > 0 AND abs(demand - median_demand) > 6 * mad
"""
