"""DuckDB SQL for the results of ``hourwatt.plans.records``."""

from hourwatt.plans.feeds_sql import (
    parse_decimal_comma_sql,
    parse_double_sql,
    parse_timestamp_sql,
    parse_bigint_sql,
)
from hourwatt.plans.files_sql import DEFAULT_COLUMN_NAMES

_RECORDS = """
SELECT response_id, dataset, fetched_at,
       CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position, unnest(records) AS record
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.result.records[*]') AS records
    FROM (SELECT DISTINCT * FROM api_responses)
    WHERE dataset IN ('storage', 'inflow', 'load') AND http_status < 400
)
WHERE len([r FOR r IN records IF coalesce(json_type(r), '') <> 'OBJECT']) = 0
"""

RECORD_FIELDS = f"""
SELECT response_id, dataset, position, field, json_extract_string(record, '/' || field) AS value
FROM (SELECT *, unnest(json_keys(record)) AS field FROM ({_RECORDS}))
"""

LATEST_READINGS = f"""
WITH texts AS (
    SELECT *, json_extract_string(record, 'id_subsistema') AS s, json_extract_string(record, usual_time) AS t,
           trim(json_extract_string(record, usual_value), ' ') AS v
    FROM ({_RECORDS}) JOIN ({DEFAULT_COLUMN_NAMES}) USING (dataset)
),
typed AS (
    SELECT *, {parse_bigint_sql("s")} AS subsystem_id, {parse_timestamp_sql("t")} AS ts,
           CASE WHEN contains(v, ',') THEN {parse_decimal_comma_sql("v")} ELSE {parse_double_sql("v")} END AS value
    FROM texts
)
SELECT dataset, subsystem_id, ts, value, response_id, fetched_at
FROM typed
WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, subsystem_id, ts ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1
"""
