"""DuckDB SQL for the results of ``hourwatt.plans.files``."""

from hourwatt.plans.feeds_sql import (
    parse_decimal_comma_sql,
    parse_double_sql,
    price_timestamp_sql,
    parse_timestamp_sql,
    parse_bigint_sql,
)

READABLE_FILES = """
SELECT *, string_split(header, ';') AS names FROM source_files WHERE status = 'ok' AND header IS NOT NULL
"""

# Each online dataset's fetch order within a year, and its default timestamp and value column names.
DEFAULT_COLUMN_NAMES = """
SELECT * FROM (VALUES
    ('storage', 1, 'ear_data', 'ear_verif_subsistema_percentual'),
    ('inflow', 2, 'ena_data', 'ena_armazenavel_regiao_percentualmlt'),
    ('load', 3, 'din_instante', 'val_cargaenergiahomwmed')
) usual (dataset, turn, usual_time, usual_value)
"""

_LINES = f"""
SELECT *, string_split(line, ';') AS cells,
       CASE WHEN trim(line, ' ') = '' THEN 'blank' WHEN line = header THEN 'header'
            WHEN len(cells) > len(names) THEN 'overlong' ELSE 'data' END AS kind
FROM source_lines JOIN ({READABLE_FILES}) USING (file_id)
"""

_DATA_LINES = f"SELECT * FROM ({_LINES}) WHERE kind = 'data'"


def _cell_sql(name_expr: str) -> str:
    return f"nullif(cells[list_position(names, {name_expr})], '')"


def _column_union_sql(files_query: str) -> str:
    return f"""
SELECT dataset, origin, list(name ORDER BY first_seen) AS all_names
FROM (
    SELECT dataset, origin, name, min([file_year, file_id, list_position(names, name)]) AS first_seen
    FROM (SELECT *, unnest(names) AS name FROM ({files_query}))
    GROUP BY ALL
)
GROUP BY ALL
"""


def _selected_columns_sql(files_query: str) -> str:
    return f"""
SELECT dataset, origin,
       CASE WHEN list_contains(all_names, usual_time) THEN usual_time ELSE all_names[1] END AS time_column,
       CASE WHEN list_contains(all_names, usual_value) THEN usual_value ELSE all_names[-1] END AS value_column,
       list_contains(all_names, usual_time) AS time_by_name, list_contains(all_names, usual_value) AS value_by_name
FROM ({_column_union_sql(files_query)}) JOIN ({DEFAULT_COLUMN_NAMES}) USING (dataset)
"""


def readings_sql(files_query: str) -> str:
    """Return SQL that parses the data lines of the readable files in ``files_query`` into typed readings."""
    return f"""
WITH texts AS (
    SELECT file_id, line_id, dataset, origin, file_year, {parse_bigint_sql(_cell_sql("'id_subsistema'"))} AS subsystem_id,
           {parse_bigint_sql(_cell_sql("'MES_REFERENCIA'"))} AS m, {parse_bigint_sql(_cell_sql("'DIA'"))} AS d,
           {parse_bigint_sql(_cell_sql("'HORA'"))} AS h, {_cell_sql("time_column")} AS t,
           trim({_cell_sql("coalesce(value_column, 'PLD_HORA')")}, ' ') AS v
    FROM ({_DATA_LINES}) LEFT JOIN ({_selected_columns_sql(files_query)}) USING (dataset, origin)
    WHERE file_id IN (SELECT file_id FROM ({files_query})) AND dataset IN ('price', 'storage', 'inflow', 'load')
)
SELECT file_id, line_id, dataset, origin, file_year, subsystem_id,
       CASE WHEN dataset = 'price' THEN {price_timestamp_sql("m", "d", "h")} ELSE {parse_timestamp_sql("t")} END AS ts,
       CASE WHEN bool_or(contains(v, ',') AND {parse_decimal_comma_sql("v")} IS NOT NULL) OVER (PARTITION BY file_id)
            THEN {parse_decimal_comma_sql("v")} ELSE {parse_double_sql("v")} END AS value
FROM texts
"""


PRICE_CELLS = f"""
SELECT line_id, file_year, {_cell_sql("'id_subsistema'")} AS id_subsistema, {_cell_sql("'MES_REFERENCIA'")} AS mes_referencia,
       {_cell_sql("'DIA'")} AS dia, {_cell_sql("'HORA'")} AS hora, {_cell_sql("'PLD_HORA'")} AS pld_hora
FROM ({_DATA_LINES})
WHERE dataset = 'price' AND origin = 'local' AND file_year BETWEEN 2021 AND 2025
"""

FETCHES = f"""
SELECT file_year, dataset, file_id, names,
       CASE WHEN bool_or(file_id IS NULL) OVER earlier THEN 'skipped'
            WHEN file_id IS NULL THEN 'failed' ELSE 'fetched' END AS outcome
FROM (SELECT *, CAST(unnest(range(2021, 2026)) AS INTEGER) AS file_year FROM ({DEFAULT_COLUMN_NAMES}))
LEFT JOIN (SELECT * FROM ({READABLE_FILES}) WHERE origin = 'remote') USING (dataset, file_year)
WINDOW earlier AS (PARTITION BY file_year ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

FETCH_OUTCOMES = f"""
SELECT file_year, dataset, outcome,
       CASE WHEN outcome = 'fetched' THEN CAST(len(names) AS INTEGER) END AS n_columns,
       CASE WHEN outcome = 'fetched' THEN coalesce(n, 0) END AS n_rows
FROM ({FETCHES}) LEFT JOIN (SELECT file_id, count(*) AS n FROM ({_DATA_LINES}) GROUP BY ALL) USING (file_id)
"""

YEARLY_FILES_UNION = f"""
SELECT line_id, dataset, file_year,
       row_number() OVER (PARTITION BY dataset ORDER BY file_year, line_id) - 1 AS position,
       array_to_string(all_names, ';') AS union_header,
       array_to_string([coalesce({_cell_sql("name")}, '') FOR name IN all_names], ';') AS union_line
FROM ({_DATA_LINES}) JOIN ({_column_union_sql(READABLE_FILES)}) USING (dataset, origin)
WHERE origin = 'local'
"""

COLUMN_SELECTION = f"""
SELECT dataset, origin, time_column, value_column, time_by_name, value_by_name, count(line_id) AS n_rows,
       count({_cell_sql("time_column")} || {_cell_sql("value_column")}) AS n_filled
FROM ({_selected_columns_sql(READABLE_FILES)}) LEFT JOIN ({_DATA_LINES}) USING (dataset, origin)
GROUP BY ALL
"""

FILE_READINGS = f"SELECT * EXCLUDE (file_id) FROM ({readings_sql(READABLE_FILES)})"

FILE_AUDIT = f"""
SELECT f.file_id, f.dataset, f.origin, f.file_year,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'overlong') AS n_overlong, count(*) FILTER (kind = 'data') AS n_data,
       count(*) FILTER (kind = 'data' AND len(cells) < len(f.names)) AS n_short,
       n_data - count(DISTINCT line) FILTER (kind = 'data') AS n_repeated,
       coalesce(f.header <> lag(f.header) OVER (PARTITION BY f.dataset, f.origin ORDER BY f.file_year), false)
           AS header_changed
FROM ({READABLE_FILES}) f LEFT JOIN ({_LINES}) l ON l.file_id = f.file_id
GROUP BY f.file_id, f.dataset, f.origin, f.file_year, f.header
"""

ORIGIN_MISMATCHES = f"""
WITH firsts AS (
    SELECT dataset, file_year, subsystem_id, ts, origin, arg_min_null(value, line_id) AS value
    FROM ({FILE_READINGS})
    JOIN (SELECT dataset, file_year FROM ({READABLE_FILES}) GROUP BY ALL HAVING count(DISTINCT origin) = 2)
        USING (dataset, file_year)
    WHERE subsystem_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, file_year, subsystem_id, ts,
       CASE WHEN r.origin IS NULL THEN 'only_local' WHEN l.origin IS NULL THEN 'only_remote' ELSE 'changed' END
           AS difference,
       l.value AS local_value, r.value AS remote_value
FROM (SELECT * FROM firsts WHERE origin = 'local') l
FULL JOIN (SELECT * FROM firsts WHERE origin = 'remote') r USING (dataset, file_year, subsystem_id, ts)
WHERE l.origin IS NULL OR r.origin IS NULL OR l.value IS DISTINCT FROM r.value
"""

INGESTED_FILES = f"""
SELECT file_id, dataset, origin, file_year, CASE WHEN file_year <= 2022 THEN 1 ELSE 2 END AS run, count(*) AS n_rows,
       count(value) FILTER (subsystem_id IS NOT NULL AND ts IS NOT NULL) AS n_usable,
       avg(value) FILTER (subsystem_id IS NOT NULL AND ts IS NOT NULL) AS mean_value
FROM ({readings_sql(READABLE_FILES)})
GROUP BY ALL
"""
