"""Batch and streaming readers for the Parquet input tables in a data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

_FEED_SCHEMA_TEMPLATE = (
    "row_id bigint, subsystem_id bigint, {}, received_at timestamp_ntz"
)

SCHEMAS = {
    "price_hourly": _FEED_SCHEMA_TEMPLATE.format(
        "mes_referencia int, dia int, hora int, pld_hora string"
    ),
    "load_hourly": _FEED_SCHEMA_TEMPLATE.format(
        "area_id bigint, din_instante string, val_cargaenergiahomwmed double"
    ),
    "storage_daily": _FEED_SCHEMA_TEMPLATE.format(
        "nom_subsistema string, ear_data string, ear_verif_subsistema_percentual string"
    ),
    "inflow_daily": _FEED_SCHEMA_TEMPLATE.format(
        "nom_subsistema string, ena_data string, ena_armazenavel_regiao_percentualmlt double"
    ),
    "panel_snapshot": (
        "row_id bigint, subsystem_id bigint, ts timestamp_ntz, "
        "price double, storage double, inflow double, demand double"
    ),
    "source_files": (
        "file_id bigint, dataset string, origin string, file_year int, file_name string, status string, header string"
    ),
    "source_lines": "file_id bigint, line_id bigint, line string",
    "api_responses": "response_id bigint, dataset string, fetched_at timestamp_ntz, http_status int, body string",
}


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_input_path(data_dir, table))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical hourly panel snapshot."""
    return read_input(spark, data_dir, "panel_snapshot")


def read_input_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 1 << 40
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    # Raise maxFileAge: by default Spark ignores files a week older than the newest one, which can skip late arrivals.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(get_input_path(data_dir, f"{{{table}}}"))
