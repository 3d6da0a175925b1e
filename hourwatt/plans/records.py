"""Jobs that process logged API responses from the record service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from hourwatt.functions.clock import epoch_micros
from hourwatt.session import materialize, new_scratch_path
from hourwatt.sources.inputs import read_input
from hourwatt.sources.records import (
    RecordStore,
    parse_responses,
    explode_record_fields,
    get_rejected_responses,
)
from hourwatt.sources.table import Table


def scan_json_records(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Explode valid responses into one row per record field. Write rejected responses and their reasons to a table."""
    parsed = materialize(parse_responses(read_input(spark, data_dir, "api_responses")))
    Table(spark, f"{store or new_scratch_path(spark)}/rejected_responses").overwrite(
        get_rejected_responses(parsed)
    )
    return explode_record_fields(parsed)


def api_series_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the latest reading per dataset, subsystem and timestamp in two batches, older half of the log first."""
    responses = read_input(spark, data_dir, "api_responses")
    median_fetched_at = responses.agg(
        percentile_approx(epoch_micros("fetched_at"), 0.5)
    ).first()[0]
    is_older = epoch_micros("fetched_at") <= median_fetched_at
    record_store = RecordStore(spark, store or new_scratch_path(spark))
    record_store.merge(responses.filter(is_older))
    record_store.merge(responses.filter(~is_older))
    return record_store.read()
