"""Fetch paginated JSON records from the publisher's API, flatten them and store the latest record per key."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode,
    reverse,
    sha2,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

from hourwatt.datasets import (
    DATASETS,
    REMOTE_DATASETS,
    SUBSYSTEM_FIELD,
    get_remote_dataset,
)
from hourwatt.functions import parsing
from hourwatt.functions.clock import timestamp_literal
from hourwatt.operators.groups import (
    all_not_null,
    prevent_filter_pushdown,
    last_per_key,
    union_all,
)
from hourwatt.session import materialize, get_parallelism, create_local_df
from hourwatt.sources.download import NETWORK_ERRORS, TIMEOUT_SECONDS
from hourwatt.sources.table import Table

# The search endpoint of the grid operator's open-data portal, and each dataset's resource ID.
API_URL = "https://dados.ons.org.br/api/3/action/datastore_search"
RESOURCE_IDS = {
    "storage": "b155239a-5847-493e-a837-775cf015f206",
    "inflow": "21a711ef-7529-43c2-bf72-6ef04a9d0739",
    "load": "1b33230a-3c13-40e1-b1e9-4e00508544d6",
}
PAGE_SIZE = 10_000

_WRAPPED_BODY_SCHEMA = "body array<struct<_seal: string, result: struct<records: array<map<string, string>>>>>, fault string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def request_records(
    spark: SparkSession,
    datasets: Sequence[str] = REMOTE_DATASETS,
    limit: int = PAGE_SIZE,
    api_url: str = API_URL,
    resource_ids: Mapping[str, str] = RESOURCE_IDS,
    opener: Callable = urlopen,
) -> DataFrame:
    """Request the first ``limit`` records of each dataset, fetching pages in parallel, and return a response log.

    A failed request is logged with its HTTP status, or a null status after a timeout or other network error.
    ``opener`` must be compatible with ``urlopen``.
    """

    def build_url(dataset: str, offset: int) -> str:
        params = {
            "resource_id": resource_ids[dataset],
            "limit": min(PAGE_SIZE, limit - offset),
            "offset": offset,
        }
        return f"{api_url}?{urlencode(params)}"

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            status, body = _http_get(opener, page["url"])
            response = {
                "http_status": pa.array([status], pa.int32()),
                "body": pa.array([body], pa.string()),
            }
            yield pa.record_batch(
                {"dataset": [page["dataset"]], "url": [page["url"]], **response}
            )

    dataset_names = [get_remote_dataset(name).name for name in datasets]
    pages = [
        (name, build_url(name, offset))
        for name in dataset_names
        for offset in range(0, limit, PAGE_SIZE)
    ]
    requests = create_local_df(spark, pages, "dataset string, url string")
    responses = requests.repartition(get_parallelism(requests)).mapInArrow(
        fetch_pages, "dataset string, url string, http_status int, body string"
    )
    now = timestamp_literal(datetime.now(UTC).replace(tzinfo=None).isoformat())
    log_cols = (
        xxhash64("url", now).alias("response_id"),
        "dataset",
        now.alias("fetched_at"),
        "http_status",
        "body",
    )
    return materialize(responses.select(*log_cols))


def _http_get(opener: Callable, url: str) -> tuple[int | None, str | None]:
    try:
        with opener(Request(url), timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except NETWORK_ERRORS:
        return None, None


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse each into either its ``records`` or a rejection ``reason``."""
    # from_json ignores anything after the first JSON value, so wrap the body in an array between two sentinels. They
    # contain the body's hash, which the body itself cannot contain. If both are parsed with exactly one value between
    # them, that value is the entire body.
    wrapped = concat(
        lit('{"body": [{"_seal": "'),
        "seal",
        lit('"},'),
        "body",
        lit(',{"_seal": "'),
        "seal",
    )
    parsed_df = (
        responses.dropDuplicates(["response_id"])
        .withColumn("seal", sha2("body", 256))
        .withColumn(
            "parsed",
            from_json(
                concat(wrapped, lit('"}]}')), _WRAPPED_BODY_SCHEMA, _STRICT_JSON_OPTIONS
            ),
        )
    )
    start_sentinel, body, end_sentinel = (
        get("parsed.body", index) for index in range(3)
    )
    records = body["result"]["records"]
    sentinels_match = (start_sentinel["_seal"] == col("seal")) & (
        end_sentinel["_seal"] == col("seal")
    )
    is_single_document = isnull("parsed.fault") & sentinels_match
    reason = (
        when(~col("dataset").isin(*REMOTE_DATASETS), "unknown dataset")
        .when(isnull("http_status") | (col("http_status") >= 400), "failed request")
        .when(~is_single_document.eqNullSafe(True), "unreadable body")
        .when(records.isNull() | exists(records, isnull), "no result.records")
    )
    return prevent_filter_pushdown(parsed_df, "parsed").select(
        "response_id",
        "dataset",
        "fetched_at",
        reason.alias("reason"),
        when(reason.isNull(), transform(records, _deduplicate_map_keys)).alias(
            "records"
        ),
        when(reason.isNotNull(), col("body")).alias("body"),
    )


def _deduplicate_map_keys(record: Column) -> Column:
    keys = map_keys(record)

    def is_last(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(record) - index

    has_duplicates = size(array_distinct(keys)) < size(record)
    return when(
        has_duplicates, map_from_entries(F.filter(map_entries(record), is_last))
    ).otherwise(record)


def get_rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for rejected responses. A ``position`` of -1 refers to the entire body."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "response_id",
        lit(-1).alias("position"),
        "dataset",
        "reason",
        col("body").alias("raw"),
    )


def _explode_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        "response_id",
        "dataset",
        "fetched_at",
        posexplode("records").alias("position", "record"),
    )


def explode_record_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode each record into one row per field, with values as strings."""
    return _explode_records(parsed_df).select(
        "response_id", "dataset", "position", explode("record").alias("field", "value")
    )


def parse_records(parsed_df: DataFrame) -> DataFrame:
    """Parse ``subsystem_id``, ``ts`` and ``value`` from each record. Missing or malformed fields become null."""

    def extract_field(get_name: Callable) -> Column:
        field_names = map_from_arrays(
            lit(list(REMOTE_DATASETS)),
            lit([get_name(DATASETS[name]) for name in REMOTE_DATASETS]),
        )
        return col("record")[field_names[col("dataset")]]

    raw_df = _explode_records(parsed_df).withColumns(
        {
            "subsystem_id": col("record")[SUBSYSTEM_FIELD],
            "ts": extract_field(lambda dataset: dataset.time_fields[0]),
            "value": extract_field(lambda dataset: dataset.value_field),
        }
    )
    return raw_df.withColumns(
        {
            "subsystem_id": parsing.whole_number(col("subsystem_id")),
            "ts": parsing.mixed_timestamp(col("ts")),
            "value": parsing.parse_number(
                col("value"), uses_comma=col("value").contains(",")
            ),
        }
    )


class RecordStore:
    """Store the latest value per dataset, subsystem and timestamp. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, store: str):
        self.readings = Table(
            spark,
            f"{store}/record_readings",
            ("dataset", "subsystem_id", "ts"),
            filed_by="year",
        )
        self.quarantine = Table(
            spark, f"{store}/record_quarantine", ("response_id", "position")
        )

    def merge(self, responses: DataFrame) -> None:
        """Upsert the usable records, and quarantine unusable records and responses."""
        parsed_df = materialize(parse_responses(responses))
        records = parse_records(parsed_df)
        is_valid = all_not_null("subsystem_id", "ts", "value")
        invalid_df = records.filter(~is_valid).select(
            "response_id",
            "position",
            "dataset",
            lit("unusable record").alias("reason"),
            to_json("record").alias("raw"),
        )
        self.quarantine.append(
            union_all([get_rejected_responses(parsed_df), invalid_df])
        )
        self.readings.merge(
            self._newest(records.filter(is_valid).drop("record")), self._newest
        )

    def read(self) -> DataFrame:
        """Return the current readings with the ID and fetch time of their source response."""
        return self.readings.read().select(
            *self.readings.keys, "value", "response_id", "fetched_at"
        )

    def _newest(self, records: DataFrame) -> DataFrame:
        return last_per_key(
            records, self.readings.keys, ["fetched_at", "response_id", "position"]
        )
