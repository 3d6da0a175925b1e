"""Reports on the yearly source files: their schemas, malformed lines and mismatches between origins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    count_if,
    get,
    min_by,
    size,
    transform,
    when,
)

from hourwatt.datasets import DATASETS, REMOTE_DATASETS
from hourwatt.operators.alignment import filter_keyed_readings
from hourwatt.operators.series import SeriesSpec
from hourwatt.session import create_local_df
from hourwatt.sources.archive import (
    LOCAL,
    REMOTE_ORIGIN,
    SEPARATOR,
    Archive,
    SourceFile,
    get_cell,
)
from hourwatt.sources.typed_lines import TypedLines


def union_yearly_files(archive: Archive) -> DataFrame:
    """Align each dataset's data lines to the union of its columns and number them in (year, line) order."""
    datasets = {file.dataset for file in archive.readable}
    column_names = {
        dataset: archive.select(datasets=[dataset]).names() for dataset in datasets
    }
    aligned_line = array_join(
        transform("slots", lambda index: get("cells", index)), SEPARATOR, ""
    )
    lines_df = archive.data_lines(lambda file: column_names[file.dataset])
    numbered_df = SeriesSpec(("dataset",), ("file_year", "line_id")).numbered(
        lines_df.select(
            "line_id", "dataset", "file_year", aligned_line.alias("union_line")
        )
    )
    headers_df = create_local_df(
        lines_df.sparkSession,
        ((dataset, SEPARATOR.join(column_names[dataset])) for dataset in datasets),
        "dataset string, union_header string",
    )
    return numbered_df.join(broadcast(headers_df), "dataset").select(
        "line_id", "dataset", "file_year", "position", "union_header", "union_line"
    )


def summarize_column_selection(archive: Archive) -> DataFrame:
    """Report the time and value columns selected per dataset and origin, and count rows where both are non-null."""
    archive = archive.select(datasets=REMOTE_DATASETS)

    def get_selected_columns(file: SourceFile) -> tuple[str, str]:
        (time_field,), value_field = archive.fields(file.dataset, file.origin)
        return time_field, value_field

    def describe_selection(file: SourceFile) -> tuple[str, str, bool, bool]:
        dataset_spec = DATASETS[file.dataset]
        time_field, value_field = get_selected_columns(file)
        return (
            time_field,
            value_field,
            time_field in dataset_spec.time_fields,
            value_field == dataset_spec.value_field,
        )

    schema = "time_column string, value_column string, time_by_name boolean, value_by_name boolean"
    counts_df = (
        archive.data_lines(get_selected_columns)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(get_cell(0).isNotNull() & get_cell(1).isNotNull()).alias(
                "n_filled"
            ),
        )
    )
    return (
        _with_file_counts(archive.per_file(schema, describe_selection), counts_df)
        .groupBy(
            "dataset",
            "origin",
            "time_column",
            "value_column",
            "time_by_name",
            "value_by_name",
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_filled").alias("n_filled"))
    )


def _with_file_counts(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left-join the per-file counts, defaulting to zero for files with no lines."""
    return files_df.join(broadcast(counts_df), "file_id", "left").fillna(
        0, counts_df.columns
    )


def get_file_dimensions(archive: Archive) -> DataFrame:
    """Return the column count and data line count of each readable file."""
    counts_df = archive.data_lines().groupBy("file_id").agg(count("*").alias("n_rows"))
    return _with_file_counts(
        archive.per_file("n_columns int", lambda file: [len(file.names)]), counts_df
    )


def audit_files(archive: Archive) -> DataFrame:
    """Count each readable file's lines by kind and flag header changes since the previous available year."""

    def detect_header_change(file: SourceFile) -> list[bool]:
        dataset_files = archive.select(file.origin, [file.dataset]).readable
        prior_files = [
            other for other in dataset_files if other.file_year < file.file_year
        ]
        return [bool(prior_files) and prior_files[-1].header != file.header]

    is_data = col("kind") == "data"
    distinct_lines_df = archive.lines.groupBy("file_id", "line").agg(
        count("*").alias("copies")
    )
    conditions = {
        **{
            f"n_{kind}": col("kind") == kind
            for kind in ("blank", "header", "overlong", "data")
        },
        "n_short": is_data & (size("cells") < col("width")),
    }
    counts_df = (
        Archive(archive.files, distinct_lines_df)
        .split_lines()
        .groupBy("file_id")
        .agg(
            *(
                F.sum(when(condition, col("copies"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum(when(is_data, col("copies") - 1)).alias("n_repeated"),
        )
    )
    audit_df = _with_file_counts(
        archive.per_file("header_changed boolean", detect_header_change), counts_df
    )
    return audit_df.select(
        "file_id",
        "dataset",
        "origin",
        "file_year",
        *conditions,
        "n_repeated",
        "header_changed",
    )


def find_origin_mismatches(archive: Archive) -> DataFrame:
    """Return the readings that differ between local and remote files, using each file's first line per key."""
    origins = (LOCAL, REMOTE_ORIGIN)
    file_keys = {
        (file.dataset, file.file_year, file.origin) for file in archive.readable
    }
    paired_files = [
        file
        for file in archive.readable
        if file.origin in origins
        and all(
            (file.dataset, file.file_year, origin) in file_keys for origin in origins
        )
    ]
    line_id_by_origin = {
        origin: when(col("origin") == origin, col("line_id")) for origin in origins
    }
    mismatch_type = (
        when(count(line_id_by_origin[REMOTE_ORIGIN]) == 0, "only_local")
        .when(count(line_id_by_origin[LOCAL]) == 0, "only_remote")
        .otherwise("changed")
    )
    return (
        filter_keyed_readings(
            TypedLines.of(archive, paired_files).readings(), *DATASETS
        )
        .groupBy("dataset", "file_year", "subsystem_id", "ts")
        .agg(
            mismatch_type.alias("difference"),
            *(
                min_by("value", line_id_by_origin[origin]).alias(f"{origin}_value")
                for origin in origins
            ),
        )
        .filter(
            (col("difference") != "changed")
            | ~col("local_value").eqNullSafe(col("remote_value"))
        )
    )
