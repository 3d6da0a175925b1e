"""Export the design matrix as plain Parquet for training with other tools."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hourwatt.operators.features import FEATURE_COLUMNS, feature_array
from hourwatt.sources import storage

_SCHEMA = "row_id bigint, subsystem_id bigint, ts timestamp_ntz, split string, features array<double>, label double"
_COLUMNS = ("row_id", "subsystem_id", "ts", "split", "features", "label")


def get_next_export_path(spark: SparkSession, parent_dir: str) -> str:
    """Return the path for the next export, numbered one above the highest version in ``parent_dir``."""
    versions = [
        int(name) for name in storage.list_dir(spark, parent_dir) if name.isdigit()
    ]
    return f"{parent_dir}/{max(versions, default=0) + 1:06d}"


def export_splits(df: DataFrame, export_dir: str) -> None:
    """Write the design matrix to a new directory, partitioned by split.

    The feature names are written last, to ``_inputs.json``, which marks the export as complete.
    """
    matrix_df = df.withColumns(
        {"features": feature_array(), "label": col("target")}
    ).select(*_COLUMNS)
    matrix_df.write.partitionBy("split").parquet(export_dir)
    storage.publish_text(
        df.sparkSession, f"{export_dir}/_inputs.json", json.dumps(FEATURE_COLUMNS)
    )


def read_feature_names(spark: SparkSession, export_dir: str) -> list[str]:
    """Read the feature names, in the order of the exported ``features`` array."""
    return json.loads(storage.read_text(spark, f"{export_dir}/_inputs.json"))


def read_split(spark: SparkSession, export_dir: str, split: str) -> DataFrame:
    """Read one exported split. Partition pruning skips the other splits' files."""
    return (
        spark.read.schema(_SCHEMA)
        .parquet(export_dir)
        .filter(col("split") == split)
        .select(*_COLUMNS)
    )
