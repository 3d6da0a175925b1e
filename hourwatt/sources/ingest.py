"""Resumable ingestion of the file archive into a typed table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from hourwatt.datasets import DATASETS
from hourwatt.operators.groups import all_not_null
from hourwatt.sources.archive import Archive, SourceFile
from hourwatt.sources.table import Table
from hourwatt.sources.typed_lines import TypedLines


class ArchiveIngest:
    """Load typed readings into a table, tracking which files have been ingested.

    The list of ingested files is committed in the same manifest as their rows. After an interruption, a file is either
    both stored and listed, or neither, so the next run processes exactly the unlisted files.
    """

    def __init__(self, spark: SparkSession, store: str, files_per_commit: int = 24):
        self.table = Table(spark, f"{store}/file_readings")
        self.files_per_commit = files_per_commit

    def finished(self) -> dict[int, int]:
        """Return a mapping from each ingested file's ID to the number of the run that ingested it."""
        return dict(self.table.manifest().notes.get("finished", []))

    def run(self, archive: Archive, files: Iterable[SourceFile] | None = None) -> int:
        """Ingest ``files`` (all by default), skipping those already ingested. Return the number of new files."""
        ingested = self.finished()
        run_number = self.table.manifest().notes.get("run", 0) + 1
        candidates = (archive if files is None else archive.only(files)).select(
            datasets=DATASETS
        )
        pending = [file for file in candidates.readable if file.file_id not in ingested]
        # The first run creates the table even if there is nothing to ingest.
        for offset in range(
            0, max(len(pending), run_number == 1), self.files_per_commit
        ):
            batch = pending[offset : offset + self.files_per_commit]
            ingested |= {file.file_id: run_number for file in batch}
            readings = (
                TypedLines.of(archive, batch)
                .readings()
                .withColumn("run", lit(run_number))
            )
            self.table.append(
                readings,
                notes={"run": run_number, "finished": sorted(ingested.items())},
            )
        return len(pending)

    def summary(self) -> DataFrame:
        """Return the run number, row count, valid row count and mean valid value for each ingested file."""
        valid_value = when(all_not_null("subsystem_id", "ts"), col("value"))
        return (
            self.table.read()
            .groupBy("file_id", "dataset", "origin", "file_year", "run")
            .agg(
                count("*").alias("n_rows"),
                count(valid_value).alias("n_usable"),
                avg(valid_value).alias("mean_value"),
            )
        )
