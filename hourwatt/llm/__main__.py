"""Run a corpus job: ``python -m hourwatt.llm JOB DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hourwatt.llm import queries
from hourwatt.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.repetition_coverage,
        queries.source_mix,
        queries.jaccard_components,
        queries.suffix_array_dedup,
        queries.personal_data,
        queries.perplexity_quality,
        queries.substring_dedup,
        queries.benchmark_contamination,
        queries.license_scan,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "hourwatt.llm", description="Prepare a text corpus on Apache Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](spark or build_session(), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
