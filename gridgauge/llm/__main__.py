"""CLI for the corpus jobs: `python -m gridgauge.llm JOB DATA_DIR OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gridgauge.llm import queries
from gridgauge.session import build_session
from gridgauge.sinks.workspace import cleaned_up

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job on a directory of Parquet tables and write the full result to a new directory."""
    parser = argparse.ArgumentParser(
        "gridgauge.llm",
        epilog="\n".join(f"{name:21} {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run in this process"
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = spark or build_session(args.local)
    with cleaned_up(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
