"""The command line of the corpus jobs: ``python -m roadledger.llm <job> --input-dir ... --output-dir ...``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadledger.cli import run_job
from roadledger.llm.jobs import JOBS
from roadledger.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m roadledger.llm",
        description="Prepare text for language-model training with Spark.",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the names below"
    )
    parser.add_argument(
        "--input-dir", required=True, help="folder of Parquet tables to read"
    )
    parser.add_argument("--output-dir", required=True, help="folder to write")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("roadledger.llm").getOrCreate()
    with scratch_scope(spark):
        run_job(spark, JOBS[args.job], args.input_dir, args.output_dir)


if __name__ == "__main__":
    main()
