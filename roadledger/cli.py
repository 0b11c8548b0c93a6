"""Command-line interface. Exits with a non-zero status on any failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadledger.catalog import Job, get_all_jobs
from roadledger.plans.reports.load_account import summarise_load
from roadledger.plans.reports.suite import run_reports
from roadledger.settings import session_defaults
from roadledger.sources import files
from roadledger.sources.csv_folder import (
    InvalidInputError,
    import_csv_folder,
    write_csv_folder,
)
from roadledger.sources.scratch import scratch_scope
from roadledger.sources.sinks import write_table
from roadledger.sources.tables import CrashRecords

# Let AQE switch to a shuffled hash join when every partition is small enough, to avoid sorting string join keys.
_DEFAULT_SPARK_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig()
    logging.getLogger("roadledger").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("roadledger").getOrCreate()
    try:
        with session_defaults(spark, _DEFAULT_SPARK_CONF), scratch_scope(spark):
            _run_command(spark, args)
    except InvalidInputError as error:
        raise SystemExit(f"roadledger: {error}") from error


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.command:
        case "reports":
            run_reports(spark, args.input_dir, args.output_dir)
        case "check":
            summarise_load(spark, args.input_dir).show()
        case "import":
            import_csv_folder(spark, args.input_dir, args.output_dir)
        case "export":
            write_csv_folder(CrashRecords.read(spark, args.input_dir), args.output_dir)
        case "run":
            run_job(
                spark,
                get_all_jobs()[args.job],
                args.input_dir,
                args.output_dir,
                store_result=not args.skip_result,
            )


def run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output_dir: str,
    store_result: bool = True,
) -> None:
    """Run the job, optionally write its result under ``results``, and show the first rows."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, output_dir) if accepts_output_dir else job(spark, data_dir)
    )
    if store_result:
        result_df = write_table(
            result_df, files.join(output_dir, "results", job.__name__)
        )
    result_df.show(truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "-id", "--input-dir", "--input_dir", required=True, help="folder to read"
    )
    io_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    io_parser.add_argument(
        "-od", "--output-dir", "--output_dir", required=True, help="folder to write"
    )

    parser = argparse.ArgumentParser(
        prog="roadledger", description="Analyse road-crash records with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "reports",
        parents=[io_parser],
        help="write the eight reports for a folder of five CSV files",
    )
    commands.add_parser(
        "check",
        parents=[input_parser],
        help="load a folder of five CSV files and show its control totals",
    )
    commands.add_parser(
        "import",
        parents=[io_parser],
        help="store a folder of five CSV files as Parquet tables",
    )
    commands.add_parser(
        "export",
        parents=[io_parser],
        help="write the Parquet tables as a folder of five CSV files",
    )
    run_parser = commands.add_parser(
        "run", parents=[io_parser], help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name shown by the list command",
    )
    run_parser.add_argument(
        "--skip-result",
        action="store_true",
        help="keep only what the job stores itself",
    )
    commands.add_parser("list", help="show the jobs")
    return parser
