"""Command-line interface to list jobs, run a job, run a configuration file, or import CSV files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.configuration import load_configurations
from panelcast.plans.catalog import JOBS
from panelcast.plans.configured import run_configurations
from panelcast.plans.ingest import import_csv_files
from panelcast.session import build_session
from panelcast.sources.folders import CHECKPOINT_DIR_CONF_KEY, releasing_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result, or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = build_session(
        args.master, {CHECKPOINT_DIR_CONF_KEY: args.scratch} if args.scratch else {}
    )
    with releasing_scratch(spark):
        result_df = _run_job(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "import-csv":
        return import_csv_files(spark, args.path, args.data)
    if args.command == "run":
        return run_configurations(
            spark, load_configurations(args.file), args.data, args.work
        )
    job = JOBS[args.name]
    accepts_work_dir = "work_dir" in inspect.signature(job).parameters
    return (
        job(spark, args.data, work_dir=args.work)
        if accepts_work_dir
        else job(spark, args.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--output", help="write the result to this new Parquet table"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if not given by spark-submit"
    )
    common_parser.add_argument(
        "--scratch",
        help=f"shared folder for intermediate tables, if not {CHECKPOINT_DIR_CONF_KEY}",
    )
    work_dir_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    work_dir_parser.add_argument(
        "--work", help="folder for stored panels, runs and checkpoints"
    )

    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    job_parser = subparsers.add_parser(
        "job", parents=[work_dir_parser], help="run one job"
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="a name that `list` shows"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[work_dir_parser], help="prepare and evaluate as a file says"
    )
    run_parser.add_argument(
        "file", help="JSON or YAML file with one configuration or a list of them"
    )
    import_parser = subparsers.add_parser(
        "import-csv", parents=[common_parser], help="create panel_raw from CSV files"
    )
    import_parser.add_argument("path", help="a CSV file or a folder of them")
    return parser
