"""The command line: run the main job for some providers, take in files, or run any other job."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from kerbflow.errors import UsageError
from kerbflow.plans.catalog import JOBS, Job
from kerbflow.plans.provider_job import (
    TEST_FILES,
    JobOptions,
    parsed_files,
    run_providers,
)
from kerbflow.plans.warehouse import Warehouse
from kerbflow.session import build_session
from kerbflow.sinks.releases import ReleaseStore
from kerbflow.sources.provider_files import ProviderFiles
from kerbflow.sources.raw_files import RawFolder
from kerbflow.sources.router_replies import PROFILES
from kerbflow.storage import exists
from kerbflow.streaming.ingest import FILES_PER_BATCH, IngestJob

_BOOLEAN_FLAGS = {
    "detect_charging": "label trips over which the battery rose as charges",
    "all_fields": "keep every feed field that the job doesn't know",
    "trust_manifest": "don't list the raw folder for a sync, as nothing else ever changes it",
    "from_scratch": "parse every file, and keep nothing for the next run",
    "in_place": "overwrite the outputs at fixed paths instead of publishing a release",
    "fill_unrouted": "use the straight line where routing failed",
    "on_roads": "route on the road graph instead of using the router's stored replies",
}


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--out", required=True, help="the folder for the results")
    session.add_argument(
        "--master", help="a Spark master, if spark-submit doesn't give one"
    )
    session.add_argument(
        "--conf", action="append", default=[], help="a Spark setting: KEY=VALUE"
    )
    shared = argparse.ArgumentParser(add_help=False, parents=[session])
    shared.add_argument("--data", required=True, help="the folder of input tables")

    parser = argparse.ArgumentParser(prog="kerbflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made jobs")

    job = commands.add_parser(
        "job", parents=[shared], help="write a job's result to OUT/NAME"
    )
    job.add_argument("name", choices=jobs, metavar="NAME")

    run = commands.add_parser(
        "run", parents=[shared], help="turn snapshots into trips and reports"
    )
    run.add_argument(
        "--raw", help="the folder of snapshot files; default: read the store itself"
    )
    run.add_argument(
        "-p", "--provider", action="append", help="may be repeated; default: all"
    )
    run.add_argument("-s", "--sync", action="store_true", help="first fetch new files")
    run.add_argument(
        "-t", "--test", action="store_true", help=f"read {TEST_FILES:,} files at most"
    )
    run.add_argument(
        "--profile", choices=PROFILES, default="car", help="how trips are routed"
    )
    run.add_argument(
        "--extra-field", action="append", default=[], help="a feed field to keep"
    )
    run.add_argument(
        "--drop-numeric-ids",
        action="append",
        default=[],
        metavar="PROVIDER",
        help="leave out this provider's vehicles whose id is a number",
    )
    for name, help_text in _BOOLEAN_FLAGS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )

    ingest = commands.add_parser(
        "ingest", parents=[shared], help="extend the table of entries"
    )
    ingest.add_argument("--raw", required=True, help="the folder of snapshot files")
    ingest.add_argument(
        "-s", "--sync", action="store_true", help="first fetch new files"
    )
    ingest.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    releases = commands.add_parser(
        "releases", parents=[session], help="show the current releases"
    )
    releases.add_argument(
        "--unused",
        type=int,
        metavar="KEEP",
        help="instead name the folders that can go if each provider keeps so many releases",
    )
    return parser


def _run_job(
    spark: SparkSession, arguments: argparse.Namespace, jobs: Mapping[str, Job]
) -> None:
    output_path = f"{arguments.out}/{arguments.name}"
    if exists(spark, output_path):
        raise UsageError(f"{output_path} exists already.")
    jobs[arguments.name](spark, arguments.data).write.parquet(output_path)


def _run_providers(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = JobOptions(
        extra_fields=tuple(arguments.extra_field),
        drop_numeric_ids=tuple(arguments.drop_numeric_ids),
        **{
            name: getattr(arguments, name)
            for name in ("sync", "test", "profile", *_BOOLEAN_FLAGS)
        },
    )
    warehouse = Warehouse(spark, arguments.data)
    run_providers(warehouse, arguments.raw, arguments.out, arguments.provider, options)


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest new files, compact closed days, and print unused folders for external cleanup."""
    warehouse = Warehouse(spark, arguments.data)
    raw = RawFolder(spark, arguments.raw)
    files = ProviderFiles(warehouse.table("providers"))
    job = IngestJob(raw, files, arguments.out, arguments.files_per_batch)
    if arguments.sync:
        files.sync(warehouse.stored_files(), raw)
    else:
        job.sweep()
    job.catch_up()
    job.compact()
    for folder in job.remove_unused():
        print(folder)


def _show_releases(spark: SparkSession, arguments: argparse.Namespace) -> None:
    releases = ReleaseStore(spark, arguments.out)
    if arguments.unused is None:
        lines = [
            f"{r.provider}: number {r.number}, release={r.name}"
            for r in releases.current()
        ]
    else:
        caches = (
            parsed_files(spark, arguments.out, as_sent) for as_sent in (False, True)
        )
        lines = [
            *releases.unused(arguments.unused),
            *(f for cache in caches for f in cache.unused()),
        ]
    for line in lines:
        print(line)


def _run(arguments: argparse.Namespace, jobs: Mapping[str, Job]) -> None:
    if arguments.command == "run" and arguments.sync and not arguments.raw:
        raise UsageError("--sync needs --raw, the folder to copy the files to.")
    handlers = {
        "job": partial(_run_job, jobs=jobs),
        "run": _run_providers,
        "ingest": _ingest,
        "releases": _show_releases,
    }
    spark_conf = dict(setting.partition("=")[::2] for setting in arguments.conf)
    handlers[arguments.command](build_session(arguments.master, spark_conf), arguments)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments and run one command. `jobs` maps names to the available jobs."""
    parser = _build_parser(jobs)
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbflow").setLevel(logging.INFO)
    try:
        _run(arguments, jobs)
    except UsageError as error:
        parser.error(str(error))
