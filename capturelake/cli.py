"""Command-line interface: one subcommand per job, with options generated from the job's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from capturelake import queries
from capturelake.plans import (
    downloads,
    exports,
    harvests,
    ingest,
    lookups,
    searches,
    stores,
    takedowns,
)
from capturelake.session import build_session
from capturelake.sinks.tables import overwrite_table
from capturelake.sources.http import Client
from capturelake.streaming import crawl_lines, history
from capturelake.streaming.runner import Pace


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query on a data directory and write the result to a table named after the query."""
    queries_by_name = queries.by_name()
    if name not in queries_by_name:
        raise ValueError(
            f"Unknown query {name!r}; there are: {', '.join(sorted(queries_by_name))}"
        )
    return overwrite_table(queries_by_name[name](spark, data_dir), f"{output}/{name}")


JOBS = (
    ingest.ingest_history,
    ingest.ingest_crawls,
    ingest.index_warc_files,
    ingest.load_catalog,
    ingest.range_history,
    ingest.merge_history_lines,
    ingest.merge_crawl_lines,
    ingest.publish_history,
    ingest.update_published_history,
    ingest.compact_history,
    ingest.compact_crawls,
    lookups.validate_lookups,
    lookups.write_history_requests,
    lookups.write_crawl_requests,
    lookups.look_up_history,
    lookups.look_up_crawls,
    lookups.look_up_history_live,
    lookups.look_up_crawls_live,
    lookups.sync_history,
    harvests.harvest_history,
    lookups.look_up_history_content,
    lookups.look_up_crawl_content,
    lookups.download_latest_records,
    stores.store_bodies,
    stores.store_warc_blocks,
    stores.store_shared_content,
    downloads.fetch_snapshots,
    downloads.fetch_records,
    downloads.plan_remaining_downloads,
    downloads.mirror_bodies,
    exports.export_urls,
    exports.export_bodies,
    exports.export_warc_subset,
    exports.pack_snapshots,
    exports.restore_sites,
    searches.index_page_words,
    searches.search_page_words,
    searches.summarize_index,
    searches.search_index,
    takedowns.take_down,
    crawl_lines.stream_crawl_lines,
    history.stream_latest_snapshots,
    history.stream_site_counts,
    history.stream_change_alerts,
    query,
)

# Config object types, mapped to the fields that are exposed as CLI options.
_OPTION_GROUPS = {
    Client: {
        "timeout": (int, "seconds allowed for one download with its retries"),
        "tasks": (int, "tasks that talk to a service"),
        "threads": (int, "requests under way per task"),
        "rate": (float, "the most requests per second to one host"),
    },
    Pace: {
        "interval": (
            str,
            "keep running and look for new files this often, such as '10 minutes'",
        ),
        "files_per_batch": (int, "the most files in one micro-batch"),
    },
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_option(name: str, **kwargs) -> None:
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    default = parameter.default
    if default is parameter.empty:
        add_option(parameter.name, required=True)
    elif type(default) in _OPTION_GROUPS:
        for name, (option_type, help_text) in _OPTION_GROUPS[type(default)].items():
            add_option(
                name, type=option_type, default=getattr(default, name), help=help_text
            )
    elif isinstance(default, bool):
        add_option(parameter.name, action="store_true")
    elif isinstance(default, tuple):
        add_option(
            parameter.name, nargs="+", default=default, help="default: %(default)s"
        )
    else:
        add_option(
            parameter.name,
            type=type(default),
            default=default,
            help="default: %(default)s",
        )


def _build_argument(parameter: inspect.Parameter, options: dict):
    cls = type(parameter.default)
    return (
        cls(**{name: options[name] for name in _OPTION_GROUPS[cls]})
        if cls in _OPTION_GROUPS
        else options[parameter.name]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser(
        prog="capturelake", description="Spark jobs for web archives."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter)

    options = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    options["job"](
        spark,
        *(
            _build_argument(parameter, options)
            for parameter in _get_job_parameters(options["job"])
        ),
    )
