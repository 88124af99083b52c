"""Publish trending repositories, ingest them into a keyed table, and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.defaults import POPULAR_STARS, RECENT_DAYS, TOP_K
from starledger.jobs import Job, all_jobs
from starledger.operators.search import Search
from starledger.plans.producer.publish import publish_search
from starledger.plans.reports.languages import report_on_table
from starledger.schemas import (
    CATALOG_ENTRY_SCHEMA,
    KEYED_ROW_SCHEMA,
    PARTITIONED_ROW_SCHEMA,
)
from starledger.session import build_session
from starledger.sources.keyed_table import (
    CassandraKeyedTable,
    KeyedTable,
    ParquetKeyedTable,
    read_stored_schema,
)
from starledger.sources.message_log import FileLog, KafkaLog, MessageLog
from starledger.sources.outputs import print_rows
from starledger.sources.scratch import scratch_scope
from starledger.streaming.feeds import CleanFeed
from starledger.streaming.ingest import COMPACTION_INTERVAL, Ingest

Command = Callable[[SparkSession, argparse.Namespace], None]

_OPTION_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Errors are not caught, so that a scheduler sees them and can retry."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    options.command(build_session(), options)


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search the catalogue for trending repositories and append them to a message log."""
    catalog = spark.read.schema(CATALOG_ENTRY_SCHEMA).load(
        options.catalog, options.catalog_format
    )
    search = Search(options.min_stars, options.window_days, options.top_k)
    publish_search(catalog, _open_log(spark, options), options.as_of, search)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream a message log into the keyed table, continuing from saved progress."""
    job = Ingest(_open_table(spark, options), options.progress, options.compact_every)
    job.start(_open_stream(spark, options), options.every).awaitTermination()


def feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream the usable records of a message log to the console or to files."""
    sink_options = {"path": options.out} if options.out else {}
    job = CleanFeed(spark, options.progress, options.format, **sink_options)
    job.start(_open_stream(spark, options), options.every).awaitTermination()


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the top languages and the languages of new repositories in the keyed table."""
    table = _open_table(spark, options)
    _output_result(
        report_on_table(table, options.as_of, options.window_days, options.top_k),
        options,
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a Parquet keyed table while no ingest runs, and list the folders left to expire."""
    table = _open_table(spark, options).create()
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run any job of the library on the tables of a data folder."""
    settings = {
        setting.name: getattr(options, setting.name)
        for setting in _get_job_parameters(options.job)
    }
    with scratch_scope(spark):
        _output_result(options.job(spark, options.data, **settings), options)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(prog="starledger", description=__doc__)
    parser.set_defaults(kafka=None, cassandra=None)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *option_groups: Callable) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add(publish, _catalog_options, _period_options, _log_options)
    add(ingest, _log_options, _table_options, _stream_options, _compaction_option)
    add(feed, _log_options, _stream_options, _output_options).set_defaults(
        format="console"
    )
    add(report, _table_options, _period_options, _output_options)
    add(compact, _table_name_option).add_argument("--location", required=True)
    _add_job_parsers(add(run))
    return parser


def _add_job_parsers(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        about = inspect.getdoc(job)
        job_parser = jobs.add_parser(
            name, help=about.splitlines()[0], description=about
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        _output_options(job_parser)
        for setting in _get_job_parameters(job):
            # The functions' default dates are those of the sample, which live data must not get.
            is_time = setting.annotation in (date, datetime)
            job_parser.add_argument(
                f"--{setting.name.replace('_', '-')}",
                type=_OPTION_PARSERS.get(setting.annotation, str),
                required=is_time,
                default=setting.default,
                help="in ISO format" if is_time else "default: %(default)s",
            )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _catalog_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--catalog", required=True, help="path of the catalogue")
    parser.add_argument("--catalog-format", default="parquet", help="for instance json")
    parser.add_argument(
        "--min-stars", type=int, default=POPULAR_STARS, help="stars to exceed"
    )


def _period_options(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    parser.add_argument(
        "--window-days", type=int, default=RECENT_DAYS, help="what counts as new"
    )
    parser.add_argument("--top-k", type=int, default=TOP_K, help="length of the list")


def _log_options(parser: argparse.ArgumentParser) -> None:
    log = parser.add_mutually_exclusive_group(required=True)
    log.add_argument("--log", help="folder of a Parquet message log")
    log.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="a Kafka topic"
    )


def _table_name_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", default="starledger.repos", help="default: %(default)s"
    )


def _table_options(parser: argparse.ArgumentParser) -> None:
    _table_name_option(parser)
    store = parser.add_mutually_exclusive_group(required=True)
    store.add_argument("--location", help="folder of a Parquet keyed table")
    store.add_argument(
        "--cassandra", metavar="HOST", help="the table is in Cassandra there"
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder for this stream's progress"
    )
    parser.add_argument(
        "--every", help='keep running at this interval, such as "30 seconds"'
    )


def _compaction_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--compact-every", type=int, default=COMPACTION_INTERVAL, metavar="BATCHES"
    )


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="folder for the result; without one it is printed"
    )
    parser.add_argument("--format", default="parquet", help="default: %(default)s")


def _open_log(spark: SparkSession, options: argparse.Namespace) -> MessageLog:
    return (
        KafkaLog(spark, *options.kafka)
        if options.kafka
        else FileLog(spark, options.log)
    )


def _open_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    log = _open_log(spark, options)
    return log.partition_stream() if options.kafka else log.stream()


def _open_table(spark: SparkSession, options: argparse.Namespace) -> KeyedTable:
    if options.cassandra:
        return CassandraKeyedTable(
            spark, f"cassandra.{options.table}", options.cassandra
        )
    schema = read_stored_schema(spark, options.location)
    if options.command is ingest:
        wanted = PARTITIONED_ROW_SCHEMA if options.kafka else KEYED_ROW_SCHEMA
        if schema not in (None, wanted):
            raise ValueError(
                f"The table at {options.location} was filled from another kind of log"
            )
        schema = wanted
    return ParquetKeyedTable(
        spark, options.table, options.location, schema=schema or KEYED_ROW_SCHEMA
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        result.write.save(options.out, options.format)
    else:
        print_rows(result)
