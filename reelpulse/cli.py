"""CLI to run the application, publish its input, read its outputs, or run a single plan.

A FEED is a directory or `kafka://BROKERS/TOPIC`, with connector options after a `?`. A TABLE is a
directory or a JDBC URL.
"""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas, settings
from reelpulse.jobs.publishing import publish_files
from reelpulse.operators.serving import latest_windows
from reelpulse.plans import (
    alerts,
    application,
    audience,
    catalog,
    feeds,
    lateness,
    models,
    serving,
    summaries,
)
from reelpulse.session import build_session
from reelpulse.sinks import UpsertTable
from reelpulse.sinks.database import Database, DatabaseTable
from reelpulse.sinks.parquet import KeyedTable
from reelpulse.sources.feeds import (
    Feed,
    FeedStart,
    FolderFeed,
    KafkaFeed,
    Order,
    validate_start,
)
from reelpulse.streaming.application import Application
from reelpulse.streaming.ingest import start_line_delivery, watch_folder
from reelpulse.streaming.runner import StreamRunner, await_termination

_PLAN_MODULES = (
    application,
    feeds,
    catalog,
    summaries,
    serving,
    alerts,
    lateness,
    audience,
    models,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions that take `(spark, data_dir, ...)`, by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_feed(address: str) -> Feed:
    """Parse a directory path or `kafka://` URL into a feed."""
    if not address.startswith("kafka://"):
        return FolderFeed(address)
    parts = urlsplit(address)
    return KafkaFeed(parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query)))


def parse_start(text: str) -> FeedStart:
    """Start position: `earliest`, `latest`, or an ISO 8601 timestamp with a time zone."""
    start = text if text.isalpha() else datetime.fromisoformat(text)
    validate_start(start)
    return start


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid settings, print an error and exit with status 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelpulse").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))


def _run(arguments: Namespace) -> None:
    """Run the summary and alert streaming queries on one rating feed."""
    rule = settings.AlertRule(
        arguments.window_days, arguments.min_count, arguments.min_mean
    )
    spark = _get_session()
    job = Application(
        catalog_path=arguments.catalog,
        rating_feed=arguments.rating_feed,
        alert_feed=arguments.alert_feed,
        serving_table=_get_serving_table(spark, arguments),
        runner=_create_runner(arguments),
        mode=arguments.mode,
        alert_rule=rule,
        start_at=arguments.start_at,
        delay_days=arguments.delay_days,
        summary_every_seconds=arguments.every_seconds,
        sound_only=arguments.sound_only,
        full_titles=arguments.full_titles,
        quoted_alerts=arguments.quoted_alerts,
    )
    if isinstance(job.serving_table, DatabaseTable):
        job.serving_table.create()
    if isinstance(job.alert_feed, FolderFeed):
        job.alert_feed.create(spark)
    job.run(spark)


def _publish(arguments: Namespace) -> None:
    """Publish a directory of rating files to the rating feed."""
    order = Order.TOTAL if arguments.total_order else Order.BY_KEY
    publish_files(_get_session(), arguments.files, arguments.rating_feed, order)


def _load(arguments: Namespace) -> None:
    """Watch a directory of rating files and append each file once to a typed Parquet table."""
    await_termination(
        watch_folder(
            _get_session(), _create_runner(arguments), arguments.files, arguments.output
        )
    )


def _report(arguments: Namespace) -> None:
    """Print the latest rows of the serving table."""
    table = _get_serving_table(_get_session(), arguments)
    latest_rows = table.read_newest(arguments.rows)
    for row in (
        latest_windows(latest_rows, arguments.rows).orderBy("position").collect()
    ):
        print(row.line)


def _read_alerts(arguments: Namespace) -> None:
    """Stream lines from the alert feed into a Parquet table."""
    runner = _create_runner(arguments)
    metadata_dir = runner.folder("alert-feed")
    records = arguments.alert_feed.stream(
        _get_session(), arguments.start_at, metadata_dir
    )
    await_termination(start_line_delivery(runner, records, arguments.output))


def _compact(arguments: Namespace) -> None:
    """Compact the batches of a Parquet serving table and print the superseded directories."""
    table = KeyedTable(
        _get_session(), arguments.folder, schemas.SUMMARY, schemas.SUMMARY_KEY
    )
    table.compact()
    for folder in table.superseded_folders():
        print(folder)


def _plan(arguments: Namespace) -> None:
    """Run one plan on a data directory and write or show its result."""
    plan = get_all_plans()[arguments.name]
    plan_kwargs = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if plan_kwargs and "work_dir" not in inspect.signature(plan).parameters:
        raise ValueError(f"{arguments.name} keeps nothing, so it takes no --work-dir")
    result = plan(_get_session(), arguments.data, **plan_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _plans(arguments: Namespace) -> None:
    """List the available plans with a one-line description of each."""
    for name, plan in get_all_plans().items():
        print(f"{name:31}{plan.__doc__.splitlines()[0]}")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_runner(arguments: Namespace) -> StreamRunner:
    return StreamRunner(arguments.checkpoints, arguments.until_caught_up)


def _get_serving_table(spark: SparkSession, arguments: Namespace) -> UpsertTable:
    if not arguments.serving_table.startswith("jdbc:"):
        return KeyedTable(
            spark, arguments.serving_table, schemas.SUMMARY, schemas.SUMMARY_KEY
        )
    env_var = arguments.db_password_variable
    if env_var and env_var not in os.environ:
        raise ValueError(f"the environment variable {env_var} is not set")
    password = os.environ[env_var] if env_var else None
    database = Database(arguments.serving_table, arguments.db_user, password)
    return DatabaseTable(spark, database, arguments.db_table)


def _build_parser() -> ArgumentParser:
    table_options = ArgumentParser(add_help=False)
    table_options.add_argument("--serving-table", required=True, metavar="TABLE")
    table_options.add_argument(
        "--db-table", default=settings.SERVING_TABLE_NAME, metavar="NAME"
    )
    table_options.add_argument("--db-user", metavar="NAME")
    table_options.add_argument(
        "--db-password-variable",
        metavar="NAME",
        help="environment variable with the password",
    )

    stream_options = ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--checkpoints", required=True, metavar="FOLDER", help="state for restarts"
    )
    stream_options.add_argument(
        "--until-caught-up", action="store_true", help="stop at the input's end"
    )

    start_options = ArgumentParser(add_help=False)
    start_options.add_argument(
        "--start-at", type=parse_start, default="latest", help=parse_start.__doc__
    )

    parser = ArgumentParser(prog="reelpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    feed_kwargs = {"required": True, "type": parse_feed, "metavar": "FEED"}

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        command.set_defaults(command=handler)
        return command

    default_rule = settings.FREQUENT_ALERTS
    command = add_command("run", _run, table_options, stream_options, start_options)
    command.add_argument("--catalog", required=True, metavar="FILE")
    command.add_argument("--rating-feed", **feed_kwargs)
    command.add_argument("--alert-feed", **feed_kwargs)
    command.add_argument(
        "--mode", default="early", help="early (A), final (C) or expiring"
    )
    command.add_argument("--window-days", type=int, default=default_rule.window_days)
    command.add_argument("--min-count", type=int, default=default_rule.min_count)
    command.add_argument("--min-mean", type=float, default=default_rule.min_mean)
    command.add_argument(
        "--delay-days", type=int, default=settings.WATERMARK_DELAY_DAYS
    )
    command.add_argument(
        "--every-seconds", type=int, default=settings.SUMMARY_TRIGGER_SECONDS
    )
    command.add_argument(
        "--sound-only", action="store_true", help="skip faulty and future records"
    )
    command.add_argument(
        "--full-titles", action="store_true", help="titles hold unquoted commas"
    )
    command.add_argument(
        "--quoted-alerts", action="store_true", help="write alerts as valid CSV"
    )

    command = add_command("publish", _publish)
    command.add_argument("--files", required=True, metavar="FOLDER")
    command.add_argument("--rating-feed", **feed_kwargs)
    command.add_argument(
        "--total-order", action="store_true", help="keep the order across dates"
    )

    command = add_command("load", _load, stream_options)
    command.add_argument("--files", required=True, metavar="FOLDER")
    command.add_argument("--output", required=True, metavar="FOLDER")

    add_command("report", _report, table_options).add_argument(
        "--rows", type=int, default=settings.REPORT_ROWS
    )

    command = add_command("read-alerts", _read_alerts, stream_options, start_options)
    command.add_argument("--alert-feed", **feed_kwargs)
    command.add_argument("--output", required=True, metavar="FOLDER")

    add_command("compact", _compact).add_argument("folder")

    command = add_command("plan", _plan)
    command.add_argument("name", choices=get_all_plans(), metavar="NAME")
    command.add_argument("--data", required=True, metavar="FOLDER")
    command.add_argument(
        "--work-dir", metavar="FOLDER", help="keeps tables and checkpoints"
    )
    command.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )

    add_command("plans", _plans)
    return parser
