"""Run the ready-made jobs from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panewise.functions.time import DAY_MS
from panewise.plans import JOBS
from panewise.plans.messages.relays import RelayConfig, run_relay
from panewise.plans.page_views.hourly_counts import HourlyCounts
from panewise.plans.tables import SCHEMAS, read_table
from panewise.plans.text.inbox import ingest_lines
from panewise.plans.text.words import count_words_in_files
from panewise.session import build_session, new_work_folder, shared_folder
from panewise.sinks.outputs import NoBatchesError
from panewise.streaming.runs import RunInterruptedError, Mode, Run

logger = logging.getLogger(__name__)

_RESERVED_PARAMETERS = ("spark", "data_dir", "run", "folder")


class UsageError(ValueError):
    """Raised when command-line options are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. SIGINT and SIGTERM stop a stream; the next run resumes it."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in sorted(JOBS.items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panewise").setLevel(logging.INFO)
    name = f"panewise {_job_name(options)}"
    try:
        result = options.action(
            build_session(name, options.master, dict(options.conf)), options
        )
    except UsageError as error:
        parser.error(str(error))
    except RunInterruptedError as error:
        parser.exit(1, f"{error}; run it again to complete its result.\n")
    except NoBatchesError as error:
        logger.warning("There is no result. %s", error)
        return
    if result is not None and options.save:
        result.write.parquet(options.save)
    # Skip show() for live jobs: a stop was requested, and it could scan the entire output history.
    if (
        result is not None
        and options.show
        and getattr(options, "mode", None) != Mode.LIVE.value
    ):
        result.show(options.show)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_parameters = inspect.signature(job).parameters
    kwargs = {}
    for name, text in options.set:
        if name not in job_parameters or name in _RESERVED_PARAMETERS:
            raise UsageError(f"{options.job} has no parameter {name} to set")
        kwargs[name] = _parse_parameter_value(job_parameters[name], text)
    if unknown_logs := dict(options.topic).keys() - SCHEMAS.keys():
        raise UsageError(f"there is no log named {', '.join(sorted(unknown_logs))}")
    if "run" in job_parameters:
        with _stop_on_signal() as stop:
            return job(
                spark, options.data, run=_build_run(spark, options, stop), **kwargs
            )
    if options.mode != Mode.BACKFILL.value:
        raise UsageError(f"{options.job} is a batch job and has no --mode")
    if options.topic:
        raise UsageError(f"{options.job} is a batch job and reads no --topic")
    if options.folder:
        if "folder" not in job_parameters:
            raise UsageError(f"{options.job} stores nothing; use --save for its result")
        kwargs["folder"] = options.folder
    return job(spark, options.data, **kwargs)


def _run_relay_command(spark: SparkSession, options: argparse.Namespace) -> None:
    config = RelayConfig(
        options.job_name,
        options.job_id,
        options.input,
        options.output,
        options.rejects,
        run_seconds=options.seconds,
    )
    folder = options.folder or shared_folder(spark)
    with _stop_on_signal() as stop:
        kwargs = {
            "files_per_batch": options.files_per_batch,
            "interval_seconds": options.interval,
        }
        run_relay(Run(spark, folder, Mode.LIVE, stop=stop, **kwargs), config)


def _run_daily_counts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    counts = HourlyCounts(spark, options.folder)
    day_ms = (options.day - date(1970, 1, 1)).days * DAY_MS
    counts.merge_day(read_table(spark, options.data, "page_view_log"), day_ms)
    return counts.read()


def _count_words(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return count_words_in_files(spark, options.path)


def _watch_inbox(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    with _stop_on_signal() as stop:
        return ingest_lines(_build_run(spark, options, stop), options.inbox)


def _build_run(
    spark: SparkSession, options: argparse.Namespace, stop: threading.Event
) -> Run:
    mode = Mode(options.mode)
    if mode is not Mode.BACKFILL and not options.folder:
        raise UsageError(f"--mode {mode.value} needs a --folder to resume from")
    if mode is Mode.BACKFILL and options.files_per_batch:
        raise UsageError("a backfill reads its input as one batch")
    run = Run(
        spark,
        options.folder or new_work_folder(spark, "run"),
        mode,
        files_per_batch=options.files_per_batch,
        disorder_ms=options.disorder_ms,
        interval_seconds=options.interval,
        seconds=options.seconds,
        stop=stop,
        topics=dict(getattr(options, "topic", ())),
    )
    # A different job would reuse the checkpointed offsets and skip input the first job consumed.
    owner = run.decide_once("job", lambda: _job_name(options))
    if owner != _job_name(options):
        raise UsageError(f"{run.folder} belongs to {owner}")
    return run


def _job_name(options: argparse.Namespace) -> str:
    return getattr(options, "job", options.command)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield a stop event. Within the block, SIGINT and SIGTERM set it instead of exiting."""
    stop = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop.set()) for signum in signals
    ]
    try:
        yield stop
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_parameter_value(parameter: inspect.Parameter, text: str) -> Any:
    if isinstance(parameter.default, str):
        return text
    try:
        return json.loads(text)
    except json.JSONDecodeError as error:
        raise UsageError(
            f"{parameter.name} takes JSON, such as 5, false or [1, 2]"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    kv_args = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="Spark master, unless spark-submit sets it")
    session.add_argument("--conf", **kv_args, help="a Spark setting")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--files-per-batch", type=int, help="input files per micro-batch"
    )
    trigger.add_argument(
        "--interval", type=float, default=0, help="seconds between live batches"
    )

    stream = argparse.ArgumentParser(add_help=False, parents=[trigger])
    stream.add_argument(
        "--folder", help="where the job keeps its outputs, state and checkpoints"
    )
    stream.add_argument(
        "--mode", choices=[m.value for m in Mode], default=Mode.BACKFILL.value
    )
    stream.add_argument(
        "--disorder-ms", type=int, default=0, help="overlap of batches in log time"
    )
    stream.add_argument("--seconds", type=float, help="stop after this long")

    parser = argparse.ArgumentParser(prog="panewise", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[session, stream, output], help="run a job"
    )
    run.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder with the tables")
    run.add_argument(
        "--set", **kv_args, help="a parameter of the job; JSON unless it is a text"
    )
    run.add_argument(
        "--topic", **kv_args, help="a log, and the address of a topic to read it from"
    )
    run.set_defaults(action=_run_job)

    relay = commands.add_parser(
        "relay", parents=[session, trigger], help="repartition messages"
    )
    relay.add_argument("--job-name", required=True)
    relay.add_argument("--job-id", required=True)
    relay.add_argument(
        "--input", required=True, help="a path, or kafka://SERVERS/TOPIC"
    )
    relay.add_argument(
        "--output", required=True, help="a path, or kafka://SERVERS/TOPIC"
    )
    relay.add_argument("--rejects", help="where messages without a text go")
    relay.add_argument("--folder", help="where relays keep their read positions")
    relay.add_argument("--seconds", type=float, default=RelayConfig.run_seconds)
    relay.set_defaults(action=_run_relay_command)

    daily = commands.add_parser(
        "daily-counts",
        parents=[session, output],
        help="add one day to the hourly view counts",
    )
    daily.add_argument(
        "day", type=date.fromisoformat, help="a UTC day of arrival, as YYYY-MM-DD"
    )
    daily.add_argument("--data", required=True, help="the folder with the tables")
    daily.add_argument("--folder", required=True, help="the stored counts")
    daily.set_defaults(action=_run_daily_counts)

    words = commands.add_parser(
        "count-words", parents=[session, output], help="count words"
    )
    words.add_argument("path", help="a text file or a folder of them")
    words.set_defaults(action=_count_words)

    watch = commands.add_parser(
        "watch",
        parents=[session, stream, output],
        help="turn landing text files into lines",
    )
    watch.add_argument("inbox", help="the folder that the files land in")
    watch.set_defaults(action=_watch_inbox)
    return parser
