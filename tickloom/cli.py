"""Command-line interface: ``stream`` runs a streaming stage and ``run`` runs a batch job."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.catalog import discover_jobs
from tickloom.functions.times import parse_duration
from tickloom.horizons import STANDARD_LABELS, STANDARD_SLIDE, Horizons
from tickloom.session import build_session
from tickloom.sources.documents import STORE_VARIABLE, create_store_from_environment
from tickloom.sources.topics import parse_topic
from tickloom.streaming.alerts import start_alerts
from tickloom.streaming.baseline import start_baseline_scores
from tickloom.streaming.chain import run_chain
from tickloom.streaming.cutover import run_cutover
from tickloom.streaming.ewma import start_ewma_scores
from tickloom.streaming.extract import run_extract
from tickloom.streaming.feed import start_dedup, start_sessions, start_top_movers
from tickloom.streaming.higher_lower import start_higher_lower
from tickloom.streaming.load import start_latest_scores, start_load
from tickloom.streaming.monitor import run_monitored
from tickloom.streaming.moving import start_moving_stats
from tickloom.streaming.runtime import DEFAULT_TRIGGER, Run, await_all
from tickloom.streaming.zscore import start_every_tick_scores, start_zscore


class Stage(NamedTuple):
    """A streaming stage's entry point and its input and output topics."""

    start: Callable
    reads: Sequence[str]
    writes: Sequence[str] = ()


STAGES = {
    "extract": Stage(run_extract, ["responses"], ["ticks"]),
    "moving-stats": Stage(start_moving_stats, ["ticks"], ["statistics"]),
    "zscore": Stage(start_zscore, ["ticks", "statistics"], ["scores"]),
    "load": Stage(start_load, ["scores"]),
    "higher-lower": Stage(start_higher_lower, ["ticks"], ["higher", "lower"]),
    "chain": Stage(run_chain, ["responses"], ["ticks", "statistics", "scores"]),
    "cutover": Stage(run_cutover, ["ticks"], ["statistics", "scores"]),
    "monitored": Stage(run_monitored, ["ticks"], ["statistics", "scores"]),
    "every-tick": Stage(start_every_tick_scores, ["ticks", "statistics"], ["scores"]),
    "ewma": Stage(start_ewma_scores, ["ticks"], ["scores"]),
    "baseline": Stage(start_baseline_scores, ["ticks"], ["scores"]),
    "alerts": Stage(start_alerts, ["scores"], ["alerts"]),
    "latest-scores": Stage(start_latest_scores, ["scores"]),
    "dedup": Stage(start_dedup, ["ticks"], ["distinct_ticks"]),
    "sessions": Stage(start_sessions, ["ticks"], ["sessions"]),
    "top-movers": Stage(start_top_movers, ["ticks"], ["rankings"]),
}


def _parse_comma_separated(text: str) -> list[str]:
    return text.split(",")


# A command exposes an option only if its function has a parameter of the same name.
OPTIONS = {
    "output": (
        str,
        "folder for what the job stores; without it a scratch folder is used",
    ),
    "table": (str, "folder of the table to keep up to date"),
    "archive": (str, "Parquet table of archived ticks"),
    "labels": (_parse_comma_separated, "horizon labels, such as 30s,1m,5m"),
    "precision": (parse_duration, "tick times are rounded down to this, such as 100ms"),
    "lateness": (parse_duration, "how long to wait for late messages, such as 10s"),
    "look_ahead": (
        parse_duration,
        "how far to look for a higher or lower price, such as 20s",
    ),
    "max_silence": (
        parse_duration,
        "the longest step that continues a session, such as 30s",
    ),
    "pause": (parse_duration, "the shortest time between two alerts, such as 5m"),
    "stall_after": (
        parse_duration,
        "how long a stage may sit on a backlog, such as 2m",
    ),
    "trigger": (parse_duration, "time between micro-batches, such as 10s"),
    "threshold": (float, "the absolute score that raises an alert"),
    "weight": (float, "the share of the newest tick in the weighted mean"),
    "places": (int, "how many symbols to rank"),
    "prefix": (str, "what precedes the horizon in the names of the collections"),
    "grid": (
        parse_duration,
        "all window ends are known to be multiples of this, such as 10s",
    ),
    "salts": (int, "how many tasks share the simultaneous ticks of one symbol"),
    "pieces": (int, "in how many pieces the captured messages are delivered"),
    "day": (
        datetime.date.fromisoformat,
        "the one UTC day to rebuild, such as 2024-01-31",
    ),
    "cutoff": (str, "documents before this zoned ISO time are replaced by summaries"),
    "train_before": (str, "models learn from what lies before this zoned ISO time"),
    "restart_at": (
        str,
        "the stage is stopped when messages logged at this zoned ISO time are due",
    ),
}


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        name, help=summary, description=description, argument_default=argparse.SUPPRESS
    )
    command.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        if parameter.name in OPTIONS:
            arg_type, help_text = OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            command.add_argument(
                _to_flag(parameter.name),
                type=arg_type,
                required=required,
                help=help_text,
            )
        elif parameter.name == "horizons":
            command.add_argument(
                "--horizons", help="window lengths, such as 30s,5m or fast=30s,1h"
            )
            command.add_argument(
                "--slide", help=f"time between window ends ({STANDARD_SLIDE})"
            )
        elif parameter.name == "store":
            command.epilog = (
                f"{STORE_VARIABLE} names the store: a folder or a MongoDB address."
            )
            command.set_defaults(store=None)
    return command


def _add_topic_arguments(
    command: argparse.ArgumentParser, names: Iterable[str], role: str
) -> None:
    help_text = f"{role} topic: a folder or kafka://servers/name"
    for name in names:
        command.add_argument(
            _to_flag(name), required=True, metavar="TOPIC", help=help_text
        )


def _to_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all streaming stages and batch jobs."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Price-tick analytics on Spark."
    )
    modes = parser.add_subparsers(required=True)

    stream_parser = modes.add_parser("stream", help="run a streaming stage")
    subparsers = stream_parser.add_subparsers(required=True, metavar="STAGE")
    for name, stage in STAGES.items():
        command = _add_command(subparsers, name, stage.start)
        command.set_defaults(execute=_run_stream, topics=[*stage.reads, *stage.writes])
        _add_topic_arguments(command, stage.reads, "source")
        _add_topic_arguments(command, stage.writes, "output")
        command.add_argument(
            "--checkpoint", required=True, help="folder to resume from"
        )
        trigger_group = command.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--trigger", type=parse_duration, help="time between micro-batches (10s)"
        )
        trigger_group.add_argument(
            "--once", action="store_true", help="work off what has arrived, then end"
        )
        trigger_group.add_argument(
            "--drain", action="store_true", help="also publish all that still waits"
        )

    batch_parser = modes.add_parser("run", help="run a job on a data folder")
    subparsers = batch_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        command = _add_command(subparsers, name, job)
        command.set_defaults(execute=_run)
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--result", help="new folder for the result; otherwise it is shown"
        )
    return parser


def _run_stream(
    spark: SparkSession,
    function: Callable,
    topics: Sequence[str],
    checkpoint: str,
    trigger: int = DEFAULT_TRIGGER,
    once: bool = False,
    drain: bool = False,
    **options,
) -> None:
    for name in topics:
        options[name] = parse_topic(options[name], of_responses=name == "responses")
    run_config = Run(checkpoint, None if once or drain else trigger, drain)
    query = function(spark, run=run_config, **options)
    if isinstance(query, StreamingQuery):
        await_all([query])


def _run(
    spark: SparkSession, function: Callable, result: str | None = None, **options
) -> None:
    result_df = function(spark, **options)
    if result is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Job and stage failures propagate, so the process exits with an error."""
    options = vars(build_parser().parse_args(argv))
    if "horizons" in options or "slide" in options:
        horizon_specs = options.get("horizons", ",".join(STANDARD_LABELS)).split(",")
        options["horizons"] = Horizons.parse(
            horizon_specs, options.pop("slide", STANDARD_SLIDE)
        )
    if "store" in options:
        options["store"] = create_store_from_environment()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    execute = options.pop("execute")
    execute(build_session(), **options)
