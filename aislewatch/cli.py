"""Monitoring and analytics jobs for a fleet of warehouse robots."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewatch.functions.draws import DEFAULT_SEED
from aislewatch.jobs import (
    consumers,
    forecasting,
    forest_training,
    questions,
    rebuilds,
    reports,
)
from aislewatch.jobs.calibration import run_calibration
from aislewatch.jobs.detection import DetectionJob, TriggerIntervals
from aislewatch.jobs.exam import EVAL_SET_SCHEMA, evaluate_model
from aislewatch.jobs.fault_injection import inject_faults
from aislewatch.jobs.fleet_store import FleetStateStore
from aislewatch.jobs.guarded_sql import SqlConsole
from aislewatch.jobs.language_models import ChatEndpoint, ChatModel
from aislewatch.jobs.live_repair import start_repair_loop
from aislewatch.jobs.persistence import start_persistence
from aislewatch.operators.calibration import MIN_FALSE_POSITIVES
from aislewatch.operators.forecast import LOOKBACK_MS
from aislewatch.operators.messages import decode
from aislewatch.plans import named_queries
from aislewatch.schemas import LONG, STRING, TABLE_SCHEMAS, record
from aislewatch.session import build_session, create_local_df
from aislewatch.sources.config_files import get_active_limits, read_config_files
from aislewatch.sources.history import describe_history
from aislewatch.sources.tables import read_parquet, read_table
from aislewatch.sources.topics import Topics, open_topics
from aislewatch.streaming.runner import (
    DEFAULT_INTERVAL,
    StartQueries,
    StreamRunner,
    Until,
    await_all,
)
from aislewatch.streaming.time_order import Source
from aislewatch.vocabulary import Topic

API_KEY_VARIABLE = "AISLEWATCH_API_KEY"
MAX_DISPLAY_ROWS = 100

# A command may return a DataFrame to display.
Command = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: list[tuple[str, Command, Sequence[Option]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"aislewatch {args.command}"
    )
    result_df = args.run(spark, args)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="aislewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS.append((name, handler, options))
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs: object) -> Option:
    return flag, {"help": help_text, **kwargs}


def _required_option(flag: str, help_text: str) -> Option:
    return _option(flag, help_text, required=True)


_HISTORY_OPTION = _required_option("--history", "folder of the history tables")
_CONFIG_OPTION = _required_option(
    "--config", "folder with the site map, thresholds and experiment set-up"
)
_MODEL_OPTION = _required_option("--model", "folder of the health model")
_OUTPUT_OPTION = _required_option("--output", "where to write")
_REPORT_OPTIONS = (
    _HISTORY_OPTION,
    _required_option("--reports", "folder of the reports and their index"),
    _required_option("--evaluation-id", "name under which to file the report"),
)
_STREAM_OPTIONS = (
    _required_option("--source", "kafka://host:port or a folder of raw messages"),
    _required_option(
        "--checkpoints", "shared folder for the job's progress; reuse it to resume"
    ),
    _option(
        "--max-batch",
        "backlog batch size: messages on Kafka, bytes in a folder",
        type=int,
    ),
    _option(
        "--until",
        "run until stopped, until caught up, or to the end of an input that is complete",
        choices=list(Until),
        default=Until.STOPPED,
    ),
    _option(
        "--arrival-slack-ms",
        "how far out of arrival order the source may deliver messages",
        type=int,
        default=StreamRunner.arrival_slack_ms,
    ),
    _option(
        "--lateness-ms",
        "how long stateful results wait for late messages",
        type=int,
        default=StreamRunner.lateness_ms,
    ),
    _option(
        "--skip-stragglers",
        "warn instead of failing if on-time messages show up after their time was closed",
        action="store_true",
    ),
)
_CHAT_OPTIONS = (
    _required_option(
        "--endpoint", f"chat-completions URL; its key is read from ${API_KEY_VARIABLE}"
    ),
    _required_option("--model-name", "the language model to ask"),
)


@_command(
    "detect",
    *_STREAM_OPTIONS,
    _required_option("--output", "kafka://host:port or a folder to publish to"),
    _CONFIG_OPTION,
    _MODEL_OPTION,
    *[
        _option(f"--{name}-interval", f"time between {name} batches", default=default)
        for name, default in asdict(TriggerIntervals()).items()
    ],
)
def _detect(spark: SparkSession, args: Namespace) -> None:
    """Turn the telemetry stream into fleet state and alerts."""
    job = DetectionJob.load(spark, args.config, args.model)
    source = _open_source(args, from_start=False)
    output = open_topics(args.output)
    intervals = TriggerIntervals(
        *[getattr(args, f"{name}_interval") for name in asdict(TriggerIntervals())]
    )
    _run_stream(
        spark, args, lambda runner: job.start(spark, source, output, runner, intervals)
    )


@_command(
    "persist",
    *_STREAM_OPTIONS,
    _HISTORY_OPTION,
    _option("--interval", "time between batches", default=DEFAULT_INTERVAL),
)
def _persist(spark: SparkSession, args: Namespace) -> None:
    """Store the telemetry, alert and fault streams as history tables."""
    _run_stream(
        spark,
        args,
        lambda runner: start_persistence(
            spark, _open_source(args), args.history, runner, args.interval
        ),
    )


@_command("validate", *_STREAM_OPTIONS, _OUTPUT_OPTION)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Sort raw telemetry into a clean table and a quarantine."""
    raw_df = _open_source(args).subscribe(spark, Topic.TELEMETRY)
    _run_stream(
        spark,
        args,
        lambda runner: [consumers.start_validation(raw_df, args.output, runner)],
    )


@_command("route-alerts", *_STREAM_OPTIONS, _OUTPUT_OPTION)
def _route_alerts(spark: SparkSession, args: Namespace) -> None:
    """Deliver each alert to the tables of the consumers that act on it."""
    alerts = decode(
        _open_source(args).subscribe(spark, Topic.ANOMALIES), Topic.ANOMALIES
    )
    _run_stream(
        spark, args, partial(consumers.start_alert_routing, alerts, args.output)
    )


@_command("track-fleet", *_STREAM_OPTIONS, _HISTORY_OPTION, _OUTPUT_OPTION)
def _track_fleet(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table of each robot's current state."""
    store = FleetStateStore(args.output, actions_dir=args.history)
    source = _open_source(args, from_start=False)
    _run_stream(spark, args, lambda runner: [store.start(spark, source, runner)])
    return store.read(spark)


@_command("forecast-loop", *_STREAM_OPTIONS, _OUTPUT_OPTION)
def _forecast_loop(spark: SparkSession, args: Namespace) -> None:
    """Forecast failures every 20 seconds as telemetry comes in."""
    telemetry = _telemetry_source(spark, args)
    _run_stream(
        spark, args, partial(forecasting.start_forecast_loop, telemetry, args.output)
    )


@_command(
    "repair-loop", *_STREAM_OPTIONS, _HISTORY_OPTION, _CONFIG_OPTION, _OUTPUT_OPTION
)
def _repair_loop(spark: SparkSession, args: Namespace) -> None:
    """Freeze failing robots or send them to repair as telemetry comes in."""
    limits = get_active_limits(read_config_files(spark, args.config))
    io_args = (
        _telemetry_source(spark, args, from_start=False),
        args.history,
        args.history,
        args.output,
    )
    _run_stream(spark, args, partial(start_repair_loop, *io_args, limits=limits))


@_command(
    "forecast",
    _HISTORY_OPTION,
    _OUTPUT_OPTION,
    _option(
        "--lookback-s",
        "length of the fitted trend",
        type=int,
        default=LOOKBACK_MS // 1000,
    ),
    _option(
        "--now-ts",
        "forecast as of these epoch ms instead of the newest message",
        type=int,
    ),
    _option("--run-id", "forecast this run instead of the newest message's"),
)
def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast failures once from the stored telemetry."""
    return forecasting.run_failure_forecast(
        spark, args.history, args.output, args.lookback_s, args.now_ts, args.run_id
    )


@_command(
    "calibrate",
    _HISTORY_OPTION,
    _required_option("--output", "the thresholds document to replace"),
    _option(
        "--min-false-positives",
        "false alarms that it takes to loosen a limit",
        type=int,
        default=MIN_FALSE_POSITIVES,
    ),
)
def _calibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Loosen the health limits that raise false alarms."""
    return run_calibration(spark, args.history, args.output, args.min_false_positives)


@_command("train-forest", _CONFIG_OPTION, _MODEL_OPTION)
def _train_forest(spark: SparkSession, args: Namespace) -> None:
    """Train the health model on the configured nominal behaviour."""
    forest_training.train_from_config(spark, args.config, args.model)


@_command("retrain-forest", _HISTORY_OPTION, _MODEL_OPTION)
def _retrain_forest(spark: SparkSession, args: Namespace) -> None:
    """Train the health model on the fleet's fault-free history."""
    forest_training.train_from_history(spark, args.history, args.model)


@_command("backfill", _HISTORY_OPTION, _CONFIG_OPTION, _OUTPUT_OPTION)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all alerts from the stored telemetry with the configured limits."""
    limits = get_active_limits(read_config_files(spark, args.config))
    alerts = rebuilds.backfill_anomalies(
        spark, args.history, args.config, args.output, limits
    )
    return alerts.groupBy("type").count()


@_command("decide-repairs", _HISTORY_OPTION, _OUTPUT_OPTION)
def _decide_repairs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn the stored alerts into freeze and repair commands."""
    return (
        rebuilds.decide_repairs(spark, args.history, args.output)
        .groupBy("decision")
        .count()
    )


@_command(
    "inject-faults",
    _HISTORY_OPTION,
    _required_option(
        "--requests", "Parquet table of fault requests, with or without params"
    ),
    _required_option("--output", "a new folder for the what-if history"),
    _option(
        "--seed",
        "decides the drawn robots and the noise",
        type=int,
        default=DEFAULT_SEED,
    ),
)
def _inject_faults(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a what-if history with the requested faults and their ground truth."""
    requests = read_parquet(
        spark, args.requests, TABLE_SCHEMAS["custom_fault_requests"], missing_ok=False
    )
    experiments = read_table(spark, args.history, "experiments")
    accepted_df = inject_faults(
        args.history, requests, experiments, args.output, args.seed
    )
    return accepted_df.groupBy("fault_type").count()


@_command("effectiveness", *_REPORT_OPTIONS)
def _effectiveness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score detectors, forecasts and model-written SQL against ground truth."""
    return reports.run_effectiveness_report(
        spark, args.history, args.reports, args.evaluation_id
    )


@_command("efficiency", *_REPORT_OPTIONS)
def _efficiency(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report throughput, latencies and detection under load."""
    return reports.run_efficiency_report(
        spark, args.history, args.reports, args.evaluation_id
    )


@_command("catalog", _HISTORY_OPTION)
def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which history tables can be read, and their sizes."""
    return describe_history(spark, args.history)


@_command(
    "sql",
    _HISTORY_OPTION,
    _OUTPUT_OPTION,
    _option("statements", "SELECT statements", nargs="+"),
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run read-only SQL over the history and deliver the results as JSON."""
    rows = [{"statement": text.strip()} for text in args.statements]
    statements_df = create_local_df(spark, rows, record(statement=STRING))
    return SqlConsole(spark, args.history, args.output).run_all(statements_df)


@_command(
    "ask",
    _HISTORY_OPTION,
    _OUTPUT_OPTION,
    *_CHAT_OPTIONS,
    _option("questions", "in plain language", nargs="+"),
)
def _ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer questions about the history with the help of a language model."""
    rows = [
        {"ask_id": index, "question": text} for index, text in enumerate(args.questions)
    ]
    questions_df = create_local_df(spark, rows, record(ask_id=LONG, question=STRING))
    console = SqlConsole(spark, args.history, args.output)
    return questions.answer_questions(
        questions_df, _build_chat_model(args), console
    ).drop("result_rows")


@_command(
    "examine",
    *_REPORT_OPTIONS,
    *_CHAT_OPTIONS,
    _option(
        "--exam",
        "JSON lines with question and reference_sql, instead of the built-in ones",
    ),
)
def _examine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a language model on questions with known answers, and add them to the question log."""
    eval_set = (
        spark.read.json(args.exam, EVAL_SET_SCHEMA, mode="FAILFAST")
        if args.exam
        else None
    )
    model = _build_chat_model(args)
    result_df = evaluate_model(
        spark, args.history, model, args.reports, args.evaluation_id, eval_set
    )
    return result_df.select("question", "verdict", "eval_accuracy")


@_command(
    "query",
    _option("name", "one of: %(choices)s", choices=named_queries(), metavar="NAME"),
    _required_option("--data", "folder of the tables"),
    _option("--output", "a new folder to write the whole result to, as Parquet"),
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run one of the named queries."""
    result_df = named_queries()[args.name](spark, args.data)
    return result_df if args.output is None else result_df.write.parquet(args.output)


def _open_source(args: Namespace, from_start: bool = True) -> Topics:
    return open_topics(args.source, args.max_batch, from_start)


def _telemetry_source(
    spark: SparkSession, args: Namespace, from_start: bool = True
) -> Source:
    subscribe = partial(
        _open_source(args, from_start).subscribe, spark, Topic.TELEMETRY
    )
    return lambda bounded: decode(subscribe(bounded=bounded), Topic.TELEMETRY)


def _build_chat_model(args: Namespace) -> ChatModel:
    return ChatModel(
        ChatEndpoint(args.endpoint, args.model_name, os.environ.get(API_KEY_VARIABLE))
    )


def _run_stream(
    spark: SparkSession, args: Namespace, start_queries: StartQueries
) -> None:
    late_data_args = args.arrival_slack_ms, args.lateness_ms, args.skip_stragglers
    await_all(
        start_queries(
            StreamRunner(args.checkpoints, Until(args.until), *late_data_args)
        )
    )
