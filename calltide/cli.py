"""The command line: ``calltide COMMAND --help`` describes each command."""

import logging
import signal
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import timedelta

from calltide import commands
from calltide.operators.windows import ALLOWED_LATENESS, Windows
from calltide.session import build_session
from calltide.sources.topics import MAX_MESSAGES
from calltide.streaming.runner import TRIGGER_INTERVAL

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours"}


def _duration(text: str) -> timedelta:
    amount, unit = text[:-1], text[-1:]
    if not (amount.isdecimal() and unit in _UNITS):
        raise ArgumentTypeError(f"{text!r} is not a duration such as 20s, 5m or 1h")
    return timedelta(**{_UNITS[unit]: int(amount)})


def _count(text: str) -> int:
    if not text.isdecimal():
        raise ArgumentTypeError(f"{text!r} is not a count")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _add_duration(
    command: ArgumentParser, flag: str, default: timedelta, meaning: str
) -> None:
    command.add_argument(
        flag, type=_duration, default=default, help=f"{meaning} ({default})"
    )


def _topic(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="a folder, or a name with --kafka"
    )
    command.add_argument(
        "--kafka", metavar="SERVERS", help="the broker's bootstrap servers"
    )
    command.add_argument(
        "--kafka-option",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    command.add_argument(
        "--max-messages",
        type=_count,
        default=MAX_MESSAGES,
        help="most messages in a batch and in a new topic's files; 0 for bulk (%(default)s)",
    )


def _in_bulk(command: ArgumentParser) -> None:
    command.set_defaults(max_messages=0)


def _trigger(command: ArgumentParser) -> None:
    _add_duration(
        command, "--trigger", TRIGGER_INTERVAL, "time between batches, such as 20s"
    )


def _running(command: ArgumentParser) -> None:
    _trigger(command)
    command.add_argument(
        "--drain", action="store_true", help="work off what is there, and end"
    )
    command.add_argument(
        "--checkpoints", required=True, help="folder in which to save progress"
    )
    command.add_argument(
        "--state-partitions", type=_count, help="fixed by the first start"
    )
    command.add_argument(
        "--progress-log", help="folder for a JSON record of each batch"
    )


def _stream(command: ArgumentParser) -> None:
    _topic(command)
    _running(command)


def _files(command: ArgumentParser) -> None:
    command.add_argument("files", help="folder of JSON array files")


def _windows(command: ArgumentParser) -> None:
    _add_duration(command, "--window", Windows.length, "length of a window")
    _add_duration(
        command, "--slide", Windows.slide, "time between the starts of two windows"
    )


def _lateness(command: ArgumentParser) -> None:
    _add_duration(
        command, "--lateness", ALLOWED_LATENESS, "how long a window waits for calls"
    )


def _codes(command: ArgumentParser) -> None:
    command.add_argument("--codes", help="JSON array file of disposition codes")


def _history(command: ArgumentParser) -> None:
    command.add_argument("--history", help="Parquet table of earlier calls")


def _job(command: ArgumentParser) -> None:
    command.add_argument(
        "job", choices=commands.JOBS, metavar="JOB", help="%(choices)s"
    )
    command.add_argument("--model", help="folder of a saved disposition model")
    for add_options in (_windows, _lateness, _codes, _history):
        add_options(command)


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="folder for results and reports"
    )


def _output_or_console(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="folder for the result, which is otherwise printed"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "calltide", description="Analytics on police calls for service."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = choices.add_parser(
            name,
            help=purpose,
            description=purpose,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(action=action)
        for add_options in options:
            add_options(command)
        return command

    add(commands.publish, _files, _stream, _in_bulk, _output).add_argument(
        "--max-files",
        type=_count,
        help="most files in a batch; 1 keeps them in order of arrival",
    )
    add(commands.publish_table, _topic, _in_bulk).add_argument(
        "table", help="Parquet table"
    )
    add(commands.load_files, _files, _output)
    add(commands.triage, _stream, _output_or_console)
    add(commands.count, _stream, _windows, _output_or_console)
    add(
        commands.count_and_close,
        _stream,
        _windows,
        _lateness,
        _codes,
        _output_or_console,
    )
    add(commands.count_files, _files, _stream, _in_bulk, _codes, _output)
    add(commands.merge_files, _files, _running, _windows, _history, _output)
    add(commands.label, _stream, _codes).add_argument("target", help="the second topic")
    add(commands.follow, _job, _stream, _output)
    add(commands.result, _job, _output_or_console).add_argument(
        "folder", help="the job's output"
    )
    add(commands.export, _output_or_console).add_argument(
        "folder", help="the stored table"
    )
    add(commands.replaced).add_argument("folder", help="the stored table")
    add(commands.progress, _trigger, _output_or_console).add_argument("log")

    query = add(commands.query, _output_or_console)
    query.add_argument("name", choices=commands.QUERIES, metavar="NAME")
    query.add_argument("tables", help="folder that holds the input tables")
    query.add_argument(
        "--keep", help="folder in which to keep its models and side outputs"
    )
    query.add_argument(
        "--max-messages", type=_count, help="limit on a batch of a paced query"
    )
    query.add_argument(
        "--trigger-interval", type=_duration, help="time between its batches"
    )
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in commands.QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Ctrl-C or SIGTERM stops its streams, which resume at the next start."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("calltide").setLevel(logging.INFO)
    spark = build_session(args.master)
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, signal.default_int_handler)
    try:
        args.action(commands.Run(spark, args))
    except (commands.UsageError, FileNotFoundError) as error:
        parser.error(str(error))
    except KeyboardInterrupt:
        parser.exit(130, "stopped\n")
    finally:
        spark.stop()
