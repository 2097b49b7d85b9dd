"""Run a batch job, streaming job or query on a directory of tables or raw files."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from tallyline.catalog import JOBS, QUERIES, STREAMS
from tallyline.functions.scores import CORRECTED, STANDARD, Formulas
from tallyline.session import build_session
from tallyline.sources.store import Table, preview, overwrite_table
from tallyline.streaming.runner import Stream

# Parsers for --set values, keyed by the parameter's type annotation.
_CONVERTERS = {
    str: str,
    int: int,
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
    Formulas: {"standard": STANDARD, "corrected": CORRECTED}.__getitem__,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show what can be run").set_defaults(
        action=_list_catalog
    )

    def add_command(
        name: str, help_text: str, choices: dict, action
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "name", choices=choices, metavar="name", help="see the list command"
        )
        subparser.add_argument("source", help="input folder")
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a listed parameter",
        )
        subparser.set_defaults(
            action=lambda args: action(
                _bind_selected_function(subparser, choices, args), args
            )
        )
        return subparser

    job = add_command("job", "run a batch job", JOBS, _run_job)
    job.add_argument("output", help="output folder")

    stream = add_command(
        "stream", "start or resume a streaming job", STREAMS, _run_stream
    )
    stream.add_argument("output", help="output folder")
    stream.add_argument("checkpoint", help="checkpoint folder")
    stream.add_argument(
        "--interval", help="keep running, with a batch this often: '5 seconds'"
    )
    stream.add_argument(
        "--lateness", help="forget windows that are older than this: '20 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=Stream.files_per_batch)
    stream.add_argument(
        "--socket", type=_parse_address, help="read the feed from HOST:PORT"
    )
    stream.add_argument(
        "--echo", action="store_true", help="print what each batch changed"
    )

    query = add_command(
        "query", "run a query and show its first rows", QUERIES, _run_query
    )
    query.add_argument(
        "--output", help="also store the result as a table in this folder"
    )

    show = subparsers.add_parser(
        "show", help="show the first rows and the columns of a stored table"
    )
    show.add_argument("table", help="the table's folder")
    show.set_defaults(action=_show_table)

    compact = subparsers.add_parser(
        "compact", help="merge a stored table's changes, even while its job runs"
    )
    compact.add_argument("table", help="the table's folder")
    compact.set_defaults(
        action=lambda args: Table(build_session(), args.table).compact()
    )
    return parser


def _get_optional_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _bind_selected_function(
    parser: argparse.ArgumentParser, choices: dict, arguments: argparse.Namespace
) -> Callable:
    """Return the selected function with the ``--set`` overrides bound as keyword arguments."""
    function, overrides = choices[arguments.name], {}
    parameters = _get_optional_parameters(function)
    for setting in arguments.set:
        name, _, text = setting.partition("=")
        if name not in parameters:
            parser.error(
                f"no parameter {name}; there are: {', '.join(parameters) or 'none'}"
            )
        try:
            overrides[name] = _CONVERTERS[parameters[name].annotation](text)
        except (KeyError, ValueError):
            parser.error(f"{name} cannot be {text!r}")
    return partial(function, **overrides)


def _parse_address(text: str) -> tuple[str, int]:
    host, port = text.rsplit(":", 1)
    return host, int(port)


def _list_catalog(_: argparse.Namespace) -> None:
    for kind, functions in {"job": JOBS, "stream": STREAMS, "query": QUERIES}.items():
        for name, function in functions.items():
            optional_params = "".join(
                f" [{parameter}]" for parameter in _get_optional_parameters(function)
            )
            print(
                f"{kind:7}{name:31}{inspect.getdoc(function).splitlines()[0]}{optional_params}"
            )


def _show_table(arguments: argparse.Namespace) -> None:
    preview(
        arguments.table,
        Table(build_session(), arguments.table).read(),
        with_schema=True,
    )


def _run_job(job: Callable, arguments: argparse.Namespace) -> None:
    job(build_session(), arguments.source, arguments.output)


def _run_stream(job: Callable, arguments: argparse.Namespace) -> None:
    stream = Stream(
        build_session(),
        arguments.source,
        arguments.output,
        arguments.checkpoint,
        interval=arguments.interval,
        files_per_batch=arguments.files_per_batch,
        lateness=arguments.lateness,
        socket=arguments.socket,
        echo=arguments.echo,
    )
    preview(arguments.name, job(stream))


def _run_query(query: Callable, arguments: argparse.Namespace) -> None:
    result = query(build_session(), arguments.source)
    if arguments.output:
        result = overwrite_table(result, f"{arguments.output}/{arguments.name}")
    preview(arguments.name, result)
