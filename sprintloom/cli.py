"""Command-line interface to list the available queries or run one with the given input and output paths."""

import argparse
import dataclasses
import inspect
from collections.abc import Mapping, Sequence

from sprintloom.learning.forest import ForestSettings
from sprintloom.plans.catalog import QUERY_MODULES, get_all_queries, get_module_queries
from sprintloom.session import build_session
from sprintloom.sources.layouts import FileSettings
from sprintloom.sources.storage import write_csv, write_table

_WRITERS = {"parquet": write_table, "csv": write_csv}
_SETTINGS_CLASSES = {"files": FileSettings, "forest": ForestSettings}


class _KeyValueAction(argparse.Action):
    """Collect the KEY=VALUE pairs of a repeated option into a dict."""

    def __call__(self, parser, namespace, pair, option_string=None) -> None:
        setattr(namespace, self.dest, getattr(namespace, self.dest, {}) | dict([pair]))


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return

    query = get_all_queries()[options.query]
    parameters = inspect.signature(query).parameters
    writes_output = "output" in parameters
    if options.output is None and (writes_output or options.save):
        parser.error(f"{options.query} is going to write, so it needs --output")
    try:
        job_kwargs = _build_job_kwargs(options, parameters)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(options.master, dict(options.conf))
    result = query(
        spark, options.input, *[options.output] * writes_output, **job_kwargs
    )
    if options.save:
        _WRITERS[options.save](result, options.output, options.query)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sprintloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every query")
    run_parser = subparsers.add_parser(
        "run", help="run a query and show its first rows"
    )
    run_parser.add_argument(
        "query", choices=get_all_queries(), metavar="QUERY", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--input",
        required=True,
        help="the folder with the input tables or delivered files",
    )
    run_parser.add_argument(
        "--output", help="the folder under which results are stored"
    )
    run_parser.add_argument(
        "--save",
        choices=_WRITERS,
        help="store all returned rows as OUTPUT/QUERY instead of showing some",
    )
    run_parser.add_argument("--master", help="a Spark master URL such as local[8]")
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    file_group = run_parser.add_argument_group(
        "delivered and exported files", argument_default=argparse.SUPPRESS
    )
    key_value_kwargs = {"action": _KeyValueAction, "type": _parse_key_value}
    file_group.add_argument(
        "--sheet-name",
        action="append",
        dest="sheet_names",
        help="a sheet to try, in the order given",
    )
    file_group.add_argument(
        "--input-headers",
        **key_value_kwargs,
        metavar="DECLARED=USED",
        help="a header as the files spell it",
    )
    file_group.add_argument(
        "--output-headers",
        **key_value_kwargs,
        metavar="COLUMN=HEADER",
        help="the header of an exported column",
    )
    file_group.add_argument(
        "--source-headers",
        action="store_true",
        help="export columns under their input headers",
    )
    file_group.add_argument(
        "--all-sprint-columns",
        action="store_true",
        help="export undeclared sprint columns too",
    )
    model_group = run_parser.add_argument_group(
        "models", argument_default=argparse.SUPPRESS
    )
    model_group.add_argument(
        "--seed", type=int, help="the seed of splits, samples, synthetic rows and trees"
    )
    model_group.add_argument(
        "--max-training-rows",
        type=int,
        help="the most labelled rows that a forest is fitted on",
    )
    model_group.add_argument(
        "--n-trees", type=int, help="the number of trees in a forest"
    )
    model_group.add_argument(
        "--max-depth", type=int, help="the most levels of a tree, up to 30"
    )
    return parser


def _build_job_kwargs(
    options: argparse.Namespace, parameters: Mapping[str, inspect.Parameter]
) -> dict:
    """Build the query's keyword arguments from the CLI options, raising ValueError for any it does not accept."""
    provided = vars(options)
    kwargs = {}
    unused = set()
    for parameter, settings_cls in _SETTINGS_CLASSES.items():
        overrides = {
            field.name: provided[field.name]
            for field in dataclasses.fields(settings_cls)
            if field.name in provided
        }
        if parameter in parameters:
            kwargs[parameter] = dataclasses.replace(
                parameters[parameter].default, **overrides
            )
        else:
            kwargs |= {
                name: value for name, value in overrides.items() if name in parameters
            }
            unused |= overrides.keys() - kwargs.keys()
    if unused:
        raise ValueError(
            f"{options.query} has no use for --{min(unused).replace('_', '-')}"
        )
    return kwargs


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _print_catalog() -> None:
    for module in QUERY_MODULES:
        print(module.__doc__)
        for name, query in get_module_queries(module).items():
            print(f"  {name:<29}{query.__doc__.splitlines()[0]}")
        print()
