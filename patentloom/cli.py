"""Command-line interface that exposes each job, stream and predefined query as a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from patentloom import commands
from patentloom.analytics import queries as analytics
from patentloom.delivery import queries as delivery
from patentloom.functions.dates import YearRange
from patentloom.grants import queries as grants
from patentloom.network import queries as network
from patentloom.plans import queries as plans
from patentloom.session import build_session
from patentloom.sources.delimited import CSV_WRITE_OPTIONS
from patentloom.store import queries as store
from patentloom.store.selection import Selection
from patentloom.streaming import commands as streams
from patentloom.text import queries as text
from patentloom.text.stop_words import STOP_WORD_LISTS

logger = logging.getLogger(__name__)

MODULES = (commands, streams, plans, delivery, store, analytics, network, text, grants)

# argparse settings for each command parameter, keyed by parameter name.
OPTIONS: dict[str, dict[str, Any]] = {
    "data_dir": {"help": "the store, delivery or grant files to read"},
    "delivery_dir": {"help": "the delivery, if it does not lie beside the store"},
    "grants_dir": {"help": "the grant files, if they do not lie beside the store"},
    "store_dir": {"help": "the folder of the store"},
    "input_dir": {"help": "the folder with the input files"},
    "output_dir": {"help": "the folder that receives the output"},
    "model_dir": {"help": "the folder of the section classifier"},
    "patents_dir": {"help": "the folder in which patent lines arrive"},
    "inventors_dir": {"help": "the folder in which inventor lines arrive"},
    "figures": {"help": "a CSV file with a header"},
    "database": {"help": "a database of Spark's catalog"},
    "buckets": {"type": int, "help": "about one for each 256 MB of the largest table"},
    "years": {"nargs": 2, "type": int, "metavar": ("FIRST", "LAST")},
    "countries": {
        "nargs": "*",
        "help": "country codes; with none, nothing is filtered",
    },
    "sections": {
        "nargs": "*",
        "help": "section letters; with none, nothing is filtered",
    },
    "patent_ids": {"nargs": "*", "help": "patents to delete"},
    "inventor_ids": {"nargs": "*", "help": "inventors to delete"},
    "company_ids": {"nargs": "*", "help": "owners to delete"},
    "limit": {"type": int, "help": "how many to list"},
    "lag_years": {"type": int},
    "text": {"help": "the text to search for"},
    "texts": {"nargs": "+"},
    "stop_words": {
        "nargs": "*",
        "help": "words, or the name of a list: basic or english",
    },
    "markers": {"nargs": "*", "help": "texts that stand for a missing value"},
    "tab_separated": {
        "action": "store_true",
        "help": "files are tab-separated, not Parquet",
    },
    "every": {
        "help": "keep running, and look for files this often, such as '5 minutes'"
    },
}


class Program(NamedTuple):
    """A CLI definition whose subcommands are the public functions of the given modules."""

    name: str
    description: str
    modules: Sequence[ModuleType]
    options: dict[str, dict[str, Any]]


PATENTS = Program("patentloom", "Patent data on Spark.", MODULES, OPTIONS)


def main(argv: Sequence[str] | None = None, program: Program = PATENTS) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser(program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patentloom").setLevel(logging.INFO)
    try:
        kwargs = {name: _value(name, args) for name in _get_parameters(args.command)}
        result_df = args.command(build_session(), **kwargs)
        if result_df is not None:
            _output_result(result_df, args)
    except Exception as error:
        logger.error("%s", error, exc_info=args.traceback)
        return 1
    return 0


def _build_parser(program: Program) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in program.modules:
        for name, command in vars(module).items():
            is_module_func = (
                inspect.isfunction(command) and command.__module__ == module.__name__
            )
            if is_module_func and not name.startswith("_"):
                doc = inspect.getdoc(command)
                summary = doc.splitlines()[0].replace("%", "%%")
                subparser = subparsers.add_parser(
                    _to_kebab_case(name), help=summary, description=doc
                )
                _add_options(subparser, command, program)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable, program: Program
) -> None:
    defaults = {
        name: parameter.default for name, parameter in _get_parameters(command).items()
    }
    if "selection" in defaults:
        defaults |= vars(defaults.pop("selection"))
    if "years" in defaults:
        defaults["years"] = (defaults["years"].first, defaults["years"].last)
    for name, default in defaults.items():
        kwargs = (
            {"required": True}
            if default is inspect.Parameter.empty
            else {"default": default}
        )
        parser.add_argument(
            f"--{_to_kebab_case(name)}", **program.options[name], **kwargs
        )

    if inspect.signature(command).return_annotation is DataFrame:
        parser.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        parser.add_argument(
            "--save-to", help="write the whole result to this new folder instead"
        )
        parser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    parser.set_defaults(command=command)


def _get_parameters(command: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(command).parameters
    return {
        name: parameter for name, parameter in parameters.items() if name != "spark"
    }


def _value(name: str, args: argparse.Namespace) -> Any:
    if name == "selection":
        return Selection(YearRange(*args.years), args.countries, args.sections)
    if name == "stop_words":
        return STOP_WORD_LISTS.get(" ".join(args.stop_words), args.stop_words)
    return YearRange(*args.years) if name == "years" else getattr(args, name)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save_to:
        write_options = CSV_WRITE_OPTIONS if args.format == "csv" else {}
        result_df.write.save(args.save_to, args.format, **write_options)
    else:
        result_df.show(args.show, truncate=60)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
