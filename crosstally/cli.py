"""Run a job from the command line: ``python -m crosstally <job> <extract folder> [options]``.

Options are generated from the job's parameters, with dataclasses flattened to one option per field.
The functions' defaults for the sample extract don't apply here: dates and times default to now, and
output folders and run ids are required.
"""

import argparse
import inspect
import json
import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import crosstally
from crosstally.catalog import JOBS
from crosstally.plans.corrections import BulkCorrections
from crosstally.plans.database import take_extract, write_back
from crosstally.session import build_session
from crosstally.sources.database import ConcurrentChange, Database
from crosstally.sources.publish import OutputConflict
from crosstally.sources.schemas import INPUT_TABLES

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str: str,
}

ParameterPath = tuple[str, ...]


def database_extract(
    spark: SparkSession,
    connection_file: str,
    output: str,
    tables: tuple[str, ...] = INPUT_TABLES,
) -> DataFrame:
    """Copy the input tables from a live database into the extract ``<output>/extract``."""
    return take_extract(_connect_database(spark, connection_file), output, tables)


def database_write_back(
    spark: SparkSession,
    connection_file: str,
    corrections: BulkCorrections,
    output: str,
    commit: bool = False,
) -> DataFrame:
    """Preview the bulk corrections on the live ERP database, or commit them to it."""
    return write_back(
        _connect_database(spark, connection_file), corrections, output, commit
    )


COMMANDS = JOBS | {job.__name__: job for job in (database_extract, database_write_back)}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] = COMMANDS
) -> None:
    args = vars(build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crosstally").setLevel(logging.INFO)
    job = commands[args["job"]]
    try:
        kwargs = _build_kwargs(job, args)
        result = job(build_session(), **kwargs)
    except (ValueError, OutputConflict, ConcurrentChange) as exc:
        raise SystemExit(f"{args['job']}: {exc}") from exc
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"], truncate=60)


def build_parser(
    commands: Mapping[str, Callable] = COMMANDS,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crosstally", description=crosstally.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in commands.items():
        help_text = "\n\n".join(_iter_help_texts(job))
        command = subparsers.add_parser(
            name,
            help=help_text.splitlines()[0],
            description=help_text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(command, job)
        command.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def _connect_database(spark: SparkSession, connection_file: str) -> Database:
    """Create a ``Database`` from a JSON file with the JDBC ``url`` and connection properties."""
    properties = json.loads(Path(connection_file).read_text())
    return Database(spark, properties.pop("url"), properties)


def _add_options(command: argparse.ArgumentParser, job: Callable) -> None:
    leaf_params = dict(_iter_leaf_parameters(job))
    name_counts = Counter(path[-1] for path in leaf_params)
    for path, parameter in leaf_params.items():
        name = parameter.name
        param_type = _unwrap_optional(parameter.annotation)
        if name == "data_dir":
            command.add_argument(name, help="the folder that holds the input tables")
            continue
        flag = "--" + ("_".join(path[-2:]) if name_counts[name] > 1 else name).replace(
            "_", "-"
        )
        options: dict[str, Any] = {
            "dest": ".".join(path),
            "default": datetime.now() if param_type is datetime else argparse.SUPPRESS,
            "required": parameter.default is parameter.empty
            or name.endswith(("output", "run_id")),
        }
        if isinstance(parameter.default, str | int) and not options["required"]:
            options["help"] = f"default: {parameter.default}"
        if param_type is bool:
            options["action"] = argparse.BooleanOptionalAction
        elif get_origin(param_type) is tuple:
            options |= {
                "nargs": "*",
                "type": _PARSERS[get_args(param_type)[0]],
                "metavar": name.upper(),
            }
        else:
            options |= {"type": _PARSERS[param_type], "metavar": name.upper()}
        command.add_argument(flag, **options)


def _iter_help_texts(target: Callable) -> Iterator[str]:
    yield inspect.getdoc(target)
    for parameter in _get_parameters(target):
        if is_dataclass(parameter.annotation):
            yield from _iter_help_texts(parameter.annotation)


def _iter_leaf_parameters(
    target: Callable, path: ParameterPath = ()
) -> Iterator[tuple[ParameterPath, inspect.Parameter]]:
    for parameter in _get_parameters(target):
        if is_dataclass(parameter.annotation):
            yield from _iter_leaf_parameters(
                parameter.annotation, (*path, parameter.name)
            )
        else:
            yield (*path, parameter.name), parameter


def _build_kwargs(
    target: Callable, args: dict[str, Any], path: ParameterPath = ()
) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_parameters(target):
        param_path = (*path, parameter.name)
        param_type = parameter.annotation
        if is_dataclass(param_type):
            kwargs[parameter.name] = param_type(
                **_build_kwargs(param_type, args, param_path)
            )
        elif ".".join(param_path) in args:
            kwargs[parameter.name] = args[".".join(param_path)]
    return kwargs


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    ]


def _unwrap_optional(annotation: Any) -> Any:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
