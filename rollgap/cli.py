"""Command-line interface: ``python -m rollgap JOB --data-dir DIR --out-dir DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from rollgap.plans import (
    addresses,
    all_stages,
    asking,
    boundaries,
    clusters,
    deliveries,
    heat_maps,
    homes,
    lookups,
    match_reports,
    matching,
    models,
    points,
    publishing,
    raw_files,
    voters,
)
from rollgap.runtime import build_session
from rollgap.settings import Settings
from rollgap.sources.warehouse import Warehouse
from rollgap.streaming import addresses as address_streams
from rollgap.streaming import occupancy
from rollgap.streaming import voters as voter_streams
from rollgap.streaming.arrivals import Inbox

_MODULES = (
    raw_files,
    all_stages,
    boundaries,
    voters,
    addresses,
    points,
    deliveries,
    matching,
    match_reports,
    lookups,
    homes,
    publishing,
    asking,
    clusters,
    heat_maps,
    models,
    address_streams,
    voter_streams,
    occupancy,
)
_NO_DEFAULT = inspect.Parameter.empty


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a job module with a ``settings`` parameter."""
    jobs = {}
    for module in _MODULES:
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_module_function
                and not name.startswith("_")
                and "settings" in inspect.signature(member).parameters
            ):
                jobs[name] = member
    return jobs


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if default is _NO_DEFAULT:
        parser.add_argument(flag, required=True)
    elif name == "service":
        parser.add_argument(
            flag,
            type=pkgutil.resolve_name,
            help="a Service object, as package.module:NAME",
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, default=default, action=argparse.BooleanOptionalAction
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            default=default,
            type=lambda text: tuple(text.split(",")),
            help="comma-separated",
        )
    else:
        help_text = None if "\n" in str(default) else "[%(default)s]"
        parser.add_argument(
            flag,
            default=default,
            type=str if default is None else type(default),
            help=help_text,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollgap", description="Find the homes that a voter roll misses."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        parameters = inspect.signature(job).parameters
        options = {
            key: parameter.default
            for key, parameter in parameters.items()
            if key not in ("spark", "settings")
        }
        if "inbox" in options:
            options |= {
                "files_per_batch": Inbox.files_per_batch,
                "interval": Inbox.interval,
            }
        options |= {field.name: field.default for field in fields(Settings)} | {
            "out_dir": _NO_DEFAULT
        }
        for option, default in options.items():
            _add_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``results/JOB`` in the output directory, and show the first rows."""
    args = vars(_build_parser().parse_args(argv))
    job_name = args.pop("job")
    settings = Settings(
        **{field.name: args.pop(field.name) for field in fields(Settings)}
    )
    if "inbox" in args:
        args["inbox"] = Inbox(
            args["inbox"], args.pop("files_per_batch"), args.pop("interval")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollgap").setLevel(logging.INFO)

    spark = build_session()
    result_df = discover_jobs()[job_name](spark, settings=settings, **args)
    Warehouse(spark, settings.out_dir).replace(f"results/{job_name}", result_df).show()
