"""Command-line interface: ``tillcast JOB DATA_DIR [options]`` runs any job in :mod:`tillcast.plans`.

A job's keyword arguments become its options, and its training settings become ``--trees-...`` and ``--network-...``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame

from tillcast import workspace
from tillcast.functions.amounts import Amount
from tillcast.plans import (
    cohorts,
    customers,
    estimates,
    evaluation,
    features,
    loads,
    models,
    quality,
    scores,
    streams,
    trends,
)
from tillcast.session import build_session

Job = Callable[..., DataFrame]

_MODULES = (
    models,
    features,
    customers,
    cohorts,
    trends,
    scores,
    evaluation,
    quality,
    loads,
    streams,
    estimates,
)


def available_jobs() -> dict[str, Job]:
    """Return all public job functions, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.kind is option.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: object, default: object
) -> None:
    """Add an option for a scalar, an optional scalar or a sequence of scalars."""
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=(
            Decimal
            if type_hint == Amount
            else (typing.get_args(type_hint) or [type_hint])[0]
        ),
        nargs="+" if typing.get_origin(type_hint) in (tuple, Sequence) else None,
        required=is_required,
        default=None if is_required else default,
        metavar="VALUE",
        help="required" if is_required else f"default: {default}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Customer analytics and propensity scoring on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="a new folder for the whole result, as Parquet",
        )
        subparser.add_argument(
            "--master", help="Spark master; by default the cluster's own setting"
        )
        type_hints = typing.get_type_hints(job)
        for option in _get_job_options(job):
            if is_dataclass(option.default):
                for field, type_hint in typing.get_type_hints(
                    type(option.default)
                ).items():
                    _add_option(
                        subparser,
                        f"{option.name}_{field}",
                        type_hint,
                        getattr(option.default, field),
                    )
            else:
                _add_option(
                    subparser, option.name, type_hints[option.name], option.default
                )
    return parser


def get_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, object]:
    """Convert parsed command-line options into the job's keyword arguments."""
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in vars(args).items()
    }

    def resolve_option(option: inspect.Parameter) -> object:
        if not is_dataclass(option.default):
            return values[option.name]
        return replace(
            option.default,
            **{
                field: values[f"{option.name}_{field}"]
                for field in asdict(option.default)
            },
        )

    return {option.name: resolve_option(option) for option in _get_job_options(job)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    args = build_parser().parse_args(argv)
    job = available_jobs()[args.job]
    job_kwargs = get_job_arguments(job, args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.save and workspace.exists(spark, args.save):
        raise SystemExit(f"{args.save} exists already")
    result_df = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)
