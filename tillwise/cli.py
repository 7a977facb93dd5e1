"""Command-line interface: ``python -m tillwise JOB DATA_DIR [options]``.

Each job in :mod:`tillwise.plans` is a subcommand whose options are its keyword-only parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tillwise.plans import (
    baskets,
    exchange,
    forecasting,
    loading,
    publishing,
    reporting,
    sales,
    segmentation,
    streams,
)
from tillwise.session import build_session

_JOB_MODULES = (
    loading,
    sales,
    forecasting,
    baskets,
    segmentation,
    reporting,
    publishing,
    streams,
    exchange,
)

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def _read_json(path: str) -> Any:
    return json.loads(Path(path).read_text())


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation.

    Mappings are read from a JSON file to keep secrets out of the process list.
    """
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if get_origin(annotation) is Mapping:
        return {"type": _read_json, "metavar": "JSON_FILE"}
    return {"type": date.fromisoformat if annotation is date else annotation}


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for param in inspect.signature(job, eval_str=True).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            required = param.default is param.empty
            default = date.today() if param.name == "run_date" else param.default
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=default,
                help=None if required else f"default: {default}",
                **_argparse_kwargs(param.annotation),
            )


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--output", help="a new Parquet folder for the result")
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        _add_job_options(subparser, job)
    return parser


class _ConsoleLogHandler(logging.StreamHandler):
    """Console log handler that tracks whether a job logged a non-fatal error."""

    saw_error = False

    def emit(self, record: logging.LogRecord) -> None:
        self.saw_error |= record.levelno >= logging.ERROR
        super().emit(record)


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> int:
    """Run a job and print or write its result. Return exit status 1 if it logged an error."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, master, output, show = (
        options.pop(key) for key in ("job", "master", "output", "show")
    )
    logger = logging.getLogger("tillwise")
    handler = _ConsoleLogHandler()
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        result_df = jobs[name](build_session(master), **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(show, truncate=False)
    finally:
        logger.removeHandler(handler)
    return int(handler.saw_error)
