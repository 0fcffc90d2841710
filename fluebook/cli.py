"""Run a job on a folder of input tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fluebook import models, plans, streaming
from fluebook.errors import CheckFailed, InputError
from fluebook.plans.quality.checks import STRICT_SETTING
from fluebook.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame | None]]:
    """Find all public functions that take ``(spark, data_dir)`` and return a DataFrame or None, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs |= {
                name: job
                for name, job in members
                if job.__module__ == module_info.name and _is_job(job)
            }
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code, which is 1 if an input is missing or a data quality check fails."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    if args.out_dir and "out_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} publishes nothing; use --save to keep its result")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fluebook").setLevel(logging.INFO)
    spark = build_session(args.master, {STRICT_SETTING: "true"})
    try:
        result = job(
            spark, args.data_dir, **({"out_dir": args.out_dir} if args.out_dir else {})
        )
    except (InputError, CheckFailed) as error:
        print(f"{args.job} stopped: {error}", file=sys.stderr)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=40)
    return 0


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not func.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "data_dir"]
        and signature.return_annotation in (DataFrame, None)
    )


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name:32} {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="fluebook",
        description=__doc__,
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("--out-dir", help="where a publishing job keeps its files")
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    return parser
