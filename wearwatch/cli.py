"""Run any job by name from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wearwatch import plans, streaming
from wearwatch.errors import WearwatchError
from wearwatch.session import build_session
from wearwatch.streaming.feed import Pace

_PATH_OPTIONS = {
    "models": "the output folder of a training job; by default the source",
    "delivery": "the delivered lines or text files; by default those in the source",
    "ranges": "the output folder of a whatif_diagnosis, whose feature ranges to use instead of measuring them",
    "tokenizer": "a .tiktoken, .json or .model file; by default one in the folder that TOKENIZER_DIR names",
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def find_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the module's public functions whose required parameters are exactly `spark` and `source`."""
    jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        if (
            function.__module__ == module.__name__
            and not name.startswith("_")
            and required == ["spark", "source"]
        ):
            jobs[name] = function
    return jobs


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearwatch", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "source",
            help="a data folder of <table>.parquet tables, or the path of the one input",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the returned table, which is otherwise shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, when not run by spark-submit"
        )
        if "output" in parameters:
            subparser.add_argument(
                "--output",
                required=True,
                help="the folder that the job publishes its tables in",
            )
        for option in sorted(_PATH_OPTIONS.keys() & parameters):
            subparser.add_argument(f"--{option}", help=_PATH_OPTIONS[option])
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files to take in one micro-batch",
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for new files this often, as in '1 minute'",
            )
    return parser


def main(
    arguments: Sequence[str] | None = None,
    jobs: dict[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run the job named in `arguments` and return the exit code. `jobs` defaults to the fleet jobs."""
    jobs = jobs or find_jobs()
    options = vars(_build_parser(jobs).parse_args(arguments))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    master = options.pop("master")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wearwatch").setLevel(logging.INFO)
    try:
        result_df = job(build_session(master), **options)
    except WearwatchError as error:
        print(f"wearwatch: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
    return 0
