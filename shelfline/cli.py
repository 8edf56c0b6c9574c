"""Command-line interface: ``python -m shelfline JOB DATA_DIR [options]``.

Each job's options are derived from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Mapping, Sequence

from shelfline.jobs import Job, get_all_jobs
from shelfline.session import build_session

log = logging.getLogger(__name__)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all catalogue jobs."""
    parser = argparse.ArgumentParser(prog="shelfline", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there, as Parquet"
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a job. On failure, log the error, print a one-line JSON summary and return exit code 1."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    try:
        result = job(build_session(f"shelfline {job.__name__}"), **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show()
    except Exception as error:
        log.exception("%s failed", job.__name__)
        summary = {"severity": "ERROR", "job": job.__name__, "message": str(error)}
        print(json.dumps(summary), file=sys.stderr)
        return 1
    return 0


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )
