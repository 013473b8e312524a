"""Command-line interface: ``python -m cellartext JOB DATA_DIR OUTPUT_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from cellartext.jobs import Job, get_all_jobs
from cellartext.session import build_session
from cellartext.sources.tables import Outputs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run one job, write its result to ``OUTPUT_DIR/results/JOB`` and show the first rows."""
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    output_dir = options["output_dir"]
    params = inspect.signature(jobs[name]).parameters

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cellartext").setLevel(logging.INFO)
    spark = build_session()
    result = jobs[name](
        spark, **{key: value for key, value in options.items() if key in params}
    )
    if not options["show_only"]:
        result = Outputs(spark, output_dir).within("results").write(name, result)
    result.show()


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing its keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="cellartext", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in sorted(jobs.items()):
        doc = inspect.getdoc(job_func)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "output_dir", help="the folder for the tables that the job writes"
        )
        command.add_argument(
            "--show-only", action="store_true", help="don't write the result"
        )
        for parameter in inspect.signature(job_func).parameters.values():
            default = parameter.default
            if default not in (parameter.empty, None):
                kwargs = {"type": type(default)}
                if isinstance(default, tuple):
                    kwargs = {"type": type(default[0]), "nargs": "+"}
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, default=default, help="default: %(default)s", **kwargs
                )
    return parser
