"""Run a job from the command line: ``python -m tabloom JOB INPUT [--out FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from tabloom.plans.jobs import Job, all_jobs
from tabloom.session import build_session
from tabloom.sources.tables import replace_table

_PARSERS = {
    int: int,
    int | None: int,
    str: str,
    str | None: str,
    bool: lambda text: bool(("false", "true").index(text.lower())),
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def parse_option(job: Job, assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` as an optional job argument, converting the value to its annotated type."""
    option_parsers = {
        name: _PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(job, eval_str=True).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _PARSERS
        and name != "out_dir"
    }
    name, _, raw_value = assignment.partition("=")
    if name not in option_parsers:
        raise ValueError(
            f"{job.__name__} has no option {name}; it has: {', '.join(option_parsers) or 'none'}"
        )
    return name, option_parsers[name](raw_value)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    jobs_help = "\n".join(
        f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="tabloom",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "input",
        metavar="INPUT",
        help="the folder of input tables, or the CSV path of a load job",
    )
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="where tables, models and stream positions are kept",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="result rows to print (default: 20)",
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="a job's own option, such as night=2025-03-15",
    )
    parser.add_argument(
        "--master", help="the Spark master, when not started by spark-submit"
    )
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_options = dict(parse_option(job, assignment) for assignment in args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.input, out_dir=args.out, **job_options)
    else:
        result = job(spark, args.input, **job_options)
        if args.out:
            result = replace_table(result, f"{args.out}/{args.job}")
    if args.show:
        result.show(args.show, truncate=40)


if __name__ == "__main__":
    main()
