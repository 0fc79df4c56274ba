"""Command-line entry point: ``python -m tradeloom <job> --data-dir ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tradeloom.catalog import Job, get_all_jobs
from tradeloom.codes import PROVIDER_FEEDS
from tradeloom.plans.load.run import STEPS
from tradeloom.session import build_session
from tradeloom.sources import Warehouse, scratch_scope
from tradeloom.streaming.runner import Pace

# argparse settings for each optional job parameter.
OPTIONS = {
    "system": {"help": "code of the source system"},
    "provider": {
        "choices": list(PROVIDER_FEEDS),
        "help": "provider whose landing table to read",
    },
    "stop_after": {"choices": STEPS, "help": "step after which the first run stops"},
    "documents_dir": {"help": "folder of step documents to read"},
    "step_file": {"help": "hand-written YAML flow to run"},
    "resume": {
        "action": "store_true",
        "help": "go on with the system's last run, keeping its finished tasks",
    },
    "warehouse_dir": {
        "help": "folder whose written tables take the place of inputs; by default --out-dir"
    },
    "first_day": {"type": date.fromisoformat, "help": "earliest day to report"},
    "last_day": {"type": date.fromisoformat, "help": "latest day to report"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tradeloom", description="Rule-driven trade loads on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--data-dir", required=True, help="folder of the input tables"
    )
    subparser.add_argument(
        "--out-dir",
        help="folder for the job's tables and result; without it, rows are shown",
    )
    subparser.add_argument(
        "--master", help="Spark master, such as local[8]; not needed under spark-submit"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in OPTIONS:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **OPTIONS[name],
            )
        elif name == "pace":
            subparser.add_argument(
                "--files-per-batch", type=int, help="files in one micro-batch"
            )
            subparser.add_argument(
                "--poll-seconds",
                type=int,
                help="keep running and look for files this often",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it writes no tables itself, save its result to a table named after the job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)

    job = get_all_jobs()[args["job"]]
    args["spark"] = build_session(args["master"])
    args["pace"] = Pace(args.get("files_per_batch"), args.get("poll_seconds"))
    args["warehouse_dir"] = args.get("warehouse_dir") or args["out_dir"]
    job_kwargs = {name: args[name] for name in inspect.signature(job).parameters}
    with scratch_scope():
        result_df = job(**job_kwargs)
        if args["out_dir"] is None:
            result_df.show()
        elif "out_dir" not in job_kwargs:
            Warehouse(args["spark"], args["out_dir"])[args["job"]].replace(result_df)
