"""Command-line entry point: ``python -m tradeloom.llm <job> --data-dir ... --out-dir ...``."""

import argparse
import inspect
from collections.abc import Sequence

from tradeloom.llm import jobs
from tradeloom.session import build_session
from tradeloom.sources.scratch import scratch_scope

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}
# argparse settings for each optional job parameter.
OPTIONS = {
    "tokenizer_dir": {
        "help": "folder of the tokenizer files; by default $TOKENIZER_DIR"
    },
    "percent": {
        "type": int,
        "help": "share of their shingles that near copies have in common",
    },
    "shards": {"type": int, "help": "number of shards"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tradeloom.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out-dir", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; not needed under spark-submit",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=parameter.default,
                    **OPTIONS[option],
                )

    args = vars(parser.parse_args(argv))
    job = JOBS[args.pop("job")]
    out_dir = args.pop("out_dir")
    spark = build_session(args.pop("master"))
    with scratch_scope():
        job(spark, **args).write.parquet(out_dir)


if __name__ == "__main__":
    main()
