"""Command-line interface: ``python -m tallyspan <job> ...``."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tallyspan.functions.randomness import DEFAULT_SEED
from tallyspan.jobs import (
    class_count,
    counting_methods,
    diameter,
    diversity,
    isolation,
    word_count,
)
from tallyspan.session import build_session
from tallyspan.sources.text_files import FORMATS


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, got {text}")
    return int(text)


_ARGUMENTS = {
    "path": {"help": "a file or a folder of files"},
    "n_partitions": {"type": positive, "help": "how many partitions count the input"},
    "k": {"type": positive, "help": "how many points to choose"},
    "n_buckets": {
        "type": positive,
        "help": "how many buckets give k points to the coreset",
    },
    "documents": {"help": "a file or a folder of documents"},
    "records": {"help": "a file or a folder of labelled records"},
    "m": {
        "type": positive,
        "help": "a point's isolation is the distance to its m-th neighbor",
    },
    "share": {
        "type": float,
        "help": "the share of the points to set aside, such as 0.01",
    },
    "--tables": {"help": "a new folder for the kept and the isolated points"},
    "--dim": {
        "type": positive,
        "help": "coordinates per point (default: the most common number)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of all random choices",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of skipping it",
    },
    "--format": {
        "dest": "file_format",
        "choices": FORMATS,
        "default": "text",
        "help": "Parquet needs the column 'text' or 'line', and 'line_id' for points",
    },
    "--output": {
        "help": "write the tables to this new folder as Parquet instead of printing them"
    },
}
_JOBS = {
    "word-count": (word_count, ["n_partitions", "path"]),
    "class-count": (class_count, ["n_partitions", "path", "--strict"]),
    "diameter": (diameter, ["path", "k", "--dim", "--seed", "--strict"]),
    "diversity": (diversity, ["path", "k", "n_buckets", "--dim", "--seed", "--strict"]),
    "counting-methods": (counting_methods, ["n_partitions", "documents", "records"]),
    "isolated-points": (
        isolation,
        ["path", "m", "share", "--tables", "--dim", "--strict"],
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyspan")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job.run)
        for arg_name in [*arg_names, "--format", "--output"]:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        if job in (word_count, class_count):
            help_text = "what gets partial counts of its own"
            subparser.add_argument(
                "--method", choices=job.METHODS, default="partition", help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    run, output = args.pop("run"), args.pop("output")
    try:
        for line in run(build_session("tallyspan"), **args).lines(output):
            print(line)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"tallyspan: {error}\n")
