"""CLI for the corpus jobs. Job parameters become options, and those without a default are required paths."""

import argparse
import inspect
from collections.abc import Sequence

from marketlake.llm.jobs import JOBS
from marketlake.operators.lineage import scratch_scope
from marketlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    with scratch_scope():
        job(spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketlake.llm", description="Prepare text corpora for training, on Spark."
    )
    parser.add_argument(
        "--master",
        help="a Spark master, such as local[*]; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                command.add_argument(option, required=True, metavar="PATH")
            else:
                command.add_argument(
                    option,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="%(default)s",
                )
    return parser
