"""Run one corpus job on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from clickloom.llm import jobs
from clickloom.session import build_session
from clickloom.storage.workspace import release_scratch

JOBS = (
    jobs.language_id,
    jobs.line_dedup,
    jobs.jaccard_components,
    jobs.decontamination,
    jobs.lm_scores,
    jobs.quality_scores,
    jobs.bpe_round_trip,
    jobs.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session()
    try:
        job(spark, **options).write.parquet(output)
    finally:
        release_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m clickloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        for name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}")
    return parser


if __name__ == "__main__":
    main()
