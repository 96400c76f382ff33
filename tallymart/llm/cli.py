"""Run one corpus job on a folder of Parquet tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallymart.llm import jobs
from tallymart.session import create_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.main_texts,
        jobs.quality_scores,
        jobs.line_dedup,
        jobs.near_duplicates,
        jobs.embedding_duplicates,
        jobs.benchmark_contamination,
        jobs.surrogate_texts,
        jobs.token_counts,
        jobs.bpe_round_trip,
        jobs.token_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Fails rather than overwriting an existing output directory."""
    args = _build_parser().parse_args(argv)
    JOBS[args.job](create_session(), args.source).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallymart.llm",
        description=__doc__,
        epilog="jobs:\n"
        + "\n".join(f"  {name:25}{inspect.getdoc(job)}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "source", metavar="SOURCE", help="the folder that holds the tables"
    )
    parser.add_argument("output", metavar="OUTPUT", help="a new folder for the result")
    return parser
