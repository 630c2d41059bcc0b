"""Run one corpus job from the command line and store its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from flowlake.llm import queries
from flowlake.session import build_session

JOBS = {
    "licenses": queries.document_licenses,
    "toxicity": queries.toxicity_scores,
    "pack": queries.packed_sequences,
    "near-duplicates": queries.near_duplicate_groups,
    "quality-rules": queries.quality_verdicts,
    "personal-data": queries.personal_data_spans,
    "leaks": queries.benchmark_leaks,
    "secrets": queries.document_secrets,
    "tokens": queries.stored_tokens,
    "quality-scores": queries.quality_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``. Existing output is never overwritten."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("result")
    job(build_session("flowlake-corpus"), **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m flowlake.llm", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        command = commands.add_parser(name, help=inspect.getdoc(job))
        command.add_argument(
            "folder", help="holds documents.parquet and the job's other tables"
        )
        command.add_argument("result", help="a new folder for the result")
        if job is queries.stored_tokens:
            command.add_argument(
                "out", metavar="store", help="a new folder for the token files"
            )
    return parser
