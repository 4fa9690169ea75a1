"""Run one text operator over a data folder, and write its report as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ridemill.llm import queries
from ridemill.session import build_session

JOBS = (
    queries.document_quality,
    queries.common_lines,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.leaked_secrets,
    queries.bpe_round_trip,
    queries.stored_tokens,
    queries.packed_pieces,
    queries.nearest_vectors,
)

# Maps each job-specific parameter to its CLI flag and help text.
_OPTIONS = {
    "tokenizer_dir": (
        "--tokenizers",
        "the folder of tokenizer files; by default TOKENIZER_DIR",
    ),
    "output": (
        "--files",
        "a new folder for the token files; by default a scratch folder",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder of documents and embeddings"
        )
        subparser.add_argument("report", help="a new folder for the job's result")
        for name, (flag, help_text) in _OPTIONS.items():
            if name in inspect.signature(job).parameters:
                subparser.add_argument(
                    flag, dest=name, metavar="FOLDER", help=help_text
                )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Fails without overwriting if the report path already exists."""
    args = vars(_build_parser().parse_args(argv))
    job = args.pop("job")
    report_path = args.pop("report")
    job(build_session(), **args).write.parquet(report_path)
