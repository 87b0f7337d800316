"""Run one corpus job over a folder of Parquet tables, and write its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import signature

from dropvault.llm import queries
from dropvault.session import build_session

JOBS = {
    "near-duplicates": queries.near_duplicate_groups,
    "exact-duplicates": queries.exact_duplicate_groups,
    "url-verdicts": queries.url_verdicts,
    "round-trip": queries.encoding_round_trip,
    "token-counts": queries.token_counts,
    "main-texts": queries.main_texts,
    "quality": queries.quality_scores,
    "benchmark-overlap": queries.benchmark_overlap,
    "repeated-passages": queries.repeated_passages,
    "personal-data": queries.personal_data,
    "without-repeated-passages": queries.without_repeated_passages,
    "without-personal-data": queries.without_personal_data,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="dropvault.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    for option, help_text in (
        ("--set", "a parameter of the job"),
        ("--conf", "a Spark setting"),
    ):
        parser.add_argument(
            option,
            action="append",
            default=[],
            type=assignment,
            metavar="NAME=VALUE",
            help=help_text,
        )
    args = parser.parse_args(argv)

    job, parameters = JOBS[args.job], dict(args.set)
    valid_parameters = list(signature(job).parameters)[2:]
    if not parameters.keys() <= set(valid_parameters):
        parser.error(
            f"the parameters of {args.job} are: {', '.join(valid_parameters) or 'none'}"
        )
    job(
        build_session(args.job, dict(args.conf)), args.corpus, **parameters
    ).write.parquet(args.output)


def assignment(text: str) -> tuple[str, str]:
    """Parse NAME=VALUE into a (name, value) tuple."""
    name, value = text.split("=", 1)
    return name, value


if __name__ == "__main__":
    main()
