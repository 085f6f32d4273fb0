"""CLI for corpus reports: ``python -m tallyboard.llm REPORT --source FOLDER``."""

import argparse
from collections.abc import Sequence

from tallyboard.llm import queries
from tallyboard.session import build_session

REPORTS = (
    queries.repeated_passages,
    queries.near_duplicates,
    queries.page_texts,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.language_model_scores,
    queries.conversation_digests,
    queries.token_counts,
    queries.similar_embeddings,
    queries.archived_pages,
    queries.document_manifest,
    queries.periodic_runs,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested report and write or preview its result."""
    parser = argparse.ArgumentParser(
        prog="tallyboard.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, instead of a preview"
        )
        subparser.set_defaults(report=report)
    options = parser.parse_args(argv)
    result = options.report(build_session(), options.source)
    if options.output is None:
        result.show(truncate=60)
    else:
        result.write.parquet(options.output)


if __name__ == "__main__":
    main()
