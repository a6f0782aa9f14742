"""CLI for the corpus queries: ``python -m starmart.llm QUERY --corpus FOLDER``."""

import argparse
from collections.abc import Sequence

from starmart.cli.arguments import KEY_VALUE_ARG
from starmart.llm import queries
from starmart.runtime import build_session

QUERIES = (
    queries.language_id,
    queries.warc_round_trip,
    queries.line_frequency_rules,
    queries.embedding_neighbours,
    queries.secret_scan,
    queries.sentencepiece_ids,
    queries.sequence_packing,
    queries.quality_scores,
    queries.jaccard_groups,
    queries.url_verdicts,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart.llm", description="Prepare a text corpus."
    )
    parser.add_argument("--conf", **KEY_VALUE_ARG, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0]
        command = subparsers.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        command.add_argument(
            "--corpus", required=True, help="the folder of the corpus tables"
        )
        command.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        command.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.query(build_session(dict(args.conf)), args.corpus)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=60)


if __name__ == "__main__":
    main()
