"""Command-line interface for the corpus queries: ``python -m shelfwatch.llm <query> --data <folder>``."""

import argparse
from collections.abc import Sequence

from shelfwatch.llm import queries
from shelfwatch.session import build_session

QUERIES = (
    queries.language_labels,
    queries.quality_scores,
    queries.url_verdicts,
    queries.embedding_duplicates,
    queries.near_duplicate_documents,
    queries.repeated_substrings,
    queries.benchmark_overlap,
    queries.piece_round_trip,
    queries.training_shards,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch.llm")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(dest="name", required=True)
    for query in QUERIES:
        subparser = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--write",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.data)
    if args.write is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(args.write)


if __name__ == "__main__":
    main()
