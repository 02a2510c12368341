"""Command-line interface: ``python -m shelfwatch <command> ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs.factor_models import train_factor_model
from shelfwatch.jobs.load import load_text_folders
from shelfwatch.jobs.phishing import run_phishing
from shelfwatch.jobs.recommender import run_recommender
from shelfwatch.jobs.site_models import train_classifier
from shelfwatch.operators.ingest import ingest_items, ingest_labeled
from shelfwatch.operators.ratings import filter_complete_ratings
from shelfwatch.plans.registry import get_queries_by_name
from shelfwatch.session import build_session
from shelfwatch.sources.replay import read_stream
from shelfwatch.sources.tables import LINES_SCHEMA, SCHEMAS
from shelfwatch.sources.text import read_lines
from shelfwatch.streaming.monitoring import PredictionErrors, VerdictAccuracy
from shelfwatch.streaming.ratings import (
    DailyItemStats,
    LandRatings,
    TopRatedLeaderboard,
)
from shelfwatch.streaming.serving import ClassifySites, RefreshFactors, ScoreRequests

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | str]

_PATH_HELP = {
    "ratings": "rating lines: text files, or a table of lines whose name ends in .parquet",
    "books": "catalogue lines: text files, or a table of lines whose name ends in .parquet",
    "sites": "site lines: text files, or a table of lines whose name ends in .parquet",
    "events": "the Parquet table of rating events that the factor model is trained on",
    "model": "the path of a saved model, as printed by a train command",
    "data": "the folder of input tables",
    "output": "the job's folder; give the same one again to resume",
}
# Job name -> (job class, source tables, path arguments needed to construct the job).
_STREAMING_JOBS = {
    "land-ratings": (LandRatings, ["rating_events"], []),
    "daily-item-stats": (DailyItemStats, ["rating_events"], []),
    "top-rated": (TopRatedLeaderboard, ["rating_lines"], ["books"]),
    "prediction-errors": (
        PredictionErrors,
        ["rating_predictions", "rating_events"],
        [],
    ),
    "verdict-accuracy": (VerdictAccuracy, ["site_verdicts"], []),
    "classify-sites": (ClassifySites, ["site_checks"], ["model"]),
    "score-requests": (ScoreRequests, ["score_requests"], ["model"]),
    "refresh-factors": (RefreshFactors, ["rating_events"], ["model", "events"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_queries_by_name().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return
    result = args.run(build_session(args.master), args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=60)
    else:
        print(result)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the rating, book and site text files into typed tables."""
    return load_text_folders(
        spark, args.ratings, args.books, args.sites, args.output, args.strict
    )


def _run_recommender(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the book recommender job: statistics, leaderboards and six factor models."""
    input_dfs = _read_input_lines(spark, args.ratings), _read_input_lines(
        spark, args.books
    )
    return run_recommender(*input_dfs, args.output, strict=args.strict).orderBy(
        "config_id"
    )


def _run_phishing(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the phishing classification job: decision trees and random forests, with and without PCA."""
    return run_phishing(
        _read_input_lines(spark, args.sites), args.output, strict=args.strict
    ).orderBy("model", "label")


def _train_factors(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train a factor model on the rating feed and print the saved model's path."""
    return train_factor_model(_read_rating_feed(spark, args.events), args.output)


def _train_forest(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train a random forest on all valid site records and print the saved model's path."""
    return train_classifier(
        ingest_labeled(_read_input_lines(spark, args.sites), "drop"), args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | str:
    """Run a named query and show its first rows, or write the full result as Parquet."""
    result_df = get_queries_by_name()[args.name](spark, args.data)
    if args.write is None:
        return result_df
    result_df.write.parquet(args.write)
    return args.write


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, tables, path_args = _STREAMING_JOBS[args.job]
    loaders = {
        "books": lambda: ingest_items(_read_input_lines(spark, args.books), "drop"),
        "events": lambda: _read_rating_feed(spark, args.events),
        "model": lambda: args.model,
    }
    job = job_class(
        spark, args.output, *(loaders[path_arg]() for path_arg in path_args)
    )
    streams = (
        read_stream(spark, table, getattr(args, table), args.files_per_batch)
        for table in tables
    )
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def _read_input_lines(spark: SparkSession, path: str) -> DataFrame:
    is_parquet = path.rstrip("/").endswith(".parquet")
    return (
        spark.read.schema(LINES_SCHEMA).parquet(path)
        if is_parquet
        else read_lines(spark, path)
    )


def _read_rating_feed(spark: SparkSession, path: str) -> DataFrame:
    return filter_complete_ratings(
        spark.read.schema(SCHEMAS["rating_events"]).parquet(path)
    )


def _get_doc_summary(obj: Callable) -> str:
    return obj.__doc__.splitlines()[0]


def _add_subcommand(
    commands,
    name: str,
    run: Command,
    path_args: Sequence[str],
    about: Callable | None = None,
):
    parser = commands.add_parser(
        name,
        help=_get_doc_summary(about or run),
        description=_get_doc_summary(about or run),
    )
    parser.set_defaults(run=run)
    for path_arg in path_args:
        parser.add_argument(f"--{path_arg}", required=True, help=_PATH_HELP[path_arg])
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwatch")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    query_parser = _add_subcommand(commands, "query", _run_query, ["data"])
    query_parser.add_argument("name", choices=get_queries_by_name(), metavar="name")
    query_parser.add_argument("--write", help="a new folder for the result as Parquet")

    for job_parser in (
        _add_subcommand(
            commands, "load", _run_load, ["ratings", "books", "sites", "output"]
        ),
        _add_subcommand(
            commands, "recommender", _run_recommender, ["ratings", "books", "output"]
        ),
        _add_subcommand(commands, "phishing", _run_phishing, ["sites", "output"]),
    ):
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad line instead of setting it aside",
        )
    _add_subcommand(commands, "train-factors", _train_factors, ["events", "output"])
    _add_subcommand(commands, "train-forest", _train_forest, ["sites", "output"])

    stream_jobs = commands.add_parser(
        "stream", help="Run a streaming job."
    ).add_subparsers(dest="job", required=True)
    for name, (job_class, tables, path_args) in _STREAMING_JOBS.items():
        job_parser = _add_subcommand(
            stream_jobs, name, _stream, [*path_args, "output"], about=job_class
        )
        for table in tables:
            job_parser.add_argument(
                f"--{table.replace('_', '-')}",
                required=True,
                help="the folder where its files arrive",
            )
        job_parser.add_argument(
            "--every", help='keep running, with a batch at intervals such as "1 minute"'
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most files to take in one batch"
        )
    return parser
