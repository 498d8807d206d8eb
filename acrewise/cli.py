"""Command-line interface. Run with `python -m acrewise <job> ...` or through `spark-submit`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from acrewise.jobs import clean, load, normalize, train
from acrewise.ml.scoring import predict
from acrewise.ml.storage import load_model
from acrewise.plans.catalog import discover_queries
from acrewise.reporting import log, report_table
from acrewise.session import ROCKSDB_STATE_STORE_CONF, preferring
from acrewise.sources.collection import DocumentCollection
from acrewise.sources.csv import ROW_INDEX, read_csv
from acrewise.sources.snapshots import SnapshotTable
from acrewise.sources.tables import stream_parquet
from acrewise.sources.text import read_lines, read_numbered_lines, stream_lines
from acrewise.streaming.deliveries import (
    append_to_collection,
    normalize_line_stream,
    track_quality,
)
from acrewise.streaming.outputs import StreamJob
from acrewise.streaming.requests import score_request_stream

_PREVIEW_ROWS = 20
_FILES_HELP = "a file or a folder of files"
_COLLECTION_HELP = "a folder, or mongodb://<host>/<database>.<collection>"
_NEW_FOLDER_HELP = "a folder that does not exist yet"


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. On failure, log the exception and return exit code 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.builder.appName(f"acrewise {args.job}").getOrCreate(), args
        )
    except Exception:
        log.exception("The job %s failed", args.job)
        return 1
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest text files into a Parquet table of lines, such as record_lines or crop_csv_lines."""
    read_numbered_lines(spark, args.source).write.parquet(args.output)


def _normalize(spark: SparkSession, args: Namespace) -> None:
    """Validate, trim, zero-fill and sort raw deliveries into a new folder."""
    normalize.normalize_files(spark, args.source, args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert raw deliveries into a table, keeping the latest records for each key."""
    normalize.merge_load(
        read_lines(spark, args.source), SnapshotTable(spark, args.table)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a record table into one version and list the folders that can be deleted."""
    _report_unused(SnapshotTable(spark, args.table).compact())


def _report_unused(folders: Sequence[str]) -> None:
    for folder in folders:
        log.info("No longer needed: %s", folder)


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show a CSV table's first and last rows, column types and missing-value counts."""
    index_col = None if args.key else ROW_INDEX
    df = read_csv(spark, args.source, multiline=args.multiline, index=index_col)
    report_table("Columns", clean.inspect(df, args.source, args.key or ROW_INDEX))


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean a CSV table and overwrite the output with the result."""
    config = clean.CleaningConfig(
        key=args.key or ROW_INDEX,
        coerce=tuple(args.coerce),
        impute=not args.keep_gaps,
        truncate=tuple(args.truncate),
        count_labels=tuple(args.count_labels),
        list_labels=tuple(args.list_labels),
    )
    clean.clean_csv(
        spark,
        args.source,
        args.output,
        config,
        multiline=args.multiline,
        add_key=not args.key,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a collection with the complete rows of CSV files, matching columns by header."""
    args.load_files(spark, args.source, args.collection, allow_empty=args.allow_empty)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune a linear yield model on a collection and save it to a new path."""
    with train.training_table(args.collection.discover(spark)) as training_df:
        train.train_linear_model(training_df, args.model)


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Tune a linear model and a random forest on a collection and save the better one."""
    with train.training_table(args.collection.discover(spark)) as training_df:
        train.compare_families(training_df, args.model, select_by=args.select_by)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Fit a ridge model on a collection and replace the saved model only if the error is lower."""
    with train.training_table(args.collection.discover(spark)) as training_df:
        report_table("Outcome", train.promote_if_better(training_df, args.model))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table with a saved model and write the result to a new table."""
    predict(load_model(args.model), spark.read.parquet(args.source)).write.parquet(
        args.output
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Normalise, audit or load text files as they land in a folder, resuming from the checkpoint."""
    lines = stream_lines(spark, args.source)
    if args.task == "normalize":
        job = normalize_line_stream(lines, args.folder)
    elif args.task == "quality":
        job = track_quality(lines, args.folder)
    else:
        collection = args.collection or DocumentCollection.folder(
            f"{args.folder}/documents"
        )
        job = append_to_collection(lines, collection, args.folder)
    _run_streaming_job(job, args)


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Score new requests in a Parquet table with a saved model, resuming from the checkpoint."""
    job = score_request_stream(
        stream_parquet(spark, args.source), args.model, args.folder
    )
    with preferring(spark, ROCKSDB_STATE_STORE_CONF):
        _run_streaming_job(job, args)


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.compact:
        _report_unused(job.compact())
    elif args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up().show(_PREVIEW_ROWS)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables and preview or write the result."""
    query = discover_queries()[args.name]
    query_args = [args.data_dir, args.store] if args.store else [args.data_dir]
    if len(query_args) >= len(inspect.signature(query).parameters):
        raise ValueError(
            f"{args.name} stores nothing of its own; --output keeps its result."
        )
    result_df = query(spark, *query_args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_PREVIEW_ROWS)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="acrewise", description="Farm statistics on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for subparser in (add_job("ingest", _ingest), add_job("normalize", _normalize)):
        subparser.add_argument("source", help=_FILES_HELP)
        subparser.add_argument("output", help=_NEW_FOLDER_HELP)

    subparser = add_job("merge", _merge)
    subparser.add_argument("source", help=_FILES_HELP)
    subparser.add_argument("table", help="the folder of the record table")

    add_job("compact", _compact).add_argument(
        "table", help="the folder of the record table"
    )

    _add_csv_source_args(add_job("inspect", _inspect))

    subparser = add_job("clean", _clean)
    _add_csv_source_args(subparser)
    subparser.add_argument("output", help="the folder to replace")
    subparser.add_argument(
        "--keep-gaps", action="store_true", help="do not fill gaps with the mean"
    )
    column_kwargs = {"nargs": "+", "default": [], "metavar": "COLUMN"}
    subparser.add_argument("--coerce", **column_kwargs, help="read as numbers")
    subparser.add_argument("--truncate", **column_kwargs, help="make whole numbers")
    subparser.add_argument(
        "--count-labels", **column_kwargs, help="report the number of different values"
    )
    subparser.add_argument(
        "--list-labels", **column_kwargs, help="report the different values"
    )

    subparser = add_job("load", _load)
    subparser.add_argument("source", help=_FILES_HELP)
    subparser.add_argument(
        "collection", type=DocumentCollection.at, help=_COLLECTION_HELP
    )
    subparser.set_defaults(load_files=load.load_by_header)
    mode_group = subparser.add_mutually_exclusive_group()
    for flag, loader, help_text in [
        ("--infer", load.load_inferred_csv, "take any columns, not the model table's"),
        (
            "--exports",
            load.load_exports,
            "keep an unnamed index; fields may hold line breaks",
        ),
        ("--by-position", load.load_csv_files, "ignore the headers' names"),
    ]:
        mode_kwargs = {"dest": "load_files", "action": "store_const", "const": loader}
        mode_group.add_argument(flag, **mode_kwargs, help=help_text)
    subparser.add_argument(
        "--allow-empty", action="store_true", help="replace it even with nothing"
    )

    subparser = add_job("train", _train)
    subparser.add_argument(
        "collection", type=DocumentCollection.at, help=_COLLECTION_HELP
    )
    subparser.add_argument("model", help=_NEW_FOLDER_HELP)

    subparser = add_job("compare", _compare)
    subparser.add_argument(
        "collection", type=DocumentCollection.at, help=_COLLECTION_HELP
    )
    subparser.add_argument("model", help="the folder to replace")
    subparser.add_argument(
        "--select-by", choices=["test_rmse", "cv_rmse"], default="test_rmse"
    )

    subparser = add_job("retrain", _retrain)
    subparser.add_argument(
        "collection", type=DocumentCollection.at, help=_COLLECTION_HELP
    )
    subparser.add_argument("model", help="the folder of the saved model")

    subparser = add_job("score", _score)
    subparser.add_argument("model", help="the folder of a saved model")
    subparser.add_argument(
        "source", help="a Parquet table with the model's feature columns"
    )
    subparser.add_argument("output", help=_NEW_FOLDER_HELP)

    subparser = add_job("watch", _watch)
    subparser.add_argument("task", choices=["normalize", "quality", "load"])
    subparser.add_argument("source", help="the folder in which files land")
    _add_stream_args(subparser)
    subparser.add_argument(
        "--collection",
        type=DocumentCollection.at,
        help=f"what to load into: {_COLLECTION_HELP}",
    )

    subparser = add_job("answer", _answer)
    subparser.add_argument("model", help="the folder of a saved model")
    subparser.add_argument(
        "source", help="a Parquet table with request_id and the feature columns"
    )
    _add_stream_args(subparser)

    subparser = add_job("query", _query)
    subparser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    subparser.add_argument("--output", help="write the whole result here as Parquet")
    subparser.add_argument(
        "--store", help="where the query keeps its own export, model or stream"
    )
    return parser


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "folder", help="where the stream keeps its checkpoint and output"
    )
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    parser.add_argument(
        "--compact", action="store_true", help="only merge the past batches' outputs"
    )


def _add_csv_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("source", help=_FILES_HELP)
    parser.add_argument(
        "--key", help="the column that orders the rows (default: file order)"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
