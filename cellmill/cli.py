"""The command line: ingest files, prepare datasets, benchmark models, or run a single query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellmill.models import CLASSIFIERS, NearestNeighbors
from cellmill.plans.ingest import ingest_folders
from cellmill.plans.prepare import (
    ANNOTATED,
    BOTH,
    NOT_ANNOTATED,
    PreparationPipeline,
    any_processed,
)
from cellmill.plans.study import CROSS, SAME, Study, succeeded
from cellmill.queries import catalog
from cellmill.queries.inputs import REFERENCES
from cellmill.session import create_session
from cellmill.settings import PipelineSettings
from cellmill.sources.delivery_manifest import DeliveryManifest
from cellmill.sources.delivery_store import DeliveryStore, any_loaded
from cellmill.sources.tables import InputTables


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    folders = arguments.matrix_folders, arguments.export_folders
    status_df = ingest_folders(
        spark, arguments.tables, *folders, arguments.label_column
    )
    status_df.show(100, truncate=False)
    return any_loaded(status_df)


def _run_deliver(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    status_df = DeliveryStore(spark, arguments.tables).load(arguments.matrix_folders)
    status_df.show(100, truncate=False)
    return any_loaded(status_df)


def _run_watch(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    files_df = DeliveryManifest(spark, arguments.tables, reals=True).refresh(
        arguments.matrix_folders
    )
    files_df.where("change != 'unchanged' OR is_damaged").orderBy(
        "delivery", "path"
    ).show(100, truncate=False)
    return files_df.where("delivery_status != 'ok' AND change != 'removed'").isEmpty()


def _run_prepare(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    settings = PipelineSettings(graph_recall=arguments.graph_recall)
    pipeline = PreparationPipeline(
        InputTables(spark, arguments.tables),
        arguments.output,
        settings,
        arguments.figures,
    )
    status_df = pipeline.run(arguments.approach)
    status_df.show(100, truncate=False)
    return any_processed(status_df)


def _run_learn(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    references = (
        dict.fromkeys(REFERENCES, arguments.reference)
        if arguments.reference
        else REFERENCES
    )
    classifiers = {name: CLASSIFIERS[name] for name in arguments.models}
    if "nearest_neighbors" in classifiers:
        classifiers["nearest_neighbors"] = NearestNeighbors(recall=arguments.recall)
    settings = PipelineSettings(transfer_recall=arguments.recall)
    study = Study(
        arguments.output,
        InputTables(spark, arguments.tables)["label_map"],
        references,
        classifiers,
        settings,
    )
    status_df = study.run(arguments.approach, arguments.analysis)
    status_df.show(100, truncate=False)
    return succeeded(status_df)


def _run_study(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    return _run_prepare(spark, arguments) and _run_learn(spark, arguments)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    query = catalog()[arguments.name]
    writes_files = arguments.output and "output" in inspect.signature(query).parameters
    options = {"output": f"{arguments.output}/files"} if writes_files else {}
    result_df = query(spark, arguments.tables, **options)
    if arguments.output:
        result_df.write.parquet(f"{arguments.output}/result")
    else:
        result_df.show(truncate=40)
    return True


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument(
        "--tables", required=True, help="the folder of input tables"
    )
    common_args.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_args.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )

    pipeline_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    pipeline_args.add_argument(
        "--output", required=True, help="the folder for datasets and reports"
    )
    pipeline_args.add_argument(
        "--approach", choices=[NOT_ANNOTATED, ANNOTATED, BOTH], default=BOTH
    )

    prepare_args = argparse.ArgumentParser(add_help=False)
    prepare_args.add_argument(
        "--figures",
        action="store_true",
        help="also store 2-D maps and the tables behind plots",
    )
    prepare_args.add_argument(
        "--graph-recall",
        type=float,
        help="build neighbor graphs approximately, e.g. 0.95",
    )

    learn_args = argparse.ArgumentParser(add_help=False)
    learn_args.add_argument("--analysis", choices=[SAME, CROSS, BOTH], default=BOTH)
    learn_args.add_argument("--reference", help="the dataset to train on")
    learn_args.add_argument(
        "--recall",
        type=float,
        help="let neighbors that are found approximately vote, e.g. 0.95",
    )
    learn_args.add_argument(
        "--models", nargs="+", choices=list(CLASSIFIERS), default=list(CLASSIFIERS)
    )

    parser = argparse.ArgumentParser(prog="cellmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, parents: list[argparse.ArgumentParser], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        return subparser

    ingest = add_command(
        "ingest",
        _run_ingest,
        [common_args],
        "build the input tables from folders of files",
    )
    ingest.add_argument(
        "--matrix-folders", help="holds a matrix folder per unlabeled dataset"
    )
    ingest.add_argument(
        "--export-folders", help="holds a folder of CSV exports per labeled dataset"
    )
    ingest.add_argument(
        "--label-column",
        default="annotation",
        help="the metadata column with the cell types",
    )
    deliver = add_command(
        "deliver",
        _run_deliver,
        [common_args],
        "add new and changed matrix folders to a store of deliveries",
    )
    watch = add_command(
        "watch",
        _run_watch,
        [common_args],
        "update a manifest of delivered files, and check the changed deliveries",
    )
    for delivery_parser in (deliver, watch):
        delivery_parser.add_argument(
            "--matrix-folders", required=True, help="holds a matrix folder per delivery"
        )
    add_command(
        "prepare",
        _run_prepare,
        [pipeline_args, prepare_args],
        "label, normalize, reduce and store the listed datasets",
    )
    add_command(
        "learn",
        _run_learn,
        [pipeline_args, learn_args],
        "benchmark the models on the stored datasets",
    )
    add_command(
        "study",
        _run_study,
        [pipeline_args, prepare_args, learn_args],
        "prepare, then learn",
    )
    query = add_command(
        "query",
        _run_query,
        [common_args],
        "run one query, and show or write its result",
    )
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result and for any files that the query writes",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cellmill").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    spark = SparkSession.getActiveSession() or create_session(arguments.master)
    return 0 if arguments.action(spark, arguments) else 1
