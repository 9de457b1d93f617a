"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from intentscope.config import Experiment
from intentscope.operators.responders import (
    CALLS_PER_COMMIT,
    MAX_RESPONSE_SEC,
    HttpWorkflow,
    LiveModel,
)
from intentscope.plans.exchange import ImportedRuns, export_run_files
from intentscope.plans.experiment import run_experiment
from intentscope.plans.generation import generate_dataset
from intentscope.plans.reconciliation import SpendLedger
from intentscope.plans.reports import StoreReports, run_reports
from intentscope.plans.review import review_errors
from intentscope.plans.sweep import sweep_tree
from intentscope.plans.verification import verify_models
from intentscope.queries.catalog import all_queries
from intentscope.session import get_session, write_and_read
from intentscope.sources.example_store import ExampleStore
from intentscope.sources.results import ResultStore
from intentscope.sources.tables import Tables
from intentscope.streaming.dataset import DatasetLoader
from intentscope.streaming.job import StreamJob
from intentscope.streaming.monitors import MONITORS

_DISPLAY_SORT_COLUMNS = ("window_start", "run_label", "place", "model")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    result = args.job(spark, args)
    sort_columns = [name for name in _DISPLAY_SORT_COLUMNS if name in result.columns]
    (result.orderBy(*sort_columns) if sort_columns else result).show(
        args.show, truncate=False
    )


def _run_generate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Generate sentences for each intent with a model and append them to the dataset."""
    config = args.config
    return generate_dataset(
        spark,
        args.run_label or f"gen-{datetime.now(UTC):%Y%m%d%H%M%S%f}",
        config.taxonomy,
        config.routes,
        _build_responder(args),
        args.dataset,
        config.sentence_count,
        args.resend_failed,
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify the dataset with each configured model and store the predictions and costs."""
    return verify_models(**_build_classification_kwargs(spark, args))


def _run_experiment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify the dataset, then build both reports from the stored results."""
    return run_experiment(
        **_build_classification_kwargs(spark, args), taxonomy=args.config.taxonomy
    )


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build both reports from a directory tree of result and cost files, or from stored results."""
    models = args.config.models
    taxonomy = args.config.taxonomy
    if args.input:
        return run_reports(
            spark, models, taxonomy, args.input, args.output, args.run_label
        )
    store = ResultStore(spark, args.results)
    return StoreReports(
        store, models, taxonomy, args.output, args.run_label
    ).both_reports()


def _run_sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Aggregate a directory tree of runs by temperature and write the comparison."""
    return sweep_tree(spark, args.config.models, args.input, args.output)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export logged runs as result and cost files, and show skipped and malformed records."""
    logs = Tables(spark, args.tables)
    export = export_run_files(
        logs["requests"],
        logs["response_lines"],
        args.output,
        args.run_label,
        args.model,
    )
    skipped_df = export.skipped.selectExpr("'skipped' AS fault", "*")
    malformed_df = export.broken.selectExpr("'broken row' AS fault", "*")
    return skipped_df.unionByName(malformed_df, allowMissingColumns=True)


def _run_import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import run directories into a table and show files with unmatched results or calls."""
    runs = ImportedRuns(spark, args.output)
    runs.import_tree(args.input, args.run_label)
    return runs.unpaired.read()


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record all billed calls from the logs in a ledger and show the spend breakdown."""
    logs = Tables(spark, args.tables)
    ledger = SpendLedger(spark, args.output)
    ledger.book(logs["requests"], logs["response_lines"])
    return ledger.totals()


def _run_review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write logged misclassifications to CSV and show the count per run and model."""
    logs = Tables(spark, args.tables)
    errors_df = review_errors(
        logs["requests"], logs["response_lines"], args.output, args.run_label
    )
    return errors_df.groupBy("run_label", "model").count()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new files from a dataset directory into a table and show the count per label."""
    job = DatasetLoader(spark, args.output, args.config.taxonomy)
    return _run_streaming_job(job, job.arrivals(args.dataset), args.every)


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming monitor over new Parquet files in the log tables."""
    job, stream = MONITORS[args.monitor](Tables(spark, args.tables), args.output)
    return _run_streaming_job(job, stream, args.every)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query against a directory of tables."""
    result = all_queries()[args.name](spark, args.tables)
    return write_and_read(result, args.output) if args.output else result


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, interval: str | None
) -> DataFrame:
    if interval:
        job.start(stream, interval).awaitTermination()
    else:
        job.catch_up(stream)
    return job.result()


def _build_classification_kwargs(spark: SparkSession, args: argparse.Namespace) -> dict:
    config = args.config
    example_store = ExampleStore(spark, f"{args.output}/examples", config.taxonomy)
    example_store.deliver_tree(args.dataset)
    return {
        "examples": example_store.read(),
        "run_label": args.run_label or config.run_label,
        "models": config.models,
        "routes": config.routes,
        "responder": _build_responder(args),
        "output": args.output,
        "attempt": args.attempt,
        "resend_failed": args.resend_failed,
    }


def _build_responder(args: argparse.Namespace) -> LiveModel:
    request_fn = args.ask or HttpWorkflow(args.endpoint, args.token_variable)
    return LiveModel(
        request_fn, args.concurrency, args.calls_per_commit, args.max_response_sec
    )


def _load_experiment_config(path: str) -> Experiment:
    return Experiment.from_json(Path(path).read_text(encoding="utf-8"))


def _import_callable(dotted_name: str) -> Callable:
    module, _, name = dotted_name.rpartition(".")
    try:
        return getattr(importlib.import_module(module), name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "intentscope", description="Compare models on intent classification."
    )
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        sub.add_argument(
            "--show", type=int, default=50, help="rows of the result to print"
        )
        sub.set_defaults(job=job)
        return sub

    config_opts = argparse.ArgumentParser(add_help=False)
    config_opts.add_argument(
        "--config",
        type=_load_experiment_config,
        required=True,
        help="JSON settings file",
    )

    request_opts = argparse.ArgumentParser(add_help=False)
    request_opts.add_argument(
        "--dataset", required=True, help="folder of the labelled CSV files"
    )
    request_opts.add_argument(
        "--run-label", help="name of this run; give it again to resume"
    )
    model_group = request_opts.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--endpoint", help="URL of a hosted, streaming workflow")
    model_group.add_argument(
        "--ask",
        type=_import_callable,
        help="your own module.function(call) that yields lines",
    )
    request_opts.add_argument(
        "--token-variable",
        default="MODEL_API_TOKEN",
        help="executor variable with the token",
    )
    request_opts.add_argument(
        "--concurrency", type=int, default=16, help="most calls open at one time"
    )
    request_opts.add_argument(
        "--calls-per-commit",
        type=int,
        default=CALLS_PER_COMMIT,
        help="how often a task saves",
    )
    request_opts.add_argument(
        "--max-response-sec",
        type=float,
        default=MAX_RESPONSE_SEC,
        help="cuts an endless response",
    )
    request_opts.add_argument(
        "--resend-failed", action="store_true", help="repeat unfinished calls"
    )

    classification_opts = argparse.ArgumentParser(add_help=False)
    classification_opts.add_argument(
        "--output", required=True, help="folder for responses and results"
    )
    classification_opts.add_argument(
        "--attempt", type=int, default=1, help="raise it to ask everything anew"
    )

    add_command("generate", _run_generate, config_opts, request_opts)
    add_command("verify", _verify, config_opts, request_opts, classification_opts)
    add_command(
        "experiment", _run_experiment, config_opts, request_opts, classification_opts
    )

    input_help = "tree of <run>/<model>/{cost,result}.csv"
    run_filter_opts = argparse.ArgumentParser(add_help=False)
    run_filter_opts.add_argument(
        "--run-label", action="append", help="only this run; may be repeated"
    )

    reports_cmd = add_command("reports", _run_reports, config_opts, run_filter_opts)
    source_group = reports_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help=input_help)
    source_group.add_argument("--results", help="output folder of verify or experiment")
    reports_cmd.add_argument("--output", required=True, help="folder for the reports")

    sweep_cmd = add_command("sweep", _run_sweep, config_opts)
    sweep_cmd.add_argument("--input", required=True, help=input_help)
    sweep_cmd.add_argument("--output", required=True, help="folder for the comparison")

    export_cmd = add_command("export", _run_export, run_filter_opts)
    export_cmd.add_argument(
        "--tables", required=True, help="folder of <name>.parquet tables"
    )
    export_cmd.add_argument("--output", required=True, help="folder for the tree")
    export_cmd.add_argument(
        "--model", action="append", help="only this model; may be repeated"
    )

    import_cmd = add_command("import", _run_import, run_filter_opts)
    import_cmd.add_argument("--input", required=True, help=input_help)
    import_cmd.add_argument("--output", required=True, help="folder for the tables")

    reconcile_cmd = add_command("reconcile", _run_reconcile)
    reconcile_cmd.add_argument(
        "--tables", required=True, help="folder of <name>.parquet tables"
    )
    reconcile_cmd.add_argument("--output", required=True, help="folder of the ledger")

    review_cmd = add_command("review", _run_review, run_filter_opts)
    review_cmd.add_argument(
        "--tables", required=True, help="folder of <name>.parquet tables"
    )
    review_cmd.add_argument("--output", required=True, help="folder for the sheets")

    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    stream_opts.add_argument(
        "--every", help="such as '1 minute'; without it, catch up once and end"
    )

    load_cmd = add_command("load", _load, config_opts, stream_opts)
    load_cmd.add_argument(
        "--dataset", required=True, help="folder of the labelled CSV files"
    )

    follow_cmd = add_command("follow", _run_follow, stream_opts)
    follow_cmd.add_argument("monitor", choices=MONITORS)
    follow_cmd.add_argument(
        "--tables", required=True, help="folder of <name>.parquet folders"
    )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_cmd.add_argument(
        "--tables", required=True, help="folder of <name>.parquet tables"
    )
    query_cmd.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser
