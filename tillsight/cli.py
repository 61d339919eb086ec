"""Run a tillsight job. Every command reads INPUT and writes to the folder OUTPUT.

Unless a command says otherwise, INPUT holds order lines: a CSV file, a folder of CSV exports, a Parquet file
or folder, or the name of a catalog table.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.models.ensembles import ALGORITHMS, BOOSTING, Algorithm
from tillsight.operators.encoding import MAX_CATEGORIES
from tillsight.plans import (
    cleaning,
    ingest,
    model_studies,
    refresh,
    regression,
    sales_report,
    segmentation,
    study,
)
from tillsight.plans.job_io import load_lines, write_tables
from tillsight.schema import FEED_SCHEMA, LINE_SCHEMA
from tillsight.segments.profiles import order_tiers
from tillsight.segments.search import DEFAULT_SEARCH, SearchSettings
from tillsight.session import build_session
from tillsight.streaming import customers, exports, feed, scoring
from tillsight.streaming.running import read_parquet_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], StreamingQuery | None]

_ALGORITHMS = {algorithm.name: algorithm for algorithm in ALGORITHMS}

_OPTIONS = {
    "--algorithm": {
        "choices": list(_ALGORITHMS),
        "default": "forest",
        "help": "the kind of model (default: forest)",
    },
    "--trees": {
        "type": int,
        "help": "the number of trees, in place of each algorithm's own",
    },
    "--target": {
        "default": "profit",
        "help": "the column to predict (default: profit)",
    },
    "--exclude": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "columns that are not features",
    },
    "--cap-outliers": {
        "action": "store_true",
        "help": "clip values to 1.5 interquartile ranges first",
    },
    "--max-categories": {
        "type": int,
        "default": MAX_CATEGORIES,
        "help": "fail above this many (default: %(default)s)",
    },
    "--clusters": {
        "nargs": "+",
        "type": int,
        "metavar": "K",
        "help": "the numbers to try (default: 2 to 10)",
    },
    "--exact-silhouette": {
        "action": "store_true",
        "help": "compare all pairs of customers; the work is quadratic",
    },
    "--tiers": {
        "type": int,
        "default": 4,
        "help": "start from customers with 1, 2, ... TIERS or more orders",
    },
    "--save-model": {"metavar": "FOLDER", "help": "also save the fitted model here"},
    "--model": {"required": True, "metavar": "FOLDER", "help": "a saved model"},
    "--history": {
        "required": True,
        "metavar": "LINES",
        "help": "the order lines seen so far",
    },
    "--jobs": {
        "nargs": "+",
        "choices": list(study.JOBS),
        "metavar": "JOB",
        "help": "any of %(choices)s",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most input files in a batch (default: 1000)",
    },
}
_FEATURE_OPTIONS = ("--target", "--exclude", "--cap-outliers", "--max-categories")
_SEARCH_OPTIONS = ("--clusters", "--exact-silhouette")
_STREAM_OPTIONS = ("--interval", "--files-per-batch")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``. If the job rejects its input, exit with the job's error message."""
    args = build_parser().parse_args(argv)
    try:
        query = args.run(build_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        sys.exit(f"tillsight {args.command}: {error}")
    if query is not None:
        query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Its docstring is used as the help text."""

    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


@_register_command("report")
def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Check data quality and report sales by time, geography, product, customer, discount and shipping."""
    sales_report.run_sales_report(spark, args.input, args.output)


@_register_command("outliers", "--target")
def _run_outliers(spark: SparkSession, args: Arguments) -> None:
    """Report the quartiles, fences and outliers of a model's numeric features and its target."""
    regression.run_capping_report(spark, args.input, args.output, args.target)


@_register_command("model", "--algorithm", "--trees", *_FEATURE_OPTIONS, "--save-model")
def _run_model(spark: SparkSession, args: Arguments) -> None:
    """Fit a model of line profit or sales, and write its predictions, importances and metrics."""
    algorithm = _override_tree_count(_ALGORITHMS[args.algorithm], args)
    options = {
        name: getattr(args, name)
        for name in ("cap_outliers", "target", "exclude", "max_categories")
    }
    result = regression.run_regression(
        spark, args.input, args.output, algorithm, **options
    )
    if args.save_model:
        result.model.save(spark, args.save_model)


@_register_command("compare", "--trees")
def _run_compare(spark: SparkSession, args: Arguments) -> None:
    """Compare the three profit models and a baseline, with and without outlier capping."""
    regression.run_comparison(
        spark,
        args.input,
        args.output,
        [_override_tree_count(algorithm, args) for algorithm in ALGORITHMS],
    )


@_register_command("cross-validate", "--trees")
def _run_cross_validate(spark: SparkSession, args: Arguments) -> None:
    """Run five-fold cross-validation of the boosted profit model, with and without outlier capping."""
    model_studies.run_cross_validation(
        spark, args.input, args.output, _override_tree_count(BOOSTING, args)
    )


@_register_command("scenarios", "--trees")
def _run_scenarios(spark: SparkSession, args: Arguments) -> None:
    """Estimate what each sub-category would earn if its lines were sold at other discounts."""
    model_studies.run_discount_scenarios(
        spark, args.input, args.output, _override_tree_count(BOOSTING, args)
    )


@_register_command("features", "--trees")
def _run_features(spark: SparkSession, args: Arguments) -> None:
    """Fit the boosted profit model, and list each feature's training and test mean beside its importance."""
    model_studies.run_feature_report(
        spark, args.input, args.output, _override_tree_count(BOOSTING, args)
    )


@_register_command("trees", "--trees")
def _trees(spark: SparkSession, args: Arguments) -> None:
    """Export every tree of the three profit models as a table of rules."""
    model_studies.export_trees(
        spark,
        args.input,
        args.output,
        [_override_tree_count(algorithm, args) for algorithm in ALGORITHMS],
    )


@_register_command("score", "--model")
def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Predict with a saved line model."""
    regression.score_lines(
        load_lines(spark, args.input, args.output), args.model, args.output
    )


@_register_command("segment", "--cap-outliers", *_SEARCH_OPTIONS, "--save-model")
def _run_segment(spark: SparkSession, args: Arguments) -> None:
    """Cluster customers into labelled value segments, choosing the number of clusters by silhouette score."""
    result = segmentation.run_segmentation(
        spark, args.input, args.output, args.cap_outliers, _build_search_settings(args)
    )
    if args.save_model:
        result.sweep.best.model.save(spark, args.save_model)


@_register_command("segment-shift", *_SEARCH_OPTIONS)
def _run_segment_shift(spark: SparkSession, args: Arguments) -> None:
    """Show which customers change value label when outliers are capped."""
    segmentation.run_segmentation_shift(
        spark, args.input, args.output, _build_search_settings(args)
    )


@_register_command("refine", "--tiers", "--cap-outliers")
def _run_refine(spark: SparkSession, args: Arguments) -> None:
    """Refine the grouping of customers by number of orders with k-means, and save it as a model in OUTPUT."""
    tiers = order_tiers(
        segmentation.materialize_customer_features(
            load_lines(spark, args.input, args.output)
        ),
        args.tiers,
    )
    segmentation.refine_segments(tiers, "cluster", args.output, args.cap_outliers)


@_register_command("assign", "--model", "--history")
def _run_assign(spark: SparkSession, args: Arguments) -> None:
    """Assign first-time customers to saved segments."""
    new_lines = load_lines(spark, args.input, args.output)
    assignments = segmentation.assign_new_customers(
        new_lines, load_lines(spark, args.history), args.model
    )
    write_tables(spark, args.output, {"new_customers": lambda: assignments})


@_register_command("study", "--jobs")
def _run_study(spark: SparkSession, args: Arguments) -> None:
    """Run the report, six profit models and two segmentations on a folder of CSV exports; resumes if interrupted."""
    jobs = {name: study.JOBS[name] for name in args.jobs or study.JOBS}
    study.run_study(spark, args.input, args.output, jobs).show(truncate=False)


@_register_command("audit")
def _run_audit(spark: SparkSession, args: Arguments) -> None:
    """Profile every file in a folder of CSV exports: encoding, shape, bad records and column types."""
    ingest.audit_csv(spark, args.input, args.output)


@_register_command("ingest")
def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Read a folder of CSV exports into one typed table, quarantining bad files and records."""
    ingest.ingest_csv(spark, args.input, args.output)


@_register_command("clean")
def _run_clean(spark: SparkSession, args: Arguments) -> None:
    """Publish the lines with parsed dates, derived calendar columns and exact duplicates removed."""
    cleaning.clean_order_lines(spark, args.input, args.output)


@_register_command("export")
def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Write the lines as UTF-8 CSV files that other tools can read."""
    write_tables(
        spark,
        args.output,
        {"lines": lambda: load_lines(spark, args.input, args.output)},
    )


@_register_command("store")
def _run_store(spark: SparkSession, args: Arguments) -> None:
    """Store the lines, their monthly totals and their customer features, ready for refresh."""
    refresh.build_store(load_lines(spark, args.input, args.output), args.output)


@_register_command("refresh")
def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply the Parquet change feed INPUT to the tables stored in OUTPUT."""
    counts = refresh.apply_feed(spark.read.parquet(args.input), args.output)
    print(f"{counts.inserted} lines inserted, {counts.replaced} replaced")


@_register_command("stream-exports", *_STREAM_OPTIONS)
def _run_stream_exports(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a folder for CSV exports and ingest each exactly once."""
    return exports.start_csv_ingest(
        spark, args.input, args.output, args.files_per_batch, args.interval
    )


@_register_command("stream-customers", *_STREAM_OPTIONS)
def _run_stream_customers(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a Parquet folder of new lines and incrementally update the customer features."""
    lines = read_parquet_stream(spark, args.input, LINE_SCHEMA, args.files_per_batch)
    return customers.start_customer_features(lines, args.output, args.interval)


@_register_command("stream-lines", *_STREAM_OPTIONS)
def _run_stream_lines(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a Parquet change feed and upsert the latest version of every line."""
    return feed.start_line_upserts(
        _read_feed_stream(spark, args), args.output, args.interval
    )


@_register_command("stream-months", *_STREAM_OPTIONS)
def _run_stream_months(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a Parquet change feed and incrementally update monthly sales and profit by region."""
    return feed.start_monthly_summary(
        _read_feed_stream(spark, args), args.output, args.interval
    )


@_register_command("stream-quality", *_STREAM_OPTIONS)
def _run_stream_quality(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a Parquet change feed and count redeliveries, missing values and bad dates by day."""
    return feed.start_quality_monitor(
        _read_feed_stream(spark, args), args.output, args.interval
    )


@_register_command("stream-alerts", "--history", *_STREAM_OPTIONS)
def _run_stream_alerts(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a Parquet change feed and flag values outside the outlier fences of the history."""
    history = load_lines(spark, args.history)
    return scoring.start_outlier_alerts(
        _read_feed_stream(spark, args), history, args.output, args.interval
    )


@_register_command("stream-scores", "--model", *_STREAM_OPTIONS)
def _run_stream_scores(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Watch a Parquet change feed, predict each line's profit with a saved model and flag likely losses."""
    return scoring.start_profit_scoring(
        _read_feed_stream(spark, args), args.model, args.output, args.interval
    )


def _read_feed_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet_stream(spark, args.input, FEED_SCHEMA, args.files_per_batch)


def _override_tree_count(algorithm: Algorithm, args: Arguments) -> Algorithm:
    return replace(algorithm, trees=args.trees or algorithm.trees)


def _build_search_settings(args: Arguments) -> SearchSettings:
    return replace(
        DEFAULT_SEARCH,
        ks=args.clusters or DEFAULT_SEARCH.ks,
        exact_silhouette=args.exact_silhouette,
    )
