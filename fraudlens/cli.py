"""Load, validate, score and monitor payments in a Spark warehouse."""

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fraudlens.functions.rules import FraudRules
from fraudlens.ml.classifiers import CLASSIFIERS
from fraudlens.ml.descent import GradientDescent
from fraudlens.ml.models import DEFAULT_THRESHOLD
from fraudlens.ml.preprocessing import Features
from fraudlens.ml.store import load_model
from fraudlens.operators.enrichment import enrich, with_vehicles
from fraudlens.operators.slices import SLICE_ROWS, Request
from fraudlens.plans import (
    dashboard,
    incremental,
    reloading,
    scoring,
    spend_table,
    training,
)
from fraudlens.plans.full_run import run_full_pipeline
from fraudlens.plans.monthly_models import retrain_by_month
from fraudlens.queries import all_queries
from fraudlens.schema import (
    FEED_DDL,
    MERCHANTS,
    STORED_TABLES,
    TXNS,
    VEHICLES,
    ColumnRules,
)
from fraudlens.sources.csv_files import FREE_TEXT_TABLES, read_csv_lines, read_delivery
from fraudlens.sources.database import Database, publish
from fraudlens.sources.warehouse import Warehouse
from fraudlens.streaming import monitors, payments
from fraudlens.streaming.feed import Feed, union_new_payments
from fraudlens.streaming.ingest import ingest
from fraudlens.streaming.sinks import await_queries

PASSWORD_ENV_VAR = "FRAUDLENS_DB_PASSWORD"

_NON_SCORING_STREAMS = ("ingest", "enrich", "alerts", "daily-spend", "vehicles")
_SCORING_STREAMS = ("score", "hourly-flags", "metrics", "recent")


def _get_warehouse(options: Namespace) -> Warehouse:
    # The Hive metastore persists table metadata between commands.
    spark = SparkSession.builder.appName("fraudlens").enableHiveSupport().getOrCreate()
    return Warehouse(spark, options.namespace, options.root)


def _build_column_rules(options: Namespace) -> ColumnRules:
    return ColumnRules(
        options.load_date, options.parent_key_length, options.txn_key_length
    )


def _read_txns_and_merchants(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.history.rows(), warehouse.table(MERCHANTS.name)


def _build_training_view(
    options: Namespace, warehouse: Warehouse
) -> tuple[DataFrame, Features]:
    """Return the enriched view and the selected features, joining vehicle columns if needed."""
    txns, merchants = _read_txns_and_merchants(warehouse)
    view = enrich(txns, merchants)
    features = Features(options.numeric, options.categorical)
    if not set(features.columns) <= set(view.columns):
        view = with_vehicles(view, warehouse.table(VEHICLES.name), profile=txns)
    return view, features


def _read_feed(warehouse: Warehouse, feed_path: str) -> DataFrame:
    return warehouse.spark.read.schema(FEED_DDL).parquet(feed_path)


def _show(df: DataFrame, n_rows: int = 20) -> None:
    df.show(n_rows, truncate=40)


def _create_schema(options: Namespace) -> None:
    """Create the three tables and the enriched view."""
    reloading.create_schema(_get_warehouse(options), options.recreate)


def _load(options: Namespace) -> int:
    """Load a folder with vehicles.csv, merchants.csv and transactions.csv."""
    warehouse = _get_warehouse(options)
    rules = _build_column_rules(options)
    multi_line_tables = STORED_TABLES if options.multi_line else FREE_TEXT_TABLES
    if options.mode == "strict":
        report = reloading.reload_strictly(
            options.folder, warehouse, rules, multi_line_tables
        )
        _show(report)
        return 0 if report.first().accepted else 1

    reloading.create_schema(warehouse)
    delivery = read_delivery(warehouse.spark, options.folder, multi_line_tables)
    if options.mode == "quarantine":
        reloading.reload_with_quarantine(delivery, warehouse, rules)
    elif options.mode == "append":
        _show(incremental.append_delivery(delivery, warehouse, rules))
    else:
        for table in STORED_TABLES:
            incremental.merge_delivery(delivery[table], table, warehouse, rules)
        reloading.report_contents(warehouse)
    return 0


def _append_files(options: Namespace) -> None:
    """Append small transaction CSV files, accepting or rejecting each file as a whole."""
    warehouse = _get_warehouse(options)
    lines = read_csv_lines(warehouse.spark, options.folder)
    outcomes = incremental.append_files(lines, warehouse, _build_column_rules(options))
    _show(outcomes.groupBy("accepted").count())


def _export(options: Namespace) -> None:
    """Write the three tables as CSV into a new numbered subfolder, and print its path."""
    print(reloading.export_csv(_get_warehouse(options).stored(), options.folder))


def _publish(options: Namespace) -> None:
    """Atomically replace the three tables in a relational database."""
    warehouse = _get_warehouse(options)
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    database = Database(warehouse.spark, options.url, options.schema, properties)
    _show(publish(database, warehouse.stored(), _build_column_rules(options)))


def _train(options: Namespace) -> None:
    """Train a model, evaluate it on held-out rows and optionally save it."""
    view, features = _build_training_view(options, _get_warehouse(options))
    model_kwargs = (
        {"verbose": options.verbose} if options.model == GradientDescent.name else {}
    )
    training.train(
        view,
        options.model,
        options.test_size,
        options.threshold,
        options.seed,
        options.save,
        features=features,
        **model_kwargs,
    )


def _compare(options: Namespace) -> None:
    """Train several models on one split and show their held-out metrics."""
    warehouse = _get_warehouse(options)
    kwargs = {
        "test_size": options.test_size,
        "threshold": options.threshold,
        "seed": options.seed,
    }
    view, features = _build_training_view(options, warehouse)
    _show(
        training.compare(view, options.models, warehouse, features=features, **kwargs)
    )


def _retrain_monthly(options: Namespace) -> None:
    """Fit and save a model for each month on all earlier months, and show each model's metrics."""
    view, features = _build_training_view(options, _get_warehouse(options))
    run = retrain_by_month(view, options.model_folder, features, options.threshold)
    _show(run.metrics.drop("report").orderBy("month", ascending=False))


def _score(options: Namespace) -> None:
    """Score the transactions that have no score yet."""
    warehouse = _get_warehouse(options)
    model = load_model(warehouse.spark, options.model_folder)
    txns = warehouse.table(TXNS.name)
    merchants = warehouse.table(MERCHANTS.name)
    if options.feed:
        txns = union_new_payments(txns, _read_feed(warehouse, options.feed))
    scoring_args = (txns, merchants, model, warehouse, options.threshold)
    if options.replace:
        _show(scoring.rescore(*scoring_args).groupBy("change").count())
    elif options.corrected:
        _show(scoring.refresh_scores(*scoring_args).groupBy("action").count())
    else:
        scoring.score_new(*scoring_args)
        runs = warehouse.table(scoring.SCORES).groupBy("run_no", "model_name").count()
        _show(runs.orderBy("run_no", ascending=False))


def _dashboard(options: Namespace) -> None:
    """Refresh the dashboard's tables, and show its KPIs and top flagged payments."""
    warehouse = _get_warehouse(options)
    model = load_model(warehouse.spark, options.model_folder)
    request = Request(options.category, options.channel, options.limit)
    tables = _read_txns_and_merchants(warehouse)
    _show(
        dashboard.refresh_dashboard(
            *tables, model, warehouse, request, options.threshold
        )
    )
    _show(warehouse.table(dashboard.FLAGGED).orderBy("place"))


def _daily_spend(options: Namespace) -> None:
    """Build the table of spend by day and category, or refresh the days affected by a feed."""
    warehouse = _get_warehouse(options)
    if not (options.feed and warehouse.exists(spend_table.DAILY_SPEND)):
        spend_table.build_spend_table(*_read_txns_and_merchants(warehouse), warehouse)
    if options.feed:
        feed = _read_feed(warehouse, options.feed)
        spend_table.refresh_spend_table(
            feed, *_read_txns_and_merchants(warehouse), warehouse
        )
    _show(warehouse.table(spend_table.DAILY_SPEND).orderBy("date", ascending=False))


def _run(options: Namespace) -> None:
    """Drop and recreate the namespace, load a CSV delivery, train, and refresh the dashboard."""
    warehouse = _get_warehouse(options)
    delivery = read_delivery(warehouse.spark, options.folder)
    run_full_pipeline(
        delivery,
        warehouse,
        _build_column_rules(options),
        options.model_folder,
        options.model,
        options.threshold,
    )
    _show(warehouse.table(dashboard.KPIS))


def _stream(options: Namespace) -> None:
    """Run a streaming job over a folder of feed files."""
    if options.job in _SCORING_STREAMS and not options.model_folder:
        raise SystemExit(f"The job {options.job} needs --model-folder")
    warehouse = _get_warehouse(options)
    feed = Feed(
        warehouse.spark, options.feed, options.every, history=warehouse.table(TXNS.name)
    )
    inputs = (feed, warehouse.table(MERCHANTS.name), warehouse)
    model = (
        load_model(warehouse.spark, options.model_folder)
        if options.model_folder
        else None
    )
    jobs = {
        "ingest": lambda: [ingest(feed, warehouse, _build_column_rules(options))],
        "enrich": lambda: [payments.enrich_live(*inputs)],
        "alerts": lambda: [payments.alert_live(*inputs, FraudRules())],
        "daily-spend": lambda: [monitors.track_daily_spend(*inputs)],
        "vehicles": lambda: [monitors.track_vehicles(feed, warehouse)],
        "score": lambda: [payments.score_live(*inputs, model, options.threshold)],
        "hourly-flags": lambda: monitors.track_hourly_flags(
            *inputs, model, options.threshold
        ),
        "metrics": lambda: [monitors.track_metrics(*inputs, model)],
        "recent": lambda: [monitors.track_recent(*inputs, model, options.threshold)],
    }
    queries = jobs[options.job]()
    await_queries(*queries)
    for query in queries:
        print(f"{query.name} is up to date with the feed")


def _query(options: Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables."""
    spark = SparkSession.builder.appName("fraudlens").getOrCreate()
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options.rows)


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:24} {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parent_parsers = (ArgumentParser(add_help=False) for _ in range(5))
    storage, validation, threshold, split, features = parent_parsers
    storage.add_argument(
        "--namespace", default="payments", help="the catalog namespace"
    )
    storage.add_argument(
        "--root", help="the folder for its tables (default: Spark's warehouse)"
    )
    validation.add_argument(
        "--load-date", type=date.fromisoformat, default=date.today()
    )
    validation.add_argument(
        "--parent-key-length", type=int, default=ColumnRules.parent_key_length
    )
    validation.add_argument(
        "--txn-key-length", type=int, default=ColumnRules.txn_key_length
    )
    threshold.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    split.add_argument("--test-size", type=float, default=0.25)
    split.add_argument("--seed", type=int, default=123)
    features.add_argument(
        "--numeric", nargs="*", default=Features.numeric, metavar="NAME"
    )
    features.add_argument(
        "--categorical", nargs="*", default=Features.categorical, metavar="NAME"
    )

    parser = ArgumentParser(prog="fraudlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, run: Callable, *parents: ArgumentParser) -> Callable:
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        return sub.add_argument

    add = add_command("create-schema", _create_schema, storage)
    add("--recreate", action="store_true", help="drop the namespace first")

    add = add_command("load", _load, storage, validation)
    add("folder")
    add("--mode", choices=["strict", "quarantine", "append", "merge"], default="strict")
    add(
        "--multi-line",
        action="store_true",
        help="allow line breaks inside transactions' fields",
    )

    add = add_command("append-files", _append_files, storage, validation)
    add("folder", help="CSV files whose names sort in order of arrival")

    add = add_command("export", _export, storage)
    add("folder")

    add = add_command("publish", _publish, storage, validation)
    add("url", help="a JDBC URL")
    add("--schema", default=Database.namespace, help="the schema in that database")
    add("--user", help=f"its password is taken from {PASSWORD_ENV_VAR}")

    add = add_command("train", _train, storage, split, threshold, features)
    add("--model", choices=CLASSIFIERS, default="logreg")
    add("--save", metavar="MODEL_FOLDER")
    add(
        "--verbose",
        action="store_true",
        help="log the loss of gradient descent as it runs",
    )

    add = add_command("compare", _compare, storage, split, threshold, features)
    add("models", nargs="+", choices=CLASSIFIERS)

    add = add_command("retrain-monthly", _retrain_monthly, storage, threshold, features)
    add("model_folder")

    add = add_command("score", _score, storage, threshold)
    add("model_folder")
    add(
        "--replace",
        action="store_true",
        help="score everything anew and count changed decisions",
    )
    add(
        "--corrected",
        action="store_true",
        help="also score anew what a merge has changed",
    )
    add(
        "--feed",
        help="Parquet files of further payments to score, which are not stored",
    )

    add = add_command("dashboard", _dashboard, storage, threshold)
    add("model_folder")
    add("--category")
    add("--channel")
    add("--limit", type=int, default=SLICE_ROWS)

    add = add_command("daily-spend", _daily_spend, storage)
    add("--feed", help="Parquet files of new and late payments")

    add = add_command("run", _run, storage, validation, threshold)
    add("folder")
    add("model_folder")
    add("--model", choices=CLASSIFIERS, default="logreg")

    add = add_command("stream", _stream, storage, validation, threshold)
    add("job", choices=_NON_SCORING_STREAMS + _SCORING_STREAMS)
    add("feed", help="the folder in which Parquet files land")
    add("--model-folder")
    add("--every", help="keep running at this interval, such as '30 seconds'")

    add = add_command("query", _query)
    add("name", choices=all_queries(), metavar="name")
    add("data_dir")
    add("--rows", type=int, default=20, help="how many rows to show")
    add("--output", help="write the whole result to this new Parquet folder instead")

    add_command("queries", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 for a rejected load, 2 for invalid input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fraudlens").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"fraudlens: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2
