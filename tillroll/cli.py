"""Run the shop's jobs. A topic is a folder or kafka://host:port/name."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import exports, flows, retention, upkeep
from tillroll.models.segments import customer_segments
from tillroll.operators import baskets, reports
from tillroll.operators.customers import finite_customer_features
from tillroll.operators.events import RUN_INTERVAL
from tillroll.operators.quality import HIGH_VALUE_THRESHOLD
from tillroll.queries.catalog import all_queries
from tillroll.session import build_session
from tillroll.sources import files, logs, stores
from tillroll.sources.jdbc import Database
from tillroll.sources.topics import Topic, open_topic, with_topic_names
from tillroll.streaming import activity, customers, orders, sales
from tillroll.streaming.events import EventCounter
from tillroll.streaming.intake import Intake

Handler = Callable[[SparkSession, Namespace], DataFrame | None]

_ORDER_STREAM_JOBS = {
    "alerts": orders.AlertOutbox,
    "customer-features": customers.LiveCustomerFeatures,
    "distinct-orders": orders.DistinctOrders,
    "hourly-revenue": sales.LiveHourlyRevenue,
    "pair-counts": sales.LivePairCounts,
    "top-customers": sales.LiveTopCustomers,
}


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_OPTION = {
    "type": _key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_ARGUMENTS: dict[str, dict] = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "view": {"choices": list(_ORDER_STREAM_JOBS), "help": "what to keep current"},
    "--data": {"required": True, "help": "the shop's data folder"},
    "--requests": {
        "required": True,
        "help": "Parquet file or folder of logged API calls",
    },
    "--store": {"required": True, "help": "Parquet file or folder of valid orders"},
    "--event-topic": {"required": True, "help": "the topic of events"},
    "--order-topic": {"required": True, "help": "the topic of orders"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--checkpoint": {
        "required": True,
        "help": "folder that remembers how far the job got",
    },
    "--every": {
        "type": _seconds,
        "nargs": "?",
        "const": RUN_INTERVAL,
        "metavar": "SECONDS",
        "help": "keep running and wake this often, by default every 2 minutes; else run once",
    },
    "--batch-size": {
        "type": int,
        "help": "most messages (Kafka) or files (folder) per batch",
    },
    "--kafka-option": {**_KEY_VALUE_OPTION, "help": "passed to the Kafka connector"},
    "--threshold": {
        "type": float,
        "default": HIGH_VALUE_THRESHOLD,
        "help": "alert above this",
    },
    "--keep-payloads": {
        "action": "store_true",
        "help": "also keep rejected messages as they came",
    },
    "--stored-events": {"help": "an existing raw store to count on from"},
    "--stored-counts": {"help": "an existing count table to upsert into"},
    "--history": {"help": "an existing order store to count in"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "report time, by default now; UTC if bare",
    },
    "--events": {"required": True, "help": "Parquet file or folder of stored events"},
    "--counts": {"required": True, "help": "Parquet file or folder of event counts"},
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "UTC if bare",
    },
    "--pairs": {"type": int, "default": 20, "help": "number of pairs"},
    "--k": {"type": int, "default": 3, "help": "number of segments"},
    "--seed": {"type": int, "default": 42},
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--jdbc-option": {
        **_KEY_VALUE_OPTION,
        "help": "passed to Spark's JDBC source, such as user=...",
    },
    "--password-env": {
        "metavar": "VARIABLE",
        "help": "environment variable with the password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "most connections at one time",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new Parquet folder",
    },
    "--preview": {
        "type": int,
        "default": 50,
        "metavar": "ROWS",
        "help": "rows to print otherwise",
    },
}
_TOPIC_ARGS = "--event-topic", "--order-topic"
_RESUMABLE_ARGS = "--output", "--checkpoint", "--batch-size", "--kafka-option"
_STREAM_ARGS = *_RESUMABLE_ARGS, "--every"
_LIVE_ARGS = *_STREAM_ARGS, "--save"
_RESULT_ARGS = "--save", "--preview"
_DATABASE_ARGS = "--url", "--jdbc-option", "--password-env", "--connections"

_COMMANDS: list[tuple[Handler, Sequence[str]]] = []


def _command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name. A returned DataFrame is its result."""

    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, arguments))
        return handler

    return register


def _open_topic_from_args(args: Namespace, address: str) -> Topic:
    return open_topic(address, args.batch_size, dict(args.kafka_option))


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic_from_args(args, args.event_topic).stream(spark)


def _read_order_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_topic_from_args(args, args.order_topic).stream(spark)


def _read_request_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return logs.stream_requests(spark, args.requests, args.batch_size)


def _database(args: Namespace) -> Database:
    options = dict(args.jdbc_option)
    if args.password_env:
        options["password"] = os.environ[args.password_env]
    return Database(args.url, options, args.connections)


def _run(job, args: Namespace, *streams: DataFrame) -> None:
    """Run a streaming job. On termination, export its table as plain Parquet if `--save` is set."""
    job.start(*streams, args.checkpoint, args.every).awaitTermination()
    _save_if_requested(job, streams[0].sparkSession, args)


def _save_if_requested(job, spark: SparkSession, args: Namespace) -> None:
    if getattr(args, "save", None):
        files.write_new_folder(job.read(spark), args.save)


@_command("--requests", "--event-topic", *_STREAM_ARGS)
def publish_events(spark: SparkSession, args: Namespace) -> None:
    """Validate event requests and publish the accepted ones."""
    job = Intake.for_events(
        _open_topic_from_args(args, args.event_topic), f"{args.output}/receipts"
    )
    _run(job, args, _read_request_stream(spark, args))


@_command("--requests", "--order-topic", *_STREAM_ARGS)
def publish_orders(spark: SparkSession, args: Namespace) -> None:
    """Validate purchase requests and publish each order in the accepted ones."""
    job = Intake.for_purchases(
        _open_topic_from_args(args, args.order_topic), f"{args.output}/receipts"
    )
    _run(job, args, _read_request_stream(spark, args))


@_command("--order-topic", *_STREAM_ARGS, "--threshold", "--keep-payloads")
def ingest_orders(spark: SparkSession, args: Namespace) -> None:
    """Route order messages to valid and invalid stores, and write batch counts and alerts."""
    job = orders.OrderIngest(args.output, args.threshold, args.keep_payloads)
    _run(job, args, _read_order_stream(spark, args))


@_command("--event-topic", *_LIVE_ARGS, "--stored-events", "--stored-counts")
def count_events(spark: SparkSession, args: Namespace) -> None:
    """Store event messages and maintain counts per user and event name."""
    job = EventCounter(args.output)
    job.adopt(
        stores.scan_events(spark, args.stored_events) if args.stored_events else None,
        (
            stores.scan_event_counts(spark, args.stored_counts)
            if args.stored_counts
            else None
        ),
    )
    job.run(_read_event_stream(spark, args), args.checkpoint, args.every)
    _save_if_requested(job, spark, args)


@_command("--requests", "--order-topic", *_RESUMABLE_ARGS, "--history", *_RESULT_ARGS)
def order_flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish and ingest new purchase requests, then update the product sales table."""
    history_df = stores.scan_purchases(spark, args.history) if args.history else None
    requests_df = _read_request_stream(spark, args)
    topic = _open_topic_from_args(args, args.order_topic)
    return flows.run_order_flow(
        requests_df, topic, args.output, args.checkpoint, history_df
    )


@_command("--requests", "--event-topic", *_RESUMABLE_ARGS, *_RESULT_ARGS)
def event_flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish new event requests, ingest them into the raw store and update the count table."""
    topic = _open_topic_from_args(args, args.event_topic)
    return flows.run_event_flow(
        _read_request_stream(spark, args), topic, args.output, args.checkpoint
    )


@_command(
    *_TOPIC_ARGS,
    *_RESUMABLE_ARGS,
    "--stored-events",
    "--history",
    *_DATABASE_ARGS,
    *_RESULT_ARGS,
)
def shop_flow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drain both topics and overwrite the SQL table of session landing products."""
    return flows.run_shop_flow(
        _read_event_stream(spark, args),
        _read_order_stream(spark, args),
        args.output,
        args.checkpoint,
        _database(args),
        stores.scan_events(spark, args.stored_events) if args.stored_events else None,
        stores.scan_purchases(spark, args.history) if args.history else None,
    )


@_command("view", "--order-topic", *_LIVE_ARGS)
def follow_orders(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a view of the order topic."""
    _run(
        _ORDER_STREAM_JOBS[args.view](args.output),
        args,
        _read_order_stream(spark, args),
    )


@_command("--store", "--order-topic", *_LIVE_ARGS)
def follow_product_sales(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update units sold per product, starting from the stored orders."""
    job = sales.LiveProductSales(args.output)
    job.adopt(stores.scan_purchases(spark, args.store))
    _run(job, args, _read_order_stream(spark, args))


@_command("--store", "--order-topic", *_LIVE_ARGS, "--k", "--seed")
def follow_segments(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update customer segments using a model trained once on the stored orders."""
    job = customers.LiveSegments(args.output, args.k, args.seed)
    job.adopt(stores.scan_purchases(spark, args.store))
    _run(job, args, _read_order_stream(spark, args))


@_command("--event-topic", *_LIVE_ARGS)
def follow_activity(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update user activity sessions."""
    _run(
        activity.LiveActivitySessions(args.output),
        args,
        _read_event_stream(spark, args),
    )


@_command(*_TOPIC_ARGS, *_LIVE_ARGS)
def match_baskets(spark: SparkSession, args: Namespace) -> None:
    """Join basket additions to the orders that follow within an hour."""
    _run(
        activity.BasketToOrder(args.output),
        args,
        _read_event_stream(spark, args),
        _read_order_stream(spark, args),
    )


@_command(*_TOPIC_ARGS, *_LIVE_ARGS)
def watch_topics(spark: SparkSession, args: Namespace) -> None:
    """Count unparseable, undated, late and future-dated messages per hour."""
    messages_df = with_topic_names(
        _read_event_stream(spark, args), _read_order_stream(spark, args)
    )
    _run(activity.LiveTopicHealth(args.output), args, messages_df)


@_command("--store", "--as-of", *_RESULT_ARGS)
def sales_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report best sellers, payment types, top and repeat customers, and the time range."""
    return reports.sales_report(stores.scan_purchases(spark, args.store), args.as_of)


@_command("--store", *_RESULT_ARGS)
def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the data for the best-seller and payment charts."""
    return reports.dashboard_chart_data(stores.scan_purchases(spark, args.store))


@_command("--store", "--pairs", *_RESULT_ARGS)
def bought_together(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the product pairs most often bought together."""
    top_pairs_df = baskets.top_product_pairs(
        stores.scan_purchases(spark, args.store), args.pairs
    )
    return baskets.label_product_pairs(top_pairs_df)


@_command("--store", "--k", "--seed", *_RESULT_ARGS)
def segments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Segment all customers by spending and number of orders."""
    features_df = finite_customer_features(stores.scan_purchases(spark, args.store))
    return customer_segments(features_df, args.k, args.seed)


@_command("--store", *_DATABASE_ARGS, *_RESULT_ARGS)
def export_product_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the SQL table product_sales and rank the best sellers from it."""
    return exports.export_product_sales(
        stores.scan_purchases(spark, args.store), _database(args)
    )


@_command("--store", *_DATABASE_ARGS, *_RESULT_ARGS)
def export_repeat_purchases(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the SQL table repeat_purchases and rank its products."""
    purchases_df = stores.scan_purchases(spark, args.store)
    return exports.export_repeat_purchases(purchases_df, _database(args))


@_command("--store", "--output", *_RESULT_ARGS)
def compact_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate replayed orders and rewrite the store to a new folder, partitioned by date."""
    return upkeep.compact_order_store(
        stores.scan_purchases(spark, args.store), args.output
    )


@_command("--events", "--store", "--counts", "--cutoff", "--output", *_RESULT_ARGS)
def purge_dormant(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the stores to a new folder, excluding users last active before the cutoff."""
    return retention.purge_dormant_accounts(
        stores.scan_events(spark, args.events),
        stores.scan_purchases(spark, args.store),
        stores.scan_event_counts(spark, args.counts),
        args.cutoff,
        args.output,
    )


@_command("name", "--data", *_RESULT_ARGS)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any named query on a shop's data folder."""
    return all_queries()[args.name](spark, args.data)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    args = build_parser().parse_args(argv)
    result_df = args.handler(build_session(f"tillroll {args.command}"), args)
    if result_df is None:
        return
    if args.save:
        files.write_new_folder(result_df, args.save)
    else:
        result_df.show(args.preview, truncate=False)
