"""Command-line interface to run a batch job, query, merge or stream, or show a stored table."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from aislerank.incremental import catalog, daily_popularity, latest_interactions
from aislerank.jobs import audits, backtests, dumps, popularity, serving, training
from aislerank.jobs import preparation as preparation_jobs
from aislerank.plans import (
    behaviour,
    evaluation,
    experiments,
    preparation,
    profiling,
    recommendations,
)
from aislerank.plans.inputs import ShopExport
from aislerank.session import build_session
from aislerank.sources.files import Journal
from aislerank.sources.releases import resolve_published_dir, publishing
from aislerank.sources.schemas import (
    CLICKSTREAM,
    INTERACTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    SHOP_EVENTS,
)
from aislerank.sources.table_sets import TableSet
from aislerank.sources.tables import read_table
from aislerank.streaming.batches import read_landing_stream
from aislerank.streaming.behaviour import (
    stream_abandoned_carts,
    stream_inactivity_alerts,
    stream_visitor_sessions,
)
from aislerank.streaming.ingestion import stream_ingest_shop_events
from aislerank.streaming.popularity import stream_popularity, stream_trending_products
from aislerank.streaming.recommendations import (
    stream_model_updates,
    stream_recommendations,
)


def _entry_points(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the modules whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = _entry_points(
    preparation_jobs, audits, popularity, training, serving, dumps, backtests
)
QUERIES = _entry_points(
    preparation, profiling, behaviour, recommendations, evaluation, experiments
)

# Merge name -> (merge function, input table spec).
MERGES = {
    "latest_interactions": (latest_interactions.merge_interactions, INTERACTIONS),
    "daily_popularity": (daily_popularity.add_interactions, INTERACTIONS),
    "catalog": (catalog.merge_feed, PRODUCT_FEED),
}

# Stream name -> (stream function, landing table spec, *static ``ShopExport`` attributes it requires).
STREAMS = {
    "popularity": (stream_popularity, INTERACTIONS),
    "trending_products": (stream_trending_products, INTERACTIONS),
    "ingest_shop_events": (stream_ingest_shop_events, SHOP_EVENTS),
    "visitor_sessions": (stream_visitor_sessions, CLICKSTREAM),
    "abandoned_carts": (stream_abandoned_carts, INTERACTIONS),
    "inactivity_alerts": (stream_inactivity_alerts, INTERACTIONS),
    "recommendations": (
        stream_recommendations,
        INTERACTIONS,
        "user_vectors",
        "catalog_vectors",
    ),
    "model_updates": (
        stream_model_updates,
        INTERACTIONS,
        "model",
        "raw_users",
        "raw_products",
        "profile",
    ),
}

# A job or query exposes only the options that match its parameter names.
_OPTIONS = {
    "model_dir": {
        "help": "the output folder of a training job, or a folder of factor tables"
    },
    "store_dir": {
        "help": "the output folder of serve_from_store or of a training job",
        "required": True,
    },
    "prepared_dir": {"help": "the output folder of prepare_dataset", "required": True},
    "catalog_dir": {
        "help": "the output folder of the catalog merge or of ingest_product_feed"
    },
    "popularity_dir": {
        "help": "an output folder with a popularity ranking, to use instead of the log"
    },
    "params": {
        "type": json.loads,
        "help": 'changes to the ranker\'s parameters as JSON, e.g. {"epochs": 5}',
    },
    "grid": {
        "type": json.loads,
        "help": 'the values to try as JSON, e.g. {"loss": ["warp", "bpr"]}',
    },
    "epochs": {"type": int, "help": "how many further epochs to train"},
    "n": {"type": int, "help": "how many products to keep or to list"},
    "tie_credit": {
        "type": float,
        "help": "the share of a win that a tie earns, e.g. 0.5",
    },
    "table": {"help": "the name of the table in the input folder"},
    "user_ids": {"nargs": "+", "help": "the users to show"},
}


def _call_entry_point(
    spark: SparkSession, args: Namespace, *output_dirs: str
) -> DataFrame:
    options = {
        name: getattr(args, name)
        for name in _OPTIONS
        if getattr(args, name, None) is not None
    }
    if "params" in options:
        options["params"] = replace(
            inspect.signature(args.function).parameters["params"].default, **args.params
        )
    return args.function(
        spark, resolve_published_dir(spark, args.input), *output_dirs, **options
    )


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    return _call_entry_point(spark, args, args.output)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    result = _call_entry_point(spark, args)
    if args.output is None:
        return result
    with publishing(spark, args.output) as release:
        return release.write(args.name, result)


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    merge, spec = MERGES[args.name]
    tables = TableSet(spark, args.output)
    if merge is catalog.merge_feed and catalog.CATALOG not in tables:
        catalog.initialize_catalog(tables, read_table(spark, args.input, PRODUCTS))
    merge(tables, read_table(spark, args.input, spec))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job, spec, *static_inputs = STREAMS[args.name]
    shop = ShopExport(spark, args.data_dir, args.model_dir) if static_inputs else None
    input_stream = read_landing_stream(spark, args.input, spec, args.files_per_batch)
    writer = job(
        input_stream, args.output, *(getattr(shop, name) for name in static_inputs)
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _stored_table(spark: SparkSession, args: Namespace) -> DataFrame:
    if "tables" in (Journal(spark, args.folder).last() or {}):
        return TableSet(spark, args.folder).read(args.name)
    return read_table(spark, resolve_published_dir(spark, args.folder), args.name)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    for path in Journal(spark, args.folder).superseded():
        print(f"{args.folder}/{path}")


def build_parser() -> ArgumentParser:
    """Build a parser with a subcommand per job, query, merge and stream, using their docstrings as help text."""
    parser = ArgumentParser(prog="aislerank", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_commands(
        kind: str, summary: str, run: Callable, functions: dict[str, Callable]
    ) -> dict[str, ArgumentParser]:
        group = subparsers.add_parser(kind, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        parsers = {}
        for name, function in functions.items():
            description = inspect.getdoc(function).replace("``", "")
            help_text = description.splitlines()[0].replace("%", "%%")
            parsers[name] = command = group.add_parser(
                name, help=help_text, description=description
            )
            command.set_defaults(run=run, name=name, function=function)
            command.add_argument("input", help="the folder to read")
            command.add_argument(
                "output",
                nargs="?" if kind == "query" else None,
                help="the folder to write",
            )
            for option in sorted(
                _OPTIONS.keys() & inspect.signature(function).parameters.keys()
            ):
                command.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
        return parsers

    add_commands("job", "run a batch job and publish its outputs", _run_job, JOBS)
    add_commands(
        "query", "run a query and show or publish its result", _run_query, QUERIES
    )
    add_commands(
        "merge",
        "merge a delivery into stored tables",
        _run_merge,
        {name: job[0] for name, job in MERGES.items()},
    )
    streams = {name: job[0] for name, job in STREAMS.items()}
    for name, command in add_commands(
        "stream", "keep tables current from landing files", _run_stream, streams
    ).items():
        command.add_argument(
            "--every",
            help="keep running, e.g. every '1 minute'; by default, stop when up to date",
        )
        command.add_argument("--files-per-batch", type=int, default=1000)
        if STREAMS[name][2:]:
            command.add_argument(
                "--data-dir",
                required=True,
                help="the folder of the user and product exports",
            )
            command.add_argument("--model-dir", **_OPTIONS["model_dir"])

    show_parser = subparsers.add_parser("show", help="show a table of an output folder")
    show_parser.set_defaults(run=_stored_table)
    show_parser.add_argument("folder")
    show_parser.add_argument("name")

    superseded_parser = subparsers.add_parser(
        "superseded", help="list what an output folder holds only for earlier readers"
    )
    superseded_parser.set_defaults(run=_list_superseded)
    superseded_parser.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aislerank").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(spark or build_session(args.master, spark_conf), args)
    if result is not None:
        result.show(args.rows, truncate=40)
