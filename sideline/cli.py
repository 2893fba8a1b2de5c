"""The command line: one subcommand per job. Arguments can also be read from ``@file``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sideline.injuries import (
    CORE_INPUTS,
    INGEST_SCHEMA,
    UNIT_COLUMNS,
    UNITS,
    build_training_examples,
)
from sideline.jobs.dashboard import publish_dashboard
from sideline.jobs.explore import explore_files
from sideline.jobs.ingest import ingest_dataset
from sideline.jobs.scoring import score_table
from sideline.jobs.training import challenge, train_from_files
from sideline.ml.predictor import InjuryPredictor
from sideline.ml.store import load_model
from sideline.plans.catalog import discover_queries
from sideline.runtime import build_session
from sideline.sources.csv_checks import DatasetError
from sideline.sources.csv_files import read_csv
from sideline.sources.filesystem import FileSystem
from sideline.sources.versions import Version, VersionedFolder, publish_table
from sideline.streaming.delivery import run_available_now, start
from sideline.streaming.ingest import ingest_csv_stream


def _clean(options: argparse.Namespace) -> None:
    """Load CSV files into one clean table, with a quarantine for what cannot be loaded."""
    loaded = ingest_dataset(
        build_session(),
        options.dataset,
        options.output,
        options.units,
        convert=options.convert,
        required_numbers=options.require,
    )
    _print_published_version(loaded)


def _watch(options: argparse.Namespace) -> None:
    """Clean injury files as they arrive in a folder, taking each in once."""
    spark = build_session()
    writer = ingest_csv_stream(
        spark, options.dataset, options.output, INGEST_SCHEMA, UNIT_COLUMNS
    )
    if options.once:
        run_available_now(spark, writer)
    else:
        start(spark, writer.trigger(processingTime=options.every)).awaitTermination()


def _explore(options: argparse.Namespace) -> None:
    """Report the size, gaps, duplicates, distributions and correlations of CSV files."""
    report = explore_files(
        build_session(), options.dataset, options.output, options.units, options.ids
    )
    report.table("shape").show()
    _print_published_version(report)


def _train(options: argparse.Namespace) -> None:
    """Train the predictor on CSV files and store it with its holdout metrics."""
    factors = _read(options.risk_factors) if options.risk_factors else None
    trained = train_from_files(build_session(), options.dataset, options.model, factors)
    trained.table("metrics").show()
    _print_published_version(trained)


def _retrain(options: argparse.Namespace) -> None:
    """Train a candidate and put it into use only if it beats the model in use."""
    in_use = load_model(build_session(), options.model)
    trainer = InjuryPredictor(options.inputs, getattr(in_use, "risk_index", None))
    outcome = challenge(
        trainer,
        build_training_examples(_read(options.dataset), trainer.inputs),
        options.model,
    )
    outcome.table("comparison").show()
    _print_published_version(outcome)


def _score(options: argparse.Namespace) -> None:
    """Score a table of cases with the model in use."""
    model = load_model(build_session(), options.model)
    _print_published_version(score_table(model, _read(options.dataset), options.output))


def _dashboard(options: argparse.Namespace) -> None:
    """Rebuild the dashboard's KPI documents and its table of cleaned records."""
    _print_published_version(publish_dashboard(_read(options.dataset), options.output))


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables, and show or store its result."""
    result = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result = publish_table(result, options.output, options.name)
    result.show()


def _queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _read(path: str) -> DataFrame:
    """The records that ``clean`` or ``watch`` published, a ``.parquet`` table, or CSV files."""
    spark = build_session()
    published = VersionedFolder(spark, path).latest()
    if "records" in published.parts:
        return published.table("records")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(FileSystem(spark).resolve(path))
    return read_csv(spark, path)


def _print_published_version(version: Version) -> None:
    print(
        f"Published version {version.number} of {version.root}: {', '.join(sorted(version.parts))}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sideline", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "dataset": "a file, folder or pattern to read",
        "output": "the folder to publish to",
        "model": "the model folder",
    }

    def command(
        run: Callable[[argparse.Namespace], None], *arguments: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in arguments:
            added.add_argument(name, help=paths[name])
        return added

    units = {
        "nargs": "*",
        "default": UNITS,
        "help": "units that mark a text column as numeric",
    }
    clean = command(_clean, "dataset", "output")
    clean.add_argument("--units", **units)
    clean.add_argument(
        "--convert", nargs="+", default=(), help="columns to make numeric in any case"
    )
    clean.add_argument(
        "--require", nargs="+", default=(), help="columns that must hold numbers"
    )
    watch = command(_watch, "dataset", "output")
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    watch.add_argument(
        "--once", action="store_true", help="take in what has arrived, then stop"
    )
    explore = command(_explore, "dataset", "output")
    explore.add_argument("--units", **units)
    explore.add_argument(
        "--ids", nargs="+", default=(), help="key columns to leave out of charts"
    )
    train = command(_train, "dataset", "model")
    train.add_argument(
        "--risk-factors", help="a table of term and factor for the risk index"
    )
    retrain = command(_retrain, "dataset", "model")
    retrain.add_argument(
        "--inputs", nargs="+", default=CORE_INPUTS, help="columns to learn from"
    )
    command(_score, "dataset", "model", "output")
    command(_dashboard, "dataset", "output")
    query = command(_query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command queries",
    )
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.add_argument("--output", help=paths["output"])
    command(_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A missing path or an unusable dataset ends it with a short message."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except (FileNotFoundError, DatasetError) as error:
        raise SystemExit(f"sideline: {error}") from error
