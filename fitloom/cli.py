"""Command-line interface for running end-to-end jobs, or individual queries against a data directory."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom import plans, streaming
from fitloom.operators.learners import LEARNERS
from fitloom.plans.any_table import run_table_scoring, run_table_training
from fitloom.plans.bank.features import run_bank_features
from fitloom.plans.bank.training import (
    run_default_forest_mixed,
    run_default_forest_numeric,
    run_deposit_logistic,
)
from fitloom.plans.cards.fraud import run_fraud_forest
from fitloom.plans.cards.tuning import run_fraud_holdout, run_fraud_tuning
from fitloom.plans.results import JobResult
from fitloom.plans.shop.spend import run_spend_regression
from fitloom.session import build_session
from fitloom.sources.tables import Location, require_target_absent, write_table

JOBS = {
    "train": run_table_training,
    "score": run_table_scoring,
    "spend-regression": run_spend_regression,
    "fraud-tuning": run_fraud_tuning,
    "fraud-holdout": run_fraud_holdout,
    "fraud-forest": run_fraud_forest,
    "bank-features": run_bank_features,
    "deposit-logistic": run_deposit_logistic,
    "default-forest-mixed": run_default_forest_mixed,
    "default-forest-numeric": run_default_forest_numeric,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Jobs also print their report as JSON."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in find_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return

    func = find_queries()[options.pop("name")] if command == "query" else JOBS[command]
    if options.get("settings"):
        options["settings"] = {
            name: list(map(json.loads, values)) for name, *values in options["settings"]
        }
    locations = {role: _pop_location(options, role) for role in ("source", "target")}
    kwargs = {
        name: value
        for name, value in {**options, **locations}.items()
        if value is not None
    }
    if unsupported := kwargs.keys() - {"target", *inspect.signature(func).parameters}:
        parser.error(f"{func.__name__} takes no --{min(unsupported).replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitloom").setLevel(
        logging.INFO if command == "query" else logging.WARNING
    )
    try:
        _run(build_session(), func, kwargs)
    except FileExistsError as error:
        parser.exit(1, f"{parser.prog}: {error}, and is never overwritten\n")


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the public functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(func)
                has_query_params = list(signature.parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_query_params
                    and signature.return_annotation is DataFrame
                    and not name.startswith("_")
                ):
                    queries[name] = func
    return dict(sorted(queries.items()))


def _run(
    spark: SparkSession,
    func: Callable[..., DataFrame | JobResult],
    kwargs: dict[str, object],
) -> None:
    """Run a job or query. If a target is given and ``func`` has no ``target`` parameter, write its output here."""
    target = (
        None
        if "target" in inspect.signature(func).parameters
        else kwargs.pop("target", None)
    )
    if target:
        require_target_absent(spark, target)
    result = func(spark, **kwargs)
    df = result.rows if isinstance(result, JobResult) else result
    (write_table(df, target) if target else df).show()
    if isinstance(result, JobResult):
        print(json.dumps(result.report))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command = commands.add_parser(
            name,
            help=_get_doc_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        _add_location_args(command, "source", required=True)
        _add_location_args(
            command, "target", required="target" in inspect.signature(job).parameters
        )

    train = commands.choices["train"].add_argument_group("training")
    train.add_argument(
        "--label", required=True, metavar="COLUMN", help="column to predict"
    )
    train.add_argument("--learner", required=True, choices=LEARNERS)
    train.add_argument(
        "--drop", nargs="+", metavar="COLUMN", help="columns to keep out of the model"
    )
    train.add_argument(
        "--key", metavar="COLUMN", help="column that names a row and decides its side"
    )
    train.add_argument(
        "--set",
        dest="settings",
        nargs="+",
        action="append",
        metavar=("NAME", "VALUE"),
        help="a setting of the learner and its value, or several values to choose from by cross-validation",
    )
    train.add_argument(
        "--folds", type=int, help="folds of the cross-validation; default: 2"
    )
    train.add_argument(
        "--max-classes",
        type=int,
        metavar="COUNT",
        help="most values of the label; default: 100",
    )
    train.add_argument(
        "--test-share",
        type=float,
        metavar="SHARE",
        help="share of rows held out; default: 0.3",
    )
    train.add_argument("--seed", type=int, help="seed of the split; default: 1")
    train.add_argument(
        "--model-path", metavar="PATH", help="where to save the fitted pipeline"
    )

    score = commands.choices["score"].add_argument_group("scoring")
    score.add_argument(
        "--model-path",
        required=True,
        metavar="PATH",
        help="pipeline saved by the train command",
    )
    score.add_argument(
        "--key", required=True, metavar="COLUMN", help="column that names a row"
    )

    query = commands.add_parser(
        "query", help="Run a query on the tables of a data folder."
    )
    query.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        metavar="PATH",
        help="folder of <table>.parquet",
    )
    query.add_argument(
        "--state-dir",
        metavar="PATH",
        help="where a stream, merge or search keeps its progress",
    )
    query.add_argument(
        "--model-path",
        metavar="PATH",
        help="where a query saves the model that it trains",
    )
    query.add_argument(
        "--quarantine",
        type=Location,
        metavar="PATH",
        help="where a load puts rejected lines",
    )
    _add_location_args(query, "target", required=False)

    commands.add_parser("list", help="List the queries.")
    return parser


def _add_location_args(
    parser: argparse.ArgumentParser, role: str, required: bool
) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        f"--{role}",
        dest=f"{role}_path",
        metavar="PATH",
        help="path, URI or a connector's table",
    )
    group.add_argument(
        f"--{role}-table", metavar="NAME", help="table in the session's catalog"
    )
    parser.add_argument(
        f"--{role}-format", default="parquet", metavar="FORMAT", help="default: parquet"
    )
    parser.add_argument(
        f"--{role}-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
    )


def _pop_location(options: dict, role: str) -> Location | None:
    suffixes = ("path", "table", "format", "option")
    path, table, data_format, option_pairs = (
        options.pop(f"{role}_{suffix}", None) for suffix in suffixes
    )
    return (
        Location(path, data_format, dict(option_pairs), table)
        if path or table
        else None
    )


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
