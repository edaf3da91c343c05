"""Run a job or a ready-made query from the command line, or through ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from nextshelf import plans
from nextshelf.jobs import (
    arms,
    candidates,
    configured,
    linear,
    lookalikes,
    rankers,
    sample_files,
)
from nextshelf.session import build_session

JOBS: dict[str, Callable] = {
    "item-cf": candidates.run_item_cf,
    "basket-rules": candidates.run_basket_rules,
    "item2vec-neighbours": candidates.run_item2vec_neighbours,
    "item2vec": candidates.run_item2vec_training,
    "i2i-evaluation": candidates.run_i2i_evaluation,
    "neighbour-search": lookalikes.run_neighbour_search,
    "neighbour-index": lookalikes.run_index_build,
    "neighbour-lookup": lookalikes.run_index_lookup,
    "sample-export": sample_files.run_sample_export,
    "logistic-regression": linear.run_logistic_regression,
    "factorization-machine": linear.run_factorization_machine,
    "pointwise-ranker": rankers.run_pointwise_ranker,
    "listwise-ranker": rankers.run_listwise_ranker,
    "configured-ranker": configured.run_from_settings_file,
    "daily-update": configured.run_daily_update,
    "export-ranker": rankers.run_ranker_export,
    "score-requests": rankers.run_request_scoring,
    "arm-merge": arms.run_arm_merge,
    "policy-replay": arms.run_policy_replay,
}


def discover_queries() -> dict[str, Callable]:
    """Map names to the query functions in ``nextshelf.plans``, which require only ``spark`` and ``data_dir``."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = map(importlib.import_module, module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ != f"{plans.__name__}.inputs"
        and not name.startswith("_")
        and _required_params(function) == ["spark", "data_dir"]
    }


def _required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nextshelf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, the first rows are shown",
    )

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            job_parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    str if parameter.annotation in ("str", "str | None") else json.loads
                ),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {json.dumps(parameter.default)}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Options map to job parameters, and non-string values are parsed as JSON."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("nextshelf").setLevel(logging.INFO)
    spark = build_session(f"nextshelf {arguments.get('name', command)}")
    if command == "query":
        result = discover_queries()[arguments["name"]](spark, arguments["data_dir"])
        if arguments["output"]:
            result.write.parquet(arguments["output"])
            return
    else:
        result = JOBS[command](spark, **arguments)
    if isinstance(result, DataFrame):
        result.show(truncate=60)
