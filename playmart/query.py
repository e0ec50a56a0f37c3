"""Run one ready-made query on a folder of Parquet tables, or list them all."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics
from playmart.graph import queries as graph
from playmart.incremental import queries as incremental
from playmart.learning import queries as learning
from playmart.maintenance import queries as maintenance
from playmart.plans import queries as plans
from playmart.plans import steps
from playmart.quality import queries as quality
from playmart.session import build_session
from playmart.sources import queries as sources
from playmart.streaming import queries as streaming

_MODULES = (
    plans,
    incremental,
    streaming,
    maintenance,
    quality,
    analytics,
    graph,
    learning,
    sources,
    steps,
)


def discover_queries(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``modules`` that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _MODULES,
    program: str = "python -m playmart.query",
) -> None:
    queries = discover_queries(modules)
    parser = argparse.ArgumentParser(program, description=__doc__)
    parser.add_argument(
        "name", nargs="?", choices=queries, metavar="name", help="the query"
    )
    parser.add_argument("--data", default=".", help="the folder of Parquet tables")
    parser.add_argument("--out", help="write the result to this new folder, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    if args.name is None:
        for name, query in queries.items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return
    result = queries[args.name](build_session(args.master), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
