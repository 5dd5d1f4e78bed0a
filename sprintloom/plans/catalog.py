"""Discovery of the named queries and of the reference SQL that defines their results independently of Spark."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from sprintloom.plans import (
    corpus,
    features,
    files,
    followups,
    kpis,
    models,
    snapshots,
    sprints,
    streams,
    tags,
    terms,
    work_items,
    workload,
)

_EFFORT_QUERY_MODULES = (snapshots, workload, tags, sprints, work_items, kpis)
_TEXT_QUERY_MODULES = (corpus, terms, features, models, followups)
QUERY_MODULES = (files, *_EFFORT_QUERY_MODULES, *_TEXT_QUERY_MODULES, streams)

Query = Callable[..., DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module`, keyed by name."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    return {
        name: query
        for name, query in functions.items()
        if query.__module__ == module.__name__ and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def load_sql_definitions() -> dict[str, str]:
    """Return a complete DuckDB statement over the input tables for each query that has a SQL definition.

    `sql/<name>.sql` is a deliberately naive reference implementation that enumerates every day or pair. A
    `-- uses: a, b` line declares the files it depends on, which are included as common table expressions.
    """
    sql_files = (resources.files(__package__) / "sql").iterdir()
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }

    def resolve_cte_order(name: str) -> list[str]:
        dependencies = re.findall(
            r"\w+",
            "".join(re.findall(r"^-- uses:(.*)", sql_by_name[name], re.MULTILINE)),
        )
        return [
            *(
                cte
                for dependency in dependencies
                for cte in resolve_cte_order(dependency)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_cte_order(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {
        name: build_statement(name) for name in get_all_queries() if name in sql_by_name
    }
