"""Find the ready-made queries, for the command line and for ``docs/queries.md``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from eventweir.queries import (
    backfills,
    copies,
    definitions,
    event_schemas,
    invoices,
    message_log,
    normalization,
    refused_rows,
    routing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_ANALYSIS_MODULES = (
    message_log,
    normalization,
    routing,
    event_schemas,
    definitions,
    copies,
)
_LOAD_MODULES = (backfills, refused_rows, invoices, streams)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by ``module.function`` name, e.g. ``routing.route_events``."""
    return {
        name: query
        for module in (*_ANALYSIS_MODULES, *_LOAD_MODULES)
        for name, query in _discover_queries(module).items()
    }


def render_overview() -> str:
    """Render a Markdown overview of all queries from their docstring summaries."""
    sections = [
        "# Ready-made queries",
        "Run one with `eventweir report NAME --tables FOLDER`.",
    ]
    for module in (*_ANALYSIS_MODULES, *_LOAD_MODULES):
        sections.append(f"## {_get_docstring_summary(module).rstrip('.')}")
        sections.append(
            "\n".join(
                f"- `{name}`: {_get_docstring_summary(query)}"
                for name, query in _discover_queries(module).items()
            )
        )
    return "\n\n".join(sections)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    module_name = module.__name__.rpartition(".")[2]
    module_functions = [
        f
        for f in vars(module).values()
        if inspect.isfunction(f) and f.__module__ == module.__name__
    ]
    return {f"{module_name}.{f.__name__}": f for f in module_functions if _is_query(f)}


def _is_query(function: Callable) -> bool:
    """Return whether a function is public, takes ``data_dir`` and returns a DataFrame."""
    signature = inspect.signature(function)
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and "data_dir" in signature.parameters
        and signature.return_annotation is DataFrame
    )


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
