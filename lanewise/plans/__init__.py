"""Predefined queries over a data folder, each a function taking (`spark`, `data`).

Queries that write tables also accept an `output` folder, which defaults to scratch space kept for
the lifetime of the application. Where the result can be expressed in SQL, a reference definition is
stored next to the query; the tests run it in DuckDB and compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lanewise.plans import ingest, models, network, quality, reports, streams, traffic

QUERY_MODULES = (reports, ingest, streams, models, traffic, quality, network)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
