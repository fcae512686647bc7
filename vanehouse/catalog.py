"""All queries by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from vanehouse.analytics import queries as analytics
from vanehouse.models import queries as models
from vanehouse.monitoring import queries as monitoring
from vanehouse.plans import queries as plans
from vanehouse.sources import queries as sources
from vanehouse.streaming import queries as streaming

Query = Callable[..., DataFrame]
"""Takes a session and a folder, and may have further parameters with defaults."""

_PARSERS = {str: str, date: date.fromisoformat, datetime: datetime.fromisoformat}


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and "data_dir" in inspect.signature(member).parameters
    )


QUERIES: dict[str, Query] = {
    name: member
    for module in (sources, plans, monitoring, analytics, models, streaming)
    for name, member in vars(module).items()
    if _is_query(member) and not name.startswith("_")
}


def summary(function: Callable) -> str:
    """What a function does: the first line of its docstring."""
    return inspect.getdoc(function).splitlines()[0]


def parameters(query: Query) -> dict[str, inspect.Parameter]:
    """What can be chosen for a query besides its session and its folder."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def parse_arguments(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Turn texts such as ``first=2025-01-25`` into keyword arguments for a query."""
    known, arguments = parameters(query), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in known:
            raise ValueError(
                f"{query.__name__} takes {', '.join(known) or 'nothing'}, not {name}"
            )
        arguments[name] = _PARSERS[known[name].annotation](text)
    return arguments
