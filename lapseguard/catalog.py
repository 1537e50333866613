"""Registry of jobs and reports: the public functions in the modules below that take a source."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "reminders.queries",
    "reminders.previews",
    "reminders.history",
    "reminders.settling",
    "reminders.exports",
    "reminders.dispatch",
    "migration.queries",
    "migration.versions",
    "reports.escalation",
    "reports.coverage",
    "reports.certificates",
    "reports.compliance",
    "reports.delivery",
    "reports.addresses",
    "reports.records",
    "logs.events",
    "logs.templates",
    "matching.projects",
    "matching.identities",
    "matching.linkage",
    "learning.lapse_risk",
    "learning.review_time",
    "learning.delivery_risk",
    "streaming.reminders",
    "streaming.delivery",
    "streaming.bursts",
    "streaming.submissions",
    "steps.escalation",
    "steps.certificates",
    "steps.wording",
    "steps.migration",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. Each takes a session and the input location first."""
    queries = {}
    for module in (import_module(f"{__package__}.{name}") for name in _QUERY_MODULES):
        for name, member in vars(module).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if (
                is_local_function
                and not name.startswith("_")
                and _has_query_signature(member)
            ):
                queries[name] = member
    return queries


def _has_query_signature(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
