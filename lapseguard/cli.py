"""Command-line interface: one subcommand per query, with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from lapseguard.catalog import discover_queries
from lapseguard.plans.context import RunContext
from lapseguard.plans.migration import OFFICE_PLAN, RELOAD_PLAN, TRACKING_PLAN
from lapseguard.plans.rules import (
    CERTIFICATES,
    DAILY_RULES,
    CertificateRule,
    EscalationTier,
)
from lapseguard.session import build_session
from lapseguard.sources.readers import open_source
from lapseguard.streaming.running import Pace

_PLANS = {"office": OFFICE_PLAN, "tracking": TRACKING_PLAN, "reload": RELOAD_PLAN}


def _choice_option(choices: dict, **kwargs) -> dict:
    """Build an argparse option spec that maps each name to its value in `choices`."""

    def parse_choice(name: str):
        if name not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return choices[name]

    return {"type": parse_choice, "metavar": "{" + ",".join(choices) + "}", **kwargs}


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}

# Keyed by the name of the query parameter or config field that the option sets.
_OPTIONS = {
    "source": {"help": "the input tables: a folder, catalog:NAMESPACE or a jdbc: URL"},
    "output": {"help": "the folder for the outbox, the run log and the changed tables"},
    "legacy": {"help": "the legacy tables, if they are not with the other input"},
    "export": {
        "help": "a later export of the live tables (default: the source's *_later tables)"
    },
    "exported_on": _DATE_OPTION | {"help": "the date of the export"},
    "as_of": _DATE_OPTION | {"help": "the run date (default: today)"},
    "run_no": {
        "type": int,
        "help": "2, 3, ... for further runs on one date; a retry keeps it",
    },
    "user": {"help": "the author of new rows (default: the login)"},
    "sender": {"help": "the address that messages come from"},
    "copy_to": {"nargs": "*", "help": "addresses that get a copy of every notice"},
    "monitors": {"nargs": "+", "help": "addresses that get the heartbeats"},
    "rules": _choice_option({rule.name: rule for rule in DAILY_RULES}, nargs="+"),
    "horizon": {"type": int, "help": "how many days before expiry something is due"},
    "certificates": _choice_option(
        {cert.name: cert for cert in CERTIFICATES}, nargs="+"
    ),
    "subject": {"help": "the subject template"},
    "body": {"help": "the body template"},
    "distinct_recipients": _BOOLEAN_OPTION | {"help": "name each contact once"},
    "case_blind": _BOOLEAN_OPTION | {"help": "ignore case and trailing spaces"},
    "await_receipts": _BOOLEAN_OPTION
    | {"help": "change no table until the run is settled"},
    "advance": {
        "choices": ["eligible", "delivered"],
        "help": "which submissions a delivery moves",
    },
    "last_day": _DATE_OPTION | {"help": "the last run date to make up"},
    "days_per_step": {
        "type": int,
        "help": "how many days are made up with one table rewrite",
    },
    "receipts_table": {"help": "the input table that holds the relay's receipts"},
    "run_dates": _DATE_OPTION | {"nargs": "+"},
    "sql": {
        "help": "the query, with tables written as {name} and the last due date as $cutoff"
    },
    "plan": _choice_option(_PLANS),
    "enforce_keys": _BOOLEAN_OPTION | {"help": "publish only if every key holds"},
    "learn_before": _DATE_OPTION
    | {"help": "the first day that is scored and not learned from"},
    "min_lines": {"type": int, "help": "how many lines a log template needs"},
    "files_per_batch": {"type": int},
    "poll_every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
}

# A parameter whose default is an instance of one of these classes is configured field by field.
_CONFIG_CLASSES = (RunContext, EscalationTier, CertificateRule, Pace)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Its namespace holds `query` and only the query options that were passed."""
    parser = argparse.ArgumentParser(prog="lapseguard")
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in discover_queries().items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(query=query)
        parameters = inspect.signature(query).parameters.values()
        required_options = {
            "output",
            *(p.name for p in parameters if p.default is p.empty),
        }
        for option in _get_query_options(query):
            flag = f"--{option.replace('_', '-')}"
            required = option in required_options
            subparser.add_argument(flag, required=required, **_OPTIONS[option])
        subparser.add_argument(
            "--save",
            nargs=2,
            default=None,
            metavar=("LOCATION", "TABLE"),
            help="write the result as a new table in a folder, catalog or database",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def build_query_kwargs(query: Callable, args: dict) -> dict:
    """Build the query's kwargs from parsed arguments. `run` defaults to a fresh `RunContext`."""
    args = args | {
        name: tuple(value) for name, value in args.items() if isinstance(value, list)
    }
    kwargs = {}
    for name, parameter in inspect.signature(query).parameters.items():
        config = RunContext() if name == "run" else parameter.default
        if isinstance(config, _CONFIG_CLASSES):
            overridden_fields = args.keys() & {field.name for field in fields(config)}
            kwargs[name] = replace(
                config, **{field: args[field] for field in overridden_fields}
            )
        elif name in args:
            kwargs[name] = args[name]
    return kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. On failure, the process exits with a traceback and a non-zero status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    result_df = options.query(spark, **build_query_kwargs(options.query, vars(options)))
    if options.save:
        location, table = options.save
        target = open_source(spark, location)
        target.create(table, result_df)
        result_df = target.load(table)
    if options.show:
        result_df.show(options.show, truncate=60)


def _get_query_options(query: Callable) -> list[str]:
    names = set()
    for name, parameter in inspect.signature(query).parameters.items():
        is_config = isinstance(parameter.default, _CONFIG_CLASSES)
        names |= (
            {field.name for field in fields(parameter.default)} if is_config else {name}
        )
    return [name for name in _OPTIONS if name in names]
