from datetime import date

import pytest

from lapseguard.catalog import discover_queries
from lapseguard.cli import build_query_kwargs, build_parser, main
from lapseguard.plans.migration import OFFICE_PLAN
from lapseguard.sources.readers import scan_table
from lapseguard.sources.workspace import Workspace
from tests.building import make_investigator, receipt
from tests.comparing import values


def parse_query_arguments(command):
    options = build_parser().parse_args(command.split())
    return build_query_kwargs(options.query, vars(options))


def test_every_query_has_a_command_with_help(capsys):
    parser = build_parser()
    for name in discover_queries():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--source" in capsys.readouterr().out
    assert "daily_reminder_run" in parser.format_help()


def test_run_defaults_to_today_and_current_user():
    kwargs = parse_query_arguments(
        "legacy_migration --source a --output b --plan office --no-enforce-keys"
    )
    assert (kwargs["run"].as_of, kwargs["run"].user) == (date.today(), None)
    assert (kwargs["plan"], kwargs["enforce_keys"]) == (OFFICE_PLAN, False)


@pytest.mark.parametrize(
    "command",
    [
        "daily_reminder_run --source a",
        "daily_reminder_run --source a --output b --rules weekly",
    ],
)
def test_rejects_missing_or_invalid_options(command):
    with pytest.raises(SystemExit, match="2"):
        parse_query_arguments(command)


def test_options_are_passed_to_job(spark, tables, output, tmp_path):
    source = tables(
        investigators=[make_investigator(1, "One", "i1@example.org", apl=50, gcp=50)]
    )
    options = (
        "--as-of 2025-01-06 --horizon 45 --certificates GCP --copy-to --subject {days}"
    )
    path_args = [
        "--source",
        source,
        "--output",
        output,
        "--save",
        str(tmp_path),
        "result",
    ]
    main(["certificate_reminders", *path_args, *options.split()])
    result = values(
        scan_table(spark, str(tmp_path), "result"), "cert", "recipients", "subject"
    )
    assert result == [("GCP", "i1@example.org", "45")]


def test_run_can_be_queued_and_reconciled_later(spark, tables, output):
    source = tables(
        investigators=[make_investigator(1, "One", "i1@example.org", apl=20)]
    )
    common_args = [
        "--source",
        source,
        "--output",
        output,
        "--as-of=2025-01-01",
        "--rules",
        "cert_first",
    ]
    main(["daily_reminder_run", "--await-receipts", *common_args])
    (queued,) = Workspace(spark, source, output).outbox.read().collect()
    tables(receipts=[receipt(queued.message_id, True)])
    main(["settle_reminder_run", "--receipts-table", "receipts", *common_args])
    assert values(
        Workspace(spark, source, output).table("investigators"), "apl_60_day_sent"
    ) == [1]
