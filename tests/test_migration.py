from dataclasses import replace
from datetime import date, datetime

import pytest

from lapseguard.migration import queries
from lapseguard.migration.jobs import KeyViolationError, migrate
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.migration import OFFICE_PLAN, RELOAD_PLAN, ForeignKey
from lapseguard.schemas import TABLES
from lapseguard.sources.readers import open_source, scan_table
from lapseguard.sources.snapshots import Snapshots
from lapseguard.sources.workspace import Workspace
from lapseguard.statements import sql_statements
from tests.building import contact, submission, make_table_df
from tests.comparing import assert_matches_sql, to_row_multiset, values
from tests.faults import stopping

APPROVAL = {
    "project": "A",
    "regbody": "R1",
    "expirydate": date(2025, 3, 1),
    "expirystatus": "OK",
}
VALID_TABLES = {
    "projects": [{"project": "A"}, {"project": "B"}],
    "regbodies": [{"regbody": "R1"}, {"regbody": "R2"}],
    "emails": [{"emailaddress": "a@example.org"}, {"emailaddress": "b@example.org"}],
    "projectemails": [contact("A", "a@example.org"), contact("B", None)],
    "projectbodies": [APPROVAL, APPROVAL],
}


@pytest.fixture
def reopen(spark, output):
    """Return a factory that opens the test workspace from its output path, with no source tables."""
    return lambda: Workspace(spark, {}, output)


def test_office_plan_keeps_truncates_or_reloads_every_table(
    spark, tables, output, reopen
):
    current_tables = {
        name: make_table_df(spark, name, [{}]) if name in TABLES else spark.range(1)
        for name in OFFICE_PLAN.actions
    }
    legacy_source = open_source(spark, tables(**VALID_TABLES))
    report_df = migrate(
        legacy_source,
        Workspace(spark, current_tables, output),
        OFFICE_PLAN,
        EXAMPLE_RUN,
    ).report()

    assert to_row_multiset(report_df.drop("table_name")) == {
        ("keep", 1, 0, True): 5,
        ("empty", 0, 0, True): 15,
        ("reload", 2, 0, True): 5,
    }
    published_tables = reopen().tables(OFFICE_PLAN.actions)
    assert all(
        published_tables[name].dtypes == current_tables[name].dtypes
        for name in OFFICE_PLAN.empty
    )
    assert (
        values(published_tables["projects"], "regulatory_binder_status")
        == ["Does not Exist"] * 2
    )
    steps = values(reopen().run_log.read(), "n", "detail")
    assert steps[25:] == [(26, "check keys"), (27, "publish")]


@pytest.mark.parametrize(
    ("dirt", "violation"),
    [
        (
            {"projectbodies": [APPROVAL | {"project": "X"}]},
            ("orphan", "irb_submissions", ["X"]),
        ),
        (
            {"projects": VALID_TABLES["projects"] + [{"project": "A"}]},
            ("duplicate", "projects", ["A"]),
        ),
    ],
)
def test_key_violation_is_recorded_and_previous_snapshot_is_preserved(
    spark, tables, output, reopen, dirt, violation
):
    queries.legacy_migration(spark, tables(**VALID_TABLES), output, plan=RELOAD_PLAN)
    previous_paths = reopen().state.paths
    report_df = queries.legacy_migration(
        spark, tables(**dirt), output, plan=RELOAD_PLAN
    )
    assert set(values(report_df, "published")) == {False}
    assert reopen().state.paths == previous_paths
    assert values(reopen().table("irb_submissions"), "project") == ["A", "A"]
    violations_df = reopen().findings.table("violations")
    assert values(violations_df, "problem", "table_name", "key_values") == [violation]


def test_failed_load_publishes_nothing_and_logs_error(spark, tables, output, reopen):
    with stopping(Snapshots, "stage", on_call=4):
        queries.legacy_migration(
            spark, tables(**VALID_TABLES), output, plan=RELOAD_PLAN
        )
    log_df = reopen().run_log.read()
    assert reopen().state.paths == {}
    assert values(log_df.filter("event = 'run_failed'"), "error") == [
        "OSError: power cut"
    ]
    assert log_df.filter("detail LIKE 'reload %'").count() == 4


def test_loaded_and_quarantined_rows_reconcile_with_input(
    spark, awkward_data, output, reopen
):
    queries.migration_with_quarantine(spark, awkward_data, output)
    workspace = reopen()
    for load in RELOAD_PLAN.reload:
        loaded_df = workspace.table(load.target).select(*load.columns)
        quarantined_df = workspace.table(f"quarantined_{load.source}").drop("outcome")
        legacy_df = scan_table(spark, awkward_data, load.source)
        assert to_row_multiset(loaded_df) + to_row_multiset(
            quarantined_df
        ) == to_row_multiset(legacy_df)
    audit_df = queries.foreign_key_audit(
        spark, workspace, keys=RELOAD_PLAN.foreign_keys
    )
    assert values(audit_df, "orphan_rows") == [0] * 4


def test_quarantine_raises_on_key_violation_in_retained_table(
    spark, tables, output, reopen
):
    foreign_keys = (
        *RELOAD_PLAN.foreign_keys,
        ForeignKey("sae", ("project",), "projects"),
    )
    plan = replace(RELOAD_PLAN, keep=("sae",), foreign_keys=foreign_keys)
    source = tables(**VALID_TABLES, sae=[{"project": "gone"}])
    with pytest.raises(KeyViolationError):
        queries.migration_with_quarantine(spark, source, output, plan=plan)
    assert reopen().state.paths == {}


@pytest.mark.parametrize("dataset", ["office_data", "awkward_data", "empty_data"])
def test_migrated_submissions_get_sequential_ids_from_one(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    migrated_df = queries.migrate_submissions(spark, source)
    statement = sql_statements()["legacy_rows_as_submissions"]
    assert_matches_sql(migrated_df.drop("submission_id"), source, statement)
    assert values(migrated_df, "submission_id") == list(
        range(1, migrated_df.count() + 1)
    )


@pytest.mark.parametrize("dataset", ["office_data", "awkward_data", "empty_data"])
def test_insert_missing_submissions_preserves_existing_rows(
    spark, request, dataset, output, reopen
):
    source = request.getfixturevalue(dataset)
    inserted_df = queries.insert_missing_submissions(spark, source, output)
    statement = sql_statements()["legacy_rows_missing_from_submissions"]
    assert_matches_sql(inserted_df.drop("submission_id"), source, statement)

    before_df = scan_table(spark, source, "irb_submissions")
    after_df = reopen().table("irb_submissions")
    ids = values(before_df, "submission_id") + values(inserted_df, "submission_id")
    assert values(after_df, "submission_id") == ids == sorted(set(ids))
    assert to_row_multiset(before_df) <= to_row_multiset(after_df)

    rerun_df = queries.insert_missing_submissions(spark, source, output)
    assert (
        rerun_df.count()
        == inserted_df.filter("project IS NULL OR regbody IS NULL").count()
    )


def test_default_run_context_uses_spark_user_and_single_timestamp(spark, tables):
    started_at = datetime.now()
    migrated_df = queries.migrate_submissions(
        spark, tables(**VALID_TABLES), run=RunContext()
    )
    (audit_row,) = (
        migrated_df.select("created_by", "created_at", "modified_at")
        .distinct()
        .collect()
    )
    assert audit_row.created_by == spark.sparkContext.sparkUser()
    assert started_at <= audit_row.created_at == audit_row.modified_at <= datetime.now()


def test_insert_missing_parents_resolves_orphans_and_is_idempotent(
    spark, awkward_data, output
):
    inserted_df = queries.insert_missing_parents(spark, awkward_data, output)
    workspace = Workspace(spark, awkward_data, output)
    row_count_delta = (
        workspace.table("projects").count() - workspace.source.table("projects").count()
    )
    assert (
        row_count_delta == inserted_df.filter("parent_table = 'projects'").count() > 0
    )
    assert queries.insert_missing_parents(spark, awkward_data, output).isEmpty()


def test_foreign_key_audit_writes_each_orphan_with_its_key(
    spark, tables, output, reopen
):
    source = tables(
        **VALID_TABLES | {"projectemails": [contact("X", "x@example.org")] * 2}
    )
    foreign_keys = [
        key for key in RELOAD_PLAN.foreign_keys if key.child == "projectemails"
    ]
    queries.foreign_key_audit(spark, source, output, foreign_keys)
    row_json = '{"project":"X","emailaddress":"x@example.org"}'
    orphans = values(
        reopen().findings.table("orphans"), "parent_table", "key_columns", "row_json"
    )
    assert (
        orphans
        == [("emails", "emailaddress", row_json)] * 2
        + [("projects", "project", row_json)] * 2
    )


def test_each_step_is_logged_with_distinct_timestamp_before_next_step(
    spark, tables, output, reopen, monkeypatch
):
    logged_timestamps = []
    original_publish = Snapshots.publish

    def spy_publish(store, *args, **kwargs):
        logged_timestamps.append(values(reopen().run_log.read(), "logged_at"))
        original_publish(store, *args, **kwargs)

    monkeypatch.setattr(Snapshots, "publish", spy_publish)
    queries.legacy_migration(spark, tables(**VALID_TABLES), output, plan=RELOAD_PLAN)
    assert [len(set(timestamps)) for timestamps in logged_timestamps] == [5, 6]


def test_key_validation_supports_case_insensitive_matching(
    spark, tables, output, reopen
):
    approvals = [APPROVAL | {"project": project} for project in ("a  ", " A")]
    projects = [*VALID_TABLES["projects"], {"project": "b "}]
    source = tables(**VALID_TABLES | {"projectbodies": approvals, "projects": projects})
    queries.legacy_migration(spark, source, output, plan=RELOAD_PLAN, case_blind=True)
    violations = values(reopen().findings.table("violations"), "problem", "key_values")
    assert violations == [("duplicate", ["b"]), ("orphan", [" A"])]


def test_case_insensitive_quarantine_deduplicates_parents_and_keeps_their_children(
    spark, tables, output, reopen
):
    approvals = [
        APPROVAL | {"project": project} for project in ("a  ", " A", "b", None)
    ]
    projects = [
        {"project": "b "},
        *VALID_TABLES["projects"],
        {"project": "B"},
        {"project": None},
    ]
    source = tables(**VALID_TABLES | {"projectbodies": approvals, "projects": projects})
    queries.migration_with_quarantine(spark, source, output, case_blind=True)
    read_table = reopen().table
    assert values(read_table("projects"), "project") == ["A", "B"]
    assert values(read_table("irb_submissions"), "project") == [None, "a  ", "b"]
    expected_quarantined = [
        (None, "null_key"),
        ("B", "duplicate_key"),
        ("b ", "duplicate_key"),
    ]
    assert to_row_multiset(read_table("quarantined_projects")) == to_row_multiset(
        expected_quarantined
    )
    assert values(read_table("quarantined_projectbodies"), "project") == [" A"]


def test_case_insensitive_insert_adds_one_parent_per_normalized_key(spark, tables):
    approvals = [
        APPROVAL | {"project": project} for project in ("a ", "new", "New ", "new")
    ]
    source = tables(**VALID_TABLES | {"projectbodies": approvals})
    inserted_df = queries.insert_missing_parents(spark, source, case_blind=True)
    assert values(inserted_df, "parent_table", "key_value", "child_rows") == [
        ("projects", "New ", 3)
    ]


def test_merge_inserts_missing_rows_and_preserves_existing_rows(
    spark, tables, output, reopen
):
    existing_rows = {
        "projects": [{"project": "a "}],
        "regbodies": [],
        "emails": [],
        "projectemails": [
            contact("a", "A@example.org"),
            contact("gone", "a@example.org"),
        ],
        "irb_submissions": [submission(41, "a", "R2", 9)],
    }
    target = {
        name: make_table_df(spark, name, rows) for name, rows in existing_rows.items()
    }
    with stopping(Snapshots, "publish", on_call=2):
        queries.legacy_merge(
            spark, target, tables(**VALID_TABLES), output, plan=RELOAD_PLAN
        )
    assert reopen().state.paths == {}
    queries.legacy_merge(
        spark, target, tables(**VALID_TABLES), output, plan=RELOAD_PLAN
    )

    merged_tables = reopen().tables(existing_rows)
    assert to_row_multiset(merged_tables["projects"]) == to_row_multiset(
        [("a ", None), ("B", "Does not Exist")]
    )
    assert values(merged_tables["projectemails"], "project") == ["B", "a", "gone"]
    submissions = values(
        merged_tables["irb_submissions"], "submission_id", "irb_number", "created_by"
    )
    assert submissions == [
        (41, None, None),
        (42, "UNKNOWN", "tester"),
        (43, "UNKNOWN", "tester"),
    ]
    assert values(reopen().findings.table("violations"), "key_values") == [["gone"]]
