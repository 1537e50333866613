"""Jobs that reconcile the stored state with a later export of the live tables.

`export` is the location of that export. It defaults to the tables in the source that have the
`_later` suffix.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.operators.columns import union_all, unpivot_groups, unpivot_where
from lapseguard.plans.context import EXAMPLE_RUN, RunContext
from lapseguard.plans.rules import CERTIFICATES, DAILY_RULES, TIERS, EscalationTier
from lapseguard.reminders.jobs import run_rules
from lapseguard.reminders.live_data import ID_COLUMNS, ReminderStateSpec
from lapseguard.reminders.messages import REMINDER_KEY, filter_notices
from lapseguard.reminders.queries import daily_reminder_run
from lapseguard.sources.readers import Location, open_later_export
from lapseguard.sources.workspace import Workspace


def live_reminder_run(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    run: RunContext = EXAMPLE_RUN,
    export: Location | None = None,
    exported_on: date | None = None,
) -> DataFrame:
    """Run the daily job on the source, then on a later export, and list both runs' reminders.

    The second run is dated `exported_on`, which defaults to a week after the first.
    """
    workspace = Workspace(spark, source, output)
    later_run = run.on(exported_on or run.as_of + timedelta(7))
    daily_reminder_run(spark, source, workspace.root, run)
    daily_reminder_run(
        spark, open_later_export(spark, source, export), workspace.root, later_run
    )
    notices = filter_notices(workspace.outbox.read([run.as_of, later_run.as_of]))
    return notices.select("as_of", *REMINDER_KEY).distinct()


def refresh_reminder_state(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    export: Location | None = None,
) -> DataFrame:
    """Merge an export into the stored tables, as every run does, without sending messages.

    Tables that have not been stored yet fall back to the source. Returns one row per submission
    and certificate, with an `origin` of `new`, `redated` or `kept`.
    """
    workspace = Workspace(spark, source, output)
    export_source = open_later_export(spark, source, export)
    specs = {name: ReminderStateSpec(workspace, name) for name in ID_COLUMNS}
    previous_tables = workspace.tables(specs)
    merged_tables = workspace.state.store(
        {
            name: specs[name].merge(export_source.table(name), previous_tables[name])
            for name in specs
        }
    )
    return union_all(
        unpivot_groups(
            spec.beside(merged_tables[name], previous_tables[name]),
            [F.col(spec.id_column).alias("row_id")],
            _build_item_columns(name, spec),
        )
        for name, spec in specs.items()
    ).select(
        "item",
        "row_id",
        "origin",
        "expiry_date",
        "expirystatus",
        "first_sent",
        "second_sent",
    )


def reminder_write_back(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    export: Location | None = None,
    run: RunContext = EXAMPLE_RUN,
) -> DataFrame:
    """Return the stored status and flag changes not yet applied to the exported database.

    Spark cannot update database rows, so the changes are stored in the `write_back` findings table.
    Apply a change only if its `expiry_date` still matches the database. If `output` is omitted, the
    daily job is first run in scratch space as a dry run.
    """
    workspace = Workspace(spark, source, output)
    export_source = open_later_export(spark, source, export)
    if output is None:
        run_rules(workspace, DAILY_RULES, run)
    changes = union_all(
        _diff_reminder_state(workspace, name, export_source.table(name))
        for name in ID_COLUMNS
    )
    return workspace.findings.store_table("write_back", changes)


def _build_item_columns(table: str, spec: ReminderStateSpec) -> list[dict[str, Column]]:
    def build_item(
        name: str, expiry: str, status: Column, first_flag: str, second_flag: str
    ) -> dict[str, Column]:
        origin = F.when(F.col("stored").isNull(), "new").when(
            spec.is_kept(expiry), "kept"
        )
        return {
            "item": F.lit(name),
            "origin": origin.otherwise("redated"),
            "expiry_date": F.col(expiry),
            "expirystatus": status.cast("string"),
            "first_sent": F.col(first_flag),
            "second_sent": F.col(second_flag),
        }

    if table == EscalationTier.table:
        flags = [tier.flag for tier in TIERS]
        return [build_item("submission", "expiry_date", F.col("expirystatus"), *flags)]
    return [
        build_item(
            cert.name, cert.expiry, F.lit(None), cert.first_flag, cert.final_flag
        )
        for cert in CERTIFICATES
    ]


def _diff_reminder_state(
    workspace: Workspace, table: str, live_df: DataFrame
) -> DataFrame:
    spec = ReminderStateSpec(workspace, table)
    groups = [
        {
            "column_name": F.lit(name),
            "expiry_date": F.col(spec.expiry_of[name]),
            "live_value": F.col(name).cast("string"),
            "new_value": merged_value.cast("string"),
            "applies": ~merged_value.eqNullSafe(F.col(name)),
        }
        for name, merged_value in spec.merged_values().items()
    ]
    key_columns = [
        F.lit(table).alias("table_name"),
        F.col(spec.id_column).alias("row_id"),
    ]
    return unpivot_where(
        spec.beside(live_df, workspace.table(table)), key_columns, groups
    )
