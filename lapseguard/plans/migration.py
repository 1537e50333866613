"""Migration plans: the tables to keep, empty or reload, and their key constraints."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter
from typing import Self

from pyspark.sql.types import StructType

from lapseguard.schemas import IRB_SUBMISSIONS, TABLES, TEXT, build_schema


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key from `child` to same-named `parent` columns. Keys with a null are exempt."""

    child: str
    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableLoad:
    """Source-to-target mapping for one legacy table.

    Attributes:
        target: Target table name.
        source: Legacy table name.
        schema: Target schema. Columns not populated by the settings below are left null.
        columns: Mapping from target column to legacy source column.
        entity: Entity that a row represents. Rows referencing a missing one are quarantined as
            `unknown_<entity>`.
        key: Target columns used as the merge key to match existing rows.
        defaults: Constant values for columns missing from the legacy table.
        identity: Identity column generated for new rows, if any.
        audited: Whether to populate audit columns with the run's user and timestamp.
    """

    target: str
    source: str
    schema: StructType
    columns: Mapping[str, str]
    entity: str
    key: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    identity: str | None = None
    audited: bool = False


@dataclass(frozen=True)
class MigrationPlan:
    """The action for each target table and the key constraints that must hold after migration."""

    keep: tuple[str, ...] = ()
    empty: tuple[str, ...] = ()
    reload: tuple[TableLoad, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def actions(self) -> dict[str, str]:
        """Each table's action: keep, empty or reload."""
        return (
            dict.fromkeys(self.loads, "reload")
            | dict.fromkeys(self.empty, "empty")
            | dict.fromkeys(self.keep, "keep")
        )

    @property
    def loads(self) -> dict[str, TableLoad]:
        """Table loads keyed by target table name."""
        return {load.target: load for load in self.reload}

    @property
    def unique_keys(self) -> list[tuple[str, tuple[str, ...]]]:
        """The (table, columns) pairs referenced by foreign keys, whose values must be unique."""
        return list(
            dict.fromkeys((key.parent, key.columns) for key in self.foreign_keys)
        )

    def parents_of(self, table: str) -> list[str]:
        """Return the tables referenced by the foreign keys of `table`."""
        return [key.parent for key in self.foreign_keys if key.child == table]

    def children_of(self, table: str) -> list[str]:
        """Return the tables whose foreign keys reference `table`."""
        return [key.child for key in self.foreign_keys if key.parent == table]

    def entity(self, table: str) -> str:
        """Return the table's entity name, falling back to the table name."""
        return self.loads[table].entity if table in self.loads else table

    def load_waves(self) -> Iterator[list[TableLoad]]:
        """Yield batches of table loads in topological order, parents before children."""
        loads = self.loads
        sorter = TopologicalSorter(
            {name: loads.keys() & self.parents_of(name) for name in loads}
        )
        sorter.prepare()
        while ready := sorter.get_ready():
            yield [loads[name] for name in ready]
            sorter.done(*ready)

    def limited_to(self, tables: Collection[str]) -> Self:
        """Return a copy of the plan restricted to `tables`."""
        return replace(
            self,
            keep=tuple(name for name in self.keep if name in tables),
            empty=tuple(name for name in self.empty if name in tables),
            reload=tuple(load for load in self.reload if load.target in tables),
            foreign_keys=tuple(
                key
                for key in self.foreign_keys
                if key.child in tables and key.parent in tables
            ),
        )


PROJECTS_LOAD = TableLoad(
    target="projects",
    source="projects",
    schema=build_schema(project=TEXT, regulatory_binder_status=TEXT),
    columns={"project": "project"},
    entity="project",
    key=("project",),
    defaults={"regulatory_binder_status": "Does not Exist"},
)

REGBODIES_LOAD = TableLoad(
    target="regbodies",
    source="regbodies",
    schema=TABLES["regbodies"],
    columns={"regbody": "regbody"},
    entity="regbody",
    key=("regbody",),
)

EMAILS_LOAD = TableLoad(
    target="emails",
    source="emails",
    schema=TABLES["emails"],
    columns={"emailaddress": "emailaddress"},
    entity="email",
    key=("emailaddress",),
)

CONTACTS_LOAD = TableLoad(
    target="projectemails",
    source="projectemails",
    schema=TABLES["projectemails"],
    columns={"project": "project", "emailaddress": "emailaddress"},
    entity="contact",
    key=("project", "emailaddress"),
)

SUBMISSIONS_LOAD = TableLoad(
    target="irb_submissions",
    source="projectbodies",
    schema=IRB_SUBMISSIONS,
    columns={
        "project": "project",
        "regbody": "regbody",
        "submission_date": "submissiondate",
        "expiry_date": "expirydate",
        "expirystatus": "expirystatus",
        "needsattentionsent": "needsattentionsent",
        "criticalsent": "criticalsent",
    },
    entity="submission",
    key=("project", "regbody"),
    defaults={"irb_number": "UNKNOWN", "submission_type": "Initial"},
    identity="submission_id",
    audited=True,
)

# All 25 tables and 15 foreign keys of the office database.
OFFICE_PLAN = MigrationPlan(
    keep=(
        "tblUsers",
        "tblNaviTabs",
        "tblTopTabs",
        "expirystatus",
        "document_categories",
    ),
    empty=(
        "sample_tracking",
        "mta_tracking",
        "mta_institutions",
        "sample_types",
        "informed_consents",
        "project_documents",
        "monitoring",
        "training",
        "sae",
        "investigators",
        "investigator_documents",
        "students",
        "student_documents",
        "audit_log",
        "tblAccessLog",
    ),
    reload=(
        PROJECTS_LOAD,
        REGBODIES_LOAD,
        EMAILS_LOAD,
        CONTACTS_LOAD,
        SUBMISSIONS_LOAD,
    ),
    foreign_keys=(
        ForeignKey("sample_tracking", ("project", "mta_institution"), "mta_tracking"),
        ForeignKey("sample_tracking", ("sample_type",), "sample_types"),
        ForeignKey("mta_tracking", ("mta_institution",), "mta_institutions"),
        ForeignKey("mta_tracking", ("project",), "projects"),
        ForeignKey("mta_tracking", ("regbody",), "regbodies"),
        ForeignKey("informed_consents", ("project",), "projects"),
        ForeignKey("informed_consents", ("regbody",), "regbodies"),
        ForeignKey("irb_submissions", ("project",), "projects"),
        ForeignKey("irb_submissions", ("regbody",), "regbodies"),
        ForeignKey("project_documents", ("project",), "projects"),
        ForeignKey("projectemails", ("project",), "projects"),
        ForeignKey("projectemails", ("emailaddress",), "emails"),
        ForeignKey("monitoring", ("project",), "projects"),
        ForeignKey("training", ("project",), "projects"),
        ForeignKey("sae", ("project",), "projects"),
    ),
)

# Only the five tables loaded from the legacy database.
RELOAD_PLAN = OFFICE_PLAN.limited_to(OFFICE_PLAN.loads)

# Tables used by reminders and reports. The outbox is kept to preserve email history.
TRACKING_PLAN = replace(
    OFFICE_PLAN.limited_to(
        [*OFFICE_PLAN.loads, "investigators", "mta_tracking", "sample_tracking"]
    ),
    keep=("outbox",),
)
