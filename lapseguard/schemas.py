"""Table schemas, listing the columns that the jobs require.

A stored table may have additional columns; the jobs pass those through unchanged.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()

# Submissions that share this key are successive entries in the same approval history.
PROJECT_BOARD_KEY = ["project", "regbody"]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


IRB_SUBMISSIONS = build_schema(
    submission_id=BIGINT,
    project=TEXT,
    regbody=TEXT,
    irb_number=TEXT,
    submission_type=TEXT,
    protocol_version=TEXT,
    protocol_version_date=DATE,
    submission_date=DATE,
    approval_date=DATE,
    expiry_date=DATE,
    expirystatus=TEXT,
    needsattentionsent=INT,
    criticalsent=INT,
    created_by=TEXT,
    created_at=TIME,
    modified_at=TIME,
)

INVESTIGATORS = build_schema(
    investigator_id=BIGINT,
    name=TEXT,
    email_address=TEXT,
    apl_expiry_date=DATE,
    gcp_expiry_date=DATE,
    hsp_expiry_date=DATE,
    apl_60_day_sent=INT,
    gcp_60_day_sent=INT,
    hsp_60_day_sent=INT,
    apl_30_day_sent=INT,
    gcp_30_day_sent=INT,
    hsp_30_day_sent=INT,
)

PROJECTBODIES = build_schema(
    project=TEXT,
    regbody=TEXT,
    submissiondate=DATE,
    expirydate=DATE,
    expirystatus=TEXT,
    needsattentionsent=INT,
    criticalsent=INT,
)

OUTBOX = build_schema(
    message_id=TEXT,
    rule=TEXT,
    kind=TEXT,
    as_of=DATE,
    queued_at=TIME,
    sender=TEXT,
    recipients=ArrayType(TEXT),
    subject=TEXT,
    body=TEXT,
    project=TEXT,
    regbody=TEXT,
    investigator_id=BIGINT,
    cert=TEXT,
    expiry_date=DATE,
)

# The outbox write schema. `run_no` distinguishes runs on the same date, and `needsattentionsent`
# distinguishes notices for one approval whose submissions have different first-notice flags.
QUEUED_MESSAGES = StructType(
    OUTBOX.fields + build_schema(run_no=INT, needsattentionsent=INT).fields
)

SELECTED_SUBMISSIONS = build_schema(
    as_of=DATE, run_no=INT, rule=TEXT, submission_id=BIGINT
)

RECEIPTS = build_schema(message_id=TEXT, ok=BOOLEAN, error=TEXT, attempted_at=TIME)

# Receipts from a relay that identifies a notice by its natural key instead of its message ID.
RUN_RECEIPTS = build_schema(
    rule=TEXT,
    as_of=DATE,
    project=TEXT,
    regbody=TEXT,
    investigator_id=BIGINT,
    cert=TEXT,
    expiry_date=DATE,
    ok=BOOLEAN,
    error=TEXT,
    attempted_at=TIME,
)

RUN_LOG = build_schema(
    event_id=TEXT,
    as_of=DATE,
    logged_at=TIME,
    rule=TEXT,
    event=TEXT,
    message_id=TEXT,
    recipients=TEXT,
    cert=TEXT,
    n=BIGINT,
    detail=TEXT,
    error=TEXT,
)

TABLES = {
    "irb_submissions": IRB_SUBMISSIONS,
    "investigators": INVESTIGATORS,
    "irb_submissions_later": IRB_SUBMISSIONS,
    "investigators_later": INVESTIGATORS,
    "projectemails": build_schema(project=TEXT, emailaddress=TEXT),
    "projects": build_schema(project=TEXT),
    "regbodies": build_schema(regbody=TEXT),
    "emails": build_schema(emailaddress=TEXT),
    "projectbodies": PROJECTBODIES,
    "mta_tracking": build_schema(project=TEXT, mta_institution=TEXT, regbody=TEXT),
    "mta_institutions": build_schema(mta_institution=TEXT),
    "sample_tracking": build_schema(
        project=TEXT, mta_institution=TEXT, sample_type=TEXT
    ),
    "sample_types": build_schema(sample_type=TEXT),
    "informed_consents": build_schema(project=TEXT, regbody=TEXT),
    "project_documents": build_schema(project=TEXT),
    "monitoring": build_schema(project=TEXT),
    "training": build_schema(project=TEXT),
    "sae": build_schema(project=TEXT),
    "outbox": OUTBOX,
    "receipts": RECEIPTS,
    "run_receipts": RUN_RECEIPTS,
    "log_lines": build_schema(log_file=TEXT, line_no=BIGINT, line=TEXT),
}


def get_declared_schema(table_name: str) -> StructType:
    """Return a table's required schema, or an empty schema if no job depends on its columns."""
    return TABLES.get(table_name, StructType())
