"""A job's output location and the table state persisted by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from lapseguard.schemas import QUEUED_MESSAGES, RUN_LOG, SELECTED_SUBMISSIONS
from lapseguard.sources import files
from lapseguard.sources.ledger import Ledger
from lapseguard.sources.readers import Location, TableSource, open_source
from lapseguard.sources.scratch import new_scratch_path
from lapseguard.sources.snapshots import Snapshots


class Workspace(TableSource):
    """All job output under one root directory; the input source is read-only.

    `table` returns the last stored version of a table, falling back to the input source. The
    reminder jobs merge the two with `load_live_table`. `root` defaults to a new scratch directory.

    Attributes:
        outbox: Messages for the mail relay, partitioned by run date.
        run_log: Job events, partitioned by run date.
        awaiting: Submissions selected by a run, whose status advances once receipts arrive.
        state: Tables modified by the jobs.
        findings: Records that need manual action, such as key violations and messages to resend.
    """

    def __init__(self, spark: SparkSession, source: Location, root: str | None = None):
        super().__init__(spark)
        self.source = open_source(spark, source)
        self.root = str(root or new_scratch_path(spark, "workspace")).rstrip("/")
        self.outbox = Ledger(
            spark, f"{self.root}/outbox", QUEUED_MESSAGES, "message_id"
        )
        self.run_log = Ledger(spark, f"{self.root}/run_log", RUN_LOG, "event_id")
        self.awaiting = Ledger(
            spark, f"{self.root}/awaiting", SELECTED_SUBMISSIONS, "submission_id"
        )
        self.state = Snapshots(spark, f"{self.root}/state")
        self.findings = Snapshots(spark, f"{self.root}/findings")

    def load(self, name: str) -> DataFrame:
        return self._holder(name).load(name)

    def parquet_paths(self, name: str) -> list[str] | None:
        return self._holder(name).parquet_paths(name)

    def stream_root(self, stream_name: str) -> str:
        """Return the directory that holds a stream's checkpoint and tables."""
        return f"{self.root}/streams/{stream_name}"

    def stream_tables(self, stream_name: str) -> Snapshots:
        """Open the latest snapshot of a stream's tables, whether or not it is running."""
        return Snapshots(self.spark, f"{self.stream_root(stream_name)}/tables")

    def has_streams(self) -> bool:
        """Return whether any stream has ever been started in this workspace."""
        return files.exists(self.spark, self.stream_root(""))

    def _holder(self, name: str) -> TableSource:
        return self.state if name in self.state else self.source
