"""Immutable settings for a single job run."""

from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Self


@dataclass(frozen=True)
class RunContext:
    """Date, user and email settings for a job run.

    Attributes:
        as_of: Reference date for expiry checks, fixed even if the run passes midnight.
        started_at: Timestamp for messages, events and new rows, captured once per run.
        user: User recorded as the author of new rows. If None, the login running the job is used.
        run_no: Run number within the date. Reusing a date and number is a retry and produces no
            duplicate messages. Increment it for an additional run on the same date.
        sender: Sender address for outgoing messages.
        copy_to: Addresses appended to the recipients of every notice.
        monitors: Addresses that receive a heartbeat when a rule has nothing to send.
    """

    as_of: date = field(default_factory=date.today)
    started_at: datetime = field(default_factory=datetime.now)
    user: str | None = None
    run_no: int = 1
    sender: str = "sender@example.org"
    copy_to: tuple[str, ...] = ("admin@example.org",)
    monitors: tuple[str, ...] = ("monitor@example.org",)

    def on(self, run_date: date, run_no: int = 1) -> Self:
        """Return a copy of this context for `run_date` and `run_no`, keeping the time of day."""
        started_at = self.started_at + (run_date - self.as_of)
        return replace(self, as_of=run_date, started_at=started_at, run_no=run_no)


# Default context for named queries, which keeps their results reproducible. Scheduled jobs and
# the CLI pass their own `RunContext`.
EXAMPLE_RUN = RunContext(date(2025, 1, 1), datetime(2025, 1, 1, 8), user="tester")
