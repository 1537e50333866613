"""Filter predicates shared by the jobs, written to allow predicate pushdown."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check that none of the given columns is null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def in_status_unsent(status: Column, value: str | Column, sent_flag: Column) -> Column:
    """Check that the status equals `value` and its notice is unsent. A null flag does not match."""
    return (status == value) & (sent_flag == 0)


def unsent_or_null(sent_flag: Column) -> Column:
    """Check whether the sent flag is 0 or null."""
    return sent_flag.isNull() | (sent_flag == 0)


def non_blank(text: Column) -> Column:
    """Check whether the text contains a non-space character. Never returns null."""
    return text.isNotNull() & (F.trim(text) != "")
