"""Column expressions for email addresses and recipient lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_SEPARATOR = ", "
LOG_SEPARATOR = ";"

_EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z"


def address_list(addresses: Sequence[str]) -> Column:
    """Return the addresses as a literal array column."""
    return F.array(*map(F.lit, addresses)).cast("array<string>")


def add_fixed_recipients(recipients: Column, fixed_recipients: Sequence[str]) -> Column:
    """Append the addresses copied on every notice to the recipient list."""
    return F.concat(recipients, address_list(fixed_recipients))


def join_addresses(recipients: Column, separator: str = HEADER_SEPARATOR) -> Column:
    """Join the non-null addresses into one string, preserving order."""
    return F.array_join(recipients, separator)


def address_problem(address: Column) -> Column:
    """Classify an invalid address as missing, blank, padded or malformed. Return null if valid."""
    return (
        F.when(address.isNull(), "missing")
        .when(address.rlike(_EMAIL_PATTERN), None)
        .when(F.trim(address) == "", "blank")
        .when(F.trim(address).rlike(_EMAIL_PATTERN), "padded")
        .otherwise("malformed")
    )
