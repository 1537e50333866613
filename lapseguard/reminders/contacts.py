"""Normalize and deduplicate the email addresses of project contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapseguard.functions.predicates import non_blank
from lapseguard.functions.text import canonical


def get_project_addresses(contacts: DataFrame) -> DataFrame:
    """Return distinct pairs of non-null `project` and normalized, non-blank `address`."""
    address = F.col("emailaddress")
    valid_df = contacts.filter(F.col("project").isNotNull() & non_blank(address))
    return valid_df.select("project", canonical(address).alias("address")).distinct()
