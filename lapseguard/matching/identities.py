"""Deterministic entity resolution for investigator records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.text import canonical, composed
from lapseguard.operators.components import connected_components, star_edges
from lapseguard.plans.rules import CERTIFICATES
from lapseguard.sources.readers import Location, scan_table
from lapseguard.sources.scratch import materialize

# An address on more records than this is treated as a shared mailbox and not used for matching.
MAX_RECORDS_PER_PERSONAL_ADDRESS = 10


def investigator_identity_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster records of the same person, who would otherwise receive duplicate reminders.

    Records match on a personal email address, or on both name and expiry dates, and matches are
    transitive. The `person_id` is the id of the cluster's first record.
    """
    expiry_cols = [certificate.expiry for certificate in CERTIFICATES]
    records = materialize(
        scan_table(spark, source, "investigators").select(
            "investigator_id",
            canonical(composed(F.col("name"))).alias("name"),
            canonical(composed(F.col("email_address"))).alias("address"),
            F.when(
                F.coalesce(*expiry_cols).isNotNull(),
                F.array(expiry_cols).cast("string"),
            ).alias("dates"),
        )
    )
    records_with_email = records.filter(F.col("address").contains("@"))
    records_with_name = records.filter(F.col("name") != "")
    edges = star_edges(
        records_with_name, "investigator_id", ["name", "dates"]
    ).unionByName(
        star_edges(
            records_with_email,
            "investigator_id",
            ["address"],
            MAX_RECORDS_PER_PERSONAL_ADDRESS,
        )
    )
    clusters = connected_components(records.select("investigator_id"), edges)
    return clusters.withColumnsRenamed(
        {"group_id": "person_id", "group_size": "records"}
    )
