"""Match related projects by their shared contacts."""

from pyspark.sql import DataFrame, SparkSession

from lapseguard.operators.components import connected_components, star_edges
from lapseguard.operators.set_similarity import find_similar_sets
from lapseguard.reminders.contacts import get_project_addresses
from lapseguard.sources.readers import Location, scan_table
from lapseguard.sources.scratch import materialize


def contact_network_components(spark: SparkSession, source: Location) -> DataFrame:
    """Group projects transitively linked by shared contacts, for joint migration or handover."""
    contacts = materialize(
        get_project_addresses(scan_table(spark, source, "projectemails"))
    )
    edges = star_edges(contacts, "project", ["address"])
    return connected_components(contacts.select("project").distinct(), edges)


def similar_contact_lists(
    spark: SparkSession,
    source: Location,
    threshold: float = 0.75,
    min_contacts: int = 3,
) -> DataFrame:
    """Find all pairs of projects with nearly identical contacts, which may be duplicates."""
    contacts = get_project_addresses(scan_table(spark, source, "projectemails"))
    pairs = find_similar_sets(
        contacts.toDF("owner", "element"), threshold, min_contacts
    )
    return pairs.toDF("project_a", "project_b", "similarity")
