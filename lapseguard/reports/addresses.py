"""Reports on invalid email addresses, distinct recipient counts and frequent recipients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapseguard.functions.addresses import address_problem
from lapseguard.functions.text import canonical
from lapseguard.operators.columns import union_all
from lapseguard.operators.sketches import approx_frequent_values
from lapseguard.reminders.messages import filter_notices
from lapseguard.sources.readers import Location, open_source, scan_table

_ADDRESS_COLUMNS = {"projectemails": "emailaddress", "investigators": "email_address"}

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15


def address_audit(spark: SparkSession, source: Location) -> DataFrame:
    """Find contact and investigator addresses that need fixing before mail is sent."""
    tables = open_source(spark, source).tables(_ADDRESS_COLUMNS)
    addresses = union_all(
        tables[name].select(
            F.lit(name).alias("source_table"), F.col(column).alias("address")
        )
        for name, column in _ADDRESS_COLUMNS.items()
    )
    return (
        addresses.withColumn("problem", address_problem(F.col("address")))
        .filter(F.col("problem").isNotNull())
        .groupBy("source_table", "address", "problem")
        .agg(F.count("*").alias("row_count"))
    )


def approx_recipient_reach(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate the number of distinct recipient addresses per rule, by month and overall.

    Subtotals merge the monthly HyperLogLog sketches, so raw addresses are never shuffled.
    """
    monthly_sketches = (
        _explode_recipients(scan_table(spark, source, "outbox"))
        .groupBy("rule", F.trunc("as_of", "month").alias("month_start"))
        .agg(
            F.hll_sketch_agg("address", _HLL_PRECISION).alias("sketch"),
            F.count("*").alias("entries"),
        )
    )
    # A rollup over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_row = spark.range(1).select(F.lit(0).alias("entries"))
    return (
        union_all([monthly_sketches, zero_row])
        .rollup("rule", "month_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("addresses"),
            F.sum("entries").alias("entries"),
            (F.grouping("rule") == 1).alias("is_total"),
        )
        .filter((F.col("entries") > 0) | F.col("is_total"))
        .drop("is_total")
    )


def heavy_recipients(
    spark: SparkSession, source: Location, share: float = 0.001
) -> DataFrame:
    """Find addresses whose fraction of all recipient entries exceeds `share`."""
    recipients = _explode_recipients(scan_table(spark, source, "outbox"))
    return approx_frequent_values(recipients, "address", share).withColumnRenamed(
        "estimate", "entries"
    )


def _explode_recipients(outbox: DataFrame) -> DataFrame:
    exploded = filter_notices(outbox).select(
        "rule", "as_of", F.explode("recipients").alias("entry")
    )
    normalized = exploded.select(
        "rule", "as_of", canonical(F.col("entry")).alias("address")
    )
    return normalized.filter(F.col("address") != "")
