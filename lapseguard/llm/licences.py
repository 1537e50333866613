"""Licence scans by canonical digest, in built-in expressions only.

A text is reduced to a canonical form in the spirit of the SPDX matching guidelines, and the
SHA-256 of that form is joined to the digests of known licences. A match is therefore verbatim up
to case, layout, punctuation, copyright lines and spelling: one changed word is another licence.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapseguard.llm.frames import repeated, row_key
from lapseguard.operators.joins import lookup_join
from lapseguard.sources.scratch import materialize

# Up to this many known digests, some ten megabytes, are sent to every executor.
MAX_BROADCAST_DIGESTS = 100_000

# Stems that mean the same in a licence, as they read once spaces and punctuation are gone.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# A line that claims a copyright. A sentence that merely wraps before that word has no sign, year
# or placeholder after it, and the clause "(c)" of a list has no year.
_COPYRIGHT_LINE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+(?:\d{4}|copyright)).*"
    r"(?:\R[^\p{L}\p{N}\n]*+all rights reserved\.?)?"
)
_INLINE_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]+"


def canonical_digest(text: Column) -> Column:
    """The hex digest of the whole text's canonical form; null if nothing is left of the text."""
    return _digest(F.replace(_normalize_lines(text), F.lit("\n")))


def licence_digests(licences: DataFrame) -> DataFrame:
    """One `digest` and `licence` per canonical form; of several names the first is taken."""
    digest = canonical_digest(F.col("text"))
    if "digest" in licences.columns:
        digest = F.coalesce("digest", digest)
    digests = licences.select(digest.alias("digest"), "licence")
    return digests.groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Look up each document's entire text, and each of its lines, among the known licences.

    Every input row gives one row, also if it is repeated or its id is null. A text that is null,
    empty or only punctuation and copyright lines has no digest and matches nothing. Texts of any
    length are digested whole. An empty table gives an empty result.

    Args:
        docs: `doc_id` and `text`.
        licences: A `licence` name and `text` per known wording; see `licence_catalog`. An optional
            column `digest`, from `canonical_digest`, stands in for the text where it is set.

    Returns:
        `doc_id`; the `digest` of the whole text; the `licence` that the whole text is, or null;
        and `notices`, the sorted licences that single lines of it state.
    """
    known = materialize(licence_digests(licences))
    if known.count() <= MAX_BROADCAST_DIGESTS:
        known = F.broadcast(known)
    bare = docs.select(
        "doc_id", row_key().alias("key"), _normalize_lines(F.col("text")).alias("bare")
    )
    whole_then_lines = F.array_prepend(
        F.split("bare", "\n"), F.replace("bare", F.lit("\n"))
    )
    units = bare.select(
        "doc_id", "key", F.posexplode(whole_then_lines).alias("line", "unit")
    )
    digests = units.select(
        "doc_id", "key", "line", _digest(F.col("unit")).alias("digest")
    )

    is_whole = F.col("line") == 0
    findings = lookup_join(digests, known, ["digest"]).filter(
        is_whole | F.col("licence").isNotNull()
    )
    scanned = findings.groupBy("doc_id", "key").agg(
        F.max(F.when(is_whole, F.col("digest"))).alias("digest"),
        F.max(F.when(is_whole, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~is_whole, F.col("licence")))).alias(
            "notices"
        ),
        F.count_if(is_whole).alias("n_rows"),
    )
    return repeated(scanned, "n_rows").drop("key")


def _normalize_lines(text: Column) -> Column:
    """Lower-case letters, digits and line ends, without the copyright lines."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    terms = F.replace(
        F.regexp_replace(lowered, _COPYRIGHT_LINE_PATTERN, ""), F.lit("&"), F.lit("and")
    )
    return F.regexp_replace(terms, _INLINE_SEPARATOR_PATTERN, "")


def _digest(bare: Column) -> Column:
    def respell(text: Column, variant: str) -> Column:
        return F.replace(text, F.lit(variant), F.lit(EQUIVALENT_SPELLINGS[variant]))

    return F.when(bare != "", F.sha2(reduce(respell, EQUIVALENT_SPELLINGS, bare), 256))
