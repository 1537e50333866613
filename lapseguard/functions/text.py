"""String normalization, extraction and templating."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no SQL function for Unicode normalization, but ships this class for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def collation_key(text: Column) -> Column:
    """Return a key that emulates a database collation ignoring case and trailing spaces."""
    return F.lower(F.rtrim(text))


def canonical(text: Column) -> Column:
    """Trim and lowercase the text for matching manually entered values."""
    return F.lower(F.trim(text))


def composed(text: Column) -> Column:
    """Normalize the text to Unicode NFC, so each accented letter has a single representation."""
    return _normalize_unicode(text, "compose")


def strip_accents(text: Column) -> Column:
    """Remove combining marks from the text."""
    return F.regexp_replace(_normalize_unicode(text, "decompose"), r"\p{M}", "")


def _normalize_unicode(text: Column, method: str) -> Column:
    has_non_ascii = F.octet_length(text) > F.length(text)
    normalized = F.reflect(F.lit(_NORMALIZER), F.lit(method), text, F.lit(False))
    return F.when(has_non_ascii, normalized).otherwise(text)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. Return null, not an empty string, if none matches."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def to_display_string(value: Column) -> Column:
    """Cast the value to a string for use in messages, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def render_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each `{field}` placeholder in the template with its column value.

    Values are inserted verbatim and are not expanded recursively. Nulls render as empty strings,
    and `{{` and `}}` produce literal braces.
    """
    parts = [F.lit("")]
    for literal, field, format_spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field is None:
            continue
        if field not in fields or format_spec or conversion:
            raise ValueError(
                f"{template!r} may only use the plain fields {sorted(fields)}"
            )
        parts.append(to_display_string(fields[field]))
    return F.concat(*parts)


def stable_id(*cols: Column) -> Column:
    """Hash the columns into a deterministic id, treating null as distinct from any string."""
    return F.sha2(F.to_json(F.array(*[col.cast("string") for col in cols])), 256)


def run_user(user: str | None = None) -> Column:
    """Return `user` as a literal, defaulting to the user running the job."""
    return F.current_user() if user is None else F.lit(user)
