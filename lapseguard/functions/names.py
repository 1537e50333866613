"""Personal name normalization for matching across scripts, word order and punctuation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapseguard.functions.text import strip_accents

# Cyrillic-to-Latin transliteration. The hard and soft signs have no equivalent and are dropped.
_CYRILLIC = "абвгдезиклмнопрстуфхыэієъь"
_LATIN = "abvgdeziklmnoprstufhyeie"
_CYRILLIC_DIGRAPHS = {
    "ж": "zh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "iu",
    "я": "ia",
}

# Spellings that differ between common romanizations, mapped to a canonical form.
_SPELLING_VARIANTS = {"kh": "h", "ks": "x", "w": "v", "y": "i", "j": "i"}


def normalize_spelling(text: Column) -> Column:
    """Normalize text to lowercase Latin without accents. Only Cyrillic is transliterated."""
    text = F.translate(F.lower(strip_accents(text)), _CYRILLIC, _LATIN)
    for variant, replacement in (_CYRILLIC_DIGRAPHS | _SPELLING_VARIANTS).items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return text


def tokenize_name(name: Column) -> Column:
    """Tokenize a name with the surname last, even for `Surname, Given`. Drop parenthesized text."""
    cleaned = F.regexp_replace(name, r"\([^)]*+\)?|['’]", "")
    reordered = F.regexp_replace(cleaned, r"(?s)\A([^,]*+),(.*)", "$2 $1")
    return F.regexp_extract_all(reordered, F.lit(r"\p{L}+"), 0)
