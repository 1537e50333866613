"""Small test corpora and helpers. Texts are synthetic, generated from random syllables."""

from random import Random

from pyspark.sql import functions as F

from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?!",
    "12 34",
    "é 漢字 🙂",
    "a\x00b \xa0 c",
    "w" * 3000,
]
PYTHON_PLAN_NODES = ("Python", "Arrow", "Pandas", "ExistingRDD")

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "size",
    "count",
    "copies",
    "leaks",
    "rank",
    "turn",
    "added",
    "a.b",
]


def words(
    rng: Random, count: int, consonants: str = "bdfgklmnprst", vowels: str = "aeiou"
):
    def generate_word():
        num_syllables = rng.randint(1, 4)
        return "".join(
            rng.choice(consonants) + rng.choice(vowels) for _ in range(num_syllables)
        )

    return [generate_word() for _ in range(count)]


def random_text(rng: Random, count: int, **alphabet) -> str:
    return " ".join(words(rng, count, **alphabet))


def documents(spark, texts):
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark, rows):
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(docs):
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df):
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_ordered_by_id(df, column):
    """Collect the values of one column, ordered by doc_id."""
    return [row[column] for row in df.orderBy("doc_id").collect()]


def split_words(text):
    return (text or "").encode().lower().split()


def shingle_set(text, width=5):
    tokens = split_words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def compute_component_ids(num_nodes, edges):
    """Label each node from 0 to num_nodes - 1 with the lowest ID in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels
