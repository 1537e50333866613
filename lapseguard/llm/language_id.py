"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained on a bounded sample and sent along with the tasks. It reads a text in
consecutive windows, gives every byte a probability per language, and the mean over all bytes is the
text's. Windows make the work per step wide and the memory independent of a text's length.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    row_indices,
    to_utf8_buffers,
)
from lapseguard.llm.frames import (
    pack_rows,
    batched_text_udf,
    deterministic_uniform,
    unpack_rows,
    with_struct_fields,
)
from lapseguard.llm.recurrent import (
    PADDING,
    Weights,
    fit,
    init_weights,
    label_probabilities,
)
from lapseguard.llm.words import lower_ascii

UNDETERMINED = "und"

_WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """The size of the network and the bounds on what it learns from.

    Attributes:
        max_excerpts: The most excerpts that are collected, shared equally by the languages.
        excerpt_chars: The length of an excerpt. A text gives one, from a place set by its hash.
        window_bytes: How many bytes the network reads in either direction.
        hidden: The size of the state of each direction. Raise it for more or closer languages.
        embedded: The size of a byte's embedding.
        steps: Steps of backpropagation through time.
        batch: Windows per step.
        rate: The first learning rate, which falls to a tenth.
        seed: For the initial weights and the order of the windows.
    """

    max_excerpts: int = 8000
    excerpt_chars: int = 512
    window_bytes: int = 64
    hidden: int = 8
    embedded: int = 8
    steps: int = 400
    batch: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. Without `languages` it determines nothing."""

    languages: tuple[str, ...]
    weights: Weights
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the mean probability over all bytes; zeros for an empty text."""
        data, bounds = to_utf8_buffers(texts)
        lengths = np.diff(bounds)
        length = self.window_bytes
        window_bounds = lengths_to_bounds(-(-lengths // length))
        symbols = np.full(window_bounds[-1] * length, PADDING, np.int16)
        symbols[concat_ranges(window_bounds[:-1] * length, lengths)] = lower_ascii(
            data
        )[: len(data)]
        windows = symbols.reshape(-1, length)
        owners = row_indices(window_bounds)
        sums = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(windows), _WINDOWS_PER_PASS):
            rows = slice(first, first + _WINDOWS_PER_PASS)
            part = np.ascontiguousarray(windows[rows].T)
            per_byte = label_probabilities(self.weights, part)
            per_byte *= (part != PADDING).astype(np.float32)[:, None]
            np.add.at(sums, owners[rows], per_byte.sum(axis=0).T)
        return sums / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """`lang_pred` and `score` of each text."""
        names = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            pooled = self.probabilities(texts.filter(has_letter))
            known = has_letter.to_numpy(zero_copy_only=False)
            names[known] = np.array(self.languages, object)[pooled.argmax(axis=1)]
            scores[known] = np.minimum(pooled.max(axis=1), 1)
        fields = [pa.array(names, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def train_language_model(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Learn from `text` and `lang`, the same way in every run and under any partitioning.

    Rows without a language or a letter are ignored, and equal texts count once. If no row is
    left, the model knows no language.
    """
    excerpts = _sample_excerpts(labelled, training)
    languages, counts = np.unique(excerpts["lang"].to_pylist(), return_counts=True)
    if not len(languages):
        return LanguageModel((), {}, training.window_bytes)
    rng = np.random.default_rng(training.seed)
    weights = init_weights(len(languages), training.hidden, training.embedded, rng)
    batches = _iter_training_batches(
        excerpts["text"].combine_chunks(), lengths_to_bounds(counts), training, rng
    )
    rates = np.linspace(training.rate, training.rate / 10, training.steps).tolist()
    trained = fit(weights, batches, rates)
    return LanguageModel(tuple(languages.tolist()), trained, training.window_bytes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the likeliest language of each whole `text` as `lang_pred`, and its probability `score`.

    A text that is null or has no letter gets `und` and 0, as does every text if the model knows no
    language. Of tied languages the first by code point wins. Rows are judged one by one, so ids
    and repeats do not matter, and an empty table gives an empty result.
    """
    predict = batched_text_udf(model.predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.0,
) -> DataFrame:
    """The documents, unchanged, that are in a wanted language with at least the given score.

    By default every language of the model is wanted. If the model has none, there is then no ground
    for rejecting a text, unless it is null or has no letter.
    """
    if languages is None and not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    wanted = list(model.languages if languages is None else languages)
    judged = identify_languages(pack_rows(docs, text=F.col("text")), model)
    return unpack_rows(
        judged.filter(F.col("lang_pred").isin(wanted) & (F.col("score") >= min_score))
    )


def _sample_excerpts(labelled: DataFrame, training: TrainingConfig) -> pa.Table:
    """Per language, an excerpt of the texts that hash lowest, sorted by language."""
    usable = labelled.select("lang", "text").filter(F.col("lang").isNotNull())
    counts = usable.groupBy("lang").count().limit(training.max_excerpts + 1).toArrow()
    if len(counts) > training.max_excerpts:
        raise ValueError("there are more languages than excerpts to learn them from")
    quota = training.max_excerpts // max(len(counts), 1)
    counted = usable.join(
        F.broadcast(labelled.sparkSession.createDataFrame(counts)), "lang"
    )
    # Only about twice the quota is shuffled, however large a language is.
    drawn = counted.withColumn("draw", deterministic_uniform("text")).filter(
        (F.col("draw") * F.col("count") < 2 * quota) & F.col("text").rlike(r"\p{L}")
    )
    slack = F.greatest(F.length("text") - training.excerpt_chars, F.lit(0))
    start = (deterministic_uniform("draw") * slack).cast("int") + 1
    excerpt = F.substr("text", start, F.lit(training.excerpt_chars))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = (
        drawn.select("lang", "draw", excerpt.alias("text"))
        .distinct()
        .withColumn("rank", rank)
    )
    chosen = ranked.filter(F.col("rank") <= quota).toArrow()
    return chosen.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _iter_training_batches(
    excerpts: pa.Array,
    language_bounds: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Endless batches of random windows, in which all languages are equally frequent."""
    data, bounds = to_utf8_buffers(excerpts)
    symbols = lower_ascii(data).astype(np.int16)
    while True:
        labels = rng.integers(len(language_bounds) - 1, size=training.batch)
        rows = rng.integers(language_bounds[labels], language_bounds[labels + 1])
        starts = rng.integers(bounds[rows], bounds[rows + 1])
        at = starts + np.arange(training.window_bytes)[:, None]
        yield np.where(
            at < bounds[rows + 1], symbols.take(at, mode="clip"), PADDING
        ), labels
