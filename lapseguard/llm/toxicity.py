"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on token labels. When only document labels are available, token labels are
inferred first: a token is labelled toxic if its word or prefix is significantly more frequent in
toxic documents than in clean ones. There is no built-in word list.

Token marginals are combined into a document score with Bayes' rule. Each marginal gives a toxic to
clean likelihood ratio, and toxic documents are modelled as a mixture of three patterns: toxic
throughout, in a single passage, or in a few scattered tokens. Ambiguous words therefore count only
where they cluster, and the score of a clean text does not grow with its length.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapseguard.llm.arrays import list_array, concat_ranges, row_indices
from lapseguard.llm.frames import batched_text_udf, with_struct_fields
from lapseguard.llm.random_field import RandomField, fit_random_field, compute_marginals
from lapseguard.llm.token_features import Tokens
from lapseguard.llm.words import SHINGLE_WORDS, find_runs, shingle_sets

_FINDINGS_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)
_SKETCH_SHINGLES = 16
# Mixture weights for documents that are toxic throughout, in one passage, and in a few tokens.
_SPREADS = np.array([0.8, 0.1, 0.1])
_PASSAGE_TOKENS, _FEW_TOKENS = 128, 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and CRF hyperparameters.

    Attributes:
        max_documents: Maximum number of documents sampled per class (toxic or clean).
        max_bytes: Maximum bytes of text collected per class. Texts larger than 1/50 of this limit
            are skipped.
        min_enrichment: Minimum toxic to clean frequency ratio to label a word or prefix toxic.
        feature_bits: Features are hashed to 2^feature_bits weights.
        steps: Number of gradient steps, each on a batch of a few thousand tokens.
    """

    max_documents: int = 2000
    max_bytes: int = 3 << 20
    min_enrichment: float = 6.0
    feature_bits: int = 20
    steps: int = 1500


@dataclass(frozen=True)
class ToxicityModel:
    """A trained CRF and the base rates used to convert its marginals to document scores.

    Attributes:
        field: The CRF that tags toxic tokens.
        token_rate: Fraction of all training tokens that are toxic.
        density: Fraction of tokens that are toxic within toxic documents.
        prior: Fraction of labelled documents that are toxic.
    """

    field: RandomField
    token_rate: float
    density: float
    prior: float

    def judge(self, texts: pa.Array, min_probability: float) -> pa.StructArray:
        """Return the toxicity `score` and toxic `spans` of each text."""
        tokens = Tokens(texts)
        unary_scores = self.field.evidence(
            tokens.features(len(self.field.weights).bit_length() - 1)
        )
        marginals, _ = compute_marginals(
            unary_scores, self.field.coupling, tokens.bounds
        )
        run_starts, run_ends, span_bounds = find_runs(
            marginals >= min_probability, tokens.bounds
        )
        starts, ends = tokens.offsets(np.stack([run_starts, run_ends - 1]))
        fields = [starts[0], ends[1], np.maximum.reduceat(marginals, run_starts)]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
        findings = [
            self._scores(marginals, tokens.bounds),
            list_array(span_bounds, spans),
        ]
        return pa.StructArray.from_arrays(findings, ["score", "spans"])

    def _scores(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        doc_indices = row_indices(bounds)
        lengths = np.diff(bounds)
        excess_ratio = _odds(marginals) / _odds(self.token_rate) - 1
        dense_llr = np.log1p(self.density * excess_ratio)
        sparse_llr = np.log1p(
            np.minimum(self.density, _FEW_TOKENS / lengths[doc_indices]) * excess_ratio
        )
        n_passages = -(-lengths // _PASSAGE_TOKENS)
        starts = np.repeat(bounds[:-1], n_passages) + _PASSAGE_TOKENS * concat_ranges(
            0, n_passages
        )
        passage_logsumexp = np.full(len(lengths), -np.inf)
        np.logaddexp.at(
            passage_logsumexp, doc_indices[starts], np.add.reduceat(dense_llr, starts)
        )
        log_ratios = [
            np.bincount(doc_indices, dense_llr, len(lengths)),
            passage_logsumexp - np.log(np.maximum(n_passages, 1)),
            np.bincount(doc_indices, sparse_llr, len(lengths)),
        ]
        log_odds = np.logaddexp.reduce(
            log_ratios + np.log(_SPREADS * _odds(self.prior))[:, None]
        )
        return np.exp(-np.logaddexp(0, -log_odds)) * (
            (lengths > 0) & (self.density > 0)
        )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents (`doc_id`, `text`) and document labels (`doc_id`, `toxic` as 1 or 0).

    Null ids, texts and labels are ignored, and a document with both labels is toxic. Exact and
    near duplicates are removed. If no token is inferred to be toxic, every text will score 0.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic"))
    tokens, in_toxic_doc = _tokenize_sample(
        _drop_near_duplicates(_sample_documents(docs, doc_labels, config))
    )
    tags = _tag_enriched_tokens(tokens, in_toxic_doc, config.min_enrichment)
    return _fit_model(tokens, tags, in_toxic_doc, _toxic_fraction(doc_labels), config)


def train_from_spans(
    docs: DataFrame, spans: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents (`doc_id`, `text`) and all their toxic spans (`doc_id`, `start`, `end`).

    Offsets are in code points, zero-based and end-exclusive. A token is toxic if it overlaps a
    span. Spans with a null field are ignored, and a document without spans is clean.
    """
    doc_spans = spans.select("doc_id", "start", "end").dropna().groupBy("doc_id")
    doc_spans = doc_spans.agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    )
    doc_labels = docs.select("doc_id").distinct().join(doc_spans, "doc_id", "left")
    doc_labels = doc_labels.withColumn("is_toxic", F.isnotnull("spans"))
    sample = _sample_documents(docs, doc_labels, config)
    tokens, in_toxic_doc = _tokenize_sample(sample)
    starts, ends = tokens.offsets(np.arange(len(tokens.words)))
    tags = np.zeros(len(starts), bool)
    doc_slices = map(slice, tokens.bounds, tokens.bounds[1:])
    for doc_slice, toxic_spans in zip(doc_slices, sample["spans"].to_pylist()):
        for start, end in toxic_spans or ():
            tags[doc_slice] |= (starts[doc_slice] < end) & (ends[doc_slice] > start)
    return _fit_model(tokens, tags, in_toxic_doc, _toxic_fraction(doc_labels), config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a document-level toxicity `score`, from 0 to 1, and the toxic `spans` of each `text`.

    A span is a maximal run of tokens with marginals of at least `min_probability`. It has `start`
    and `end` offsets in code points and its maximum token `probability`. A text that is null or has
    no tokens scores 0 and has no spans. Rows are scored independently, so ids, ties and duplicates
    do not matter, and empty input gives an empty result.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.field.weights)
    model_without_weights = replace(model, field=replace(model.field, weights=None))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        crf = replace(model_without_weights.field, weights=broadcast_weights.value)
        return replace(model_without_weights, field=crf).judge(texts, min_probability)

    return with_struct_fields(
        docs, batched_text_udf(score_batch, _FINDINGS_SCHEMA)("text")
    )


def _odds(probability: np.ndarray | float) -> np.ndarray:
    probability = np.clip(probability, 1e-12, 1 - 1e-12)
    return probability / (1 - probability)


def _toxic_fraction(doc_labels: DataFrame) -> float:
    return doc_labels.agg(F.avg(F.col("is_toxic").cast("int"))).first()[0] or 0.0


def _tokenize_sample(sample: pa.Table) -> tuple[Tokens, np.ndarray]:
    """Return the sample's tokens and a mask of those in toxic documents."""
    tokens = Tokens(sample["text"].combine_chunks())
    return tokens, np.repeat(sample["is_toxic"].to_numpy(), np.diff(tokens.bounds))


def _sample_documents(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a deterministic sample of labelled texts, taking the lowest id hashes per class."""
    hashed_labels = doc_labels.filter(F.col("doc_id").isNotNull()).withColumn(
        "draw", F.xxhash64("doc_id")
    )
    toxic_labels, clean_labels = (
        hashed_labels.filter(F.col("is_toxic") == label)
        .orderBy("draw")
        .limit(config.max_documents)
        for label in (True, False)
    )
    text_bytes = F.octet_length("text")
    texts = docs.select("doc_id", "text").filter(text_bytes <= config.max_bytes // 50)
    candidates = texts.join(
        F.broadcast(toxic_labels.union(clean_labels)), "doc_id"
    ).distinct()
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("is_toxic").orderBy("draw", "text")
    )
    sample = candidates.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= config.max_bytes
    )
    return sample.toArrow().sort_by([("draw", "ascending"), ("so_far", "ascending")])


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop near duplicates within each class, as they would make all their words look significant."""
    shingles, bounds = shingle_sets(sample["text"].combine_chunks(), SHINGLE_WORDS)
    seen, is_new = {True: set(), False: set()}, []
    for start, end, is_toxic in zip(bounds, bounds[1:], sample["is_toxic"].to_pylist()):
        sketch = set(shingles[start:end][:_SKETCH_SHINGLES].tolist())
        is_new.append(2 * len(sketch & seen[is_toxic]) < len(sketch))
        seen[is_toxic] |= sketch
    return sample.filter(pa.array(is_new, pa.bool_()))


def _tag_enriched_tokens(
    tokens: Tokens, in_toxic_doc: np.ndarray, min_enrichment: float
) -> np.ndarray:
    """Tag tokens in toxic documents whose form (word or prefix) is significantly enriched there.

    A word counts once per document. By the Chernoff bound, n occurrences reach the observed toxic
    rate by chance with probability at most exp(-n * KL divergence), which must be below one over
    the number of forms. A prefix must also stay enriched after excluding tokens already tagged
    through longer forms.
    """
    is_tagged = np.zeros(len(in_toxic_doc), bool)
    if in_toxic_doc.all() or not in_toxic_doc.any():
        return is_tagged
    doc_word_keys = tokens.words + row_indices(tokens.bounds).view(np.uint64)
    unique_indices = np.unique(doc_word_keys, return_index=True)[1]
    is_toxic = in_toxic_doc[unique_indices]
    base_rate = is_toxic.mean()
    min_odds = min_enrichment * _odds(base_rate)
    for codes in tokens.forms():
        forms, form_indices, counts = np.unique(
            codes[unique_indices], return_inverse=True, return_counts=True
        )
        toxic_rate = np.clip(
            np.bincount(form_indices, is_toxic) / counts, 1e-9, 1 - 1e-9
        )
        divergence = toxic_rate * np.log(toxic_rate / base_rate)
        divergence += (1 - toxic_rate) * np.log((1 - toxic_rate) / (1 - base_rate))
        is_enriched = (_odds(toxic_rate) >= min_odds) & (
            counts * divergence > np.log(len(forms))
        )
        untagged_toxic, untagged_clean = (
            np.bincount(form_indices, mask & ~is_tagged[unique_indices])
            for mask in (is_toxic, ~is_toxic)
        )
        is_tagged |= np.isin(
            codes,
            forms[is_enriched & (2 * untagged_toxic >= min_odds * untagged_clean)],
        )
    return is_tagged & in_toxic_doc


def _fit_model(
    tokens: Tokens,
    tags: np.ndarray,
    in_toxic_doc: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> ToxicityModel:
    features = tokens.features(config.feature_bits)
    crf = fit_random_field(
        features, tags, tokens.bounds, 1 << config.feature_bits, config.steps
    )
    token_rate, density = (
        tags.sum() / (count + 1) for count in (len(tags), in_toxic_doc.sum())
    )
    return ToxicityModel(crf, token_rate, density, prior)
