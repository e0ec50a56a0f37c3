"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts.

Moderation provides positive labels but rarely negative ones. Non-negative positive-unlabelled
(nnPU) learning (Kiryo et al., 2017) needs no negatives: unlabelled data is a mixture with a known
class prior, so the loss on negatives is the loss on unlabelled data minus the prior-weighted loss
on positives. An estimate below zero indicates overfitting, in which case training takes a gradient
ascent step on that estimate instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    offsets_from_lengths,
    count_pairs,
    flatten_lists,
    to_list_array,
    parent_indices,
)
from playmart.llm.tasks import (
    add_computed_columns,
    map_batches,
    slice_batches,
    sanitize_text,
)
from playmart.llm.words import ASCII_NON_ALPHANUMERICS, split_words
from playmart.sources.scratch import materialize_observing, temporary_folder

# Word prefixes are also used as terms, so that inflected forms share features.
_STEM_LENGTHS = range(4, 9)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_EVIDENCE = 10.83
_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
# L1 penalty, in units of confirmed texts: terms that appear in too few get zero weight.
_WEIGHT_PENALTY = 0.1
_WINDOW_WORDS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over words and stems; a stem ends in ``*``."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum score across the full text and its sliding windows."""
        terms, offsets, positions, term_ids = _find_terms(
            texts, pa.array(self.terms, pa.string())
        )
        rows = parent_indices(offsets)[positions]
        lengths = np.diff(offsets)
        logits = _FeatureMatrix.counting(rows, term_ids, lengths, len(terms)).times(
            self.weights
        )

        # Windows overlap by half, so a word falls in two unless it is near either end of its text.
        stride = _WINDOW_WORDS // 2
        window_counts = np.maximum((lengths - 1) // stride, 1)
        window_offsets = offsets_from_lengths(window_counts)
        window_indices = (positions - offsets[rows]) // stride - np.array([[0], [1]])
        in_range = (window_indices >= 0) & (window_indices < window_counts[rows])
        window_features = _FeatureMatrix.counting(
            (window_offsets[rows] + window_indices)[in_range],
            np.broadcast_to(term_ids, window_indices.shape)[in_range],
            np.minimum(lengths, _WINDOW_WORDS).repeat(window_counts),
            len(terms),
        )
        logits = np.maximum(
            logits,
            np.maximum.reduceat(
                window_features.times(self.weights), window_offsets[:-1]
            ),
        )
        return _sigmoid(logits + self.bias)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score is the maximum across the full text and its overlapping windows, so benign text
    cannot mask a toxic passage. Null or empty text scores the same as text with no known terms.
    All rows and other columns are preserved; the two output columns are overwritten if present.
    """
    scored_df = add_computed_columns(
        documents,
        [sanitize_text(text)],
        lambda texts: {"score": model.score(texts)},
        "score double",
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Return the ``documents`` that score below ``threshold``, with all columns unchanged."""
    nested_df = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_toxicity(nested_df, model, threshold=threshold)
        .filter("predicted = 0")
        .select("row.*")
    )


def train_toxicity_model(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    id: str = "doc_id",
    text: str = "text",
    miss_cost: float = 7 / 3,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    max_terms: int = 8192,
    max_entries: int = 2_000_000,
) -> ToxicityModel:
    """Train a model using the ids in ``confirmed`` as positives and all documents as unlabelled.

    Rows with a null id are excluded, and confirmed ids are deduplicated. If there are no confirmed
    documents, the model scores every text close to 0.

    Args:
        prior: fraction of ``documents`` that are toxic.
        miss_cost: cost of a false negative relative to a false positive.
        max_confirmed, max_unlabelled: maximum number of training ids of each kind, sampled by hash.
        max_terms: maximum vocabulary size, selected from terms overrepresented in toxic text.
        max_entries: approximate limit on (text, term) entries in the NumPy feature matrix. Both
            samples are downsampled at the same rate to stay within it.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    texts_df = documents.select(
        F.col(id).alias("id"), sanitize_text(text).alias("text")
    )
    toxic_ids = (
        confirmed.select(F.col(id).alias("id"))
        .join(texts_df, "id", "left_semi")
        .distinct()
    )
    sampled_ids = _sample_ids(toxic_ids, max_confirmed, True).union(
        _sample_ids(texts_df, max_unlabelled, False)
    )
    with temporary_folder(documents.sparkSession, "toxicity") as folder:
        sample_df, counts = materialize_observing(
            texts_df.join(F.broadcast(sampled_ids), "id"),
            folder,
            confirmed=F.count_if("is_confirmed"),
            unlabelled=F.count_if(~F.col("is_confirmed")),
        )
        if not counts["confirmed"] or not prior:
            return ToxicityModel([], np.zeros(0), _logit(0))
        terms = _select_informative_terms(
            sample_df, counts["confirmed"], counts["unlabelled"], prior, max_terms
        )
        schema = "terms array<int>, values array<float>"
        examples = add_computed_columns(
            sample_df, [F.col("text")], partial(_feature_lists, terms), schema
        )
        examples, metrics = materialize_observing(
            examples.drop("text"), folder, n=F.sum(F.size("terms"))
        )
        examples = examples.filter(
            _uniform_hash("thinning") < max_entries / max(metrics["n"], 1)
        ).toArrow()

    examples = examples.sort_by([("is_confirmed", "ascending"), ("id", "ascending")])
    term_ids, offsets = flatten_lists(examples["terms"].combine_chunks())
    values, _ = flatten_lists(examples["values"].combine_chunks())
    features = _FeatureMatrix(
        parent_indices(offsets), term_ids, values, (len(examples), len(terms))
    )
    return ToxicityModel(
        terms, *_fit(features, examples["is_confirmed"].to_numpy(), prior, miss_cost)
    )


def risk_gradient(
    logits: np.ndarray, is_confirmed: np.ndarray, prior: float, miss_cost: float = 1.0
) -> np.ndarray:
    """Return the nnPU risk gradient with respect to each logit, using the sigmoid loss."""
    pos_weights = is_confirmed * prior / max(is_confirmed.sum(), 1)
    neg_weights = ~is_confirmed / max((~is_confirmed).sum(), 1) - pos_weights
    probability = _sigmoid(logits)
    is_overfitting = neg_weights @ probability < 0
    probability_grad = (
        -neg_weights if is_overfitting else neg_weights - miss_cost * pos_weights
    )
    return probability_grad * probability * (1 - probability)


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse document-term matrix in coordinate (COO) format."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: pa.Array, terms: list[str]) -> _FeatureMatrix:
        _, offsets, positions, term_ids = _find_terms(
            texts, pa.array(terms, pa.string())
        )
        return cls.counting(
            parent_indices(offsets)[positions], term_ids, np.diff(offsets), len(terms)
        )

    @classmethod
    def counting(
        cls, rows: np.ndarray, term_ids: np.ndarray, lengths: np.ndarray, n_terms: int
    ) -> _FeatureMatrix:
        """Build a matrix of sublinear term frequencies, normalized to downweight long texts."""
        rows, term_ids, counts = count_pairs(rows, term_ids)
        values = np.log1p(counts / (1 + lengths[rows] / 200))
        return cls(rows, term_ids, values, (len(lengths), n_terms))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, self.values * vector[self.rows], self.shape[1])


def _fit(
    features: _FeatureMatrix, is_confirmed: np.ndarray, prior: float, miss_cost: float
) -> tuple[np.ndarray, float]:
    """Fit with full-batch Adam, keeping weights non-negative so no term can offset a toxic one."""
    l1_penalty = _WEIGHT_PENALTY * prior / max(is_confirmed.sum(), 1)
    parameters = np.append(np.zeros(features.shape[1]), _logit(prior))
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        logits = features.times(weights) + parameters[-1]
        logit_grad = risk_gradient(logits, is_confirmed, prior, miss_cost)
        weight_grad = (
            features.transposed_times(logit_grad) + _WEIGHT_DECAY * weights + l1_penalty
        )
        gradient = np.append(weight_grad, logit_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * update
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])


def _sample_ids(df: DataFrame, max_rows: int, is_confirmed: bool) -> DataFrame:
    """Sample ids from the ``max_rows`` lowest-hash rows; the prefilter only reduces sort cost."""
    ids = df.select("id").filter("id IS NOT NULL")
    candidate_ids = ids.filter(
        _uniform_hash("sample") < (2 * max_rows + 100) / max(ids.count(), 1)
    )
    sampled_ids = (
        candidate_ids.orderBy(_uniform_hash("sample"), "id").limit(max_rows).distinct()
    )
    return sampled_ids.withColumn("is_confirmed", F.lit(is_confirmed))


def _uniform_hash(salt: str) -> Column:
    return F.xxhash64(F.lit(salt), "id") / 2.0**64 + 0.5


def _select_informative_terms(
    sample_df: DataFrame,
    n_confirmed: int,
    n_unlabelled: int,
    prior: float,
    max_terms: int,
) -> list[str]:
    """Select terms that are strongly overrepresented in toxic text and pass a G-test."""
    counts_df = map_batches(
        sample_df, _document_frequencies, "term string, toxic bigint, other bigint"
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "other"))
    )
    toxic, other = F.col("toxic"), F.col("other")
    pooled_rate = (toxic + other) / (n_confirmed + n_unlabelled)

    def score_cell(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    g_statistic = 2 * sum(
        score_cell(observed, size * pooled_rate)
        + score_cell(size - observed, size * (1 - pooled_rate))
        for observed, size in ((toxic, n_confirmed), (other, n_unlabelled))
    )
    is_enriched = (
        prior * toxic / n_confirmed >= (1 + 2 * prior) / 3 * other / n_unlabelled
    )
    enriched_df = counts_df.filter(is_enriched).withColumn("evidence", g_statistic)
    ranked_df = enriched_df.filter(F.col("evidence") >= _MIN_EVIDENCE).orderBy(
        F.desc("evidence"), "term"
    )
    return [row.term for row in ranked_df.select("term").take(max_terms)]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches, "text"):
        terms, offsets, positions, term_ids = _find_terms(batch["text"])
        rows, term_ids, _ = count_pairs(parent_indices(offsets)[positions], term_ids)
        is_confirmed = batch["is_confirmed"].to_numpy(zero_copy_only=False)[rows]
        yield {
            "term": terms,
            "toxic": np.bincount(term_ids[is_confirmed], minlength=len(terms)),
            "other": np.bincount(term_ids[~is_confirmed], minlength=len(terms)),
        }


def _feature_lists(terms: list[str], texts: pa.Array) -> dict:
    features = _FeatureMatrix.of(texts, terms)
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    return {
        "terms": to_list_array(features.terms, offsets),
        "values": to_list_array(features.values, offsets),
    }


def _find_terms(texts: pa.Array, terms: pa.Array | None = None) -> tuple:
    """Find occurrences of ``terms`` in ``texts``, defaulting to all words and stems.

    Returns the terms, each text's word offsets, and the word position and term id of each match.
    """
    cleaned_texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    words = split_words(cleaned_texts, ASCII_NON_ALPHANUMERICS)
    forms = [vocab := pc.utf8_lower(words.vocabulary.cast(pa.string()))]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocab, 0, length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(vocab), length), stems, None)
        )
    forms = pa.concat_arrays(forms)
    terms = forms.unique().drop_null() if terms is None else terms
    form_term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    term_ids = form_term_ids.reshape(1 + len(_STEM_LENGTHS), len(vocab)).take(
        words.codes, axis=1
    )
    positions = np.broadcast_to(np.arange(len(words.codes)), term_ids.shape)
    return terms, words.bounds, positions[term_ids >= 0], term_ids[term_ids >= 0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return math.log((probability + 1e-6) / (1 - probability + 1e-6))
