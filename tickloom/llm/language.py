"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams, estimated from all labelled texts. A
document is a sequence of short phrases, each drawn from one language. Expectation-maximisation (EM)
estimates the mixture weights from the phrase likelihoods, and a language is added to a document
only if it improves the likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    DEFAULT_SLICE_BYTES,
    Columns,
    CachedBroadcast,
    arrow_schema,
    bounded_slices,
    byte_lengths,
    group_into_lists,
    with_computed_columns,
)
from tickloom.llm.words import (
    SPACE,
    TokenizedTexts,
    expand_ranges,
    build_translation_table,
)
from tickloom.session import ship_code_with_tasks

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

_LETTERS = build_translation_table(rb"[^A-Za-z\x80-\xFF]", lower_case=True)
# Maps each n-gram order to the odd multiplier used to hash its n-grams into buckets.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 4: 0x85EBCA6B}
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_SHARE = 0.01
_PHRASE_WORDS = 4
# In nats: the cap on one phrase's evidence against a language, and the EM convergence threshold.
_MAX_EVIDENCE = 50.0
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """The log prior and n-gram bucket log probabilities of each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the full text of all rows with a non-null ``text`` and ``lang``.

    Counts are pre-aggregated per partition, so a dominant language causes no skew. The model takes
    half a megabyte per language regardless of corpus size. Duplicate rows are counted each time,
    and other columns are ignored. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    labelled_df = labelled_df.select("lang", F.make_valid_utf8("text")).toDF(
        "lang", "text"
    )
    labels_df = labelled_df.select("lang").dropna().distinct().orderBy("lang")
    labels = [row.lang for row in labels_df.take(max_languages + 1)]
    if len(labels) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    doc_counts, ngram_counts = _count_ngrams_per_label(labelled_df.dropna(), labels)
    observed_idx = np.flatnonzero(doc_counts)

    # Add a sentinel bucket for n-grams that cross a text boundary, equally unlikely in all languages.
    ngram_counts = np.pad(ngram_counts[observed_idx], ((0, 0), (0, 1)))
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _NUM_BUCKETS
    )
    log_priors = np.log(doc_counts[observed_idx] / doc_counts.sum())
    languages = [labels[i] for i in observed_idx]
    return LanguageModel(languages, log_priors, log_probabilities.astype(np.float32))


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add ``languages``, the primary language ``lang_pred`` and a ``score`` for each full ``text``.

    ``languages`` lists each detected ``lang`` with its ``share``, in descending order. Each extra
    language must improve the log likelihood by ``penalty`` nats plus half the log of the phrase
    count. The score is the primary language's share for a multilingual text, and its posterior
    probability otherwise. Ties go to the label that sorts first.

    Null texts and texts without letters get ``und``, score 0 and no languages, as does every text
    if the model is empty. All rows are returned, and each prediction depends only on its own text.
    Other columns pass through, except that those named like an output column are overwritten.
    """
    broadcast_model = CachedBroadcast(documents.sparkSession, model)
    valid_text = F.make_valid_utf8("text")
    return with_computed_columns(
        documents,
        valid_text,
        lambda texts: _predict(broadcast_model.get(), texts, penalty),
        PREDICTION_SCHEMA,
    )


class _Phrases:
    """Texts normalised to lowercase words surrounded by single spaces, and split into phrases."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.utf8_lower(texts), _LETTERS)
        has_words = words.counts > 0
        # Keep the space before each word, and append a trailing space to each text.
        keep_mask = words.data != SPACE
        keep_mask[words.starts - 1] = True
        word_offsets = np.append(0, (words.ends - words.starts + 1).cumsum())
        text_ends = word_offsets[(words.first + words.counts)[has_words]]
        self._letters = np.insert(words.data[keep_mask], text_ends, SPACE)
        self._text_ends = text_ends + np.arange(1, len(text_ends) + 1)

        self.counts = -(-words.counts // _PHRASE_WORDS)
        phrase_idx, text_idx = expand_ranges(np.zeros_like(self.counts), self.counts)
        first_words = words.first[text_idx] + phrase_idx * _PHRASE_WORDS
        self._starts = word_offsets[first_words] + has_words.cumsum()[text_idx] - 1

    def buckets(self) -> Iterator[np.ndarray]:
        """Yield the hash bucket at every byte offset, as one array per n-gram order.

        N-grams that cross a text boundary get the sentinel bucket ``_NUM_BUCKETS``.
        """
        padded = np.append(self._letters, np.zeros(4, np.uint8))
        four_bytes = np.ndarray(len(self._letters), "<u4", padded, strides=1).copy()
        for order, multiplier in _NGRAM_HASH_MULTIPLIERS.items():
            ngrams = four_bytes & np.uint32((1 << 8 * order) - 1)
            buckets = (ngrams * np.uint32(multiplier) >> 32 - _BUCKET_BITS).astype(
                np.intp
            )
            for offset in range(1, order):
                buckets[self._text_ends - offset] = _NUM_BUCKETS
            yield buckets

    def evidence(self, model: LanguageModel) -> np.ndarray:
        """Return log likelihoods by language and phrase, relative to each phrase's best language."""
        log_likelihoods = np.zeros((len(model.languages), len(self._starts)))
        for buckets in self.buckets():
            for row, log_probs in zip(log_likelihoods, model.log_probabilities):
                row += np.add.reduceat(log_probs.take(buckets), self._starts)
        # Correct for each byte being counted once per n-gram that contains it.
        log_likelihoods /= sum(_NGRAM_HASH_MULTIPLIERS)
        return np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -_MAX_EVIDENCE)


def _count_ngrams_per_label(
    labelled_df: DataFrame, labels: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's document count and n-gram counts by bucket, computed in a single pass."""
    schema = "label int, bucket int, uses bigint"
    batch_schema = arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket stores the document count.
        counts_by_label = defaultdict(lambda: np.zeros(_NUM_BUCKETS + 1, np.int64))
        for batch in batches:
            for label in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], label))
                bucket_counts = counts_by_label[labels.index(label.as_py())]
                bucket_counts[-1] += len(texts)
                for chunk in bounded_slices(byte_lengths(texts), DEFAULT_SLICE_BYTES):
                    for buckets in _Phrases(texts[chunk]).buckets():
                        bucket_counts[:-1] += np.bincount(
                            buckets, minlength=_NUM_BUCKETS + 1
                        )[:-1]
        for label_idx, bucket_counts in counts_by_label.items():
            nonzero_idx = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                [
                    np.full(len(nonzero_idx), label_idx),
                    nonzero_idx,
                    bucket_counts[nonzero_idx],
                ],
                schema=batch_schema,
            )

    ship_code_with_tasks()
    totals = (
        labelled_df.mapInArrow(count_partition, schema)
        .groupBy("label", "bucket")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros((len(labels), _NUM_BUCKETS + 1))
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    return counts[:, -1], counts[:, :-1]


def _predict(model: LanguageModel, texts: pa.Array, penalty: float) -> Columns:
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    valid_idx = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
    labels = pa.array([*model.languages, UNDETERMINED])
    weights = np.zeros((len(texts), len(model.languages)))
    primary_idx = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if len(valid_idx) and model.languages:
        phrases = _Phrases(texts.take(valid_idx))
        fitted_weights, scores[valid_idx] = _select_languages(
            phrases.evidence(model), phrases.counts, model, penalty
        )
        weights[valid_idx], primary_idx[valid_idx] = (
            fitted_weights.T,
            fitted_weights.argmax(axis=0),
        )

    text_idx, lang_idx = np.nonzero(weights)
    order = np.lexsort((-weights[text_idx, lang_idx], text_idx))
    fields = [labels.take(lang_idx[order]), weights[text_idx, lang_idx][order]]
    languages = group_into_lists(
        pa.StructArray.from_arrays(fields, ["lang", "share"]), text_idx, len(texts)
    )
    return labels.take(primary_idx), scores.clip(0, 1), languages


def _select_languages(
    log_likelihoods: np.ndarray,
    phrase_counts: np.ndarray,
    model: LanguageModel,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages by penalised likelihood and return mixture weights and scores.

    Languages are added in descending order of their weight in the full mixture. That mixture also
    gives an upper bound on the likelihood of any subset, so most texts exit the search immediately.
    """
    monolingual_loglik = _sum_per_text(log_likelihoods, phrase_counts)
    log_joint = monolingual_loglik + model.log_priors[:, None]
    weights = np.eye(len(monolingual_loglik))[:, log_joint.argmax(axis=0)]
    scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    best_loglik = monolingual_loglik.max(axis=0)
    penalties = penalty + np.log(phrase_counts) / 2

    likelihoods = np.exp(log_likelihoods)
    full_weights, upper_bound = _fit_mixture_weights(
        likelihoods, phrase_counts, np.ones_like(monolingual_loglik)
    )
    ranks = (-full_weights).argsort(axis=0, kind="stable").argsort(axis=0)
    for num_added in range(1, len(monolingual_loglik)):
        can_improve = upper_bound - num_added * penalties > best_loglik
        if not can_improve.any():
            break
        active_likelihoods = likelihoods[:, np.repeat(can_improve, phrase_counts)]
        trial_weights, loglik = _fit_mixture_weights(
            active_likelihoods,
            phrase_counts[can_improve],
            ranks[:, can_improve] <= num_added,
        )
        loglik -= num_added * penalties[can_improve]
        improved = loglik > best_loglik[can_improve]
        improved_idx = np.flatnonzero(can_improve)[improved]
        weights[:, improved_idx], best_loglik[improved_idx] = (
            trial_weights[:, improved],
            loglik[improved],
        )
        scores[improved_idx] = trial_weights[:, improved].max(axis=0)
    return weights, scores


def _fit_mixture_weights(
    likelihoods: np.ndarray, phrase_counts: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask`` and return the weights and log likelihoods.

    Convergence is checked per text, so a result does not depend on the other texts in the batch.
    """
    weights = language_mask / language_mask.sum(axis=0)
    loglik = np.full(len(phrase_counts), -np.inf)
    active_idx = np.arange(len(phrase_counts))
    while len(active_idx):
        joint = likelihoods * np.repeat(weights[:, active_idx], phrase_counts, axis=1)
        marginal = joint.sum(axis=0)
        weights[:, active_idx] = (
            _sum_per_text(joint / marginal, phrase_counts) / phrase_counts
        )
        new_loglik = _sum_per_text(np.log(marginal), phrase_counts)
        not_converged = new_loglik - loglik[active_idx] > _CONVERGENCE_TOLERANCE
        loglik[active_idx] = new_loglik
        likelihoods = likelihoods.compress(
            np.repeat(not_converged, phrase_counts), axis=1
        )
        active_idx = active_idx[not_converged]
        phrase_counts = phrase_counts[not_converged]
    return weights, loglik


def _sum_per_text(values: np.ndarray, phrase_counts: np.ndarray) -> np.ndarray:
    """Sum the per-phrase values of each text along the last axis."""
    return np.add.reduceat(values, phrase_counts.cumsum() - phrase_counts, axis=-1)
