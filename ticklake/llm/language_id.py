"""Language identification for documents that may be multilingual.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", TACL 2014.
Each language is a distribution over hashed byte n-grams, which gives every word a likelihood per language. A document
is a mixture in which each word comes from one language. Expectation-maximisation estimates the mixture proportions
(shares), and a language is selected only if the likelihood gain exceeds a penalty for the added parameter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, struct

from ticklake.llm.batches import (
    Words,
    to_list_array,
    iter_chunks,
    lengths_to_offsets,
    unpack_binary,
    with_computed_columns,
)
from ticklake.llm.documents import normalised_words, text

UNDETERMINED = "und"
# The model is broadcast and takes half a megabyte for each language.
MAX_LANGUAGES = 256

_ORDERS = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Interpolation weight of the background distribution, which is pooled over all languages.
_SMOOTHING = 0.01
# Floor on a word's likelihood relative to its best language, so that names and codes cannot dominate the prediction.
_MIN_LIKELIHOOD = 1e-3
# Words are weighted by length, because scripts without spaces yield few, long words. This many bytes have weight 1.
_WORD_BYTES = 6
_ITERATIONS = 8
_REFIT_ITERATIONS = 3
# Texts are fitted in chunks of about this many (word, language) pairs. A longer text is never split.
_PAIRS_PER_RUN = 2_000_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities with one row per language and one column per n-gram bucket, plus a final zero for padding."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_profiles(
    documents: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Train a profile per ``lang`` from the n-gram counts of each full ``text``, ignoring null and ``und`` labels.

    Raises ``ValueError`` for more than ``max_languages`` distinct labels, because the model must fit in every task.
    """
    labelled = documents.filter(col("lang").cast("string") != UNDETERMINED)
    labelled = labelled.select(
        col("lang").cast("string"), normalised_words().cast("binary").alias("words")
    )
    if (
        labelled.select("lang").distinct().limit(max_languages + 1).count()
        > max_languages
    ):
        raise ValueError(
            f"the documents have more than {max_languages} different values of lang"
        )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, count double"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _BUCKETS))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    background = (counts.sum(axis=0) + 1) / (counts.sum() + _BUCKETS)
    smoothed = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING * background
    return LanguageProfiles(
        languages, np.pad(np.log(smoothed), [(0, 0), (0, 1)]).astype(np.float32)
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, penalty: float = 4.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, the detected languages and their shares in descending order.

    ``lang_pred`` is the language with the largest share, with ties broken by name. ``score`` is that share, from 0 to
    1, smoothed with a pseudo-count of one word to discount short texts. Each additional language must raise the log
    likelihood by ``penalty`` times the log of the text length. Any number of the trained languages may be detected.

    A text without letters, or any text if ``profiles`` is empty, is labelled ``und`` with score 0 and no languages.
    """
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_computed_columns(
        documents,
        normalised_words().cast("binary"),
        schema,
        partial(_predict_languages, profiles, penalty),
    )


def filter_by_language_share(
    documents: DataFrame, profiles: LanguageProfiles, min_share: float = 0.4
) -> DataFrame:
    """Return the unchanged rows whose text contains letters and has a language with a share of at least ``min_share``.

    If ``profiles`` is empty, shares cannot be estimated, so only texts without letters are dropped.
    """
    if not profiles.languages:
        return documents.filter(text().rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select(struct("*").alias("document"), "text"), profiles
    )
    return predictions.filter(get("languages", 0)["share"] >= min_share).select(
        "document.*"
    )


def _ngram_buckets(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram starting at each byte, one row per n-gram order, and the word offsets.

    Each word is padded with a space on both sides. N-grams that run past its end get the padding bucket ``_BUCKETS``.
    """
    data, offsets = unpack_binary(pc.binary_join_element_wise(b"", words, b"", b" "))
    padded = np.pad(data, (0, _ORDERS))
    ngrams = np.zeros(len(data), np.uint32)
    buckets = np.empty((_ORDERS, len(data)), np.intp)
    for order in range(_ORDERS):
        ngrams = (ngrams << 8) | padded[order : order + len(data)]
        buckets[order] = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
        for bytes_from_end in range(1, order + 1):
            buckets[order, offsets[1:] - bytes_from_end] = _BUCKETS
    return buckets, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            counts = counts_by_language.setdefault(
                language.as_py(), np.zeros(_BUCKETS + 1)
            )
            for words in map(
                Words.of,
                iter_chunks([batch["words"].filter(pc.equal(batch["lang"], language))]),
            ):
                buckets, offsets = _ngram_buckets(words.distinct)
                occurrences = np.repeat(
                    np.bincount(words.codes).astype(np.float64), np.diff(offsets)
                )
                for order_buckets in buckets:
                    counts += np.bincount(order_buckets, occurrences, len(counts))
    for language, counts in counts_by_language.items():
        (nonzero,) = np.nonzero(counts[:_BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def _word_likelihoods(words: pa.BinaryArray, profiles: LanguageProfiles) -> np.ndarray:
    """Return word likelihoods, one row per language, relative to each word's most likely language."""
    buckets, offsets = _ngram_buckets(words)
    log_probs = np.stack(
        [
            np.add.reduceat(row[buckets].sum(axis=0), offsets[:-1])
            for row in profiles.log_probabilities
        ]
    )
    # Average over the n-gram orders, because they all cover the same bytes.
    return np.maximum(
        np.exp((log_probs - log_probs.max(axis=0)) / _ORDERS), _MIN_LIKELIHOOD
    )


@dataclass(frozen=True)
class _Occurrences:
    """The concatenated words of several texts. Likelihoods have one column per word, and shares one per text."""

    lengths: np.ndarray
    weights: np.ndarray

    def total(self, values: np.ndarray | float) -> np.ndarray:
        """Return the weighted sum of per-word values for each text."""
        return np.add.reduceat(
            values * self.weights, lengths_to_offsets(self.lengths)[:-1], axis=-1
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-text value for every word in that text."""
        return np.repeat(values, self.lengths, axis=-1)

    def fit(
        self, likelihoods: np.ndarray, shares: np.ndarray, iterations: int
    ) -> np.ndarray:
        """Refine the shares by expectation-maximisation."""
        for _ in range(iterations):
            joint = self.spread(shares) * likelihoods
            expected_counts = self.total(joint / joint.sum(axis=0))
            shares = expected_counts / expected_counts.sum(axis=0)
        return shares

    def log_likelihood(self, likelihoods: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Return the log likelihood of each text under its mixture."""
        return self.total(np.log((self.spread(shares) * likelihoods).sum(axis=0)))

    def ceiling(self, likelihoods: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Return a Jensen upper bound on each text's log likelihood over all mixtures. Better shares tighten it."""
        marginals = (self.spread(shares) * likelihoods).sum(axis=0)
        sizes = self.total(1.0)
        return self.total(np.log(marginals)) + sizes * np.log(
            self.total(likelihoods / marginals).max(axis=0) / sizes
        )


def _rank_languages(
    languages: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort([languages, -shares], axis=0)
    return np.take_along_axis(languages, order, axis=0), np.take_along_axis(
        shares, order, axis=0
    )


def _fit_mixtures(
    words: Words, lengths: np.ndarray, profiles: LanguageProfiles, penalty: float
) -> tuple[np.ndarray, ...]:
    """Fit non-empty texts and return their languages and shares (one row per rank, descending) and weighted sizes."""
    vocab_likelihoods = _word_likelihoods(words.distinct, profiles)
    weights = (pc.binary_length(words.distinct).to_numpy() / _WORD_BYTES).astype(
        np.float32
    )
    offsets = lengths_to_offsets(lengths)
    split_indices = 1 + np.flatnonzero(
        np.diff(offsets[:-1] * len(vocab_likelihoods) // _PAIRS_PER_RUN)
    )
    chunk_results = []
    for chunk_lengths, codes in zip(
        np.split(lengths, split_indices), np.split(words.codes, offsets[split_indices])
    ):
        texts = _Occurrences(chunk_lengths, weights[codes])
        likelihoods = vocab_likelihoods.take(codes, axis=1)
        sizes = texts.total(1.0)
        # Initialise with one EM step from uniform shares.
        shares = texts.fit(
            likelihoods,
            texts.total(likelihoods / likelihoods.sum(axis=0)) / sizes,
            _ITERATIONS,
        )
        upper_bounds = texts.ceiling(likelihoods, shares)
        languages, shares = _rank_languages(np.indices(shares.shape)[0], shares)
        likelihoods = vocab_likelihoods[texts.spread(languages), codes]
        selected_shares = _select_language_sets(
            texts, likelihoods, shares, penalty * np.log(2 + sizes), upper_bounds
        )
        chunk_results.append((*_rank_languages(languages, selected_shares), sizes))
    return tuple(np.concatenate(parts, axis=-1) for parts in zip(*chunk_results))


def _select_language_sets(
    texts: _Occurrences,
    likelihoods: np.ndarray,
    shares: np.ndarray,
    penalties: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Add languages by descending share, with a penalty for each, and return the shares of each text's best set.

    The search stops early for a text once even its likelihood upper bound cannot offset another language's penalty.
    """
    best_scores = np.full(len(penalties), -np.inf)
    best_shares = np.zeros_like(shares)
    for k in range(1, len(shares) + 1):
        is_active = upper_bounds - k * penalties > best_scores
        if not is_active.any():
            break
        word_mask = texts.spread(is_active)
        active_texts = _Occurrences(texts.lengths[is_active], texts.weights[word_mask])
        top_k_likelihoods = likelihoods[:k].compress(word_mask, axis=1)
        new_shares = active_texts.fit(
            top_k_likelihoods, shares[:k, is_active], _REFIT_ITERATIONS
        )
        scores = (
            active_texts.log_likelihood(top_k_likelihoods, new_shares)
            - k * penalties[is_active]
        )
        best_shares[:k, is_active] = np.where(
            scores > best_scores[is_active], new_shares, best_shares[:k, is_active]
        )
        best_scores[is_active] = np.maximum(scores, best_scores[is_active])
    return best_shares


def _predict_languages(
    profiles: LanguageProfiles, penalty: float, texts: pa.Array
) -> list[pa.Array]:
    labels = pa.array([*profiles.languages, UNDETERMINED])
    n_ranks = max(1, len(profiles.languages))
    languages = np.full((len(texts), n_ranks), len(labels) - 1)
    shares = np.zeros((len(texts), n_ranks))
    sizes = np.zeros(len(texts))
    words = Words.of(texts)
    if profiles.languages and len(words.codes):
        lengths = np.bincount(words.owners, minlength=len(texts))
        has_words = lengths > 0
        fitted_languages, fitted_shares, sizes[has_words] = _fit_mixtures(
            words, lengths[has_words], profiles, penalty
        )
        languages[has_words], shares[has_words] = fitted_languages.T, fitted_shares.T
    is_selected = shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(languages[is_selected]), shares[is_selected]], ["lang", "share"]
    )
    return [
        labels.take(languages[:, 0]),
        shares[:, 0] * sizes / (sizes + 1),
        to_list_array(entries, is_selected.sum(axis=1)),
    ]
