"""Classify text as toxic or ordinary by how well it compresses with a zstandard dictionary for each class.

A text is split into windows of a few words, and each window is compressed with both dictionaries. Its *gain* is the
number of bytes that the toxic dictionary saves over the ordinary one. Labelled documents are used to calibrate the
likelihood ratio of each gain and the decision threshold.

Toxic text consists mostly of ordinary words, so frequency-based training would produce two dictionaries that differ
only by noise. Instead, each is a raw-content dictionary of the words that are discriminative for its class, alone or
grouped by stem. Both also include ordinary words that merely resemble toxic ones, so that those words have no gain.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    asinh,
    broadcast,
    col,
    concat,
    exp,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    octet_length,
    size,
    split,
    substring,
    when,
    xxhash64,
)

from ticklake.llm.batches import to_list_array, with_computed_columns
from ticklake.llm.documents import normalised_words
from ticklake.sources.workspace import materialize

WINDOW_WORDS = 8
# Maximum number of labelled ids per class used to train the dictionaries.
MAX_EXAMPLES = 5_000

# Maximum word count and word length for each of a dictionary's two sections (shared and class-specific).
_DICTIONARY_WORDS = 4_000
_MAX_WORD_BYTES = 40
# A discriminative word must be this many times as frequent in its class, with a significant log-likelihood ratio.
_MIN_ODDS_RATIO = 8
_MIN_SURPRISE = 8
# Words that share a prefix of one of these lengths are treated as forms of the same stem.
_STEM_LENGTHS = range(4, 9)

# Gains are clipped to the range from 0 to this value.
_MAX_GAIN = 7
_NUM_GAIN_BINS = _MAX_GAIN + 1
# Candidate fractions of toxic windows, since a toxic passage may be all of a text or a small part of it.
_TOXIC_SHARES = (1, 1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1_024, 1 / 4_096)
_EVIDENCE_STEP = 0.25
_MAX_THRESHOLD_STEPS = 128


@dataclass(frozen=True)
class Dictionaries:
    """Two raw-content dictionaries, padded to equal length so that shared content has the same offsets in both."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of(
        cls, toxic: list[str], ordinary: list[str], shared: list[str]
    ) -> "Dictionaries":
        """Build from words in descending order of importance. The top words go last, where matches are cheapest."""
        shared_section, *class_sections = (
            b"".join(f" {word} |".encode() for word in words[::-1])
            for words in (shared, toxic, ordinary)
        )
        width = max(map(len, class_sections))
        return cls(
            *[
                shared_section + words.rjust(width, b"|") + b"|" * 8
                for words in class_sections
            ]
        )

    def gains(self, windows: list[bytes]) -> np.ndarray:
        """Return each window's compressed size with the ordinary dictionary minus its size with the toxic one."""
        # Pad with a compressible run so that zstandard does not store such short inputs uncompressed.
        padding = b" " + bytes(32)
        padded = [b"^ " + window + padding for window in windows]
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(content).compress, padded)),
                np.int64,
                len(padded),
            )
            for content in (self.toxic, self.ordinary)
        )
        return ordinary_sizes - toxic_sizes


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Matches under six bytes are mostly noise, and a deep search is needed to find the right form of a stem.
    params = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=6, search_log=6, window_log=20, hash_log=18, chain_log=17
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class Calibration:
    """The toxic-to-ordinary likelihood ratio of each gain, and the decision threshold on the log-likelihood ratio."""

    ratios: tuple[float, ...]
    threshold: float

    def judge(self, gains_df: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 computed from ``gains``, and ``predicted``, which is 1 if score >= 0.5."""
        score = 1 / (
            1
            + exp(
                math.asinh(self.threshold) - asinh(_log_likelihood_ratio(self.ratios))
            )
        )
        return gains_df.withColumn("score", score).withColumn(
            "predicted", (col("score") >= 0.5).cast("int")
        )


def _log_likelihood_ratio(ratios: tuple[float, ...]) -> Column:
    """Return the log-likelihood ratio of a text's gains, maximised over the candidate shares of toxic windows."""

    def compute_llr(share: float) -> Column:
        terms = [
            col("gains")[gain] * math.log(1 - share + share * ratio)
            for gain, ratio in enumerate(ratios)
        ]
        return reduce(add, terms) + math.log(share) / 2

    return greatest(*map(compute_llr, _TOXIC_SHARES))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Replace ``text`` with ``gains``, ``score`` and ``predicted``, training on ``labels`` (``doc_id``, ``toxic``).

    The dictionaries are trained on three quarters of the labelled ids, up to ``max_examples`` per class, and all
    other labelled documents are held out for calibration. Labels with a null field or no matching document are
    ignored, and an id with several labels is toxic if any of them is. Identical texts get the same score. A text
    without letters is never predicted toxic, and neither is any text if there are no toxic examples.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(labels.join(documents.select("doc_id").distinct(), "doc_id"))
    id_hash = xxhash64(col("doc_id").cast("long"))
    toxic_labels, ordinary_labels = (
        labels.filter((col("toxic") == is_toxic) & (id_hash % 4 != 0))
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
        for is_toxic in (True, False)
    )
    train_labels = broadcast(materialize(toxic_labels.union(ordinary_labels)))

    dictionaries = train_dictionaries(
        documents.select("doc_id", "text").join(train_labels, "doc_id")
    )
    gains_df = materialize(
        measure_compression_gains(documents, dictionaries).drop("text")
    )
    holdout_df = gains_df.select("doc_id", "gains").join(
        labels.join(train_labels, "doc_id", "left_anti"), "doc_id"
    )
    return calibrate(holdout_df).judge(gains_df)


def train_dictionaries(examples: DataFrame) -> Dictionaries:
    """Train the dictionaries on each example's full ``text`` and boolean ``toxic`` label."""
    support = materialize(_count_word_support(examples))
    toxic_total, ordinary_total = (
        1 + (total or 0)
        for total in support.agg(F.sum("toxic"), F.sum("ordinary")).first()
    )
    toxic_share = toxic_total / (toxic_total + ordinary_total)
    toxic_words = _select_discriminative_words(
        support.select("word", "toxic", "ordinary"), toxic_share
    )
    ordinary_words = _select_discriminative_words(
        support.select("word", "ordinary", "toxic"), 1 - toxic_share
    )

    def compute_initial_gains(words: pa.Array) -> list[np.ndarray]:
        return [
            Dictionaries.of(toxic_words, ordinary_words, []).gains(words.to_pylist())
        ]

    benign_words = support.filter(
        (col("ordinary") > 0)
        & ~_is_overrepresented(col("toxic"), col("ordinary"), toxic_share)
    )
    benign_gains = with_computed_columns(
        benign_words, col("word").cast("binary"), "gain long", compute_initial_gains
    )
    false_positives = _collect_top_words(
        benign_gains.filter(col("gain") > 0), col("ordinary")
    )
    toxic_set = set(toxic_words)
    return Dictionaries.of(
        toxic_words,
        ordinary_words,
        [word for word in false_positives if word not in toxic_set],
    )


def _count_word_support(examples: DataFrame) -> DataFrame:
    """Count the independent occurrences of each ``word`` in ``toxic`` and in ``ordinary`` text.

    Duplicated passages must not inflate a word's support, so it is the minimum of its distinct texts, distinct
    preceding words and distinct following words. These are estimated with 64-bit sketches; once all three are
    half full, the raw count is used instead.
    """
    words = concat(
        array(lit("^")),
        array_remove(split(normalised_words(), " "), ""),
        array(lit("$")),
    )
    texts = examples.select(
        "toxic", xxhash64("text").alias("text"), words.alias("words")
    )
    shifted = [F.slice("words", start, size("words") - 2) for start in (1, 2, 3)]
    trigrams = texts.select(
        "toxic", "text", inline(arrays_zip(*shifted)).alias("before", "word", "after")
    )
    distinct_counts = [
        expr(f"bit_count(bit_or(shiftleft(1L, hash({name}) & 63)))")
        for name in ("text", "before", "after")
    ]
    min_distinct = least(*distinct_counts)
    by_class = trigrams.filter(octet_length("word") <= _MAX_WORD_BYTES).groupBy(
        "word", "toxic"
    )
    by_class = by_class.agg(
        when(min_distinct < 32, min_distinct).otherwise(F.count("*")).alias("support")
    )
    return by_class.groupBy("word").agg(
        F.sum(when(col("toxic"), col("support")).otherwise(0)).alias("toxic"),
        F.sum(when(col("toxic"), 0).otherwise(col("support"))).alias("ordinary"),
    )


def _is_overrepresented(
    class_count: Column,
    other_count: Column,
    class_share: float,
    odds_ratio: float = _MIN_ODDS_RATIO,
) -> Column:
    return class_count / class_share > odds_ratio * other_count / (1 - class_share)


def _select_discriminative_words(support: DataFrame, class_share: float) -> list[str]:
    """Return the words that are strongly overrepresented in a class with ``class_share`` of all occurrences.

    ``support`` holds each word with its support inside and outside the class. In inflected languages, each form may
    be too rare to be significant, so a form also qualifies if it is overrepresented at all and its stem is
    discriminative. The most frequent form adds only one to its stem's count; otherwise it would pull in every word
    that happens to share its prefix.
    """
    words = support.toDF("word", "own", "other")
    class_count = col("own")
    other_count = col("other")

    def llr_term(count: Column, expected_share: float) -> Column:
        return count * log(
            greatest(count, lit(1)) / ((class_count + other_count) * expected_share)
        )

    llr = llr_term(class_count, class_share) + llr_term(other_count, 1 - class_share)
    is_discriminative = _is_overrepresented(class_count, other_count, class_share) & (
        llr >= _MIN_SURPRISE
    )
    prefixes = array_distinct(
        array(*[substring("word", 1, length) for length in _STEM_LENGTHS])
    )
    forms = words.withColumn("stem", explode(prefixes))
    stems = forms.groupBy("stem").agg(
        (F.sum(class_count) - F.max(class_count) + 1).alias("own"),
        F.sum(other_count).alias("other"),
    )
    candidate_forms = forms.filter(
        _is_overrepresented(class_count, other_count, class_share, odds_ratio=1)
    )
    stem_matches = candidate_forms.join(
        stems.filter(is_discriminative), "stem", "left_semi"
    ).drop("stem")
    return _collect_top_words(
        words.filter(is_discriminative).unionByName(stem_matches).distinct(), llr
    )


def _collect_top_words(words: DataFrame, importance: Column) -> list[str]:
    return [
        row.word
        for row in words.orderBy(importance.desc(), "word")
        .limit(_DICTIONARY_WORDS)
        .collect()
    ]


def measure_compression_gains(
    documents: DataFrame, dictionaries: Dictionaries, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``gains``, a histogram of the text's windows by compression gain: 0 bytes or less, 1, 2, and so on."""

    def compute_histograms(texts: pa.Array) -> list[pa.Array]:
        windows, window_counts = [], []
        for words in map(bytes.split, texts.to_pylist()):
            starts = range(0, len(words), window_words)
            windows += [
                b" ".join(words[start : start + window_words]) for start in starts
            ]
            window_counts.append(len(starts))
        bin_indices = np.repeat(
            np.arange(len(texts)) * _NUM_GAIN_BINS, window_counts
        ) + dictionaries.gains(windows).clip(0, _MAX_GAIN)
        return [
            to_list_array(
                np.bincount(bin_indices, minlength=len(texts) * _NUM_GAIN_BINS),
                np.full(len(texts), _NUM_GAIN_BINS),
            )
        ]

    return with_computed_columns(
        documents,
        normalised_words().cast("binary"),
        "gains array<long>",
        compute_histograms,
    )


def calibrate(holdout_df: DataFrame) -> Calibration:
    """Fit the likelihood ratios and threshold to the ``gains`` and boolean ``toxic`` of all given documents.

    The documents should be held out from dictionary training. The threshold is chosen from the middle of those that
    minimise classification errors, and is always positive.
    """
    holdout_df = materialize(holdout_df.select("toxic", "gains"))
    # Smooth sparse data with pseudocounts, using a prior in which large gains are more likely in toxic text.
    window_counts = {
        True: 16 * 0.5 ** np.arange(_NUM_GAIN_BINS),
        False: 256 * 0.25 ** np.arange(_NUM_GAIN_BINS),
    }
    totals = holdout_df.groupBy("toxic").agg(
        *[F.sum(col("gains")[gain]) for gain in range(_NUM_GAIN_BINS)]
    )
    for is_toxic, *counts in totals.collect():
        window_counts[is_toxic] += counts
    ratios = tuple(
        (
            window_counts[True]
            / window_counts[True].sum()
            / (window_counts[False] / window_counts[False].sum())
        ).tolist()
    )

    step = greatest(
        lit(0),
        least(
            floor(_log_likelihood_ratio(ratios) / _EVIDENCE_STEP),
            lit(_MAX_THRESHOLD_STEPS),
        ),
    )
    candidate_steps = np.arange(1, _MAX_THRESHOLD_STEPS + 1)
    errors = np.zeros(_MAX_THRESHOLD_STEPS)
    for is_toxic, observed_step, count in (
        holdout_df.groupBy("toxic", step.alias("step")).count().collect()
    ):
        errors += count * ((observed_step >= candidate_steps) != is_toxic)
    best_thresholds = candidate_steps[errors == errors.min()] * _EVIDENCE_STEP
    return Calibration(
        ratios,
        float(
            best_thresholds[
                np.abs(
                    np.log(best_thresholds)
                    - np.log(best_thresholds[0] * best_thresholds[-1]) / 2
                ).argmin()
            ]
        ),
    )
