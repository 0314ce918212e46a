"""Tests for exchange clustering and the class bigram model, checked against directly computed counts."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from ticklake.llm.class_lm import score_texts, train_class_model
from ticklake.llm.word_classes import BOUNDARY, Clustering, compute_exchange_gains

PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["red", "old", "big", "wet"],
    ["cat", "dog", "hen", "fox"],
    ["ran", "sat"],
]


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(5) for words in PARTS_OF_SPEECH)


TRAINING_TEXTS = [generate_sentences(n) for n in range(80)] + ["The rarest old cat sat"]


@pytest.fixture(scope="module")
def model(spark):
    return train_class_model(
        documents(spark, enumerate(TRAINING_TEXTS)), classes=10, lexicon_words=13
    )


def get_word_classes(model, words) -> list[int]:
    return model.clustering.classes[
        model.lexicon.look_up(pa.array(words, pa.binary()))[0]
    ].tolist()


def test_exchange_gains_equal_log_likelihood_change():
    rng = np.random.default_rng(0)
    sequence = rng.integers(9, size=300)
    classes = rng.integers(4, size=9)
    counts = np.zeros((9, 9))
    np.add.at(counts, (np.roll(sequence, 1), sequence), 1)

    def build_clustering(assignments):
        return Clustering(
            assignments, np.eye(4)[assignments].T @ counts @ np.eye(4)[assignments]
        )

    baseline = build_clustering(classes)
    membership = np.eye(4)[classes]
    for unit in range(9):
        contexts = (
            counts[unit] @ membership,
            counts[:, unit] @ membership,
            counts[unit, unit],
        )
        log_likelihoods = [
            build_clustering(
                np.where(np.arange(9) == unit, target, classes)
            ).log_likelihood
            for target in range(4)
        ]
        gains = compute_exchange_gains(baseline.bigrams, classes[unit], *contexts)
        assert gains == pytest.approx(
            np.array(log_likelihoods) - baseline.log_likelihood, abs=1e-8
        )


def test_no_class_mixes_parts_of_speech(model):
    classes_by_pos = [set(get_word_classes(model, words)) for words in PARTS_OF_SPEECH]
    assert sum(map(len, classes_by_pos)) == len(
        set.union(*classes_by_pos)
    ) and BOUNDARY not in set.union(*classes_by_pos)


def test_class_bigram_counts_cover_entire_corpus(model):
    expected = Counter(
        p
        for text in TRAINING_TEXTS
        for p in pairwise([0, *get_word_classes(model, text.lower().split()), 0])
    )
    assert {
        bigram: count
        for bigram, count in np.ndenumerate(model.clustering.bigrams)
        if count
    } == expected


def test_probabilities_sum_to_one_and_match_scores(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*text.lower().split(), None]
    )
    transitions = 10 ** model.log_steps()

    def get_class(token):
        return get_word_classes(model, [token])[0] if token else BOUNDARY

    def probability(previous, token):
        return transitions[get_class(previous), get_class(token)] * (counts[token] + 1)

    for previous in counts:
        unseen_mass = np.delete(transitions[get_class(previous)], BOUNDARY).sum()
        assert sum(
            probability(previous, token) for token in counts
        ) + unseen_mass == pytest.approx(1)

    texts = [generate_sentences(100), "the rarest rarest unheard hen", "", None]
    text_bigrams = [
        list(pairwise([None, *(text or "").split(), None])) for text in texts
    ]
    scores = [
        sum(math.log10(probability(*bigram)) for bigram in bigrams)
        for bigrams in text_bigrams
    ]
    expected = [
        (n, score, 10 ** (-score / len(bigrams)))
        for n, (score, bigrams) in enumerate(zip(scores, text_bigrams))
    ]
    scored_df = score_texts(documents(spark, enumerate(texts)), model)
    assert_rows_equal(scored_df.select("doc_id", "score", "perplexity"), expected)


def test_held_out_text_scores_above_unigram_baseline_and_reversed_text(spark, model):
    rows = [
        (1, generate_sentences(200)),
        (2, " ".join(reversed(generate_sentences(200).split()))),
    ]
    forward, backward = to_records(
        score_texts(documents(spark, rows), model).orderBy("doc_id")
    )
    assert forward["base_score"] == pytest.approx(backward["base_score"])
    assert (
        backward["score"] < forward["base_score"] < forward["score"]
        and forward["perplexity"] < 4
    )


def test_scores_are_independent_of_lexicon_size_and_partitioning(spark, model):
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    other_model = train_class_model(docs.repartition(5), classes=10)
    assert_rows_equal(
        score_texts(docs, other_model), to_sorted_tuples(score_texts(docs, model))
    )


def test_frequent_words_with_same_suffix_get_different_classes_in_large_vocabulary(
    spark,
):
    phrases = [f"{n}ing ran the {n}ring" for n in range(4_500)]
    model = train_class_model(
        documents(spark, enumerate(phrases * 20)), classes=8, steps=4
    )
    ing_classes, ring_classes = (
        set(get_word_classes(model, [f"{n}{suffix}" for n in range(4_500)]))
        for suffix in ("ing", "ring")
    )
    assert not ing_classes & ring_classes


def test_frequent_words_outside_lexicon_are_clustered_and_scored_identically(spark):
    docs = documents(
        spark,
        enumerate(
            [
                *TRAINING_TEXTS,
                *[f"wet wet {'long' * 20} hen odd{n} fox" for n in range(20)],
            ]
        ),
    )
    small_model, large_model = (
        train_class_model(docs, classes=10, steps=4, lexicon_words=size)
        for size in (3, 100)
    )
    assert (small_model.word_classes.count(), large_model.word_classes.count()) == (
        11,
        1,
    )
    assert np.array_equal(
        small_model.clustering.bigrams, large_model.clustering.bigrams
    )
    assert_rows_equal(
        score_texts(docs, small_model), to_sorted_tuples(score_texts(docs, large_model))
    )


def test_training_scans_input_once_for_words_and_once_for_bigrams(spark):
    docs = documents(spark, enumerate(TRAINING_TEXTS))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_class_model(
        docs.mapInArrow(count_rows, docs.schema), classes=4, steps=0, lexicon_words=3
    )
    assert rows_read.value == 2 * len(TRAINING_TEXTS)


def test_untrained_model_scores_edge_case_rows_and_preserves_conflicting_columns(
    odd_documents,
):
    docs = with_conflicting_columns(odd_documents, "score", "n_tokens")
    rows = assert_conflicting_columns_preserved(
        score_texts(docs, train_class_model(docs.limit(0), steps=1))
    )
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        row["n_known"] == row["base_score"] == 0 and -math.inf < row["score"] < 0
        for row in rows
    )
