"""Tests for toxicity scoring, including held-out accuracy. The toxic words are made up for the tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from ticklake.llm import jobs
from ticklake.llm.toxicity import (
    Dictionaries,
    calibrate,
    measure_compression_gains,
    score_toxicity,
    train_dictionaries,
)

TOXIC_WORDS = ["grumblewug", "snotfizzle", "muckvomper", "blaggartoad"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


LABELLED_DOCUMENTS = [
    (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n))
    for n in range(100, 400)
]
LABELS = pa.table(
    {
        "doc_id": [n for n, _ in LABELLED_DOCUMENTS],
        "toxic": [int(n % 3 == 0) for n, _ in LABELLED_DOCUMENTS],
    }
)


def test_held_out_predictions_meet_recall_and_precision_targets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(
        to_sorted_tuples(pq.read_table(f"{data_dir}/labels.parquet"), "doc_id", "toxic")
    )
    rows = to_records(jobs.toxicity_scores(spark, data_dir))
    outcomes = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.85
        and true_positives / (true_positives + false_positives) >= 0.9
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def run_report(labels):
        pq.write_table(labels, tmp_path / "labels.parquet")
        return to_sorted_tuples(jobs.toxicity_scores(spark, str(tmp_path)))

    pq.write_table(table(LABELLED_DOCUMENTS), tmp_path / "documents.parquet")
    baseline = run_report(LABELS)
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in LABELS.to_pylist()
    ]
    assert held_out_ids and run_report(pa.Table.from_pylist(flipped_labels)) == baseline


def test_flags_toxic_passage_at_end_of_long_text_but_not_edge_case_rows(spark):
    unlabelled_rows = [
        (
            1_000,
            f"{generate_text(1, 30_000)}\n{generate_toxic_text(2).upper()} {generate_toxic_text(3)}!",
        ),
        (None, generate_toxic_text(4)),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*LABELLED_DOCUMENTS, *unlabelled_rows, *make_edge_case_rows()]
        ),
        "score",
        "gains",
    )
    edge_case_labels = pa.table(
        {"doc_id": [None, 101, 102, 9_999], "toxic": [1, None, 0, 1]}
    )
    labels_df = spark.createDataFrame(
        pa.concat_tables([LABELS, LABELS, edge_case_labels])
    )
    scored_rows = assert_conflicting_columns_preserved(
        score_toxicity(docs_df, labels_df)
    )
    assert len(scored_rows) == docs_df.count()
    flagged_ids = Counter(row["doc_id"] for row in scored_rows if row["predicted"])
    assert flagged_ids == Counter(
        [1_000, None, *[n for n, _ in LABELLED_DOCUMENTS if n % 3 == 0]]
    )


def test_flags_nothing_without_toxic_training_examples(spark, odd_corpus_dir):
    rows = to_records(jobs.toxicity_scores(spark, odd_corpus_dir))
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row["score"] < 0.5 for row in rows
    )


def test_duplicated_text_adds_no_words_to_toxic_dictionary(spark):
    toxic_examples = [
        (f"{generate_toxic_text(n)} the blameless bystander left", True)
        for n in range(100)
    ]
    examples_df = spark.createDataFrame(
        toxic_examples + [(generate_text(n), False) for n in range(200)],
        "text string, toxic boolean",
    )
    dictionaries = train_dictionaries(examples_df)
    assert set(dictionaries.toxic.decode().replace("|", " ").split()) == set(
        TOXIC_WORDS
    )


def test_learns_rare_word_forms_from_shared_stem_but_not_from_one_common_word(spark):
    word_forms = [f"zorbak{vowel}{ending}" for vowel in "aeiou" for ending in "lmnrst"]
    toxic_texts = [
        f"{generate_toxic_text(n)} {word} {generate_text(n + 500, 5)}"
        for n, word in enumerate([*word_forms, "grumbled"])
    ]
    examples = [(text, True) for text in toxic_texts] + [
        (generate_text(n), False) for n in range(200)
    ]
    dictionaries = train_dictionaries(
        spark.createDataFrame(examples, "text string, toxic boolean")
    )
    assert set(dictionaries.toxic.decode().replace("|", " ").split()) == {
        *TOXIC_WORDS,
        *word_forms,
    }


def test_toxic_word_forms_have_compression_gain_even_if_stem_is_benign():
    word_forms = [
        f"zorbak{vowel}{ending}en" for vowel in "aeiou" for ending in "lmnrst"
    ]
    dictionaries = Dictionaries.of(word_forms, [], ["zorbak"])
    stem_gain, *form_gains = dictionaries.gains(
        [f"what a {word} day".encode() for word in ["zorbak", *word_forms]]
    )
    assert stem_gain <= 0 and min(form_gains) >= 3


def test_windows_cover_entire_text_and_shared_word_has_no_compression_gain(spark):
    dictionaries = Dictionaries.of(["grumblewug"], [], ["grumbly"])
    docs_df = documents(
        spark,
        [(1, f"{generate_text(1, 16)} Grumblewug!"), (2, "a grumbly one"), (3, None)],
    )
    gain_histograms = [
        row.gains
        for row in measure_compression_gains(docs_df, dictionaries)
        .orderBy("doc_id")
        .collect()
    ]
    assert [
        (no_gain_count, sum(gain_counts))
        for no_gain_count, *gain_counts in gain_histograms
    ] == [(2, 1), (1, 0), (0, 0)]


@pytest.mark.parametrize("usual_hits", [0, 2])
def test_calibration_fits_threshold_to_labels(spark, usual_hits):
    def make_example(hits, is_toxic):
        return [20 - hits, 0, 0, 0, hits, 0, 0, 0], is_toxic

    rows = (
        [make_example(0, False)] * 200
        + [make_example(usual_hits, False)] * 30
        + [make_example(usual_hits + 2, True)] * 30
    )
    examples_df = spark.createDataFrame(rows, "gains array<long>, toxic boolean")
    assert all(
        row.predicted == row.toxic
        for row in calibrate(examples_df).judge(examples_df).collect()
    )
