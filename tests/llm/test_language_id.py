"""Tests for language identification, using held-out accuracy and mixed-language texts with known proportions."""

import pyarrow.parquet as pq
import pytest

from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from ticklake.llm import jobs
from ticklake.llm.language_id import (
    identify_languages,
    filter_by_language_share,
    train_language_profiles,
)


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        documents(
            spark,
            [
                (n, generate_text(n, lang=lang), lang)
                for lang in SYLLABLES
                for n in range(20)
            ],
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        to_sorted_tuples(
            pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    rows = to_records(jobs.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert (
        len(rows) == len(labels)
        and len(is_correct) > 200
        and sum(is_correct) / len(is_correct) >= 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def run_job(relabelled_ids):
        rows = [
            (
                (n, generate_text(n, lang="east"), "secret")
                if n in relabelled_ids
                else (n, generate_text(n))
            )
            for n in range(20)
        ]
        pq.write_table(table(rows), tmp_path / "documents.parquet")
        return to_records(jobs.document_languages(spark, str(tmp_path)))

    held_out_ids = {row["doc_id"] for row in run_job(()) if row["held_out"]}
    assert held_out_ids and {row["lang_pred"] for row in run_job(held_out_ids)} == {
        "north"
    }


@pytest.mark.parametrize(
    "words",
    [
        {"east": 300},
        {"north": 300, "south": 60},
        {"south": 300, "north": 200, "east": 50},
    ],
)
def test_detects_languages_and_their_proportions(spark, profiles, words):
    segments = {lang: generate_text(99, count, lang) for lang, count in words.items()}
    sizes = {
        lang: len(segment.replace(" ", "").encode())
        for lang, segment in segments.items()
    }
    (row,) = identify_languages(
        documents(spark, [(1, "\n".join(segments.values()))]), profiles
    ).collect()
    assert [entry.lang for entry in row.languages] == list(
        words
    ) and row.lang_pred == next(iter(words))
    assert dict(row.languages) == pytest.approx(
        {lang: n / sum(sizes.values()) for lang, n in sizes.items()}, abs=0.02
    )


def test_reports_all_languages_of_multilingual_text(spark):
    # Twelve synthetic languages with disjoint two-letter alphabets.
    phrases = {
        a + b: f"{a}{b}{a}{a}{b} {b}{b}{a}{b}{a} "
        for a, b in zip("abcdefghijkl", "mnopqrstuvwx")
    }
    language_profiles = train_language_profiles(
        documents(spark, [(1, phrase, lang) for lang, phrase in phrases.items()])
    )
    repeats = dict.fromkeys(phrases, 60) | {"am": 340}
    docs = documents(
        spark,
        [
            (1, "".join(phrases[lang] * n for lang, n in repeats.items())),
            (2, phrases["bn"]),
        ],
    )
    multilingual, monolingual = (
        identify_languages(docs, language_profiles).orderBy("doc_id").collect()
    )
    assert dict(multilingual.languages) == pytest.approx(
        {lang: n / 1_000 for lang, n in repeats.items()}, abs=0.01
    )
    assert dict(monolingual.languages) == {"bn": 1.0}
    assert to_sorted_tuples(
        filter_by_language_share(docs, language_profiles), "doc_id"
    ) == [(2,)]


def test_penalty_prevents_loanword_from_adding_language(spark, profiles):
    docs = documents(spark, [(1, generate_text(99, 100) + " стовни")])
    language_sets = [
        dict(identify_languages(docs, profiles, penalty).first().languages).keys()
        for penalty in (4.0, 0.1)
    ]
    assert language_sets == [{"north"}, {"north", "east"}]


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{generate_text(1, 100_000)} {generate_text(2, 200_000, 'south')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), profiles).first().lang_pred
        == "south"
    )


def test_handles_edge_case_rows_and_preserves_conflicting_columns(odd_documents):
    docs = with_conflicting_columns(odd_documents, "score", "languages")
    rows = assert_conflicting_columns_preserved(
        identify_languages(docs, train_language_profiles(docs))
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] < 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])


def test_filter_drops_only_texts_without_letters_or_dominant_language(spark, profiles):
    mixed_text = " ".join(
        generate_text(1, count, lang)
        for lang, count in [("north", 170), ("south", 140), ("east", 100)]
    )
    texts = [
        generate_text(1),
        "en",
        f"{generate_text(1)} {generate_text(2, lang='south')}",
        mixed_text,
        "12 + 3",
        None,
    ]
    assert to_sorted_tuples(
        filter_by_language_share(documents(spark, enumerate(texts)), profiles), "doc_id"
    ) == [(0,), (1,), (2,)]


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    docs = documents(spark, [(1, generate_text(1), None), (2, "42", "north")])
    empty_profiles = train_language_profiles(docs)
    assert (
        to_sorted_tuples(identify_languages(docs, empty_profiles), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert to_sorted_tuples(
        filter_by_language_share(docs, empty_profiles), "doc_id"
    ) == [(1,)]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, generate_text(1), "b"), (2, generate_text(1), "a")])
    assert to_sorted_tuples(
        identify_languages(docs, train_language_profiles(docs)), "lang_pred"
    ) == [("a",), ("a",)]


def test_raises_on_too_many_languages(odd_documents):
    with pytest.raises(ValueError, match="more than 2"):
        train_language_profiles(odd_documents, max_languages=2)
