"""Per-stage and end-to-end tests for the corpus pipeline."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.test_lost_executors import simulate_executor_loss
from ticklake.llm.jobs import read_table, get_tokenizer_model_path
from ticklake.sources.files import ScratchFolder
from ticklake.sources.workspace import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, generate_text(n, 1_500 if n == 2 else 200), "north", "abcb"[n % 4])
        for n in range(60)
    ]
    dirty_rows = [
        (60, "404 -- 12:30"),
        (61, clean_rows[1][1], "north", "b"),
        (62, clean_rows[2][1].upper(), "north", "c"),
    ]
    pq.write_table(table([*clean_rows, *dirty_rows]), tmp_path / "documents.parquet")

    docs_df, ids_by_stage = read_table(spark, str(tmp_path), "documents"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == Counter({*range(63)} - {60})
    assert ids_by_stage["exact_dedup"] == Counter({*range(63)} - {60, 1})
    assert ids_by_stage["near_dedup"] == Counter({*range(63)} - {60, 1, 62})
    assert ids_by_stage["mix_sources"].keys() < ids_by_stage[
        "near_dedup"
    ].keys() and set(ids_by_stage["mix_sources"].values()) == {1, 2}
    assert ids_by_stage["tokenize"] == ids_by_stage["mix_sources"]
    reference_tokenizer = SentencePieceProcessor(model_file=get_tokenizer_model_path())
    texts = dict(row[:2] for row in clean_rows + dirty_rows)
    assert all(
        row["token_ids"] == reference_tokenizer.encode(texts[row["doc_id"]])
        for row in to_records(docs_df)
    )

    # An end-to-end run returns the same rows, even if all executor state is lost at every write.
    original_write = ScratchFolder.write_parquet
    monkeypatch.setattr(
        ScratchFolder,
        "write_parquet",
        lambda *args: simulate_executor_loss(spark) or original_write(*args),
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)), to_sorted_tuples(docs_df)
    )


def test_each_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, odd_documents, odd_corpus_dir
):
    docs_df = with_conflicting_columns(
        odd_documents, "score", "fingerprint", "kept", "size", "draw", "copies"
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, odd_corpus_dir))
        assert assert_conflicting_columns_preserved(result_df)
        assert name == "tokenize" or (
            result_df.columns == docs_df.columns
            and set(to_sorted_tuples(result_df)) <= set(to_sorted_tuples(docs_df))
        )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    def failing_stage(*_):
        raise OSError("disk gone")

    def drop_first_row(spark, docs_df, sf_dir):
        return docs_df.orderBy("doc_id").offset(1)

    pq.write_table(
        table([(n, generate_text(n)) for n in range(5)]), tmp_path / "documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "output")]
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first_row), ("second", failing_stage)],
    )
    with pytest.raises(OSError, match="disk gone"):
        corpus_pipeline.main()
    assert not (tmp_path / "output" / "second").exists()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", drop_first_row)],
    )
    corpus_pipeline.main()
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\n"


def test_empty_corpus_produces_no_tokens(spark, empty_corpus_dir):
    assert (
        corpus_pipeline.run(spark, empty_corpus_dir)
        .select("doc_id", "token_ids")
        .collect()
        == []
    )


def test_near_dedup_does_not_broadcast_variants_or_documents(
    spark, tmp_path, stored_plans
):
    pq.write_table(
        table(
            [
                (1, generate_text(1, 50)),
                (2, generate_text(1, 50).upper()),
                (3, generate_text(3, 50)),
            ]
        ),
        tmp_path / "docs.parquet",
    )
    deduplicated_df = materialize(
        corpus_pipeline.near_dedup(
            spark, read_table(spark, str(tmp_path), "docs"), str(tmp_path)
        )
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (3,)])
    assert set(re.findall(r"(\w+Join) \[(?:variant|row)#", stored_plans())) == {
        "SortMergeJoin"
    }
