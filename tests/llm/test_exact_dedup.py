"""Tests for streaming exact deduplication."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.builders import delete_last_commit
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from ticklake.llm.exact_dedup import ExactDedup, drop_exact_duplicates


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that adds a file to the corpus and ingests it with a new job instance."""
    source_dir = tmp_path / "corpus with spaces"
    source_dir.mkdir()

    def ingest_file(name, rows, **options):
        pq.write_table(table(rows), source_dir / f"{name}.parquet")
        job = ExactDedup(
            spark,
            source_dir,
            "doc_id long, text string",
            str(tmp_path / "state"),
            **options,
        )
        job.update()
        return job

    ingest_file.source = source_dir
    return ingest_file


def test_state_survives_restarts_and_retries(land, tmp_path):
    land("first", [(5, "a"), (6, "a"), (7, "b"), (8, None)])
    land("second", [(1, "a"), (2, "A"), (9, "")])
    delete_last_commit(tmp_path / "state" / "checkpoint")
    job = land("third", [(3, "b"), (10, "a ")])

    ledger_rows = [
        (5, 5, False),
        (6, 5, True),
        (1, 5, True),
        (7, 7, False),
        (3, 7, True),
        (8, 8, False),
        (9, 8, True),
    ]
    assert_rows_equal(
        job.ledger.read().select("doc_id", "first_id", "is_copy"),
        [*ledger_rows, (2, 2, False), (10, 10, False)],
    )
    groups = {6: [1, 5, 6], 7: [3, 7], 9: [8, 9], 2: [2], 10: [10]}
    expected = [
        (doc_id, keep_id, len(group), doc_id == keep_id)
        for keep_id, group in groups.items()
        for doc_id in group
    ]
    assert_rows_equal(
        job.groups().select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_state_stores_are_closed_after_update(land):
    def list_open_stores():
        return set(Path(SparkFiles.getRootDirectory()).parent.glob("StateStoreId*"))

    preexisting_stores = list_open_stores()
    land("first", [(doc_id, str(doc_id)) for doc_id in range(50)])
    assert list_open_stores() <= preexisting_stores


def test_hash_collisions_are_not_treated_as_duplicates(land):
    def hash_by_length(content):
        return length(content).cast("string").cast("binary")

    land("first", [(1, "aa"), (2, "bb"), (3, "aa")], digest=hash_by_length)
    job = land("second", [(4, "bb"), (5, "cc")], digest=hash_by_length)
    assert_rows_equal(
        job.groups().select("doc_id", "keep_id"),
        [(1, 3), (3, 3), (2, 4), (4, 4), (5, 5)],
    )
    assert_rows_equal(job.unique_documents(), [(3, "aa"), (4, "bb"), (5, "cc")])


def test_rereads_only_files_with_hash_matches(land):
    land("needed", [(1, "a")])
    land("unneeded", [(2, "b")])
    # Deliberately corrupted for the test: opening this file would fail.
    (land.source / "unneeded.parquet").write_bytes(b"no longer a Parquet file")
    job = land("new", [(3, "a")])
    assert_rows_equal(
        job.ledger.read().filter("is_copy").select("doc_id", "first_id"), [(3, 1)]
    )


def test_hash_match_raises_when_original_document_is_missing(land):
    land("first", [(1, "a")])
    (land.source / "first.parquet").unlink()
    with pytest.raises(StreamingQueryException, match="a document has gone"):
        land("second", [(2, "a")])


def test_keeps_one_row_per_text_and_preserves_columns(odd_documents):
    deduped_rows = assert_conflicting_columns_preserved(
        drop_exact_duplicates(with_conflicting_columns(odd_documents))
    )
    sorted_rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0] or 0)
    )
    max_id_by_text = {text or "": doc_id for doc_id, text, *_ in sorted_rows}
    assert (
        len(deduped_rows) == len(max_id_by_text)
        and {row["text"] or "": row["doc_id"] for row in deduped_rows} == max_id_by_text
    )
