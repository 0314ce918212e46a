"""Tests for line deduplication and the Bloom filters it uses."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from ticklake.llm import line_dedup
from ticklake.llm.bloom import build_membership_filter, build_duplicate_filter
from ticklake.llm.line_dedup import drop_duplicate_lines


def make_hashes_df(spark, start, stop, tasks=1):
    return spark.range(start, stop, numPartitions=tasks).select(xxhash64("id"))


def compute_hit_rate(bloom_filter, hashes_df) -> float:
    return bloom_filter.may_hold(hashes_df.toArrow()[0].to_numpy()).mean()


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    single_partition_df = (
        make_hashes_df(spark, -100, 0).union(make_hashes_df(spark, -100, 0)).coalesce(1)
    )
    hashes_df = (
        make_hashes_df(spark, 0, 20_000, tasks=3)
        .union(make_hashes_df(spark, 0, 500))
        .union(single_partition_df)
    )
    membership_filter = build_membership_filter(hashes_df)
    duplicate_filter = build_duplicate_filter(hashes_df)
    assert (
        compute_hit_rate(membership_filter, hashes_df)
        == compute_hit_rate(duplicate_filter, make_hashes_df(spark, -100, 500))
        == 1
    )
    assert (
        compute_hit_rate(membership_filter, make_hashes_df(spark, 20_000, 40_000))
        < 0.01
    )
    assert compute_hit_rate(duplicate_filter, make_hashes_df(spark, 500, 20_000)) < 0.01


def test_bloom_filter_respects_max_bytes(spark):
    bloom_filter = build_membership_filter(
        make_hashes_df(spark, 0, 20_000), max_bytes=1_024
    )
    assert (
        bloom_filter.bits.nbytes == 1_024
        and compute_hit_rate(bloom_filter, make_hashes_df(spark, 0, 20_000)) == 1
    )


def test_keeps_duplicate_line_in_smallest_doc_id_and_ignores_short_lines(spark):
    rows = [
        (7, "  SIGN UP today\r\nseven only!\n123456789\néééééééééé\nsign up today"),
        (2, "Sign up today\nSign up today\n123456789\nÉÉÉÉÉÉÉÉÉÉ\nééééé\n"),
        (9, "éééééééééé\nsign up today"),
        (8, "ééééé\ntwice in just one\ntwice in just one"),
        (None, "seven only!\nmine"),
        (1, None),
    ]
    expected = [
        (7, "seven only!\n123456789\néééééééééé", 5, 2),
        (2, rows[1][1], 6, 0),
        (9, "", 2, 2),
        (8, rows[3][1], 3, 0),
        (None, "mine", 2, 1),
        (1, "", 1, 0),
    ]
    assert_rows_equal(
        drop_duplicate_lines(documents(spark, rows)).select(
            "doc_id", "text", "n_lines", "n_dropped"
        ),
        expected,
    )


@pytest.mark.parametrize("flaw", ["a full filter", "equal hashes"])
def test_false_positives_do_not_drop_lines(odd_documents, monkeypatch, flaw):
    expected = to_sorted_tuples(drop_duplicate_lines(odd_documents))
    if flaw == "equal hashes":
        monkeypatch.setattr(
            line_dedup, "_hashes", lambda keys: np.zeros(len(keys), np.int64)
        )
    assert_rows_equal(drop_duplicate_lines(odd_documents, max_filter_bytes=1), expected)


@pytest.mark.parametrize("max_common_lines", [0, 2, 100])
def test_result_is_independent_of_max_common_lines(spark, max_common_lines):
    long_line = "x" * 2_000
    rows = [
        (
            n,
            f"accept all cookies\nown line {n:02}\nAccept all cookies\nshared by {n // 2}",
        )
        for n in range(20)
    ]
    rows += [(None, f"only null ids have it\naccept all cookies\n{long_line}")] * 9 + [
        (30, long_line)
    ]
    expected = [
        (n, f"own line {n:02}" + f"\nshared by {n // 2}" * (1 - n % 2), 2 + n % 2)
        for n in range(1, 20)
    ]
    expected += [
        (*rows[0], 0),
        (30, long_line, 0),
        *[(None, "only null ids have it", 2)] * 9,
    ]
    deduped_df = drop_duplicate_lines(
        documents(spark, rows), max_common_lines=max_common_lines
    )
    assert_rows_equal(deduped_df.select("doc_id", "text", "n_dropped"), expected)


def test_preserves_conflicting_columns(odd_documents):
    deduped_df = drop_duplicate_lines(
        with_conflicting_columns(odd_documents, "n_lines", "n_dropped")
    )
    rows = assert_conflicting_columns_preserved(deduped_df)
    assert len(rows) == len(make_edge_case_rows()) and any(
        row["n_dropped"] for row in rows
    )
