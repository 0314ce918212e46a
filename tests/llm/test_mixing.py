"""Tests for source mixing, checked against a per-source sort and an iterative budget allocation."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle, groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, to_records, to_sorted_tuples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from ticklake.llm import jobs
from ticklake.llm.mixing import plan_mixes, allocate_budget, with_size_and_sampling_hash


def reference_budget_allocation(budget, weights, limits) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values())) * w / sum(uncapped.values())
            for source, w in uncapped.items()
        }
        if not (
            newly_capped := {
                source: limits[source]
                for source in shares
                if shares[source] > limits[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


@given(
    st.integers(0, 400),
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 100)), max_size=6),
)
def test_excess_budget_is_redistributed_within_source_limits(budget, sources):
    weights, limits = (
        {str(n): source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    assert allocate_budget(
        Fraction(budget), weights, limits
    ) == reference_budget_allocation(Fraction(budget), weights, limits)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_reported_word_counts_are_close_to_targets(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    input_rows = to_sorted_tuples(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "source", "text"
    )
    input_rows = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, source, text in input_rows
    ]
    source_names = sorted(
        {source for _, source, _ in input_rows}, key=lambda name: (name is None, name)
    )
    sizes = {
        name: sum(size for _, source, size in input_rows if source == name)
        for name in source_names
    }
    limits = {name: 2 * size for name, size in sizes.items()}
    targets = reference_budget_allocation(
        1.5 * sum(sizes.values()), dict(zip(source_names, cycle([3, 1, 2]))), limits
    )

    report_df = jobs.source_mix(spark, data_dir)
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, source, size in input_rows
    ]
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"), expected
    )
    rows = to_records(report_df)
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    for name in source_names:
        max_group_size = max(
            row[2] * copies
            for row, copies in Counter(input_rows).items()
            if row[1] == name
        )
        assert (
            abs(
                sum(row["taken"] for row in rows if row["source"] == name)
                - targets[name]
            )
            <= max_group_size / 2
        )


def test_thresholds_match_sorted_reference_and_samples_are_nested(spark):
    # Sampling hashes that share all leading bits exercise every refinement level, and some of them tie.
    sized_df = spark.range(3_000).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, 'hot') AS source",
        "id % 7 AS size",
        "pmod(xxhash64(id), 5000) AS draw",
    )
    mixes = plan_mixes(
        sized_df, lambda sources: [1, 2], budgets=[0.1, 0.11, 0.9, 5], max_repeats=3
    )
    plans = [
        to_records(mix.assign(sized_df).orderBy("source", "draw", "id"))
        for mix in mixes
    ]
    for plan in plans:
        for _, rows in groupby(plan, lambda row: row["source"]):
            rows = list(rows)
            words_per_hash = [
                sum(row["size"] for row in group)
                for _, group in groupby(rows, lambda row: row["draw"])
            ]
            running_totals, target = [0, *accumulate(words_per_hash * 3)], rows[0][
                "target"
            ]
            assert sum(row["taken"] for row in rows) == min(
                reversed(running_totals), key=lambda total: abs(total - target)
            )
    assert all(
        sorted(copies := [row["copies"] for row in rows]) == copies
        for rows in zip(*plans)
    )


def test_mix_repeats_rows_as_assigned_without_shuffle(odd_documents, capsys):
    docs = with_conflicting_columns(odd_documents, "size", "target", "taken")
    mix = jobs.plan_standard_mix(with_size_and_sampling_hash(docs))
    assigned_rows = assert_conflicting_columns_preserved(
        mix.assign(with_size_and_sampling_hash(docs))
    )
    sampled_df = mix.take(docs)
    assert sampled_df.columns == docs.columns
    actual = Counter(
        (row["doc_id"], row["text"])
        for row in assert_conflicting_columns_preserved(sampled_df)
    )
    assert actual == Counter(
        (row["doc_id"], row["text"])
        for row in assigned_rows
        for _ in range(row["copies"])
    )
    sampled_df.explain()
    physical_plan = capsys.readouterr().out
    assert "Sort" not in physical_plan and "partitioning" not in physical_plan


def test_mix_plan_depends_on_seed_but_not_partitioning(odd_documents):
    def collect_plan(docs, seed=0):
        return to_sorted_tuples(
            jobs.plan_standard_mix(with_size_and_sampling_hash(docs, seed)).plan
        )

    assert (
        collect_plan(odd_documents)
        == collect_plan(odd_documents.repartition(5))
        != collect_plan(odd_documents, seed=1)
    )


def test_zero_weight_sources_are_excluded(odd_documents):
    (mix,) = plan_mixes(
        with_size_and_sampling_hash(odd_documents),
        lambda sources: [name == "site1" for name in sources],
        [1],
    )
    assert_rows_equal(
        mix.take(odd_documents),
        to_sorted_tuples(odd_documents.filter(col("source") == "site1")),
    )


def test_raises_on_too_many_sources(odd_documents):
    with pytest.raises(ValueError, match="more than 3 sources"):
        plan_mixes(
            with_size_and_sampling_hash(odd_documents),
            lambda sources: cycle([1]),
            [1],
            max_sources=3,
        )
