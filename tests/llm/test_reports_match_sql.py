"""Tests that reports with a SQL equivalent match DuckDB on typical, edge-case and empty corpora."""

import pytest

from tests.compare import assert_matches_sql
from ticklake.llm import jobs

EXCLUDED_COLUMNS = {
    jobs.repeated_lines: [],
    jobs.exact_copies: [],
    jobs.class_model_scores: ["score", "perplexity"],
}
JOBS_WITHOUT_SQL = [
    jobs.nearest_neighbours,
    jobs.simhash_components,
    jobs.token_round_trip,
    jobs.document_languages,
    jobs.source_mix,
    jobs.toxicity_scores,
]


@pytest.mark.parametrize("job", EXCLUDED_COLUMNS)
def test_report_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), job, corpus_dir, EXCLUDED_COLUMNS[job])


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_empty_tables_produce_empty_report(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []
