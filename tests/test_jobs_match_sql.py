"""Compare every job that has equivalent SQL against DuckDB on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from ticklake.plans.catalog import discover_jobs
from ticklake.plans.equivalent_sql import load_equivalent_sql

JOBS = {name: job for name, job in discover_jobs().items() if load_equivalent_sql(job)}

# Wall-clock timestamps, estimates and model outputs. These columns are covered by their own modules' tests.
EXCLUDED_COLUMNS = {
    "ingest_bronze": ["ingested_at"],
    "ingest_silver": ["processed_at"],
    "ingest_dead_letters": ["rejected_at"],
    "registry_validate": ["got"],
    "drift_against_current_schema": ["detected_at"],
    "approx_distinct_events": ["distinct_ids"],
    "approx_latency_quantiles": ["p50", "p95", "p99"],
    "learn_symbol_clusters": ["cluster_id"],
    "learn_load_forecast": ["forecast"],
    "learn_price_direction": ["probability"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected jobs' comparisons in a thread pool, since a single small job underutilizes the cores."""

    def compare_job(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir),
            JOBS[name],
            data_dir,
            EXCLUDED_COLUMNS.get(name, ()),
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare_job, name) for name in dict.fromkeys(job_names)
        }
        pool.shutdown(cancel_futures=True)


def test_only_jobs_with_dedicated_tests_lack_equivalent_sql():
    assert discover_jobs().keys() - JOBS.keys() == {
        "clip_bad_prices",
        "gold_exponential_average",
        "learn_feed_anomalies",
        "learn_spread_model",
        "registry_track_changes",
        "sample_dead_letters",
    }
