"""Tests that job results are unchanged when all executor state is lost before every write."""

import pytest

from tests.compare import assert_matches_sql
from ticklake.plans.catalog import discover_jobs
from ticklake.sources.files import ScratchFolder

# Together, these jobs cover micro-batch caching, stateful processing, lineage truncation, iteration and upserts.
JOBS = [
    "ingest_all_layers",
    "stream_dedup_across_batches",
    "producer_runs",
    "comoving_symbol_groups",
]
JOBS += ["gold_daily_vwap_merge"]


def simulate_executor_loss(spark):
    """Drop the shuffle outputs and cached blocks of the only local executor, as Spark does on executor loss."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_executor_loss(spark, odd_dir, monkeypatch, name):
    job = discover_jobs()[name]
    original_write = ScratchFolder.write

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        original_write(*args)

    monkeypatch.setattr(ScratchFolder, "write", write_after_executor_loss)
    result_df = job(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, job, odd_dir)
