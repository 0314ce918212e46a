"""Tests that sketches stay within their error bounds and that samples are unbiased and deterministic."""

import math
from collections import Counter

from pyspark.sql.functions import col, lit

from tests.builders import START, messages
from tests.compare import to_records, run_sql, to_sorted_tuples
from ticklake.operators import payload_audit, sketches
from ticklake.plans.audit import jobs
from ticklake.plans.equivalent_sql import load_equivalent_sql, with_shared_views
from ticklake.sources.topics import raw_topic


def pair_with_exact_rows(job, spark, data_dir, *key_columns):
    exact_by_key = {
        tuple(map(row.get, key_columns)): row
        for row in to_records(run_sql(load_equivalent_sql(job), data_dir))
    }
    return [
        (row, exact_by_key[tuple(map(row.get, key_columns))])
        for row in to_records(job(spark, data_dir))
    ]


def test_approx_distinct_count_is_within_five_percent(spark, data_dir):
    key_columns = ["scope", "arrival_date", "exchange"]
    for approx, exact in pair_with_exact_rows(
        jobs.approx_distinct_events, spark, data_dir, *key_columns
    ):
        assert abs(approx["distinct_ids"] - exact["distinct_ids"]) <= max(
            2, 0.05 * exact["distinct_ids"]
        )


def test_saturated_sketch_counts_id_once_across_exchanges(spark):
    bronze_df = spark.range(900_000).select(
        (col("id") % 300_001).cast("string").alias("event_id"),
        (col("id") % 3).cast("string").alias("exchange"),
        lit(START).alias("kafka_timestamp"),
    )
    for row in sketches.distinct_ids(
        sketches.build_event_id_sketches(bronze_df)
    ).collect():
        assert math.isclose(row.distinct_ids, 300_000, rel_tol=0.03)


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    for approx, exact in pair_with_exact_rows(
        jobs.approx_latency_quantiles, spark, data_dir, "stage", "arrival_hour"
    ):
        latencies = exact["sorted_seconds"]
        count = exact["row_count"]
        for name, quantile in sketches.QUANTILES.items():
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert (
                latencies[max(min_rank, 1) - 1]
                <= approx[name]
                <= latencies[min(max_rank, count) - 1]
            )


def test_sample_keeps_up_to_twenty_rows_per_stratum_with_payloads(
    spark, data_dir, tmp_path
):
    rejects_sql = """
        SELECT kafka_partition, kafka_offset, msg_value, arrival_date,
               CASE WHEN payload IS NULL THEN 'not_an_object' WHEN symbol IS NULL THEN 'symbol_missing'
                    ELSE 'bad_price' END AS cause
        FROM messages WHERE NOT is_valid
    """
    population = to_sorted_tuples(run_sql(with_shared_views(rejects_sql), data_dir))
    stratum_sizes = Counter(row[3:] for row in population)
    sampled = to_sorted_tuples(jobs.sample_dead_letters(spark, data_dir, str(tmp_path)))
    assert Counter(row[2:] for row in set(sampled)) == {
        (*stratum, n): min(n, 20) for stratum, n in stratum_sizes.items()
    }
    if sampled:
        stored = to_sorted_tuples(
            spark.read.parquet(str(tmp_path)),
            "kafka_partition",
            "kafka_offset",
            "msg_value",
        )
        assert len(stored) == len(sampled) and set(stored) <= {
            row[:3] for row in population
        }


def test_sample_is_independent_of_row_order(spark, sample_dir):
    raw_df = raw_topic(spark, sample_dir).read()
    assert to_sorted_tuples(payload_audit.sample_rejects(raw_df)) == to_sorted_tuples(
        payload_audit.sample_rejects(raw_df.repartition(7))
    )


def test_sample_is_uniform_across_offsets(spark):
    sample_df = payload_audit.sample_rejects(messages(spark, [None] * 4_000), size=800)
    quartile_counts = Counter(
        offset // 1_000 for (offset,) in to_sorted_tuples(sample_df, "kafka_offset")
    )
    assert all(160 < quartile_counts[quartile] < 240 for quartile in range(4))
