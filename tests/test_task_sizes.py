"""The number of rows per task in a micro-batch is bounded, regardless of the backlog's file sizes."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from tests.builders import (
    at,
    make_bronze_row,
    make_large_messages,
    append_data_file,
    make_event,
    make_dataframe,
    make_message,
)
from tests.compare import assert_rows_equal
from ticklake import maintenance
from ticklake.operators.recovery import reconcile
from ticklake.session import temporary_settings
from ticklake.sources.lake import Lake
from ticklake.sources.topics import FileTopic, KafkaTopic, raw_topic
from ticklake.streaming.ingest import Ingest, build_batch_report
from ticklake.streaming.minute_averages import IngestThroughGold
from ticklake.streaming.relay import ValidatedRelay
from ticklake.streaming.schema_drift import SchemaDriftTracker

MESSAGE_COUNT = 1_200


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory) -> str:
    """Write a backlog as one file with a single row group, which a scan cannot split."""
    backlog_dir = tmp_path_factory.mktemp("backlog")
    append_data_file(backlog_dir, "raw_events", make_large_messages(MESSAGE_COUNT))
    return str(backlog_dir)


@pytest.fixture
def largest_task(spark, backlog, tmp_path):
    """Provide a function that runs a job over the backlog and returns the maximum message count per task."""

    def run_job(job, topic=raw_topic(spark, backlog)) -> int:
        original_process, task_sizes = job.process, []

        def record_and_process(batch_df, load_id):
            task_sizes.extend(
                row["count"]
                for row in batch_df.groupBy(spark_partition_id()).count().collect()
            )
            original_process(batch_df, load_id)

        job.process = record_and_process
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
        ):
            job.catch_up(topic.stream(), str(tmp_path / "checkpoint"))
        assert sum(task_sizes) == MESSAGE_COUNT
        return max(task_sizes)

    return run_job


@pytest.fixture
def stopped_topic(spark, tmp_path) -> FileTopic:
    """Return a topic read one file per trigger, with its first message ingested and a backlog pending."""
    topic = raw_topic(spark, str(tmp_path))
    topic.max_files_per_trigger = 1
    append_data_file(
        tmp_path,
        "raw_events",
        [make_message(make_event(MESSAGE_COUNT), 0, partition=1)],
    )
    Ingest(Lake(spark, str(tmp_path / "lake"))).catch_up(
        topic.stream(), str(tmp_path / "checkpoint")
    )
    append_data_file(tmp_path, "raw_events", make_large_messages(MESSAGE_COUNT))
    return topic


@pytest.fixture
def one_partition(spark, monkeypatch):
    """Configure one shuffle partition, far too few for a target task size of one twelfth of the messages."""
    monkeypatch.setattr("ticklake.streaming.job.ROWS_PER_TASK", MESSAGE_COUNT // 12)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


def record_task_sizes(
    table, method_name: str, size_expr: str = "count(*)"
) -> list[int]:
    """Patch a table's write method and return a list that collects ``size_expr`` per task on every write."""
    original_write = getattr(table, method_name)
    task_sizes = []

    def record_and_write(df, *args):
        task_sizes.extend(
            size
            for _, size in df.groupBy(spark_partition_id())
            .agg(expr(size_expr))
            .collect()
        )
        return original_write(df, *args)

    setattr(table, method_name, record_and_write)
    return task_sizes


def test_ingest_splits_large_file(spark, tmp_path, largest_task):
    lake = Lake(spark, str(tmp_path / "lake"))
    assert largest_task(Ingest(lake)) <= MESSAGE_COUNT / 2
    assert_rows_equal(
        build_batch_report(lake).select("bronze_rows", "silver_rows"), [(100, 100)] * 12
    )


def test_gold_counts_each_tick_once_when_file_is_split(spark, tmp_path, largest_task):
    job = IngestThroughGold(Lake(spark, str(tmp_path / "lake")), str(tmp_path / "gold"))
    assert largest_task(job) <= MESSAGE_COUNT / 2
    assert_rows_equal(
        job.minutes.read(),
        [("ACME", at(second), 600, 180_000, 42.5, 42.5) for second in (0, 60)],
    )


def test_silver_and_gold_scale_task_count_with_batch_size(
    spark, tmp_path, backlog, one_partition
):
    job = IngestThroughGold(Lake(spark, str(tmp_path / "lake")), str(tmp_path / "gold"))
    layer_sizes = [
        record_task_sizes(job.lake.silver, "append"),
        record_task_sizes(job.batch_sums, "rewrite", "sum(ticks)"),
    ]
    job.catch_up(raw_topic(spark, backlog).stream(), str(tmp_path / "checkpoint"))
    for task_sizes in layer_sizes:
        assert sum(task_sizes) == MESSAGE_COUNT and max(task_sizes) <= MESSAGE_COUNT / 2
    assert_rows_equal(
        job.minutes.read(),
        [("ACME", at(second), 600, 180_000, 42.5, 42.5) for second in (0, 60)],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_schema_drift_tracker_splits_large_file(spark, tmp_path, largest_task):
    job = SchemaDriftTracker(spark, str(tmp_path / "registry"))
    assert largest_task(job) <= MESSAGE_COUNT / 2
    assert_rows_equal(
        job.registry.change_log().select("field_name", "kafka_offset"), [("padding", 0)]
    )


def test_relay_splits_large_file_and_forwards_messages_unchanged(
    spark, tmp_path, backlog, largest_task
):
    validated = FileTopic(spark, str(tmp_path / "validated"))
    assert (
        largest_task(ValidatedRelay(validated, str(tmp_path / "quarantine")))
        <= MESSAGE_COUNT / 2
    )
    forwarded_df, sent_df = (
        topic.read().select(xxhash64("*"))
        for topic in (validated, raw_topic(spark, backlog))
    )
    assert sorted(forwarded_df.collect()) == sorted(sent_df.collect())


def test_relay_to_kafka_preserves_message_order(spark, tmp_path, backlog):
    job = ValidatedRelay(
        KafkaTopic(spark, "broker.invalid:9092", "validated"),
        str(tmp_path / "quarantine"),
    )
    offsets = (
        job.prepare(raw_topic(spark, backlog).read()).select("kafka_offset").collect()
    )
    assert [offset for (offset,) in offsets] == list(range(MESSAGE_COUNT))


def test_converted_lake_catches_up_with_bounded_task_sizes(
    spark, tmp_path, stopped_topic, largest_task
):
    lake = maintenance.convert(Lake(spark, str(tmp_path / "lake")), "orc")
    assert largest_task(Ingest(lake), stopped_topic) <= MESSAGE_COUNT / 2
    assert lake.bronze.read().count() == lake.silver.read().count() == MESSAGE_COUNT + 1


def test_batch_retry_bounds_task_sizes_and_writes_exactly_once(
    spark, tmp_path, stopped_topic, largest_task
):
    failing_lake, lake = (Lake(spark, str(tmp_path / "lake")) for _ in range(2))
    failing_lake.silver.append = Mock(side_effect=RuntimeError("no silver"))
    with pytest.raises(StreamingQueryException, match="no silver"):
        Ingest(failing_lake).catch_up(
            stopped_topic.stream(), str(tmp_path / "checkpoint")
        )
    assert largest_task(Ingest(lake), stopped_topic) <= MESSAGE_COUNT / 2
    assert lake.bronze.read().count() == lake.silver.read().count() == MESSAGE_COUNT + 1


def test_converted_lake_scales_task_count_with_batch_size(
    spark, tmp_path, one_partition, stopped_topic
):
    lake = maintenance.convert(Lake(spark, str(tmp_path / "lake")), "orc")
    task_sizes = record_task_sizes(lake.silver, "append")
    Ingest(lake).catch_up(stopped_topic.stream(), str(tmp_path / "checkpoint"))
    assert sum(task_sizes) == MESSAGE_COUNT and max(task_sizes) <= MESSAGE_COUNT / 6
    assert lake.bronze.read().count() == lake.silver.read().count() == MESSAGE_COUNT + 1


def test_batch_retry_scales_beyond_checkpointed_partition_count(
    spark, tmp_path, one_partition, stopped_topic
):
    failing_lake, lake = (Lake(spark, str(tmp_path / "lake")) for _ in range(2))
    failing_lake.silver.append = Mock(side_effect=RuntimeError("no silver"))
    with pytest.raises(StreamingQueryException, match="no silver"):
        Ingest(failing_lake).catch_up(
            stopped_topic.stream(), str(tmp_path / "checkpoint")
        )
    task_sizes = record_task_sizes(lake.silver, "append")
    Ingest(lake).catch_up(stopped_topic.stream(), str(tmp_path / "checkpoint"))
    assert sum(task_sizes) == MESSAGE_COUNT and max(task_sizes) <= MESSAGE_COUNT / 6
    assert lake.bronze.read().count() == lake.silver.read().count() == MESSAGE_COUNT + 1


def test_convert_copies_hot_partition_per_input_split(spark, tmp_path, stored_plans):
    lake = Lake(spark, str(tmp_path / "lake"))
    for load_id in range(3):
        df = make_dataframe(
            spark,
            "bronze_ticks",
            [make_bronze_row(offset) for offset in range(load_id, MESSAGE_COUNT, 3)],
        )
        lake.bronze.append(df, load_id)
        lake.silver.append(df, load_id)
    lake.silver.retract(make_dataframe(spark, "bronze_ticks", [make_bronze_row(0)]), 2)
    stored_plans()
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        converted = maintenance.convert(lake, "orc")
    for layer, expected_counts in {
        "bronze": [400, 400, 400],
        "silver": [399, 400, 400],
    }.items():
        rows_per_file_df = (
            converted.layers[layer]
            .read(extra=["_metadata.file_path"])
            .groupBy("file_path")
            .count()
        )
        assert (
            sorted(row_count for _, row_count in rows_per_file_df.collect())
            == expected_counts
        )
        before, after = (
            source.layers[layer].read().orderBy("kafka_offset").collect()
            for source in (lake, converted)
        )
        assert after == before
    assert "Exchange hashpartitioning" not in stored_plans()


def test_large_file_is_split_even_with_one_shuffle_partition(
    spark, tmp_path, largest_task
):
    lake = Lake(spark, str(tmp_path / "lake"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert largest_task(Ingest(lake)) <= MESSAGE_COUNT / 2
    assert_rows_equal(
        build_batch_report(lake).select("bronze_rows", "silver_rows"), [(100, 100)] * 12
    )


@pytest.mark.parametrize("retained", [MESSAGE_COUNT, 0])
def test_reconcile_scales_task_count_with_row_count(
    spark, monkeypatch, one_partition, retained
):
    monkeypatch.setattr("ticklake.operators.recovery.KEYS_PER_TASK", 60, raising=False)
    keys = spark.range(MESSAGE_COUNT).select(
        (col("id") % 2).alias("kafka_partition"), col("id").alias("kafka_offset")
    )
    offset = col("kafka_offset")
    bronze_df = keys.filter(offset != 5).union(keys.filter(offset == 7))
    result_df = reconcile(
        keys.filter(offset < retained),
        bronze_df,
        keys.filter(offset >= 100),
        keys.filter(offset < 100),
    )
    assert (
        max(
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 60
    )
    expected = [
        (n % 2, n, {5: 0, 7: 2}.get(n, 1), int(n >= 100), int(n < 100))
        for n in range(MESSAGE_COUNT)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_reconcile_derives_partition_count_from_message_count_without_scanning(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("ticklake.operators.recovery.KEYS_PER_TASK", 6)
    keys = spark.range(MESSAGE_COUNT).select(
        lit(0).alias("kafka_partition"), col("id").alias("kafka_offset")
    )
    unreadable_df = keys.filter(assert_true(col("kafka_offset") < 0).isNull())
    reconcile(
        unreadable_df,
        unreadable_df,
        unreadable_df,
        unreadable_df,
        message_count=MESSAGE_COUNT,
    ).explain()
    assert f", {3 * MESSAGE_COUNT // 6}), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize("message_count", [None, 0, 20_000_000])
def test_reconcile_result_is_independent_of_message_count(spark, message_count):
    def make_df(*offsets):
        return make_dataframe(
            spark, "raw_events", [make_message(None, offset) for offset in offsets]
        )

    result_df = reconcile(
        make_df(0, 1, 1, None),
        make_df(1, 1, 2, None),
        make_df(1, None),
        make_df(),
        message_count,
    )
    assert_rows_equal(
        result_df.drop("kafka_partition"),
        [(0, 0, 0, 0), (1, 2, 1, 0), (2, 1, 0, 0), (None, 1, 1, 0)],
    )
