"""Tests for resuming a consumer from a table of committed offsets."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    list_data_files,
    append_data_file,
    make_event,
    make_dataframe,
    make_message,
)
from tests.compare import assert_rows_equal
from ticklake.sources.topics import raw_topic
from ticklake.streaming.job import AVAILABLE_NOW
from ticklake.streaming.resume import OffsetConsumer

# Offsets 2 to 4 are missing from partition 0, and the consumer has no committed offset for partition 1.
AVAILABLE_OFFSETS = [(0, 0), (0, 1), (0, 5), (0, 6), (1, 0)]
UNREAD_OFFSETS = AVAILABLE_OFFSETS[2:]


@pytest.fixture
def topic(spark, tmp_path):
    append_data_file(
        tmp_path,
        "raw_events",
        [
            make_message(make_event(), offset, partition=partition)
            for partition, offset in AVAILABLE_OFFSETS
        ],
    )
    return raw_topic(spark, str(tmp_path))


@pytest.fixture
def new_consumer(spark, tmp_path):
    columns = ("consumer", "batch_id", "kafka_partition", "next_offset", "committed_at")
    commits = [
        ("ours", 7, 0, 2, at(0)),
        ("ours", 8, 0, 6, None),
        ("other", 9, 1, 1, at(0)),
    ]
    offsets_df = make_dataframe(
        spark, "checkpoint_offsets", [dict(zip(columns, commit)) for commit in commits]
    )
    return lambda: OffsetConsumer("ours", offsets_df, str(tmp_path / "ours"))


def assert_consumed_offsets(consumer, expected_offsets):
    assert_rows_equal(
        consumer.output.read().select("kafka_partition", "kafka_offset"),
        expected_offsets,
    )


def test_restart_reads_only_uncommitted_messages(new_consumer, topic, tmp_path):
    new_consumer().resume(topic, AVAILABLE_NOW).awaitTermination()
    assert_consumed_offsets(new_consumer(), UNREAD_OFFSETS)
    files_before_restart = list_data_files(tmp_path / "ours")
    new_consumer().resume(topic, AVAILABLE_NOW).awaitTermination()
    assert list_data_files(tmp_path / "ours") == files_before_restart

    append_data_file(tmp_path, "raw_events", [make_message(make_event(), 7)])
    new_consumer().resume(topic, AVAILABLE_NOW).awaitTermination()
    assert_consumed_offsets(new_consumer(), [*UNREAD_OFFSETS, (0, 7)])
    assert_rows_equal(
        new_consumer().positions(), [("ours", 0, 8, 9), ("ours", 1, 1, 8)]
    )


def test_crash_before_offset_commit_creates_no_duplicates(new_consumer, topic):
    def failing_append(*_):
        raise OSError("disk gone")

    failing_consumer = new_consumer()
    failing_consumer.offsets.append = failing_append
    with pytest.raises(StreamingQueryException, match="disk gone"):
        failing_consumer.resume(topic, AVAILABLE_NOW).awaitTermination()
    new_consumer().resume(topic, AVAILABLE_NOW).awaitTermination()
    assert_consumed_offsets(new_consumer(), UNREAD_OFFSETS)
    assert_rows_equal(
        new_consumer().positions(), [("ours", 0, 7, 8), ("ours", 1, 1, 8)]
    )


def test_out_of_order_files_are_ingested_exactly_once_after_crash(
    spark, new_consumer, tmp_path
):
    for offsets in (range(10, 15), range(5, 10), range(5)):
        append_data_file(
            tmp_path,
            "raw_events",
            [make_message(make_event(), offset) for offset in offsets],
        )
    topic = raw_topic(spark, str(tmp_path))
    topic.max_files_per_trigger = 1

    failing_consumer = new_consumer()
    original_append = failing_consumer.output.append
    failing_consumer.output.append = lambda df, load: (
        1 / 0 if load else original_append(df, load)
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        failing_consumer.resume(topic, AVAILABLE_NOW).awaitTermination()
    for _ in range(2):
        new_consumer().resume(topic, AVAILABLE_NOW).awaitTermination()
        assert_consumed_offsets(
            new_consumer(), [(0, offset) for offset in range(2, 15)]
        )
        assert_rows_equal(
            new_consumer().offsets.read().select("batch_id", "next_offset"),
            [(8, 15), (9, 15), (10, 15)],
        )
