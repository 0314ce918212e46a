"""Tests for publishing stored ticks and for the file and Kafka topic implementations."""

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.builders import at, make_dataframe, make_tick
from tests.compare import assert_rows_equal, to_sorted_tuples
from ticklake.functions import wire
from ticklake.plans.publish.jobs import publish_fault_drill
from ticklake.producer import publish
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.sources.datasets import read_dataset
from ticklake.sources.lake import Lake
from ticklake.sources.topics import (
    FileTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, str(tmp_path / "topic"))


def test_publish_serializes_all_fields_including_nulls(spark, topic):
    ticks_df = make_dataframe(
        spark,
        "tick_history",
        [
            make_tick(
                7, 0.25, symbol="", price=2.125, bid=2.135, ask=math.nan, volume=None
            )
        ],
    )
    assert publish(ticks_df, topic) == 1
    message = topic.read().first()
    assert message.msg_key is None
    assert json.loads(message.msg_value) == {
        "event_id": "EVT-00000007",
        "schema_version": "v1",
        "symbol": "",
        "price": 2.12,
        "volume": None,
        "bid": 2.14,
        "ask": None,
        "exchange": "EAST",
        "event_timestamp": "2025-03-03T10:00:00.250000+00:00",
        "producer_id": "stock-feed-v1",
    }


def test_offsets_are_contiguous_and_preserve_per_key_order_across_runs(
    spark, topic, odd_dir
):
    ticks_df = read_dataset(spark, odd_dir, "tick_history")
    published_count = publish(ticks_df.filter("tick_id < 2500"), topic) + publish(
        ticks_df.filter("tick_id >= 2500"), topic
    )
    assert published_count == ticks_df.count()
    offsets_by_partition = defaultdict(list)
    events_by_key = defaultdict(list)
    for row in topic.read().orderBy("kafka_offset").collect():
        offsets_by_partition[row.kafka_partition].append(row.kafka_offset)
        if row.msg_key is not None:
            events_by_key[bytes(row.msg_key)].append(
                (int(json.loads(row.msg_value)["event_id"][4:]), row.kafka_partition)
            )
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    for events in events_by_key.values():
        assert (
            events == sorted(events)
            and len({partition for _, partition in events}) == 1
        )


def test_consumer_quarantines_every_injected_fault(spark, odd_dir, tmp_path):
    result_df = publish_fault_drill(spark, odd_dir, str(tmp_path))
    assert to_sorted_tuples(
        result_df.filter("injected").select("rejected").distinct()
    ) == [(True,)]
    quarantined_df = Lake(spark, str(tmp_path)).dead_letters.read()
    assert to_sorted_tuples(quarantined_df, "event_id") == to_sorted_tuples(
        result_df.filter("rejected"), "event_id"
    )


def test_event_without_symbol_field_uses_default_key(spark):
    assert to_sorted_tuples(
        spark.range(1).select(wire.message_key({"price": lit(1.0)}))
    ) == [(b"UNKNOWN",)]


@pytest.mark.parametrize(
    ("version", "complaint"),
    [("v3", "unknown schema version"), ("v2", "needs ratings")],
)
def test_publish_rejects_invalid_arguments(spark, topic, version, complaint):
    with pytest.raises(ValueError, match=complaint):
        publish(make_dataframe(spark, "tick_history", []), topic, version)


class TestKafka:
    """These tests run without a broker, so they only cover the connector's options and columns."""

    def test_read_starts_from_latest_or_stored_offsets(self, spark):
        topic = KafkaTopic(
            spark, "broker.example:9092", "ticks", 3, options={"minPartitions": "64"}
        )
        assert topic.read_options() == {
            "kafka.bootstrap.servers": "broker.example:9092",
            "subscribe": "ticks",
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "minPartitions": "64",
        }
        assert json.loads(topic.read_options({1: 40})["startingOffsets"]) == {
            "ticks": {"0": -2, "1": 40, "2": -2}
        }

    def test_partition_count_must_be_explicit(self, spark):
        assert (
            KafkaTopic(spark, "broker.example:9092", "ticks", 5)
            .partition_numbers()
            .count()
            == 5
        )
        with pytest.raises(ValueError, match="how many partitions"):
            KafkaTopic(spark, "broker.example:9092", "ticks").read_options({1: 40})

    def test_write_options_require_all_acks_and_preserve_order(self, spark):
        options = KafkaTopic(spark, "broker.example:9092", "ticks").write_options()
        assert (options["topic"], options["kafka.acks"]) == ("ticks", "all")
        assert options["kafka.max.in.flight.requests.per.connection"] == "1"

    def test_converts_kafka_records_to_message_schema(self, spark):
        kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
        messages_df = from_kafka_records(
            spark.createDataFrame(
                [(b"A", b"{}", "ticks", 2, 2**40, at(0))], kafka_schema
            )
        )
        assert messages_df.schema == MESSAGE_SCHEMA
        assert_rows_equal(messages_df, [(2, 2**40, at(0), b"A", b"{}")])

    def test_orders_each_key_within_one_task_and_distributes_null_keys(self, spark):
        key = when(col("id") % 2 == 0, col("id") % 6)
        records_df = to_kafka_records(
            spark.range(300).repartition(5), key, col("id"), ["id"]
        )
        records_by_key = defaultdict(list)
        for row in records_df.withColumn("task", spark_partition_id()).collect():
            records_by_key[row.key].append((row.task, row.value))
        assert len({task for task, _ in records_by_key.pop(None)}) > 1
        assert all(
            rows == sorted(rows) and rows[0][0] == rows[-1][0]
            for rows in records_by_key.values()
        )
