"""Kafka source options (the connector itself is not on this classpath)."""

from loglens.sources.kafka import topic_options


def test_replay_reads_from_the_earliest_offset_without_a_group():
    opts = topic_options("broker:9092", "egress", starting_offsets="earliest")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "egress", "startingOffsets": "earliest"}
    assert not any("group" in k for k in opts)


def test_ingress_subscription_keeps_the_default_start_and_extra_options():
    opts = topic_options("b:1", "ingress", extra={"maxOffsetsPerTrigger": "10000"})
    assert "startingOffsets" not in opts and opts["maxOffsetsPerTrigger"] == "10000"
