"""Ingestion queries: file and message parsing, cleansing and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbflow.analytics import quality
from curbflow.operators.backfills import backfill_cleansing, load_lines, load_messages
from curbflow.operators.cleansing import geofence
from curbflow.operators.lateness import late_events
from curbflow.operators.merges import merge_into_history, initialize_history
from curbflow.operators.skew import ensure_min_parallelism
from curbflow.schemas import ACCIDENT_SCHEMA, RIDE_SCHEMA
from curbflow.sources.datasets import read_full_table, read_table
from curbflow.sources.lines import select_valid_events
from curbflow.sources.messages import (
    EXTRA_FIELD_NAMES_EXPR,
    decode_messages,
    encode_rides,
)
from curbflow.sources.scratch import new_scratch_path
from curbflow.sources.tables import Table
from curbflow.sources.topics import FolderTopic
from curbflow.streaming.ingest import archive_job, cleansing_job, ingest_job, relay_job
from curbflow.streaming.replay import BY_MESSAGE_TIME, Replay


def load_text_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Parse a table of raw lines into a stored table, quarantining malformed lines."""
    parsed_table = Table.scratch(spark, name)
    lines = ensure_min_parallelism(read_table(spark, data_dir, name))
    load_lines(lines, schema, parsed_table, Table.scratch(spark, "quarantine"))
    return parsed_table.read().drop("line_text")


def ride_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ride line's parse status and, if valid, its typed event fields."""
    return load_text_table(spark, data_dir, "ride_lines", RIDE_SCHEMA)


def accident_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw accident line's parse status and, if valid, its typed event fields."""
    return load_text_table(spark, data_dir, "accident_lines", ACCIDENT_SCHEMA)


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events from the accident files into a table exactly once and return its rows."""
    lines = read_table(spark, data_dir, "accident_lines")
    replay = Replay(lines, "file_id")
    sink = Table.scratch(spark, "accidents")
    feed = replay.text_feed(lines, ACCIDENT_SCHEMA)
    quarantine = Table.scratch(spark, "quarantine")
    replay.run(ingest_job(feed, sink, replay.checkpoint(), quarantine))
    return sink.read()


def ride_messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ride history as keyed messages and return their keys and values as strings."""
    messages = Table.scratch(spark, "messages")
    messages.replace(
        encode_rides(
            ensure_min_parallelism(read_table(spark, data_dir, "rides")), "seq"
        )
    )
    return messages.read().selectExpr(
        "seq", "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def ride_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message's decode status and, if valid, its typed event fields."""
    decoded_table = Table.scratch(spark, "decoded")
    messages = ensure_min_parallelism(read_table(spark, data_dir, "ride_messages"))
    load_messages(messages, decoded_table, Table.scratch(spark, "quarantine"))
    return decoded_table.read().select(
        "msg_partition", "msg_offset", "msg_time", "status", *RIDE_SCHEMA.names
    )


def geofence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride events whose start and end points are both inside the city."""
    return geofence(read_table(spark, data_dir, "rides"))


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ride files through the cleansing job and return the decoded output topic."""
    lines = read_table(spark, data_dir, "ride_lines")
    replay = Replay(lines, "file_id")
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    feed = replay.text_feed(ensure_min_parallelism(lines), RIDE_SCHEMA)
    replay.run(
        cleansing_job(
            feed, topic, replay.checkpoint(), Table.scratch(spark, "quarantine")
        )
    )
    return decode_messages(topic.table.read()).selectExpr(
        "string(msg_key) AS msg_key", *RIDE_SCHEMA.names
    )


def ride_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay in-city rides to a topic and return its decoded records with any extra field names."""
    messages = read_table(spark, data_dir, "ride_messages")
    replay = Replay(messages, BY_MESSAGE_TIME)
    message_stream = replay.feed(ensure_min_parallelism(messages)).stream()
    cleansed_topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    replay.run(
        relay_job(
            message_stream,
            cleansed_topic,
            replay.checkpoint(),
            Table.scratch(spark, "quarantine"),
        )
    )
    return decode_messages(cleansed_topic.table.read()).selectExpr(
        "string(msg_key) AS msg_key",
        *RIDE_SCHEMA.names,
        f"{EXTRA_FIELD_NAMES_EXPR} AS extra_names",
        "string(msg_value) AS msg_value",
    )


def ride_cleansing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned cleansed and rejected ride tables and return their union."""
    cleansed_table = Table.scratch(spark, "cleansed")
    rejects_table = Table.scratch(spark, "rejects")
    backfill_cleansing(
        read_full_table(spark, data_dir, "rides"), cleansed_table, rejects_table
    )
    all_events = cleansed_table.read().unionByName(rejects_table.read())
    return all_events.selectExpr(
        "* EXCEPT (event_date, verdict)", "event_date", "verdict"
    )


def ride_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events from the ride files into the event history and return the result."""
    history = Table.scratch(spark, "history", keys=["seq"])
    initialize_history(history, read_table(spark, data_dir, "rides"))
    lines = load_text_table(spark, data_dir, "ride_lines", RIDE_SCHEMA)
    merge_into_history(
        history, select_valid_events(lines, RIDE_SCHEMA, "file_id", "line_no")
    )
    return history.read()


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events into an archive table and return its rows."""
    messages = read_table(spark, data_dir, "ride_messages")
    replay = Replay(messages, BY_MESSAGE_TIME)
    archive = Table.scratch(spark, "archive")
    message_stream = replay.feed(ensure_min_parallelism(messages)).stream()
    replay.run(
        archive_job(
            message_stream,
            archive,
            replay.checkpoint(),
            Table.scratch(spark, "quarantine"),
        )
    )
    return archive.read()


def ride_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, missing-position, out-of-bounds and clean ride events per hour."""
    return quality.summarize_feed_quality(read_table(spark, data_dir, "rides"))


def late_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events more than ten minutes behind the maximum event time seen before they arrived."""
    events = read_table(spark, data_dir, "rides").select(
        "seq", "ride_id", "is_start", "event_time"
    )
    return late_events(events)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps and unkeyed, unreadable and duplicate messages per topic partition."""
    return quality.audit_partitions(
        ensure_min_parallelism(read_table(spark, data_dir, "ride_messages"))
    )


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and delivery to the topic for each hour."""
    return quality.compute_delivery_lag(
        ensure_min_parallelism(read_table(spark, data_dir, "ride_messages"))
    )
