"""Jobs that move events between files, topics and tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.grid import CITY, Grid
from curbflow.operators.cleansing import END, IS_COMPLETE, START, geofence
from curbflow.schemas import MESSAGE_SCHEMA, RIDE_SCHEMA, require_schema
from curbflow.sources.feeds import Feed
from curbflow.sources.lines import (
    malformed,
    find_malformed_lines,
    with_line_numbers,
    parse_lines,
    with_line_order,
    select_valid_events,
)
from curbflow.sources.messages import (
    ARRIVAL_ORDER,
    RIDE_KEY_EXPR,
    decode_messages,
    encode_rides,
)
from curbflow.sources.scratch import cached
from curbflow.sources.sinks import Sink
from curbflow.sources.tables import Table
from curbflow.sources.topics import Topic
from curbflow.streaming.job import Job
from curbflow.streaming.stretches import MALFORMED_COL


def ingest_job(
    feed: Feed, sink: Sink, checkpoint: str, quarantine: Sink | None = None
) -> Job:
    """Write a feed's parsed events to `sink` and its malformed lines to `quarantine`."""
    return _build_feed_job(feed, checkpoint, quarantine, sink.append)


def cleansing_job(
    rides: Feed,
    topic: Topic,
    checkpoint: str,
    quarantine: Sink | None = None,
    grid: Grid = CITY,
) -> Job:
    """Publish events for rides that start and end in the city, and quarantine malformed lines."""

    def publish_batch(events: DataFrame, tag: str) -> None:
        topic.publish(encode_rides(geofence(events, grid)), tag)

    return _build_feed_job(rides, checkpoint, quarantine, publish_batch)


def relay_job(
    messages: DataFrame,
    topic: Topic,
    checkpoint: str,
    quarantine: Sink | None = None,
    grid: Grid = CITY,
) -> Job:
    """Forward messages for rides that start and end in the city to `topic`, keyed by ride ID.

    Payloads are forwarded byte for byte, so fields unknown to this library still reach consumers.
    """

    def relay_batch(batch: DataFrame, tag: str) -> None:
        with cached(decode_messages(batch)) as decoded:
            topic.publish(
                geofence(decoded, grid).selectExpr(RIDE_KEY_EXPR, "msg_value"), tag
            )
            if quarantine is not None:
                quarantine.append(malformed(decoded, RIDE_SCHEMA), tag)

    require_schema(messages, MESSAGE_SCHEMA, "messages")
    return Job(messages.sparkSession, checkpoint).each_batch(
        "relay", messages, relay_batch
    )


def archive_job(
    messages: DataFrame, archive: Table, checkpoint: str, quarantine: Sink | None = None
) -> Job:
    """Archive a topic's events, deduplicating by `ride_id` and `seq` and keeping the first arrival.

    Events are checked against the archive itself, so duplicates are dropped however late they are.
    """

    def archive_batch(batch: DataFrame, tag: str) -> None:
        with cached(decode_messages(batch)) as decoded:
            deduplicated = (
                select_valid_events(decoded, RIDE_SCHEMA, *ARRIVAL_ORDER)
                .groupBy(F.struct("ride_id", "seq").alias("identity"))
                .agg(
                    F.min_by(
                        F.struct(*RIDE_SCHEMA.names), F.struct(*ARRIVAL_ORDER)
                    ).alias("event")
                )
            )
            if (existing := archive.read_before(tag)) is not None:
                candidates = existing.filter(_build_seq_range_predicate(decoded))
                existing_keys = candidates.select(
                    F.struct("ride_id", "seq").alias("identity")
                )
                deduplicated = deduplicated.join(existing_keys, "identity", "anti")
            archive.append(deduplicated.select("event.*"), tag)
            if quarantine is not None:
                quarantine.append(malformed(decoded, RIDE_SCHEMA), tag)

    require_schema(messages, MESSAGE_SCHEMA, "messages")
    return Job(messages.sparkSession, checkpoint).each_batch(
        "archive", messages, archive_batch
    )


def _build_seq_range_predicate(events: DataFrame) -> str:
    """Build a SQL predicate that covers all `seq` values in `events` with a few ranges.

    Events are stored roughly in `seq` order, so predicate pushdown skips most of a large archive.
    Values are bucketed by the log of their distance from the maximum, so an old redelivered event
    adds a small range without widening the others.
    """
    seqs = events.select("seq").dropna()
    max_seq = seqs.agg(F.max("seq")).first()[0] or 0
    bucket = F.expr(f"floor(log2({max_seq}D - seq + 1))")
    ranges = seqs.groupBy(bucket).agg(F.min("seq"), F.max("seq")).collect()
    return (
        " OR ".join(f"seq BETWEEN {low}L AND {high}L" for _, low, high in ranges)
        or "false"
    )


def consume_rides(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode `columns` from complete ride events, keeping malformed messages in `MALFORMED_COL`."""
    decoded = decode_messages(
        require_schema(messages, MESSAGE_SCHEMA, "messages").select(
            MESSAGE_SCHEMA.names
        )
    )
    return (
        decoded.filter(f"status = 'malformed' OR {IS_COMPLETE}")
        .selectExpr(
            "*",
            f"CASE WHEN is_start THEN {START} WHEN NOT is_start THEN {END} END AS kind",
            f"IF(status = 'malformed', struct({', '.join(MESSAGE_SCHEMA.names)}), NULL) AS {MALFORMED_COL}",
        )
        .select(*columns, MALFORMED_COL)
    )


def quarantine_lines(job: Job, name: str, feed: Feed, quarantine: Sink) -> None:
    """Add a query to `job` that quarantines the malformed lines dropped by a text feed's stream."""

    def quarantine_batch(lines: DataFrame, tag: str) -> None:
        quarantine.append(find_malformed_lines(lines, feed.schema), tag)

    job.each_batch(f"quarantine-{name}", feed.line_stream(), quarantine_batch)


def _build_feed_job(
    feed: Feed,
    checkpoint: str,
    quarantine: Sink | None,
    process: Callable[[DataFrame, str], None],
) -> Job:
    job = Job(feed.spark, checkpoint)
    if feed.format != "text" or quarantine is None:
        return job.each_batch("events", feed.stream(), process)

    def parse_and_route(lines: DataFrame, tag: str) -> None:
        with cached(parse_lines(with_line_order(lines), feed.schema)) as parsed:
            process(select_valid_events(parsed, feed.schema), tag)
            quarantine.append(
                with_line_numbers(malformed(parsed, feed.schema), parsed), tag
            )

    return job.each_batch("events", feed.line_stream(), parse_and_route)
